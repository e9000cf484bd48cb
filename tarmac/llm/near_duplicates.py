"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles. ``REGISTERS`` buckets
each keep their smallest hash as a count of leading zeros and ten mantissa bits.
The steps:

1. Documents with equal sets form one class, which one document represents.
2. Representatives that agree in a band of four registers are compared by their
   registers, with the estimate corrected for chance collisions. Those that may
   be similar are joined into families.
3. Inside a family, full sets decide which documents are linked.
4. Linked documents form components.

A pair at the threshold of 0.85 misses all 32 bands with a chance below 1e-10
(at 0.8, below 1e-7). Common bands and large families are dealt out as pairs of
bounded blocks, and only links that connect something leave a block, so no group
meets in one task and no group lists all its pairs.

A text with fewer than five words has one shingle, the whole sequence. Null and
blank texts have an empty set and are linked with nothing. Repeated rows with one
``doc_id`` count as copies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_rows
from .components import connected_components
from .storage import stored
from .word_hashes import mix, shingle_hashes

PERCENT = 85
REGISTERS = 128
BANDS = 32
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# Chance that the registers of unrelated documents agree.
COLLISION = 2.0**-MANTISSA_BITS / 3
# Estimates this far below the threshold are still checked on full sets.
SLACK = 0.2
BLOCK_MEMBERS = 256
BLOCK_SHINGLES = 100_000

SKETCH = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_a", pa.int64()),
        ("set_b", pa.int64()),
        ("registers", pa.binary()),
    ]
)
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def registers_of(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash per bucket."""
    spread = mix(hashes + np.uint64(0x5851F42D4C957F2D))
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(lowest, (spread >> np.uint64(57)).astype(np.int64), spread << np.uint64(7) >> np.uint64(11))
    bits = np.frexp(lowest.astype(np.float64))[1]
    zeros = np.clip(53 - bits, 0, 53).astype(np.uint64)
    after_one = lowest << (zeros + np.uint64(12)) >> np.uint64(64 - MANTISSA_BITS)
    packed = (zeros << np.uint64(MANTISSA_BITS) | after_one).astype("<u2")
    packed[lowest == np.iinfo(np.uint64).max] = EMPTY
    return packed


def sketch(text: str | None) -> tuple[int, int, int, bytes]:
    """Size, two checksums and registers of a text's shingle set."""
    hashes = shingle_hashes(text)
    sums = [int(mix(hashes ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2)]
    return len(hashes), *sums, registers_of(hashes).tobytes()


def spanning(near: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect what a symmetric boolean matrix connects."""
    open_ = np.ones(len(ids), dtype=bool)
    for start in range(len(ids)):
        if not open_[start]:
            continue
        reached = front = near[start] & open_
        while front.any():
            open_ &= ~front
            front = near[front].any(axis=0) & open_
            reached = reached | front
        open_[start] = False
        yield from ((int(ids[start]), int(i)) for i in ids[reached] if i != ids[start])


def similar_registers(ids: np.ndarray, blocks: np.ndarray, sizes: np.ndarray, data: bytes, least: float):
    """Links between documents whose estimated similarity is at least ``least``."""
    values = np.frombuffer(data, dtype="<u2").reshape(len(ids), REGISTERS)
    filled = values != EMPTY
    near = np.empty((len(ids), len(ids)), dtype=bool)
    for row in range(len(ids)):
        equal = ((values == values[row]) & filled).sum(axis=1)
        used = (filled | filled[row]).sum(axis=1)
        near[row] = (equal / used - COLLISION) / (1 - COLLISION) >= least
    return spanning(near, ids)


def similar_sets(ids: np.ndarray, blocks: np.ndarray, sizes: np.ndarray, data: bytes, percent: int):
    """Links between documents whose full sets reach the threshold.

    With members of two blocks, only pairs across the blocks are compared.
    """
    sets = np.split(np.frombuffer(data, dtype="<u8"), np.cumsum(sizes // 8)[:-1])
    order = np.argsort(blocks, kind="stable")
    ids, blocks, sizes, sets = ids[order], blocks[order], sizes[order] // 8, [sets[i] for i in order]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(len(places), dtype=bool)
    across, group = blocks[0] != blocks[-1], np.arange(len(ids))
    for row in range(len(ids)):
        first = int(np.searchsorted(blocks, blocks[-1])) if across else row + 1
        if first >= len(ids) or (across and row >= first):
            break
        if (group[first:] == group[row]).all():
            continue
        own = places[starts[row] : starts[row + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[places[starts[first] :]], starts[first:-1] - starts[first], dtype=np.int64)
        marked[own] = False
        linked = 100 * common >= percent * (sizes[row] + sizes[first:] - common)
        for other in np.flatnonzero(linked) + first:
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                yield int(ids[row]), int(ids[other])


def new_links(edges: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Only the edges that connect what earlier ones have not."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = above
        return node

    for a, b in edges:
        if (low := top(a)) != (high := top(b)):
            parent[high] = low
            yield a, b


def link_blocks(batches: Iterator[pa.RecordBatch], link) -> Iterator[pa.RecordBatch]:
    """Links of all groups of members, one input row per group.

    Groups of one batch often hold the same documents; links repeat only across
    batches.
    """

    def groups(members: pa.ListArray) -> Iterator[tuple[int, int]]:
        rows, starts = members.flatten(), members.offsets.to_numpy() - members.offsets[0].as_py()
        ids, blocks = rows.field(0).to_numpy(), rows.field(1).to_numpy()
        held = rows.field(2).cast(pa.large_binary())
        at = np.frombuffer(held.buffers()[1], dtype="<i8")[held.offset : held.offset + len(held) + 1]
        data = memoryview(held.buffers()[2])
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                part = slice(start, end)
                yield from link(ids[part], blocks[part], np.diff(at[start : end + 1]), data[at[start] : at[end]])

    for batch in batches:
        edges = list(new_links(groups(batch.column(0)))) if batch.num_rows else []
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*edges)] or [pa.array([], pa.int64())] * 2, schema=EDGES)


def block_pairs(members: DataFrame, group: str, blocks: Column, *columns: str) -> DataFrame:
    """Members of each group, met in pairs of blocks so that no row grows large."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("block", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return dealt.groupBy(group, *pair).agg(F.collect_list(F.struct("id", "block", *columns)).alias("members"))


def families(classes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component``: documents that may be linked with each other."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.when(
            F.expr("registers").substr(b * 8 + 1, F.lit(8)) != F.lit(b"\xff" * 8),
            F.xxhash64(b, F.col("registers").substr(b * 8 + 1, F.lit(8))),
        ),
    )
    keys = classes.select("id", F.explode(bands).alias("band")).where(F.col("band").isNotNull())
    crowded = keys.groupBy("band").agg(F.count("*").alias("members")).where(F.col("members") > 1)
    members = keys.join(crowded, "band").join(classes.select("id", "registers"), "id")
    groups = block_pairs(members, "band", F.ceil(F.col("members") / BLOCK_MEMBERS), "registers")
    link = functools.partial(similar_registers, least=percent / 100 - SLACK)
    return connected_components(groups.select("members").mapInArrow(functools.partial(link_blocks, link=link), "a long, b long"))


def _full_set(text: str | None) -> tuple[bytes]:
    return (shingle_hashes(text).astype("<u8").tobytes(),)


def find_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every document's set size and component.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links; the document itself without links.
    Documents are linked when their sets share at least ``percent`` % of their
    union.
    """
    texts = documents.select("doc_id", "text")
    ddl = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
    sketches = stored(texts.mapInArrow(map_rows(sketch, SKETCH, copied=1), ddl), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where(F.col("n_shingles") > 0)
    classes = stored(filled.groupBy(*same, "registers").agg(F.min("doc_id").alias("id")), "classes")

    family = families(classes, percent)
    sized = family.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
    totals = sized.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    placed = family.join(totals, "component")
    chosen = texts.join(placed, F.col("doc_id") == F.col("node")).select("node", "component", "total", "text")
    schema = pa.schema([("id", pa.int64()), ("family", pa.int64()), ("total", pa.int64()), ("hashes", pa.binary())])
    sets = chosen.mapInArrow(map_rows(_full_set, schema, copied=3), "id long, family long, total long, hashes binary")
    groups = block_pairs(sets, "family", F.ceil(F.col("total") / BLOCK_SHINGLES), "hashes")
    link = functools.partial(similar_sets, percent=percent)
    links = groups.select("members").mapInArrow(functools.partial(link_blocks, link=link), "a long, b long")
    components = connected_components(links)

    of_class = classes.join(components, F.col("id") == F.col("node"), "left")
    of_class = of_class.select(*same, F.coalesce("component", "id").alias("component_id"))
    found = sketches.select("doc_id", *same).join(of_class, same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
