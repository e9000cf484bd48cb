"""Where conversations share their beginnings: the tree of all common openings.

Every distinct sequence of first turns (role and text) is a node; the root stands
for no turn. A node tells how many conversations begin with it, how it branches and
how much text a cache of its subtree would save.

Conversations become paths: a digest and a text length per turn. Equal paths are
counted once, and distinct paths go to the tasks in sorted order, in ranges. Tasks
cut them into shards of about ``SHARD_TURNS`` turns. A shard numbers its turns and packs
its tree into a double array: ``base`` and ``check`` lead from a node and a turn to
the next node, and ``check`` also leads back. Only the nodes on a shard's first and
last path can occur in another shard as well. These few are merged across all shards.

No popular opening or group of equal conversations has to fit into one shard or
into memory. The merged nodes, at most two paths for each shard, meet in one task.

Turns are ordered by ``turn``, nulls first, and by content where it repeats. Null
roles and texts count as empty, rows without ``conv_id`` are left out, and repeated
rows are further turns. No conversations give no nodes, not even a root.
"""

from __future__ import annotations

import functools
import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

DIGEST_BYTES = 16
TURN_BYTES = DIGEST_BYTES + 4  # the text's length follows the digest
SHARD_TURNS = 1 << 18
PLACES_TRIED = 32
IDS_TOGETHER = 4096
FREE, ROOT = -1, 0

SEQUENCES = pa.schema([("path", pa.binary()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
NODE_FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = pa.schema(
    [*[(name, pa.int64()) for name in NODE_FIELDS], ("ends_sha256", pa.string())]
    + [("chars", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary())]
)
NODES_DDL = ", ".join([f"{name} long" for name in NODE_FIELDS] + ["ends_sha256 string, chars long, key binary, parent_key binary"])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: digest and text length of every turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    record = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0")).alias("record")
    found = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", record).alias("turn"))
    in_order = found.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return in_order.select("conv_id", F.unhex(F.array_join("turns.record", "")).alias("path"))


def count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct paths from sorted rows of a path, some of its ids, and their number.

    Ids are hashed as they come, so any number of equal conversations fits.
    """
    path, count, first, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        rows = []
        for new, ids, n, low in zip(*(c.to_pylist() for c in batch.columns)):
            if new != path:
                if path is not None:
                    rows.append((path, count, first, digest.hexdigest()))
                path, count, first, digest = new, 0, low, hashlib.sha256()
            digest.update(("," * (count > 0) + ids).encode())
            count += n
        yield _batch(rows, SEQUENCES)
    if path is not None:
        yield _batch([(path, count, first, digest.hexdigest())], SEQUENCES)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class DoubleArray:
    """A trie over sequences of dense ids, which come sorted and without repeats.

    The child of node ``s`` for id ``c`` is ``t = base[s] + c`` if ``check[t] == s``.
    ``nodes`` lists all nodes, parents before children.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check, self.nodes, self.free = [0], [FREE], [ROOT], 1
        waiting = deque([(ROOT, 0, len(sequences), 0)])
        while waiting:
            node, at, end, depth = waiting.popleft()
            at += at < end and len(sequences[at]) == depth  # the one that ends here comes first
            children = []
            while at < end:
                start, turn = at, sequences[at][depth]
                while at < end and sequences[at][depth] == turn:
                    at += 1
                children.append((turn, start, at))
            if children:
                base = self.base[node] = self._room([c[0] for c in children])
                for turn, start, stop in children:
                    self.check[base + turn] = node
                    self.nodes.append(base + turn)
                    waiting.append((base + turn, start, stop, depth + 1))

    def _room(self, ids: list[int]) -> int:
        """A base that puts all ids on free places, near the front if one is found soon."""
        while self.free < len(self.check) and self.check[self.free] != FREE:
            self.free += 1
        low, high, place = min(ids), max(ids), self.free
        for _ in range(PLACES_TRIED):
            if all(place - low + c >= len(self.check) or self.check[place - low + c] == FREE for c in ids):
                break
            place += 1
        else:
            place = len(self.check)
        more = place - low + high + 1 - len(self.check)
        self.base += [0] * more
        self.check += [FREE] * more
        return place - low

    def walk(self, sequence: list[int]) -> list[int]:
        """The nodes of a stored sequence, from the root down."""
        found = [ROOT]
        for turn in sequence:
            following = self.base[found[-1]] + turn
            if not (0 < following < len(self.check) and self.check[following] == found[-1]):
                raise KeyError(sequence)
            found.append(following)
        return found


def _keys(path: bytes) -> list[bytes]:
    """A digest for every beginning of a path, the empty one included."""
    digest = hashlib.md5()
    found = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        found.append(digest.digest())
    return found


def shard_nodes(rows: list[tuple]) -> list[tuple]:
    """All nodes of one shard's sorted rows (see ``SEQUENCES``).

    Nodes on the first and last path have a ``key``. Their counts leave out
    what other such nodes below them add.
    """
    dense: dict[bytes, int] = {}
    number = lambda turn: dense.setdefault(turn, len(dense))
    sequences = [[number(path[at : at + TURN_BYTES]) for at in range(0, len(path), TURN_BYTES)] for path, *_ in rows]
    tree = DoubleArray(sequences)
    size = len(tree.check)
    depths, chars, convs, lowest = [0] * size, [0] * size, [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    ends, keys = {}, {}
    lengths = [int.from_bytes(turn[DIGEST_BYTES:]) for turn in dense]
    for place, ((path, count, conv_id, digest), sequence) in enumerate(zip(rows, sequences)):
        nodes = tree.walk(sequence)
        for node in nodes:
            convs[node] += count
            lowest[node] = conv_id if lowest[node] is None else min(lowest[node], conv_id)
        for depth, (node, turn) in enumerate(zip(nodes[1:], sequence), 1):
            depths[node], chars[node] = depth, lengths[turn]
        ends[nodes[-1]] = digest
        if place in (0, len(rows) - 1):
            keys.update(zip(nodes, _keys(path)))
    for node in reversed(tree.nodes):
        if node in keys:
            continue
        leaves[node] += not children[node]
        saved[node] += (convs[node] - 1) * chars[node]
        parent = tree.check[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    found = []
    for node in tree.nodes:
        parent = tree.check[node] if node != ROOT else None
        above = None if parent is None or parent in keys else lowest[parent]
        counts = (convs[node], children[node], leaves[node], saved[node])
        found.append(
            (lowest[node], depths[node], above, *counts, ends.get(node), chars[node], keys.get(node), keys.get(parent))
        )
    return found


def nodes_of_range(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a sorted range of distinct paths, shard by shard."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += 1 + len(row[0]) // TURN_BYTES
            if size >= shard_turns:
                yield _batch(shard_nodes(rows), NODES)
                rows, size = [], 0
    if rows:
        yield _batch(shard_nodes(rows), NODES)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the merged nodes: add each to its parent, from the deepest up."""
    nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        parent = nodes.get(node["parent_key"])
        if parent:
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    yield pa.RecordBatch.from_pylist(list(nodes.values()), schema=NODES)


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id`` that have no turns. Returns
    ``conv_id``, the smallest of the node's conversations; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` of its subtree;
    ``saved_tokens``, the characters that all but the first conversation repeat in
    its subtree; and ``ends_sha256``, a digest of the ascending ids of conversations
    that end with it.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        every = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        paths = every.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))

    # Ids travel in lists, so equal conversations need few rows.
    some = paths.groupBy("path", F.expr(f"conv_id div {IDS_TOGETHER}").alias("part"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    listed = some.agg(ids.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"))
    in_order = listed.repartition("path").sortWithinPartitions("path", "part").select("path", "ids", "n", "low")
    distinct = stored(in_order.mapInArrow(count_equal, "path binary, n_convs long, conv_id long, ends_sha256 string"), "paths")

    ranges = distinct.repartitionByRange("path").sortWithinPartitions("path")
    nodes = stored(ranges.mapInArrow(functools.partial(nodes_of_range, shard_turns=shard_turns), NODES_DDL), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "parent_conv_id", "ends_sha256", "chars", "parent_key")]
    shared = nodes.where("key IS NOT NULL").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    merged = stored(shared.select(NODES.names).coalesce(1).mapInArrow(add_up, NODES_DDL), "shared-nodes")

    inner = nodes.where("key IS NULL")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    below = inner.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    result = [*NODE_FIELDS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return inner.where("parent_key IS NULL").select(result).union(below.select(result)).union(merged.select(result))
