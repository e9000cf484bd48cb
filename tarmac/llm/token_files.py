"""Token ids of a corpus in compact files, with random access to documents.

A token table is a Parquet folder. Each row is a segment of whole documents in
ascending ``doc_id`` order. Its ids are cut into blocks of ``BLOCK_IDS``; the
four bytes of every id are split into four byte planes, and each plane of each
block is compressed with zstandard. ``frames`` is the chunk index: the sizes of
the compressed planes, block by block. So a document is read from the few
blocks that hold it. Spark commits the files, which keeps them whole when an
executor is lost.

A null text has no ids but the end id. Documents with a null ``doc_id`` come
first. Repeated rows are kept as separate documents.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import BATCH_BYTES
from .text_chunks import Remembered, encode_text

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 18
PLANES = 4
SPACE = "\u0120"  # stands for a space in the vocabulary
WORDS_TOGETHER = 1 << 15
TEXT_BYTES = 1 << 24  # texts that are encoded together
# A space at either end of a text or beside other white space.
IRREGULAR = r"(^|[\s\v\p{Z}\x{85}\x{1c}-\x{1f}]) | ($|[\s\v\p{Z}\x{85}\x{1c}-\x{1f}])"
SEGMENTS = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("frames", pa.list_(pa.int32())),
        ("planes", pa.binary()),
    ]
)
SEGMENTS_DDL = (
    "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, frames array<int>, planes binary"
)


def pack_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of all blocks, and the size of each."""
    pack, frames = zstandard.ZstdCompressor(level=1), []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T
        frames += [pack.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]
    return [len(f) for f in frames], b"".join(frames)


def unpack_ids(frames: list[int], planes: bytes, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, reading only the blocks that hold them."""
    if not count:
        return np.zeros(0, dtype="<u4")
    unpack, ends = zstandard.ZstdDecompressor(), np.cumsum([0, *frames])
    first, last, blocks = start // BLOCK_IDS, (start + count - 1) // BLOCK_IDS, []
    for block in range(first, last + 1):
        at = range(block * PLANES, (block + 1) * PLANES)
        parts = [np.frombuffer(unpack.decompress(planes[ends[i] : ends[i + 1]]), dtype=np.uint8) for i in at]
        blocks.append(np.ascontiguousarray(np.stack(parts, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks)[start - first * BLOCK_IDS :][:count]


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each distinct word of many texts once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.irregular = "|".join([IRREGULAR, *[re.escape(s) for s in self.special]])
        self.chunks = Remembered(lambda chunk: self.encode_whole(" " + chunk))
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode_whole(self, text: str) -> bytes:
        # The batch call without offsets is the library's fastest.
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of words that each follow a single space.

        Many go to the library as one text; a token that opens with a space starts each.
        """
        parts = [pa.array([], pa.large_binary())]
        for at in range(0, len(words), WORDS_TOGETHER):
            some = words.slice(at, WORDS_TOGETHER).to_pylist()
            ids = np.frombuffer(self.encode_whole(" " + " ".join(some)), dtype="<u4")
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(some):
                ends = pa.py_buffer(4 * np.append(starts, len(ids)).astype(np.int64))
                parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, ends, pa.py_buffer(ids)]))
            else:  # a word's inner tokens open with a space as well
                parts.append(pa.array([self.encode_whole(" " + w) for w in some], pa.large_binary()))
        return pa.concat_arrays(parts)

    def encode_all(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of every text.

        Nearly all texts have single spaces only. Their chunks are told apart all
        at once, so that Python handles each distinct one, not each occurrence.
        """
        single = pc.fill_null(pc.invert(pc.match_substring_regex(texts, self.irregular)), False)
        chunks = pc.split_pattern(texts.filter(single), " ")
        ends, chunks = chunks.offsets.to_numpy(), chunks.values
        distinct = chunks.dictionary_encode()
        # No space stands before the first chunk of a text.
        firsts = self.tokenizer.encode_batch_fast(chunks.take(pa.array(ends[:-1])).to_pylist(), add_special_tokens=False)
        firsts = pa.array([array("I", f.ids).tobytes() for f in firsts], pa.large_binary())
        places = distinct.indices.to_numpy().copy()
        places[ends[:-1]] = np.arange(len(firsts)) + len(distinct.dictionary)
        joined = pa.concat_arrays([self.encode_words(distinct.dictionary), firsts]).take(pa.array(places))
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy())])[ends]
        whole = joined.buffers()[2].to_pybytes() if len(joined) else b""
        regular = (whole[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist()))
        return [next(regular) if ok else self.encode(text.as_py()) for ok, text in zip(single.to_pylist(), texts)]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.encode_whole(text)
        return b"".join(encode_text(text, self.encode_whole, self.chunks))


encoder = functools.cache(LibraryEncoder)


def split_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """Ids and texts in parts of about ``TEXT_BYTES``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a)


def pack_partition(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Segments of one partition's documents, in the order they come."""
    model, part = encoder(definition), TaskContext.get().partitionId()
    end, done = np.array([end_id], dtype="<u4").tobytes(), 0
    doc_ids, codes, size = [], [], 0

    def segment() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(codes), dtype="<u4")
        frames, planes = pack_ids(ids)
        row = [part, done, len(ids), doc_ids, [len(c) // 4 for c in codes], frames, planes]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENTS)], schema=SEGMENTS)

    parts = (part for batch in batches for part in split_batch(batch))
    for part_ids, texts in parts:
        for doc_id, code in zip(part_ids.to_pylist(), model.encode_all(texts)):
            doc_ids.append(doc_id)
            codes.append(code + end)
            size += len(codes[-1]) // 4
            if size >= SEGMENT_IDS:
                yield segment()
                done += size
                doc_ids, codes, size = [], [], 0
    if codes:
        yield segment()


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder``."""
    run = functools.partial(pack_partition, definition=definition, end_id=end_id)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENTS_DDL).write.parquet(folder)


READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, doc_ids, lengths, frames, planes = (c[row].as_py() for c in batch.columns)
            ids = unpack_ids(frames, planes, 0, sum(lengths)).tobytes()
            at, rows, size = 0, [], 0
            for number, (doc_id, length) in enumerate(zip(doc_ids, lengths), 1):
                rows.append((doc_id, start + at, length, ids[4 * at : 4 * (at + length)]))
                at, size = at + length, size + 4 * length
                if size >= BATCH_BYTES or number == len(doc_ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, f.type) for v, f in zip(zip(*rows), READ)], schema=READ
                    )
                    rows, size = [], 0


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    segments = spark.read.parquet(folder)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")  # one row per file
    placed = segments.join(parts.select("part", before.alias("before")), "part")
    rows = placed.select(F.col("before") + F.col("part_start"), "doc_ids", "lengths", "frames", "planes")
    return rows.mapInArrow(read_segments, "doc_id long, start long, n_tokens long, ids binary")
