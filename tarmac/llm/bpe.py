"""Byte-pair encoding as a streaming transducer with bounded lookahead.

Merges run on a sliding window of bytes. A token leaves the window once no
further input can change it, which the merge list itself decides: see
``MergeList.lookahead``. So memory stays constant, however long a word is.
Decoding feeds token bytes into an incremental UTF-8 state machine.

Results equal those of the ``tokenizers`` library for byte-level BPE files,
special tokens in the text included. A null text encodes like an empty one:
no ids, empty decoded text.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .batches import map_rows
from .text_chunks import Remembered, encode_text

# How byte-level BPE files split text before merging.
SPLIT_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNMERGED = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class MergeList:
    """Vocabulary and ranked merges of a byte-level BPE file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, alphabet = spec["model"], byte_alphabet()
        if spec.get("normalizer") or model.get("dropout") or (spec["pre_tokenizer"] or {}).get("add_prefix_space"):
            raise ValueError("only plain byte-level BPE files are supported")
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ids = {bytes(alphabet[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = [tuple(bytes(alphabet[c] for c in side) for side in pair) for pair in pairs]
        self.rank = {(ids[a], ids[b]): n for n, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]
        self.lookahead = self._sufficient_lookahead(pairs)

    @staticmethod
    def _sufficient_lookahead(pairs: list[tuple[bytes, bytes]]) -> int:
        """Bytes after a token that decide it for good.

        Compare merging a window alone and with more input behind it. The two
        agree left of some boundary, at first the window's end. Only a merge
        ``(left, right)`` across that boundary moves it, by ``len(left)``, and
        what then starts at the boundary begins with ``left``. So the next
        such merge ranks later and its right side begins with ``left``. The
        longest chain of merges linked in this way bounds the whole movement.
        """
        reach: dict[bytes, int] = {}
        for left, right in pairs:
            before = max(reach.get(right[:n], 0) for n in range(1, len(right) + 1))
            reach[left] = max(reach.get(left, 0), len(left) + before)
        return max(reach.values(), default=0)

    def merge(self, data: bytes) -> list[int]:
        """Token ids of a window after all merges, lowest rank and leftmost first."""
        ids, rank = [self.byte_ids[b] for b in data], self.rank.get
        ranks = [rank(pair, UNMERGED) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < UNMERGED:
            at = ranks.index(best)
            ids[at : at + 2] = [self.made[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), UNMERGED)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), UNMERGED)
        return ids

    def stream(self, data: bytes) -> Iterator[int]:
        """Token ids of one piece, each emitted once it is stable."""
        window, at = 2 * self.lookahead + 256, 0
        while len(data) - at > window:
            end = at + window - self.lookahead
            for token in self.merge(data[at : at + window]):
                size = len(self.bytes_of[token])
                if at + size > end:
                    break
                yield token
                at += size
        yield from self.merge(data[at:])


class Transducer:
    """Encodes texts to token ids and ids back to text."""

    def __init__(self, definition: str):
        self.merges = MergeList(definition)
        self.pieces = Remembered(self._encode_piece)
        self.chunks = Remembered(self._encode_chunk)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.merges.special)) + ")")

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", self.merges.stream(piece.encode())).tobytes()

    def _encode_start(self, chunk: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, SPLIT_PATTERN.findall(chunk)))

    def _encode_chunk(self, chunk: str) -> bytes:
        return self._encode_start(" " + chunk)

    def encode(self, text: str | None) -> Iterator[bytes]:
        """The ids as little-endian unsigned 32-bit integers, part by part."""
        special = self.merges.special
        parts = self.split_special.split(text or "") if any(s in (text or "") for s in special) else [text or ""]
        for part in parts:
            if part in special:
                yield special[part].to_bytes(4, "little")
            elif part:
                yield from encode_text(part, self._encode_start, self.chunks)

    def decode(self, codes: Iterable[bytes]) -> Iterator[str]:
        """Text of encoded parts; a character may span tokens and parts."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        bytes_of = self.merges.bytes_of
        for part in codes:
            yield machine.decode(b"".join([bytes_of.get(i, b"") for i in memoryview(part).cast("I")]))
        yield machine.decode(b"", final=True)


@functools.cache
def transducer(definition: str) -> Transducer:
    """One transducer per Python process, kept with its remembered chunks."""
    return Transducer(definition)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's content, by default from the folder TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def round_trip(text: str | None, definition: str) -> tuple[bytes, str]:
    """The encoded ids of a text and the text decoded from them."""
    model = transducer(definition)
    codes = list(model.encode(text))
    return b"".join(codes), "".join(model.decode(codes))


def encode_whole(text: str | None, definition: str) -> tuple[bytes]:
    return (b"".join(transducer(definition).encode(text)),)


def token_ids(documents: DataFrame, definition: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` as in ``encode_documents``, without decoding them."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
    run = map_rows(functools.partial(encode_whole, definition=definition or read_definition()), schema, copied=1)
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def encode_documents(documents: DataFrame, definition: str | None = None) -> DataFrame:
    """Token ids of every text, and the text decoded from them.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, one row per input row. Other columns are ignored. The
    tokenizer's definition (a few megabytes) travels with the tasks.
    """
    definition = definition or read_definition()
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])
    run = map_rows(functools.partial(round_trip, definition=definition), schema, copied=1)
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
