"""Cut texts where a byte-level BPE tokenizer always starts a new piece.

The tokenizer's split pattern starts a new piece at every single space that
stands between two characters that are not white space. Text between two such
places encodes alone, so each distinct chunk is encoded once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

SLICE_CHARS = 1 << 16
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64

_CUT = re.compile(r" (?<=\S )(?=\S)")
_WIDE_GAP = re.compile(r" (?:\s|(?<=\s ))")


class Remembered(dict):
    """Encoded bytes of short strings, made on first use.

    The memory is bounded. When it is full, its content becomes the older half
    and what is still in use moves back from there, so frequent strings stay.
    Long strings are encoded anew each time.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        code = self.older.get(key)
        if code is None:
            code = self.encode(key)
        if len(key) <= LONGEST_REMEMBERED:
            self.keep([(key, code)])
        return code

    def keep(self, codes: Iterable[tuple[str, bytes]]) -> None:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self.update(codes)


def _slices(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > SLICE_CHARS:
        cut = _CUT.search(text, at + SLICE_CHARS)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def _plain_chunks(part: str) -> list[str]:
    """Split at every space; the caller has ruled out wide gaps.

    A space at either end has a neighbour on one side only and stays attached.
    """
    chunks = part.split(" ")
    if len(chunks) > 1 and not chunks[-1]:
        chunks[-2:] = [chunks[-2] + " "]
    if len(chunks) > 1 and not chunks[0]:
        chunks[:2] = [" " + chunks[1]]
    return chunks


def encode_text(
    text: str,
    first: Callable[[str], bytes],
    codes: Remembered,
) -> Iterator[bytes]:
    """Encoded bytes of a text, slice by slice.

    ``first`` encodes the text's beginning; ``codes`` holds the encoded chunks
    that follow a space.
    """
    for number, part in enumerate(_slices(text)):
        if number:
            part = part[1:]  # the space belongs to the chunk after it
        chunks = _CUT.split(part) if _WIDE_GAP.search(part) else _plain_chunks(part)
        if not number:
            yield first(chunks[0])
            chunks = chunks[1:]
        yield b"".join(map(codes.__getitem__, chunks))
