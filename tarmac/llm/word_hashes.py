"""64-bit hashes of the words and word shingles of a text, computed with NumPy.

Words are maximal runs of characters other than ASCII white space, compared
with A-Z lower-cased. A word's hash is a polynomial over its UTF-8 bytes
(modulo 2**64, with a random value per byte), so one pass over the byte array
hashes every word of a text without a Python loop.
"""

from __future__ import annotations

import functools

import numpy as np

SHINGLE_WORDS = 5
SEGMENT_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (xor, shift, multiply)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[32, *range(9, 14)]] = 0
    return values


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for one segment."""
    up = np.full(SEGMENT_BYTES, _BASE, dtype=np.uint64)
    down = np.full(SEGMENT_BYTES, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@functools.cache
def _shingle_factors(words: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _segment_hashes(values: np.ndarray) -> np.ndarray:
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers()
    sums = np.add.reduceat(values * up[: len(values)], starts)
    return mix(sums * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; empty for a null or blank text.

    Long texts are hashed in segments that end at white space. A word longer
    than a segment is folded from the hashes of its parts.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    values = _byte_values()[data]
    if len(values) <= SEGMENT_BYTES:
        return _segment_hashes(values)
    parts, at = [], 0
    while at < len(values):
        end = min(at + SEGMENT_BYTES, len(values))
        if end < len(values):
            gaps = np.flatnonzero(values[at:end] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                parts.append(_long_word(values, at))
                after = np.flatnonzero(values[at:] == 0)
                at = at + int(after[0]) if len(after) else len(values)
                continue
        parts.append(_segment_hashes(values[at:end]))
        at = end
    return np.concatenate(parts)


def _long_word(values: np.ndarray, at: int) -> np.ndarray:
    folded = np.zeros(1, dtype=np.uint64)
    while at < len(values) and values[at] != 0:
        gaps = np.flatnonzero(values[at : at + SEGMENT_BYTES] == 0)
        end = at + int(gaps[0]) if len(gaps) else min(at + SEGMENT_BYTES, len(values))
        folded = mix(folded * np.uint64(_BASE) + _segment_hashes(values[at:end]))
        at = end
    return folded


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` consecutive words.

    A text with fewer words gives one hash for the whole sequence; a text
    without words gives none.
    """
    hashes = word_hashes(text)
    n = len(hashes)
    if not n:
        return hashes
    size = min(n, words)
    factors = _shingle_factors(words)
    total = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : n - size + 1 + k] * factors[k]
    return np.unique(mix(total))


@functools.cache
def _byte_kinds() -> np.ndarray:
    """0 for white space, then letters (with all bytes beyond ASCII), digits, the rest."""
    kinds = np.full(256, 3, dtype=np.uint8)
    kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kinds[48:58], kinds[[32, *range(9, 14)]] = 2, 0
    return kinds


def run_hashes(text: str | None) -> np.ndarray:
    """One hash per run of letters, digits or other symbols, upper case apart."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    up, down = _powers()
    parts = [np.zeros(0, dtype=np.uint64)]
    for at in range(0, len(data), SEGMENT_BYTES):
        part = data[at : at + SEGMENT_BYTES]
        kinds = _byte_kinds()[part]
        starts = np.flatnonzero((kinds != np.concatenate(([0], kinds[:-1]))) & (kinds != 0))
        if len(starts):
            values = (part.astype(np.uint64) + np.uint64(1)) * (kinds != 0) * up[: len(part)]
            parts.append(mix(np.add.reduceat(values, starts) * down[starts]))
    return np.concatenate(parts)
