"""Vectorised 64-bit hashes of words and byte windows, for use inside tasks.

A polynomial prefix sum over the bytes of a text gives the hash of any slice with one
subtraction and one multiplication, so hashing every word (or every window of k bytes) of a
text costs a few array operations and no Python loop over words.  All arithmetic wraps modulo
2^64; the base is odd, so its powers have inverses.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BLOCK_BYTES = 1 << 20
WORD_END = 3


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``size``."""
    inverse = pow(BASE, -1, 1 << 64)
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers_for(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK_BYTES
    while size <= length:
        size *= 2
    return _powers(size)


@lru_cache(maxsize=2)
def byte_codes(lower_ascii: bool) -> np.ndarray:
    """One random-looking code per byte value; A-Z share the codes of a-z if asked."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower_ascii:
        codes[65:91] = codes[97:123]
    return codes


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a byte array and the inverse powers that slices of it need."""
    up, down = _powers_for(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums, down


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` bytes; windows of equal bytes have equal hashes."""
    if len(data) < width:
        return np.zeros(0, dtype=np.uint64)
    sums, down = prefix_sums(data, byte_codes(False))
    count = len(data) - width + 1
    return mix((sums[width:] - sums[:count]) * down[:count])


def word_hashes(text: bytes, last: int | None = None) -> np.ndarray:
    """Hashes of the words of a text in order, A-Z read as a-z; with ``last``, of their last bytes only.

    Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
    and carriage return.  Long texts are hashed in blocks that end at white space.
    """
    found, at = [], 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        found.append(_block_word_hashes(np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at), last))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


@lru_cache(maxsize=1)
def _is_word_byte() -> np.ndarray:
    table = np.ones(256, dtype=np.int8)
    table[list(WHITE_SPACE)] = 0
    return table


def _block_word_hashes(data: np.ndarray, last: int | None) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _is_word_byte()[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if last is not None:
        starts = np.maximum(starts, ends - last)
    sums, down = prefix_sums(data, byte_codes(True))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words has its whole sequence as one shingle; without words, none.
    """
    words = word_hashes(text)
    if len(words) == 0:
        return words
    count = max(len(words) - width + 1, 1)
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(min(width, len(words))):
        hashes = hashes * np.uint64(BASE) + words[i : i + count]
    return np.unique(mix(hashes))
