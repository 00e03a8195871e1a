"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

Words are found, lower-cased (A-Z) and hashed without making a Python object for each, so
memory stays in proportion to one slice of texts however many different words there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWER_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table that is True for the byte values in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but the space and the ASCII control characters from tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x41, 0x5A), (0x80, 0xFF))


class Bytes(NamedTuple):
    data: np.ndarray      # lower-cased bytes of all texts
    raw: np.ndarray       # the bytes as they are
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]


class Words(NamedTuple):
    start: np.ndarray     # first byte of each word, in `Bytes.data`
    end: np.ndarray       # byte after its last
    hash: np.ndarray      # 64-bit hash of the lower-cased word
    bounds: np.ndarray    # text i has the words bounds[i]:bounds[i + 1]


def text_bytes(texts: pa.Array) -> Bytes:
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Bytes(LOWER[raw], raw, offsets - offsets[0])


def words_of(b: Bytes, alphabet: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of the alphabet's bytes in each text."""
    inside = alphabet[b.data]
    border = np.zeros(len(inside) + 1, dtype=bool)
    border[b.offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | border[:-1]))
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | border[1:])) + 1
    return Words(start, end, _hashes(b.data[inside], end - start), np.searchsorted(start, b.offsets))


def _hashes(letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    if not len(length):
        return np.zeros(0, np.uint64)
    first = np.cumsum(length) - length
    powers = np.full(int(length.max()), _POWER_BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(first, length)
    return mix(np.add.reduceat(_BYTE_CODES[letters] * powers[place], first) + length.astype(np.uint64))


def hash_word(word: str) -> int:
    """The hash that `words_of` gives to a single word."""
    return int(words_of(text_bytes(pa.array([word])), np.ones(256, bool)).hash[0])


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` consecutive words, and the texts' new bounds."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros_like(bounds)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = mix(out * _MULTIPLIER + hashes[k:k + n])
    counts = np.diff(bounds)
    fits = np.ones(len(hashes), dtype=bool)
    for k in range(1, size):  # the last words of a text start no whole window
        fits[bounds[1:][counts >= k] - k] = False
    return out[fits[:n]], np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the texts' new bounds."""
    out = hashes.copy()
    edges = bounds.tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][bounds[:-1] < len(out)]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; 0 for an empty run."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
