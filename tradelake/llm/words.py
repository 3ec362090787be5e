"""Words of whole Arrow string columns as numpy arrays.

A block of texts is one byte array, every text followed by a space, so that
no word reaches into the next text. Word hashes are polynomial over the
bytes, taken from prefix sums; all steps are array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_PIECE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SEED = np.random.default_rng(7)
_BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes of words that white space separates: all but space and \\t to \\r.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True

#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words:
    """The words of a block of texts.

    data: the bytes; starts, ends: byte range of each word; firsts: index of
    each text's first word, with the number of words at the end; at: byte
    offset of each text, with the length at the end.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES, lower: bool = False):
        large = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(large, *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
        if isinstance(spaced, pa.ChunkedArray):
            spaced = spaced.combine_chunks()
        at = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[at[0] : at[-1]] if len(spaced) and at[-1] else np.zeros(0, np.uint8)
        self.at = at - at[0]
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = word_bytes[data]
        step = np.diff(inside)
        self.starts = np.flatnonzero(step == 1)
        self.ends = np.flatnonzero(step == -1)
        self.firsts = np.searchsorted(self.starts, self.at)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.firsts)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self), np.uint64)
        up, down = _powers(_PIECE_BYTES)
        i = 0
        while i < len(self):
            a = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, a + _PIECE_BYTES, "right")))
            part = self.data[a : self.ends[j - 1]]
            if len(part) > len(up):  # one word longer than a piece
                up, down = _powers(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
            s, e = self.starts[i:j] - a, self.ends[i:j] - a
            out[i:j] = (sums[e] - sums[s]) * down[s]
            i = j
        return mix(out)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` consecutive word hashes that start at each
    position; shorter than ``words`` by n - 1."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total *= np.uint64(_BASE)
        total += words[k : k + size]
    return mix(total)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``block_bytes`` each (or one longer text),
    with the index of their first text, so that array work has a bounded size."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    total = np.concatenate([[0], np.cumsum(sizes + 1)])
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(total, total[i] + block_bytes, "right")) - 1)
        yield i, texts.slice(i, j - i)
        i = j


def by_blocks(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``function`` of a string column, applied block by block."""

    def whole(texts: pa.Array) -> pa.Array:
        parts = [function(part) for _, part in blocks(texts)] or [function(texts)]
        return pa.concat_arrays(parts)

    return whole


def count_words(texts: pa.Array) -> pa.Array:
    """Number of words between white space in each text; 0 for null."""
    return by_blocks(lambda part: pa.array(Words(part).counts(), pa.int64()))(texts)
