"""Hashes of word shingles for a column of texts, computed on whole Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes between words: space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Text hashed at a time, so little that the arrays made from it stay in a core's cache; a longer text is one slice of its own.
SLICE_BYTES = 1 << 17

_random = np.random.default_rng(20240229)
_ODD = np.uint64(1)
BYTE_VALUES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + _ODD
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]  # A-Z count as a-z
PLACE_VALUES = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + _ODD
BASE = int(_random.integers(0, 2**62)) * 4 + 3


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end last. Null is empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: number of the first, bytes, and offsets within them."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


class ShingleHasher:
    """Hashes shingles of ``words`` words; keeps its tables of powers between calls."""

    def __init__(self, words: int):
        self.words = words
        self._up = self._down = np.ones(1, np.uint64)

    def word_hashes(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word, and each text's first word, with the end last."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
        if len(self._up) <= n:
            self._up, self._down = powers(BASE, 2 * n + 1), powers(pow(BASE, -1, 2**64), 2 * n + 1)
        between = np.empty(n + 1, bool)
        between[:n] = SEPARATORS[data]
        between[n] = True
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        inside = ~between[:n]
        begins = inside.copy()
        begins[1:] &= between[:n - 1] | edge[1:n]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(inside & (between[1:] | edge[1:])) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self._up[:n], out=total[1:])
        return mixed((total[ends] - total[starts]) * self._down[starts]), np.searchsorted(starts, at)

    def sets(self, data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
        """For each text the sorted distinct hashes of its shingles.

        A text with fewer words than a shingle is one shingle, and one without words has none.
        """
        hashes, first = self.word_hashes(data, at)
        padded = np.concatenate([hashes, np.zeros(self.words, np.uint64)])
        joint = np.zeros(len(hashes), np.uint64)
        for k in range(self.words):
            joint += padded[k:k + len(hashes)] * PLACE_VALUES[k]
        joint = mixed(joint)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= self.words:
                found = np.sort(joint[a:b - self.words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mixed((hashes[a:b] * PLACE_VALUES[:b - a]).sum(keepdims=True, dtype=np.uint64))
            else:
                yield hashes[:0]
