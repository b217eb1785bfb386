"""Word and shingle hashes of many texts at once.

A column of texts is hashed as one byte array: prefix sums of a polynomial give
the hash of every word without a loop over words or characters.  Texts are taken
in slices of bounded size, so memory does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE = 5


def lower_table() -> np.ndarray:
    """Byte to byte: A-Z become a-z, all others stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def spaced_words() -> np.ndarray:
    """Which bytes belong to words divided by space, tab and line breaks."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def plain_words() -> np.ndarray:
    """Which lower-cased bytes belong to words of digits, letters and anything beyond ASCII."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def words_and_signs() -> np.ndarray:
    """Two kinds of words: runs of letters and digits, and runs of other visible signs."""
    table = np.full(256, 2, np.uint8)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = 1
    table[:0x21] = table[0x7F] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def slices(column: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and offsets of runs of texts of about ``limit`` bytes; a longer text stands alone."""
    data, at = text_bytes(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, j, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` from 0 up, modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, U64), np.full(max(n, 1 << 18), base, U64)]), dtype=U64)


class WordHasher:
    """Hashes the words of text slices.

    ``kinds`` gives each (lower-cased) byte's kind; a word is a run of one kind, and kind 0 is between words.
    """

    def __init__(self, kinds: np.ndarray, lower: bool = True):
        self.lower = lower_table() if lower else np.arange(256, dtype=np.uint8)
        self.kinds = kinds.astype(np.uint8)
        self.powers = self.inverses = np.ones(1, U64)

    def grow(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers, self.inverses = powers(BASE, n), powers(BASE_INVERSE, n)

    def hash(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every word, and for every text the number of its first word (one more entry at the end)."""
        n = len(data)
        if not n:
            return np.empty(0, U64), np.zeros(len(at), np.int64)
        self.grow(n)
        data = self.lower[data]
        kind = np.zeros(n + 2, np.uint8)
        kind[1:-1] = self.kinds[data]
        new_text = np.zeros(n + 1, bool)
        new_text[at] = True
        change = (kind[1:] != kind[:-1]) | new_text
        starts = np.flatnonzero(change & (kind[1:] != 0))
        ends = np.flatnonzero(change & (kind[:-1] != 0))
        sums = np.zeros(n + 1, U64)
        np.cumsum((data.astype(U64) + U64(1)) * self.powers[:n], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return words, np.searchsorted(starts, at)


def window_hashes(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words; entry i starts at word i."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, U64)
    total = np.zeros(n, U64)
    for j in range(width):
        total *= U64(BASE)
        total += words[j:j + n]
    return mix(total)


def text_shingles(words: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its five-word shingles; a shorter text is one shingle, an empty one has none."""
    windows = window_hashes(words)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            found = np.sort(windows[a:b - SHINGLE + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif b > a:
            yield mix(window_hashes(words[a:b], b - a) + U64(b - a))
        else:
            yield np.empty(0, U64)
