"""Vectorized words, word hashes and window hashes over Arrow string columns.

Tasks that compare word sequences read texts straight from the Arrow buffer and
handle a few megabytes at a time, so memory follows one slice (or one very long
text), not the partition.  Hashes are 64-bit polynomials over the word's bytes,
equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One odd-looking but fixed 64-bit value per byte, so that short words spread well.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def byte_table(pattern: str) -> np.ndarray:
    """Which bytes belong to words: ``space`` splits at ASCII white space only,
    ``alnum`` keeps ASCII letters and digits and every non-ASCII character."""
    keep = np.ones(256, bool)
    if pattern == "space":
        keep[[0x20, *range(0x09, 0x0E)]] = False
    elif pattern == "alnum":
        keep[:0x80] = False
        keep[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    else:
        raise ValueError(f"unknown word pattern {pattern!r}")
    return keep


def lower_table() -> np.ndarray:
    """Byte map that lower-cases A-Z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


@dataclass
class Words:
    """Words of consecutive texts: ``bounds[i]:bounds[i+1]`` are those of text i."""

    data: np.ndarray  # bytes of the slice
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    hash: np.ndarray  # uint64
    bounds: np.ndarray  # len(texts) + 1
    text_bytes: np.ndarray  # first byte of each text, and the end
    first_row: int  # of the slice within its batch

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(texts: pa.Array, keep: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """Words of a string column, a bounded slice of whole texts at a time; null texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        at = offsets[row:stop + 1] - offsets[row]
        part = data[offsets[row]:offsets[stop]]
        yield _split(lower_table()[part] if lower else part, at, keep, row)
        row = stop


def _split(data: np.ndarray, at: np.ndarray, keep: np.ndarray, row: int) -> Words:
    inside = keep[data]
    edge = np.zeros(len(data) + 1, bool)  # where a word may start anew although letters touch
    edge[at] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    value = np.concatenate((np.zeros(1, np.uint64),
                            np.cumsum(_BYTE_VALUE[data] * powers(_BASE, len(data)), dtype=np.uint64)))
    back = powers(_INVERSE, len(data) + 1)
    hashes = mix((value[end] - value[start]) * back[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, hashes, np.searchsorted(start, at), at, row)


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every window of ``width`` words inside one text.

    The rolling sum of the Rabin-Karp method, taken as a difference of prefix sums.
    """
    n = len(words.hash)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.concatenate((np.zeros(1, np.uint64),
                            np.cumsum(words.hash * powers(_BASE, n), dtype=np.uint64)))
    begin = np.flatnonzero(words.text_of[:n - width + 1] == words.text_of[width - 1:])
    return mix((total[begin + width] - total[begin]) * powers(_INVERSE, n)[begin]), begin
