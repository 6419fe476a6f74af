"""Hashed byte n-gram counts of whole texts, as dense rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from .words import byte_table, lower_table, slices

_ANY = byte_table("space")
_ROWS = 256  # texts whose counts are held at once


def letters_only() -> np.ndarray:
    """Byte map for language features: letters lower-cased, everything else ASCII a space."""
    table = lower_table()
    table[[b for b in range(0x80) if not chr(b).isalpha()]] = 0x20
    return table


def ngram_counts(texts: pa.Array, table: np.ndarray, widths: Sequence[int], buckets: int,
                 inside_words: bool) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts) for blocks of texts; ``counts`` has a row per text and a column per bucket.

    With ``inside_words`` an n-gram may start or end with a space, which marks the edge of a
    word, but holds none in between.  N-grams never cross from one text to the next.
    """
    for words in slices(texts, _ANY):
        data = table[words.data].astype(np.uint32)
        ends = words.text_bytes
        n_texts = len(words.counts)
        for row in range(0, n_texts, _ROWS):
            stop = min(n_texts, row + _ROWS)
            part = data[ends[row]:ends[stop]]
            sizes = np.diff(ends[row:stop + 1])
            owner = np.repeat(np.arange(stop - row, dtype=np.int64), sizes)
            counts = np.zeros((stop - row) * buckets)
            for width in widths:
                n = len(part) - width + 1
                if n <= 0:
                    continue
                code = np.full(n, width, np.uint32)
                for k in range(width):
                    code = (code ^ part[k:n + k]) * np.uint32(0x01000193)
                code ^= code >> np.uint32(15)
                keep = owner[:n] == owner[width - 1:]
                if inside_words:
                    for k in range(1, width - 1):
                        keep &= part[k:n + k] != 0x20
                    keep &= (part[:n] != 0x20) | (part[width - 1:] != 0x20)
                counts += np.bincount((owner[:n] * buckets + code % np.uint32(buckets))[keep], minlength=len(counts))
            yield words.first_row + row, counts.reshape(stop - row, buckets)
