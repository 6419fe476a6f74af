"""Credentials in texts: known forms, and character runs too random to be words."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import SPAN_TYPE, count_kind, of_kinds, spans_text

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # a run of 24 or more is always matched whole

# Character classes of random strings: pattern of a run, and entropy in bits per
# character that ordinary words, names and paths of the window's length stay below.
CLASSES = (
    ("hexadecimal", re.compile(r"[0-9A-Fa-f]{20,}"), 3.0),
    ("base64", re.compile(r"[A-Za-z0-9+/=_-]{20,}"), 3.8),
)
WINDOW = 20
# Candidates that are random by design but no secrets, or no random strings at all.
ALLOWED = (
    r"[A-Za-z]+",  # words
    r"[0-9]+",  # numbers
    r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",  # UUIDs
    r"(?:[A-Za-z]+[-_/=+]+)*[A-Za-z]*",  # words joined by signs
    r"(.{1,8})\1+.?",  # repeats
)


def random_windows(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int, float]]:
    """Merged ``(start, end, entropy)`` of windows whose Shannon entropy reaches ``threshold``.

    Sliding by one character changes two counts, so each step updates the sum of
    c * log2(c) instead of counting the window again.
    """
    counts: dict[str, int] = {}
    total = 0.0
    found: list[tuple[int, int, float]] = []

    def change(char: str, by: int) -> float:
        before = counts.get(char, 0)
        counts[char] = after = before + by
        return (after * math.log2(after) if after > 1 else 0.0) - (before * math.log2(before) if before > 1 else 0.0)

    for i, char in enumerate(text):
        total += change(char, 1)
        if i >= window:
            total += change(text[i - window], -1)
        if i >= window - 1:
            entropy = math.log2(window) - total / window
            if entropy >= threshold:
                start = i - window + 1
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1, max(found[-1][2], entropy))
                else:
                    found.append((start, i + 1, entropy))
    return found


def _find(text: str, allowed: re.Pattern) -> list[dict]:
    spans = [(m.start(), 0, m.end(), 1.0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end(), 1.0) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end(), 0.9) for m in _HEX.finditer(text)]
    random: dict[tuple[int, int], float] = {}
    for _, runs, threshold in CLASSES:
        for run in runs.finditer(text):
            if not allowed.fullmatch(run[0]):
                for start, end, entropy in random_windows(run[0], threshold):
                    key = (run.start() + start, run.start() + end)
                    random[key] = max(random.get(key, 0.0), min(1.0, entropy / math.log2(WINDOW)))
    spans += [(start, 3, end, score) for (start, end), score in random.items()]
    return [{"start": s, "place": k, "kind": KINDS[k], "end": e, "score": score} for s, k, e, score in sorted(spans)]


def secret_spans(text: Column, allow: Sequence[str] = ALLOWED) -> Column:
    """Spans of likely secrets in a text column, as an array (empty for null texts).

    ``assign`` is a value given to a name like password or token, ``access`` a cloud access
    key id, ``hex`` a long lower-case hexadecimal run, and ``entropy`` a stretch of a
    long unbroken string in which every window of 20 characters is near random for its
    character class.  A candidate string that one of the ``allow`` patterns matches whole
    is no ``entropy`` span; the known forms are always reported.
    """
    pattern = "|".join(f"(?:{_renumber(p, i)})" for i, p in enumerate(allow)) or r"(?!)"

    def find(texts: pa.Array) -> pa.Array:
        allowed = re.compile(pattern)
        out = []
        for at in range(0, len(texts), 256):
            out += [_find(t, allowed) if t else [] for t in texts[at:at + 256].to_pylist()]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()),
                                                 ("end", pa.int32()), ("score", pa.float64())])))

    return F.arrow_udf(find, f"array<{SPAN_TYPE}>")(text)


def _renumber(pattern: str, i: int) -> str:
    """Give the first group of an allow pattern a name of its own, so that patterns can be joined."""
    return re.sub(r"\\1", f"(?P=g{i})", re.sub(r"(?<!\\)\((?!\?)", f"(?P<g{i}>", pattern, count=1))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets per document: the id, counts per known form, ``base_sha256`` over the spans of
    the known forms and ``spans``, all spans as text.  One row per input row, nulls included."""
    found = docs.select(F.col(id_col).alias("id"), secret_spans(F.col(text_col)).alias("found"))
    return found.select(
        F.col("id").alias(id_col), *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(spans_text(of_kinds(F.col("found"), KINDS[:3])), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"))
