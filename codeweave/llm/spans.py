"""Spans found in texts: one layout and its text digests for all span finders.

A span is a struct ``(start, place, kind, end, score)``; ``place`` is the position of
its kind in the finder's list, so that the natural order of spans is by start, then
kind.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "struct<start:int,place:int,kind:string,end:int,score:double>"


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, in the spans' own order."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
