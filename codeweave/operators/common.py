"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def side_by_side(*frames: DataFrame, cast: str = "bigint") -> DataFrame:
    """Merge one-row aggregates into a single row.

    Each frame holds one row of distinct metric columns.  The rows are unpivoted
    to ``(metric, value)``, unioned and pivoted back, so no join is needed; every
    frame is still computed by its own distributed aggregate.
    """
    names: list[str] = []
    parts = []
    for df in frames:
        cols = df.columns
        names.extend(cols)
        parts.append(df.select(*[F.col(c).cast(cast).alias(c) for c in cols])
                     .unpivot([], cols, "metric", "value"))
    stacked = reduce(DataFrame.unionByName, parts)
    wide = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(*names)


def number_rows(df: DataFrame, *order: str, name: str = "row_no") -> DataFrame:
    """Add consecutive numbers from 1 in the given order, nulls first.

    Every task numbers its own range of the sorted rows; only the ranges' sizes meet in one place.
    """
    position = F.monotonically_increasing_id()  # range number above bit 33, position within the range below
    placed = cut_lineage(df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
                         .withColumn("_range", F.shiftright(position, 33)).withColumn("_at", position.bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    return (placed.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + F.col("_at") + 1)
            .drop("_range", "_at", "_before"))
