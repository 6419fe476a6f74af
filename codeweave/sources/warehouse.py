"""A versioned analysis store of Parquet tables with registered views.

Each refresh writes all tables into a new version folder and marks it complete
only after every table is written.  Readers open the newest complete version, so
a refresh that stops midway leaves the previous version in force, and a rerun
produces the same tables as one clean run.  Old versions are never touched.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version() -> str:
    """A version name that sorts by creation time, to the nanosecond."""
    now = time.time_ns()
    return time.strftime("v%Y%m%d%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None,
            sort_by: dict[str, list[str]] | None = None,
            check: Callable[[str], None] | None = None) -> str:
    """Write every table into a new version folder, then mark the version complete.

    ``check`` gets the version's path once its tables are written; if it raises, the version is never
    marked and the one before stays current.
    """
    version = f"{root.rstrip('/')}/{new_version()}"
    for name, df in tables.items():
        parts = (partition_by or {}).get(name)
        order = (sort_by or {}).get(name)
        out = df.hint("rebalance", *parts) if parts else df  # few files per value, large values split
        out = out.sortWithinPartitions(*((parts or []) + order)) if order else out
        w = out.write.mode("errorifexists")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(f"{version}/{name}")
    if check:
        check(version)
    spark.range(1).select(F.lit(version).alias("version")).write.mode("errorifexists").parquet(
        f"{version}/{COMPLETE}")
    return version


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete versions under ``root``, oldest first."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)
             if st.getPath().getName().startswith("v") and fs.exists(st.getPath().suffix(f"/{COMPLETE}"))]
    return [f"{root.rstrip('/')}/{name}" for name in sorted(names)]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root``, or None."""
    return next(reversed(complete_versions(spark, root)), None)


def read(spark: SparkSession, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{version}/{name}")
