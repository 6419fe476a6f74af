"""Writing job outputs.

Jobs write into folders they create themselves under an output root (by default
the shared folder named by ``spark.checkpoint.dir``).  A table is written whole
by Spark's commit protocol; a rerun writes a new version folder below the same root, so nothing a job did not
create in the same run is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


def output_root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` if given, else the folder of this name under the shared folder, the same in every run."""
    return out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must be new) and return the written table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV, for result tables meant for people and spreadsheets."""
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per line, nulls included."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
