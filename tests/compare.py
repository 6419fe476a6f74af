"""Helpers for tests: run reference SQL in DuckDB and compare results with Spark's."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["urgencias_raw", "defunciones_raw", "nodos_cie10", "aristas_cie10", "lexico", "palabras_vacias",
          "corpus_docs", "preguntas", "respuestas", "respuestas_modelo", "entidades", "poblacion"]


def data_dir(scale: str) -> str:
    """Folder of one scale under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, so bags compare regardless of order."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = canon(spark_rows), canon(sql_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
