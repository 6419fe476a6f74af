"""Profiling and data-quality measures.

Each measure is one or two aggregates; results are small tables of counts.
Counts of several kinds come from one pass with conditional aggregates
(``count_if``), then ``unpivot`` turns a one-row result into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..domain import CODE_PATTERN, DEATHS, VISITS
from ..functions.text import clean_code, is_valid_code, normalize_label, trim_ws
from .common import side_by_side


def source_totals(facts: DataFrame) -> DataFrame:
    """Rows and total ``valor`` per source."""
    return facts.groupBy("fuente").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.coalesce(F.sum("valor"), F.lit(0)).cast("bigint").alias("total_valor"))


def year_range(facts: DataFrame, scope: str = "fuente") -> DataFrame:
    """Minimum and maximum year per source and over all sources, in one rollup pass."""
    r = facts.rollup(scope).agg(F.min("anio").alias("min_year"), F.max("anio").alias("max_year"),
                                F.grouping(scope).alias("_g"))
    return r.select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col(scope)).alias("scope"),
                    F.col("min_year").cast("int"), F.col("max_year").cast("int"))


def most_repeated_keys(facts: DataFrame, k: int = 200,
                       keys: tuple[str, ...] = ("fuente", "anio", "entidad_norm", "sexo", "cie10_code")
                       ) -> DataFrame:
    """The ``k`` most repeated key groups (more than one row); latest year first on ties."""
    g = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    order = [F.col("n").desc(), F.col("anio").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in keys if c != "anio"]
    return g.orderBy(*order).limit(k)


# (field, column in visits, column in deaths); None means the table has no such column.
NULL_FIELDS = [
    ("anio", "anio", "anio_defuncion"),
    ("entidad", "entidad", "entidad_defuncion"),
    ("edad_quinquenal", "edad_quinquenal", "edad_quinquenal"),
    ("sexo", "sexo", "sexo"),
    ("fecha", "fecha_atencion", "fecha"),
    ("valor", "valor", None),
]


def null_counts(visits: DataFrame, deaths: DataFrame, fields=NULL_FIELDS) -> DataFrame:
    """Real nulls per field in each raw table (empty strings are not null)."""
    def counts(df: DataFrame, idx: int, name: str) -> DataFrame:
        aggs = [(F.count_if(F.col(f[idx]).isNull()) if f[idx] else F.lit(0)).cast("bigint").alias(f[0])
                for f in fields]
        return df.agg(*aggs).unpivot([], [f[0] for f in fields], "field", name)
    v = counts(visits, 1, VISITS)
    d = counts(deaths, 2, DEATHS)
    return v.join(d, "field").select("field", VISITS, DEATHS)


def out_of_domain(df: DataFrame, col: str = "cie10", pattern: str = CODE_PATTERN) -> DataFrame:
    """Rows per distinct invalid code (trimmed, upper-cased; null is one value)."""
    code = clean_code(F.col(col))
    return (df.select(code.alias("cie10_code")).filter(~is_valid_code(F.col("cie10_code"), pattern))
            .groupBy("cie10_code").agg(F.count(F.lit(1)).alias("n_rows")))


def duplicate_stats(df: DataFrame, keys: list[str], count_col: str | None = None) -> DataFrame:
    """All rows in key groups larger than one, the number of such groups, and all rows.

    ``count_col`` names the column with the number of rows that each row stands for, if ``df`` is already counted.
    """
    g = df.groupBy(*keys).agg((F.sum(count_col) if count_col else F.count(F.lit(1))).alias("n"))
    return g.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                 F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("dup_rows"),
                 F.count_if(F.col("n") > 1).cast("bigint").alias("dup_groups"))


def value_distribution(tables: dict[str, DataFrame], col: str) -> DataFrame:
    """Frequencies of the trimmed, upper-cased value per table, side by side, zero-filled."""
    names = list(tables)
    tagged = reduce(DataFrame.unionByName, [
        df.select(F.upper(trim_ws(F.col(col))).alias(col), F.lit(name).alias("_t"))
        for name, df in tables.items()])
    return tagged.groupBy(col).agg(*[F.count_if(F.col("_t") == n).cast("bigint").alias(n) for n in names])


def completeness(unified: DataFrame, by: str = "origen",
                 cols: tuple[str, ...] = ("cie10_code", "anio", "entidad_norm", "sexo", "valor", "texto")
                 ) -> DataFrame:
    """Rows and percent non-null of each column per group, rounded half up to 2 decimals."""
    n = F.count(F.lit(1))
    return unified.groupBy(by).agg(
        n.alias("n_rows"),
        *[F.round(F.count(c) * F.lit(100.0) / n, 2).alias(f"pct_{c}") for c in cols])


def origin_counts(unified: DataFrame,
                  origins: tuple[str, ...] = ("grafo", "texto", "sql_defunciones", "sql_urgencias")
                  ) -> DataFrame:
    """Rows of each fact table and of each origin of the unified view, zeros listed.

    Fact rows are the ``sql_*`` origins, so one conditional-count pass gives all.
    """
    names = [f"fact_{DEATHS}", f"fact_{VISITS}", *origins]
    conds = [F.col("origen") == f"sql_{DEATHS}", F.col("origen") == f"sql_{VISITS}",
             *[F.col("origen") == o for o in origins]]
    one = unified.agg(*[F.count_if(c).cast("bigint").alias(nm) for nm, c in zip(names, conds)])
    return one.unpivot([], names, "name", "n_rows")


def orphan_codes(vertices: DataFrame, used: DataFrame) -> DataFrame:
    """Distinct ``(source, cie10_code)`` used but unknown to the graph; null codes ignored."""
    known = vertices.select(F.col("code").alias("cie10_code"))
    return (used.filter(F.col("cie10_code").isNotNull()).select("source", "cie10_code").distinct()
            .join(known, "cie10_code", "left_anti").select("source", "cie10_code"))


def code_coverage(text_codes: DataFrame, fact_codes: DataFrame) -> DataFrame:
    """Distinct non-null codes in text, in facts and in both."""
    t = text_codes.filter(F.col("cie10_code").isNotNull()).select("cie10_code").distinct().withColumn("t", F.lit(1))
    f = fact_codes.filter(F.col("cie10_code").isNotNull()).select("cie10_code").distinct().withColumn("f", F.lit(1))
    both = t.join(f, "cie10_code", "full")
    return both.agg(F.count("t").alias("in_text"), F.count("f").alias("in_facts"),
                    F.count_if(F.col("t").isNotNull() & F.col("f").isNotNull()).alias("in_both"))


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def profile_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Raw graph quality: rows, blank labels, blank edge ends and unknown edge ends."""
    ids = nodes.select(clean_code(F.col("code")).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    e = edges.select(clean_code(F.col("source")).alias("s"), clean_code(F.col("target")).alias("t"))
    known_s = ids.select(F.col("_id").alias("s"), F.lit(True).alias("ks"))
    known_t = ids.select(F.col("_id").alias("t"), F.lit(True).alias("kt"))
    flagged = e.join(known_s, "s", "left").join(known_t, "t", "left")
    node_stats = nodes.agg(F.count(F.lit(1)).alias("n_nodes"),
                           F.count_if(F.col("label").isNull() | (trim_ws(F.col("label")) == "")).alias("blank_labels"))
    edge_stats = flagged.agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_if(_blank("s") | _blank("t")).alias("blank_end_edges"),
        F.count_if(~(_blank("s") | _blank("t")) & (F.col("ks").isNull() | F.col("kt").isNull()))
        .alias("unknown_end_edges"))
    return side_by_side(node_stats, edge_stats)


def profile_mentions(mentions: DataFrame, pattern: str = CODE_PATTERN) -> DataFrame:
    """Raw mention quality: rows, blank sentences, rows repeated on (sentence, code), invalid codes."""
    groups = mentions.groupBy("sentence", "cie10").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sentence").isNull() | (trim_ws(F.col("sentence")) == "")).alias("blank"),
        F.count_if(~F.coalesce(F.col("cie10").rlike(pattern), F.lit(False))).alias("invalid"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce(F.sum("blank"), F.lit(0)).cast("bigint").alias("blank_sentences"),
                      F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("dup_rows"),
                      F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid_codes"))


def spelling_variants(values: DataFrame, col: str) -> DataFrame:
    """Raw spellings that share one normalized key (accents stripped, lower case,
    white space collapsed), with rows per spelling; only keys with two or more spellings."""
    key = normalize_label(F.lower(F.col(col)))
    per = (values.filter(F.col(col).isNotNull()).groupBy(key.alias("clave"), F.col(col).alias("variante"))
           .agg(F.count(F.lit(1)).alias("n_rows")))
    n_var = F.count(F.lit(1)).over(Window.partitionBy("clave"))
    return per.withColumn("n_variantes", n_var).filter(F.col("n_variantes") > 1)


def late_arrivals(visits: DataFrame, days: int = 365) -> DataFrame:
    """Per visit year: distinct records, those loaded more than ``days`` after the
    visit, and their share; records without a visit date are counted apart."""
    rec = visits.dropDuplicates(["registro_id"]).select(
        F.coalesce(F.col("anio"), F.year("fecha_atencion")).alias("anio"),
        F.datediff(F.to_date("cargado_en"), F.col("fecha_atencion")).alias("retraso"))
    return (rec.groupBy("anio").agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(F.col("retraso") > days).alias("tardios"),
        F.count_if(F.col("retraso").isNull()).alias("sin_fecha"))
        .withColumn("pct_tardios", F.round(F.try_divide(F.col("tardios") * F.lit(100.0), F.col("registros")), 2)))
