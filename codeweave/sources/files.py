"""File sources: delimited text of unknown dialect, text corpora and answer files.

Only metadata (the header line, whether some line is not UTF-8) reaches the
driver; rows are always read by Spark's file sources.
"""

from __future__ import annotations

import csv
import re
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .tables import MissingInputError

DELIMITERS = [",", ";", "\t", "|"]
REPLACEMENT_CHAR = "�"


# ---------------------------------------------------------------- headers

def normalize_header(name: str, keep_accents: bool = False) -> str:
    """A header as its lower-cased words joined by ``_``: ``Año  Defunción `` -> ``ano_defuncion``.

    Words are runs of letters and digits of any script; ``keep_accents`` keeps ``año_defunción``.
    """
    letters = unicodedata.normalize("NFC" if keep_accents else "NFKD", name.lower())
    plain = "".join(filter(lambda c: not unicodedata.combining(c), letters))
    return "_".join(re.findall(r"[^\W_]+", plain))


def normalize_headers(df: DataFrame, keep_accents: bool = False) -> DataFrame:
    """Rename every column to its normalized form; two columns that collide are an error."""
    names = [normalize_header(c, keep_accents) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def conform_schema(df: DataFrame, synonyms: dict[str, list[str]], required: tuple[str, ...] = (),
                   defaults: dict[str, object] | None = None) -> DataFrame:
    """One ``select``: each canonical column from its first present synonym.

    A missing required column raises; a missing optional one becomes its default
    (null if none is given).
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    missing = []
    for canonical, names in synonyms.items():
        found = next((n for n in [canonical, *names] if n in present), None)
        if found is not None:
            cols.append(F.col(f"`{found}`").alias(canonical))
        elif canonical in required:
            missing.append(canonical)
        else:
            cols.append(F.lit(defaults.get(canonical)).alias(canonical))
    if missing:
        raise MissingInputError(f"required columns missing: {', '.join(missing)}")
    return df.select(*cols)


# ---------------------------------------------------------------- delimited files

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(p))


def sniff_delimiter(header: str) -> str:
    """The candidate delimiter that appears most often in the header line (comma on ties)."""
    counts = {d: header.count(d) for d in DELIMITERS}
    best = max(DELIMITERS, key=lambda d: (counts[d], d == ","))
    return best if counts[best] else ","


def _placed_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """``(archivo, block, pos, value)``: the lines of every file with the offset of the block they were read in.

    Tasks read whole blocks from their start, so ``pos`` orders the lines of a block, whatever blocks a task gets and in whatever order.
    """
    return spark.read.text(path, **options).select(
        F.col("_metadata.file_path").alias("archivo"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), "value")


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """``(archivo, record)``: lines joined where a line break stands inside quotes.

    A line starts inside quotes when the quotes before it in its file are odd in number.  Quotes are summed up per block and then over
    the file's blocks, so a file is never read by one task.  Only lines of broken records are grouped.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = cut_lineage(lines.withColumn("_quotes", quotes))
    in_file, in_block = Window.partitionBy("archivo").orderBy("block"), Window.partitionBy("archivo", "block").orderBy("pos")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("archivo", "block").agg(F.sum("_quotes").alias("_q")).select(
        "archivo", "block", F.coalesce(F.sum("_q").over(before), F.lit(0)).alias("_before"))
    seen = F.coalesce(F.sum("_quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (counted.withColumn("_seen", seen).join(blocks, ["archivo", "block"])
              .withColumn("_starts", (F.col("_seen") + F.col("_before")) % 2 == 0))
    starts = placed.groupBy("archivo", "block").agg(F.count_if("_starts").alias("_n")).select(
        "archivo", "block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_records"))
    whole = F.col("_starts") & (F.col("_quotes") % 2 == 0)
    broken = (placed.withColumn("_no", F.count_if("_starts").over(in_block)).where(~whole).join(starts, ["archivo", "block"])
              .groupBy("archivo", (F.col("_no") + F.col("_records")).alias("_no"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "pos", "value"))).alias("_lines"))
              .select("archivo", F.array_join("_lines.value", "\n").alias("record")))
    return placed.where(whole).select("archivo", F.col("value").alias("record")).unionByName(broken)


def read_delimited(spark: SparkSession, paths: list[str] | str, sep: str | None = None,
                   encoding: str | None = None) -> DataFrame:
    """Read the first existing path as headed delimited text, all columns as strings.

    The path may hold several files with the same header.  The delimiter comes from the header line unless given.  Without a given
    encoding, lines are UTF-8, and those that do not decode as UTF-8 are Latin-1, so files of both kinds can lie side by side.
    Quoted fields may hold the delimiter, doubled quotes and line breaks; files are split across tasks all the same.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    path = next((p for p in paths if _exists(spark, p)), None)
    if path is None:
        raise MissingInputError(f"none of the inputs exists: {paths}")
    data = F.col("value").cast("binary")
    text = (F.decode(data, encoding) if encoding else
            F.when(F.is_valid_utf8("value"), F.col("value")).otherwise(F.decode(data, "ISO-8859-1")))
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    not_utf8, open_quote = lines.agg(F.bool_or(~F.is_valid_utf8(F.col("value"))), F.bool_or(quotes % 2 == 1)).first()
    first = lines.select(text).first()
    header = first[0].removeprefix("\ufeff") if first else ""
    dialect = {"sep": sep or sniff_delimiter(header), "quote": '"', "escape": '"'}
    if not open_quote and (encoding or not not_utf8):
        return spark.read.options(header=True, encoding=encoding or "UTF-8", **dialect).csv(path)

    raw = _placed_lines(spark, path, **({"lineSep": "\n"} if open_quote else {})).withColumn("value", text)
    records = join_quoted_lines(raw) if open_quote else raw.select(F.col("value").alias("record"))
    plain = F.regexp_replace(F.regexp_replace("record", "^\ufeff", ""), r"\r\z", "")
    names = _column_names(next(csv.reader([header], delimiter=dialect["sep"]), []))
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    return (records.select(plain.alias("record")).where((F.col("record") != header) & (F.col("record") != ""))
            .select(F.from_csv("record", fields, dialect).alias("r")).select("r.*").toDF(*names))


def _column_names(header: list[str]) -> list[str]:
    """Headers as Spark's CSV source names them: empty ones get their position, repeated ones have it added."""
    low = [h.lower() for h in header]
    return [f"_c{i}" if not h else f"{h}{i}" if low.count(h.lower()) > 1 else h for i, h in enumerate(header)]


# ---------------------------------------------------------------- text corpora

def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One document per text file: ``(doc_id, archivo, texto)``.

    Undecodable bytes (read as U+FFFD) are dropped.  The id is a 63-bit hash of
    the file path, stable across runs.  Each file is one task's work, so very large
    corpora should be stored as many files.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("archivo"), F.col("value"))
    return raw.select(
        F.xxhash64("archivo").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("doc_id"), "archivo",
        F.replace(F.make_valid_utf8(F.col("value")), F.lit(REPLACEMENT_CHAR), F.lit("")).alias("texto"))


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as lines: ``(doc_id, archivo, block, pos, line)``, one document per file.

    Files are read line by line and split across tasks, so a single huge file is
    spread over the cluster; ``block`` (an offset in the file) and ``pos`` order the lines of a file.  Pair it with
    :func:`codeweave.operators.text.split_sentences_from_lines`.
    """
    return _placed_lines(spark, path).select(
        F.xxhash64("archivo").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("doc_id"), "archivo", "block", "pos",
        F.make_valid_utf8(F.col("value")).alias("line"))


# ---------------------------------------------------------------- answer files

# Up to the first line end outside quotes.
FIRST_RECORD = r'^(?:[^"\r\n]*+"[^"]*+")*+[^"\r\n]*+'


def read_result_files(spark: SparkSession, folder: str, required: tuple[str, ...] = ("pregunta", "respuesta"),
                      skip_suffix: str = "_datos.csv") -> DataFrame:
    """The first row of every answer CSV in ``folder``, with its file name as ``archivo``.

    Each file is read by its own header, so files may order their columns differently or
    lack some (null).  Data sidecars (names ending in ``skip_suffix``), files without the required columns
    and files without rows are skipped; a folder without any answer file is an error.
    Only the distinct header lines reach the driver.
    """
    text = (spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
            .select(F.col("_metadata.file_name").alias("archivo"), F.regexp_replace("value", "^\uFEFF", "").alias("value"))
            .where(~F.col("archivo").endswith(skip_suffix)))
    files = text.select("archivo", F.regexp_extract("value", r"^[^\r\n]*", 0).alias("_header"),
                        F.regexp_replace("value", r"^[^\r\n]*[\r\n]*", "").alias("_rows"))
    parts = []
    for (header,) in sorted(files.select("_header").distinct().collect()):
        names = next(csv.reader([header]), [])
        if set(required) <= set(names):
            fields = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
            first = F.regexp_extract("_rows", FIRST_RECORD, 0)
            row = F.from_csv(first, fields, {"escape": '"', "multiLine": "true"})
            parts.append(files.where((F.col("_header") == header) & (F.col("_rows") != "")).select(row.alias("_row"), "archivo")
                         .select("_row.*", "archivo"))
    if not parts:
        raise MissingInputError(f"no answer file in {folder} has the columns {', '.join(required)}")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
