"""Mixing of sources to target weights by a low-discrepancy schedule, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch

GOLDEN = 0.6180339887498949  # fractional part of the golden ratio
BLOCK_WORDS = 1000
_SLOT_RUN = 1 << 14  # slots that are ranked together
_DOC_RUN = 5_000  # documents, about, that are laid end to end together


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take per source: ``(source, source_size, source_no, target)``.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Sources in code-point order, null
    last, weigh ``weights`` in turn and share ``share`` times all words.  A target stops at ``most``
    times its source's size; the excess goes to the others by weight.  The sources that stop are those
    with the least size per weight, so one ordered pass finds them all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (sizes.withColumn("source_no", F.row_number().over(order) - 1)
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (F.col("source_no") % len(weights) + 1).cast("int")))
                .withColumn("cap", F.col("source_size") * float(most)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    capped = (numbered.withColumn("level", level).withColumn("free", F.col("cap") > F.col("level") * F.col("weight"))
              .withColumn("common", F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level")))
                          .over(everything)["level"]))
    return capped.select("source", "source_size", "source_no",
                         F.when(F.col("free"), F.col("common") * F.col("weight")).otherwise(F.col("cap")).alias("target"))


def _running(value: str, parts: Sequence[str], order: Sequence) -> Column:
    """Sum of ``value`` over the rows before this one."""
    window = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def mix_schedule(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                 block: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(documents, pieces)``.

    ``documents`` has one row per input row: ``id``, ``size`` in words, ``source_size``, ``target``, ``source_no`` and
    ``at``, the document's place in its source's shuffled stream of words.  ``pieces`` says what
    the mix reads: ``slot`` (reading order), ``source_no``, ``at`` and the words ``first`` to ``last`` (exclusive) of that document.

    Slot i draws from the source whose share of the cumulated targets holds the fraction
    of i times the golden ratio, so that every stretch of the mix has nearly the
    target proportions.  The k-th slot of a source reads the k-th block of ``block`` words of its
    stream, which starts again at its end; a source stops exactly at its target.  Both the ranks of slots
    and the places of documents are sums over short runs plus the offset of the run, so a
    source that holds a third of all rows is spread over many tasks.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = scratch.save(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("shuffle")), "sized")
    targets = scratch.save(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")

    # Places of documents in their source's shuffled stream.
    runs = F.greatest(F.lit(1), F.ceil(F.col("rows") / _DOC_RUN))
    counted = sized.agg(F.count("*").alias("rows"))
    placed = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .crossJoin(F.broadcast(counted))  # one row
              .withColumn("run", F.floor((F.shiftrightunsigned("shuffle", 1) / F.lit(2.0 ** 63)) * runs)).drop("rows"))
    offsets = (placed.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
               .withColumn("offset", _running("run_size", ["source_no"], ["run"])).drop("run_size"))
    documents = scratch.save(
        placed.withColumn("within", _running("size", ["source_no", "run"], ["shuffle", "id", "size"]))
        .join(offsets, ["source_no", "run"])
        .select("id", "size", "source_size", "target", "source_no", (F.col("offset") + F.col("within")).alias("at")), "documents")

    # Slots: the golden-ratio points fall into the sources' intervals of the cumulated targets.
    goals = targets.withColumn("goal", F.round("target").cast("long")).where("goal > 0")
    total = goals.agg(F.sum("goal")).first()[0] or 0
    slots = -(-total // block)
    bounds = goals.select("source_no", "source_size", "goal",
                          (_running("goal", [], ["source_no"]) / F.lit(float(max(total, 1)))).alias("low"),
                          ((_running("goal", [], ["source_no"]) + F.col("goal")) / F.lit(float(max(total, 1)))).alias("high"))
    point = F.col("slot") * F.lit(GOLDEN)
    drawn = scratch.save(
        spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point))
        .join(bounds, (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", F.floor(F.col("slot") / _SLOT_RUN).alias("run")), "drawn")
    slot_offsets = (drawn.groupBy("source_no", "run").agg(F.count("*").alias("n"))
                    .withColumn("offset", _running("n", ["source_no"], ["run"])).drop("n"))
    ranked = (drawn.withColumn("within", F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1)
              .join(slot_offsets, ["source_no", "run"]).select("slot", "source_no", (F.col("offset") + F.col("within")).alias("rank")))
    # A source whose points were a few short of its target reads its last blocks at the end.
    reached = drawn.groupBy("source_no").agg(F.count("*").alias("n"))
    closing = (goals.join(reached, "source_no", "left").withColumn("n", F.coalesce("n", F.lit(0)))
               .withColumn("need", F.ceil(F.col("goal") / block)).where("n < need")
               .select("source_no", F.explode(F.sequence(F.col("n"), F.col("need") - 1)).alias("rank"))
               .select((F.lit(slots) + F.col("rank")).alias("slot"), "source_no", "rank"))
    reads = (ranked.unionByName(closing).join(goals.select("source_no", "source_size", "goal"), "source_no")
             .withColumn("from", F.col("rank") * block).where("`from` < goal")
             .withColumn("to", F.least(F.col("from") + block, F.col("goal"))))
    # The stream repeats: a read that crosses its end continues at its start.
    turned = (reads.withColumn("turn", F.explode(F.sequence(F.floor(F.col("from") / F.col("source_size")),
                                                            F.floor((F.col("to") - 1) / F.col("source_size")))))
              .select("slot", "source_no",
                      F.greatest(F.col("from") - F.col("turn") * F.col("source_size"), F.lit(0)).alias("from"),
                      F.least(F.col("to") - F.col("turn") * F.col("source_size"), F.col("source_size")).alias("to")))
    cells = turned.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    spread = (documents.where("size > 0").select("source_no", "at", "size")
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block)))))
    low = F.greatest("from", "at", F.col("cell") * block)
    high = F.least(F.col("to"), F.col("at") + F.col("size"), (F.col("cell") + 1) * block)
    pieces = (spread.join(cells, ["source_no", "cell"]).where(low < high)
              .select("slot", "source_no", "at", (low - F.col("at")).alias("first"), (high - F.col("at")).alias("last")))
    return documents, pieces


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """What a mix takes of every document: the id, ``size``, ``source_size``, ``target`` and ``taken``, in words.

    Options are those of :func:`mix_schedule`.  Null texts have size 0 and give nothing; a null source
    is a source of its own.  No document is taken more than ``most`` times over.  Equal input
    gives equal results, whatever its order.  Other columns are ignored.
    """
    documents, pieces = mix_schedule(docs, id_col, text_col, source_col, **options)
    taken = pieces.groupBy("source_no", "at").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    full = documents.where("size > 0").join(taken, ["source_no", "at"], "left")
    return (full.unionByName(documents.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
