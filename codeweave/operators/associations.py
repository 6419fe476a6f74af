"""What the notes associate: codes named together, and words that lean towards a code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..domain import HIERARCHY_RELATION
from ..functions.text import word_terms
from ..session import cut_lineage
from .text import tag_mentions


def root_of(code: Column) -> Column:
    """The part of a code before its first dot."""
    return F.substring_index(code, ".", 1)


def codes_together(mentions: DataFrame, code: Column, with_itself: bool = False) -> DataFrame:
    """``(code_a, code_b, n_sentences)`` for codes found in one sentence, ``code_a`` before ``code_b``.

    ``with_itself`` adds a row ``(c, c)`` per code: the sentences that carry it at all.  A sentence
    holds at most as many codes as the lexicon knows, so its pairs are made inside its row.
    """
    first = 1 if with_itself else 2
    codes = F.col("codes")
    pairs = F.flatten(F.transform(codes, lambda a, i: F.transform(
        F.slice(codes, i + first, F.size(codes)), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    return (mentions.groupBy("doc_id", "sent_id").agg(F.array_sort(F.collect_set(code)).alias("codes"))
            .select(F.inline(pairs)).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_sentences")))


def graph_and_text_pairs(edges: DataFrame, mentions: DataFrame, sentences: DataFrame) -> DataFrame:
    """Pairs of root codes linked in the graph, in the notes or in both, with the lift of their joint mentions.

    The lift compares the sentences with both codes to those expected if the codes were
    independent; it is null if one of them is never mentioned.
    """
    a, b = root_of(F.col("source")), root_of(F.col("target"))
    linked = (edges.where((F.col("rel_type") != HIERARCHY_RELATION) & (a != b))
              .select(F.least(a, b).alias("code_a"), F.greatest(a, b).alias("code_b")).distinct())
    counts = cut_lineage(codes_together(mentions, root_of(F.col("cie10_code")), with_itself=True))
    single = counts.where("code_a = code_b")
    pairs = (counts.where("code_a != code_b").withColumn("in_graph", F.lit(False))
             .unionByName(linked.select("*", F.lit(0).cast("bigint").alias("n_sentences"), F.lit(True).alias("in_graph")))
             .groupBy("code_a", "code_b").agg(F.bool_or("in_graph").alias("in_graph"), F.sum("n_sentences").alias("n_sentences")))
    total = sentences.select(F.count(F.lit(1))).scalar().cast("double")
    return (pairs.join(single.select("code_a", F.col("n_sentences").alias("n_a")), "code_a", "left")
            .join(single.select("code_b", F.col("n_sentences").alias("n_b")), "code_b", "left")
            .select("code_a", "code_b", "in_graph", "n_sentences",
                    (F.col("n_sentences") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def _likelihood_ratio(both: Column, word: Column, code: Column, total: Column) -> Column:
    """G statistic of the two-by-two table of sentences with the word and with the code."""
    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)
    return 2 * (cell(both, word, code) + cell(word - both, word, total - code)
                + cell(code - both, total - word, code) + cell(total - word - code + both, total - word, total - code))


def lexicon_candidates(sentences: DataFrame, mentions: DataFrame, lexicon: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words per code that lean most towards its sentences and that the lexicon lacks.

    Words are counted once per sentence.  Stop words, words that contain a keyword and words of a
    keyword are left out, after counting, when each word is one row.
    """
    per_word = (sentences.select(F.explode(F.array_distinct(word_terms(F.col("sentence")))).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("n_word")))
    per_code = mentions.groupBy("cie10_code").agg(F.count(F.lit(1)).cast("double").alias("n_code"))
    both = (mentions.select("cie10_code", F.explode(F.array_distinct(word_terms(F.col("sentence_raw")))).alias("word"))
            .groupBy("cie10_code", "word").agg(F.count(F.lit(1)).alias("n_both")))
    total = sentences.select(F.count(F.lit(1))).scalar().cast("double")
    leaning = cut_lineage(both.join(per_word, "word").join(per_code, "cie10_code")
                          .where(F.col("n_both") * total > F.col("n_word") * F.col("n_code"))
                          .select("cie10_code", "word", "n_both",
                                  _likelihood_ratio(F.col("n_both").cast("double"), F.col("n_word"), F.col("n_code"), total).alias("score")))
    words = leaning.select(F.lit(0).alias("doc_id"), F.lit(0).alias("sent_id"), F.col("word").alias("sentence")).distinct()
    known = (tag_mentions(words, lexicon).select(F.col("sentence").alias("word"))
             .unionByName(lexicon.select(F.explode(word_terms(F.col("keyword"))).alias("word")))
             .unionByName(stop_words.select(F.col("palabra").alias("word"))).distinct())
    best = Window.partitionBy("cie10_code").orderBy(F.col("score").desc(), "word")
    return (leaning.join(known, "word", "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("cie10_code", "rank", "word", "n_both", "score"))
