"""Clinical text: sentences, code mentions, the phrase catalog and TF-IDF search.

Splitting and tagging are map-only: every document row turns into its sentence
rows and every sentence into its mention rows inside one task, with native
expressions (regex split with look-arounds, ``contains`` tests of an ordered
lexicon).  Shuffles happen only where the result really groups across documents:
the phrase catalog (by code and normalized sentence, with a map-side partial
aggregate, so a very common phrase never lands whole in one task), document
frequencies and search scores.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..domain import CODE_PATTERN
from ..session import cut_lineage
from ..functions.text import (
    WORD, clean_code, is_valid_code, normalize_sentence, trim_ws, with_bigrams, word_pieces, word_terms,
)

# A sentence ends at white space (any Unicode white space) after . ! ? ; or : when an
# upper-case letter follows.
SENTENCE_BREAK = r"(?U)(?<=[.!?;:])\s+(?=[A-ZÁÉÍÓÚÑ])"
LINE_BREAK = r"\r\n|\r|\n"
REPLACEMENT_CHAR = "�"

# Small lookup tables (lexicon, stop words) are turned into expressions only up to this size.
MAX_INLINE_LEXICON = 5000
ANCHOR = 4  # characters of the piece on which a larger lexicon's keywords meet the sentences
MAX_INLINE_WORDS = 100_000


# ---------------------------------------------------------------- sentences

def split_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "texto") -> DataFrame:
    """Numbered sentences of every document, in text order, ids from 0 per document.

    Lines are trimmed, blank lines dropped and the rest joined with one space;
    U+FFFD is removed; the text then splits at white space that follows ``.!?;:``
    and precedes an upper-case letter.  A line break alone never splits.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), LINE_BREAK)
    joined = F.array_join(F.filter(F.transform(lines, lambda ln: trim_ws(ln)), lambda ln: ln != ""), " ")
    cleaned = F.replace(joined, F.lit(REPLACEMENT_CHAR), F.lit(""))
    pieces = F.filter(F.transform(F.split(cleaned, SENTENCE_BREAK), lambda p: trim_ws(p)),
                      lambda p: p != "")
    return (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(pieces).alias("sent_id", "sentence"))
            .select("doc_id", F.col("sent_id").cast("bigint").alias("sent_id"), "sentence"))


# ---------------------------------------------------------------- tagging

def _lexicon_rows(lexicon: DataFrame, clean: bool) -> list[tuple[int, str, str]]:
    """Lexicon as ``(priority, keyword, code)`` in priority order.

    An empty list means the lexicon is too large to inline and is joined instead.
    """
    if lexicon.count() > MAX_INLINE_LEXICON:
        return []
    code = clean_code(F.col("code")) if clean else F.col("code")
    rows = (lexicon.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
            .select("priority", "keyword", code.alias("code")).orderBy("priority").collect())
    return [(r["priority"], r["keyword"], r["code"]) for r in rows]


def _mention_array(low: Column, entries: list[tuple[int, str, str]]) -> Column:
    """Array of ``(priority, cie10, keyword)``, one per code with a keyword in the lower-cased sentence ``low``.

    ``low`` should be a plain column: it is used once per keyword.
    Priority comes first so that ``array_min`` picks the lowest-priority mention.
    """
    by_code: dict[str, list[tuple[int, str]]] = {}
    for prio, kw, code in entries:
        by_code.setdefault(code, []).append((prio, kw))
    per_code = []
    for code, kws in by_code.items():
        first = None
        for prio, kw in kws:  # already in priority order: the first hit wins
            hit = F.when(low.contains(F.lit(kw)),
                         F.struct(F.lit(prio).alias("priority"), F.lit(code).alias("cie10"),
                                  F.lit(kw).alias("keyword")))
            first = hit if first is None else F.coalesce(first, hit)
        per_code.append(first)
    if not per_code:
        return F.array().cast("array<struct<priority:int,cie10:string,keyword:string>>")
    return F.filter(F.array(*per_code), lambda x: x.isNotNull())


def _keyword_candidates(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct sentences, each with the keywords (columns of ``lexicon``) that it may contain.

    A keyword meets only the sentences with its rarest piece of ``ANCHOR`` characters, all of it if it is
    shorter, so that keywords with a common beginning ("trastorno por ...") don't meet every sentence with that word.
    Pieces are counted over all sentences.
    """
    def pieces(text: Column, sizes: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(sizes, lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.substr(text, i, n)))))

    entries = lexicon.withColumn("_piece", F.explode(pieces(F.col("keyword"), F.array(F.least(F.length("keyword"), F.lit(ANCHOR))))))
    known = entries.select("_piece").distinct()
    found = (sentences.select("sentence").distinct()
             .withColumn("_piece", F.explode(pieces(F.lower("sentence"), F.array(*[F.lit(n + 1) for n in range(ANCHOR)]))))
             .join(known, "_piece", "left_semi"))
    counts = found.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (entries.join(counts, "_piece", "left").groupBy(*lexicon.columns)
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), F.col("_piece").alias("piece"))).alias("_rarest"))
              .where("_rarest.n > 0").withColumn("_piece", F.col("_rarest.piece")).drop("_rarest"))
    return found.join(rarest, "_piece").drop("_piece")


def _tag_by_join(sentences: DataFrame, lexicon: DataFrame, clean: bool) -> DataFrame:
    """Tagging for a lexicon too large to inline, of any size."""
    code = clean_code(F.col("code")) if clean else F.col("code")
    lex = lexicon.where("keyword != ''").select("priority", "keyword", code.alias("cie10"))
    hits = _keyword_candidates(sentences, lex).where(F.lower("sentence").contains(F.col("keyword")))
    tags = hits.groupBy("sentence", "cie10").agg(F.min_by(F.struct("keyword", "priority"), "priority").alias("k"))
    return (sentences.select("doc_id", "sent_id", "sentence").join(tags, "sentence")
            .select("doc_id", "sent_id", "sentence", "k.keyword", "k.priority", "cie10"))


def tag_mentions(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per sentence and lexicon code found in it, with its first keyword by priority.

    A keyword matches as a substring of the lower-cased sentence (accents count,
    no word boundaries).  The lexicon is inlined as native expressions when small,
    so tagging needs no join and no shuffle.
    """
    entries = _lexicon_rows(lexicon, clean=False)
    if not entries and lexicon.limit(1).count():
        return _tag_by_join(sentences, lexicon, clean=False)
    m = (sentences.withColumn("_low", F.lower("sentence"))
         .select("doc_id", "sent_id", "sentence", F.explode(_mention_array(F.col("_low"), entries)).alias("m")))
    return m.select("doc_id", "sent_id", "sentence", "m.keyword", "m.priority", "m.cie10")


def clean_mentions(sentences: DataFrame, lexicon: DataFrame, one_code_per_sentence: bool = False,
                   pattern: str = CODE_PATTERN) -> DataFrame:
    """Tagged, normalized mentions: one row per (doc, sentence, cleaned code).

    Equal to cleaning the rows of :func:`tag_mentions` and keeping, per sentence and
    cleaned code, the mention with the lowest priority; the lexicon codes are
    cleaned before tagging so this needs no shuffle.  With
    ``one_code_per_sentence`` only the lowest-priority code of each sentence stays.
    """
    entries = _lexicon_rows(lexicon, clean=True)
    if not entries and lexicon.limit(1).count():
        tagged = _tag_by_join(sentences, lexicon, clean=True)
        rows = tagged.select("doc_id", "sent_id", F.col("sentence").alias("sentence_raw"),
                             normalize_sentence(F.col("sentence")).alias("sentence_norm"), F.col("cie10").alias("cie10_code"), "priority")
        if one_code_per_sentence:
            w = Window.partitionBy("doc_id", "sent_id").orderBy("priority")
            rows = rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    else:
        found = _mention_array(F.col("_low"), entries)
        if one_code_per_sentence:
            found = F.filter(F.array(F.array_min(found)), lambda x: x.isNotNull())
        rows = (sentences.withColumn("_low", F.lower("sentence"))
                .select("doc_id", "sent_id", F.col("sentence").alias("sentence_raw"), F.explode(found).alias("m"))
                .select("doc_id", "sent_id", "sentence_raw",
                        # Tied to the mention, so that only tagged sentences are normalized.
                        F.when(F.col("m").isNotNull(), normalize_sentence(F.col("sentence_raw"))).alias("sentence_norm"),
                        F.col("m.cie10").alias("cie10_code"), F.col("m.priority").alias("priority")))
        if all(re.search("[A-Za-z0-9]", kw) for _, kw, _ in entries):
            # A sentence with such a keyword has a normal form, so it need not be computed for a filter as well.
            return rows.filter(is_valid_code(F.col("cie10_code"), pattern))
    return rows.filter((F.col("sentence_norm") != "") & is_valid_code(F.col("cie10_code"), pattern))


def dedup_mentions(mentions: DataFrame, one_code_per_sentence: bool = False,
                   pattern: str = CODE_PATTERN) -> DataFrame:
    """Clean any mention table (``doc_id, sent_id, sentence, priority, cie10``).

    Missing document ids become 0 and a missing sentence id becomes the row's
    position among its document's rows in input order; sentences are normalized;
    empty sentences and invalid codes are dropped; one row per (doc, sentence,
    code) by lowest priority.

    Positions are counted per document and input partition and then shifted by the rows of earlier partitions, so
    that many rows without a document id are no single task's work.
    """
    at = F.monotonically_increasing_id()
    doc = F.coalesce(F.col("doc_id"), F.lit(0)).cast("bigint")
    rows = cut_lineage(mentions.select(
        doc.alias("doc_id"), "sent_id", F.col("sentence").alias("sentence_raw"), "cie10", "priority", at.alias("_in"), F.shiftright(at, 33).alias("_part")))
    sizes = rows.groupBy("doc_id", "_part").agg(F.count("*").alias("_n"), F.count_if(F.col("sent_id").isNull()).alias("_open"))
    earlier = Window.partitionBy("doc_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where("_open > 0").select("doc_id", "_part", "_before")
    numbered = (rows.join(offsets, ["doc_id", "_part"])
                .withColumn("sent_id", F.coalesce("sent_id", F.col("_before") + F.row_number().over(Window.partitionBy("doc_id", "_part").orderBy("_in")) - 1)))
    rows = (rows.join(offsets, ["doc_id", "_part"], "left_anti").unionByName(numbered.drop("_before"))
            .select("doc_id", F.col("sent_id").cast("bigint").alias("sent_id"), "sentence_raw", normalize_sentence(F.col("sentence_raw")).alias("sentence_norm"),
                    clean_code(F.col("cie10")).alias("cie10_code"), "priority"))
    rows = rows.filter((F.col("sentence_norm") != "") & is_valid_code(F.col("cie10_code"), pattern))
    key = ["doc_id", "sent_id"] if one_code_per_sentence else ["doc_id", "sent_id", "cie10_code"]
    best = (rows.groupBy(*key)
            .agg(F.min_by(F.struct("sentence_raw", "sentence_norm", "cie10_code", "priority"),
                          F.struct("priority", "cie10_code"))
                 .alias("b")))
    return best.select("doc_id", "sent_id", "b.sentence_raw", "b.sentence_norm", "b.cie10_code", "b.priority")


# Words that deny what follows them, if at most five words and no punctuation stand between.
DENIALS = ("no", "ni", "niega", "nunca", "sin", "descarta")
_GAP = r"[^\p{L}\p{N}_,.;:?!]+"
DENIED = rf"(?:^|[^\p{{L}}\p{{N}}_])(?:{'|'.join(DENIALS)})(?:{_GAP}{WORD}+){{0,5}}{_GAP}{WORD}*$"


def mention_status(tagged: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Whether each tagged mention is denied: ``(doc_id, sent_id, cie10, estado)``.

    ``negada`` means that every occurrence of every keyword of the code in the sentence follows a denial, as in "niega consumo de
    alcohol"; anything else is ``afirmada``.
    """
    keywords = (lexicon.where("keyword != ''").groupBy(F.col("code").alias("cie10")).agg(F.collect_set("keyword").alias("_keywords")))

    def denied(keyword: Column) -> Column:
        pieces = F.split(F.col("_low"), F.concat(F.lit(r"\Q"), keyword, F.lit(r"\E")), -1)
        # The text before an occurrence: all pieces up to it, with the keyword between them.
        return F.forall(F.sequence(F.lit(1), F.size(pieces) - 1),
                        lambda i: F.call_function("array_join", F.slice(pieces, 1, i), keyword).rlike(DENIED))
    present = F.filter("_keywords", lambda k: F.col("_low").contains(k))
    return (tagged.withColumn("_low", F.lower("sentence")).join(keywords, "cie10")
            .select("doc_id", "sent_id", "cie10", F.when(F.forall(present, denied), "negada").otherwise("afirmada").alias("estado")))


# ---------------------------------------------------------------- phrase catalog

def phrase_hash(code: Column, norm: Column) -> Column:
    """Lower-case hex SHA-1 of ``code || '||' || sentence_norm``."""
    return F.sha1(F.concat(code, F.lit("||"), norm))


def phrase_catalog(mentions: DataFrame) -> DataFrame:
    """One phrase per (code, normalized sentence): an example, occurrences and a hash key.

    The example is the raw sentence of the mention with the smallest (doc, sentence)
    id.  Counting and the example are partial aggregates, so a phrase repeated
    across millions of documents is combined map-side before the shuffle.
    """
    return (mentions.groupBy("cie10_code", "sentence_norm")
            .agg(F.count(F.lit(1)).alias("n_ocurrencias"),
                 F.min_by("sentence_raw", F.struct("doc_id", "sent_id")).alias("sentence_raw"))
            .select(phrase_hash(F.col("cie10_code"), F.col("sentence_norm")).alias("phrase_hash"),
                    "cie10_code", "sentence_raw", "sentence_norm", "n_ocurrencias"))


def phrase_provenance(mentions: DataFrame) -> DataFrame:
    """Every (phrase, doc, sentence) link.

    Clean mentions are unique per (doc, sentence, code) and the hash includes the
    code, so the links are already distinct and no de-duplication pass is needed.
    """
    return mentions.select(phrase_hash(F.col("cie10_code"), F.col("sentence_norm")).alias("phrase_hash"),
                           "doc_id", "sent_id")


def token_postings(catalog: DataFrame) -> DataFrame:
    """``(token, phrase_hash, n)``: white-space tokens of each phrase and their counts."""
    toks = F.filter(F.split(F.col("sentence_norm"), r"\s+"), lambda t: t != "")
    return (count_terms(catalog, ["phrase_hash"], toks)
            .select(F.col("term").alias("token"), "phrase_hash", F.col("tf").cast("bigint").alias("n")))


def text_by_code(catalog: DataFrame) -> DataFrame:
    return catalog.select("cie10_code", "sentence_norm", "n_ocurrencias")


def _word_list(words: DataFrame, col: str = "palabra") -> list[str]:
    n = words.count()
    if n > MAX_INLINE_WORDS:
        raise ValueError(f"stop-word list has {n} entries; at most {MAX_INLINE_WORDS} are supported")
    return sorted({r[0] for r in words.select(col).collect() if r[0] is not None})


def _drop_words(tokens: Column, words: list[str]) -> Column:
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def word_frequencies(phrases: DataFrame, stop_words: DataFrame, k: int,
                     weighted: bool = False) -> DataFrame:
    """The ``k`` most frequent words of the phrases, every occurrence counted.

    Words are the pieces of the lower-cased ``sentence_norm`` between runs of
    non-word characters, minus stop words.  Weighted counts use the phrase's
    ``n_ocurrencias`` (0 or null counts as 1).  Ties by word; rank from 1.
    """
    weight = (F.when(F.coalesce(F.col("n_ocurrencias"), F.lit(0)) == 0, F.lit(1))
              .otherwise(F.col("n_ocurrencias")) if weighted else F.lit(1))
    # Stop words leave after counting, when each word is one row: a join of any size.
    counts = (phrases.select(F.explode(word_pieces(F.col("sentence_norm"))).alias("word"), weight.cast("bigint").alias("w"))
              .groupBy("word").agg(F.sum("w").cast("bigint").alias("n"))
              .join(stop_words.select(F.col(stop_words.columns[0]).alias("word")), "word", "left_anti"))
    top = counts.orderBy(F.col("n").desc(), "word").limit(k)
    return (top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), "word")).alias("rank"),
                       "word", "n"))


def filter_phrases(phrases: DataFrame, prefix: str, any_of: tuple[str, ...]) -> DataFrame:
    """Phrases under a code prefix whose normalized text contains any of the stems."""
    hit = reduce(lambda a, b: a | b, [F.col("sentence_norm").contains(s) for s in any_of])
    return phrases.filter(F.col("cie10_code").startswith(prefix) & hit)


def mentions_by_code(phrases: DataFrame) -> DataFrame:
    """Mentions per code (null occurrence counts as 1), largest first."""
    return (phrases.groupBy("cie10_code")
            .agg(F.sum(F.coalesce(F.col("n_ocurrencias"), F.lit(1))).cast("bigint").alias("n"))
            .orderBy(F.col("n").desc(), "cie10_code"))


def multi_code_share(mentions: DataFrame) -> DataFrame:
    """Tagged sentences, those with two or more distinct codes, and their percentage.

    Works on clean mentions, whose rows are exactly the provenance links, each with
    the code of its phrase.
    """
    per_sentence = mentions.groupBy("doc_id", "sent_id").agg(F.count_distinct("cie10_code").alias("k"))
    agg = per_sentence.agg(F.count(F.lit(1)).alias("total_sentences"),
                           F.count_if(F.col("k") >= 2).alias("multi_code"))
    return agg.select("total_sentences", "multi_code",
                      F.coalesce(F.try_divide(F.col("multi_code") * F.lit(100.0), F.col("total_sentences")),
                                 F.lit(0.0)).cast("double").alias("pct"))


def approx_distinct_by_code(mentions: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct normalized sentences per code, exact for small codes.

    One HyperLogLog pass estimates every code; codes whose estimate is at most
    ``exact_below`` are recounted exactly over their own rows only (the small-code
    list is bounded by the code domain and broadcast).
    """
    est = mentions.groupBy("cie10_code").agg(
        F.approx_count_distinct("sentence_norm", rsd).alias("est"))
    small = F.broadcast(est.filter(F.col("est") <= exact_below).select("cie10_code"))
    exact = (mentions.join(small, "cie10_code", "left_semi")
             .groupBy("cie10_code").agg(F.count_distinct("sentence_norm").alias("exact")))
    return (est.join(exact, "cie10_code", "left")
            .select("cie10_code", F.coalesce("exact", "est").cast("double").alias("n_distinct")))


# ---------------------------------------------------------------- TF-IDF

def term_counts(terms: Column) -> Column:
    """``array<struct<term, tf>>`` of the distinct terms of a short array, counted in the row.

    Meant for short texts such as questions; document collections use
    :func:`count_terms`, which aggregates instead.
    """
    return F.transform(F.array_distinct(terms),
                       lambda t: F.struct(t.alias("term"),
                                          F.size(F.filter(terms, lambda x: x == t)).alias("tf")))


def count_terms(rows: DataFrame, keys: list[str], terms: Column) -> DataFrame:
    """``(*keys, term, tf)``: occurrences of each term per document.

    The terms of a document sit in one partition, so the partial aggregate before
    the shuffle already reduces them to one row per (document, term).
    """
    return (rows.select(*keys, F.explode(terms).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")))


def with_terms(texts: DataFrame, text_col: str, stop: list[str], bigrams: bool = True) -> DataFrame:
    """Replace a text by its ``terms``: lower-case runs of two or more word characters, minus stop
    words, then bigrams of the remaining neighbours.

    Each step is a column of its own, because the next one reads it several times.
    """
    rest = [c for c in texts.columns if c != text_col]
    words = texts.select(*rest, _drop_words(word_terms(F.col(text_col)), stop).alias("terms"))
    return words.select(*rest, with_bigrams(F.col("terms")).alias("terms")) if bigrams else words


def tfidf_fit(docs: DataFrame, keys: list[str], text_col: str, stop: list[str] | None = None,
              min_df: int = 1, max_df: float = 1.0, max_features: int | None = None,
              bigrams: bool = True, weight_col: str | None = None,
              chars_per_task: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit a TF-IDF index: ``vocab(term, df, idf)`` and ``postings(*keys, term, weight)``.

    ``weight = tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalized per document over
    the kept terms.  Terms are kept when ``min_df <= df <= max_df * N``; with
    ``max_features`` only the terms with the largest total counts stay (ties by
    term).  ``weight_col`` gives each row a multiplicity (identical documents
    stored once); N and df count every copy.

    Terms take many times the memory of their text.  ``chars_per_task`` deals the texts out by their keys, about
    so many characters to a task, before they are cut into terms.
    """
    stop = stop or []
    mult = F.col(weight_col) if weight_col else F.lit(1)
    chars = F.sum(F.length(text_col)) if chars_per_task else F.lit(None)
    n_docs, n_chars = (x or 0 for x in docs.agg(F.sum(mult), chars).first())

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(n_chars // chars_per_task + 1, *keys) if chars_per_task else rows
    # Term counts feed the document frequencies and the weights: compute them once.
    texts = dealt(docs.select(*keys, mult.cast("bigint").alias("_m"), F.col(text_col)))
    tf = cut_lineage(count_terms(with_terms(texts, text_col, stop, bigrams), keys + ["_m"], F.col("terms")))
    stats = tf.groupBy("term").agg(F.sum("_m").alias("df"), F.sum(F.col("tf") * F.col("_m")).alias("cnt"))
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_docs))
    if max_features:
        kept = kept.orderBy(F.col("cnt").desc(), "term").limit(max_features)
    # Every later use of the vocabulary would otherwise count all terms again.
    vocab = cut_lineage(kept.select("term", F.col("df").cast("bigint").alias("df"),
                                    (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf")))
    weighted = tf.join(vocab, "term").select(*keys, "term", (F.col("tf") * F.col("idf")).alias("w"))
    return vocab, l2_normalize(dealt(weighted), keys)


def l2_normalize(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """Divide each ``w`` by the L2 norm of its document's vector; rows per document regroup once."""
    norm = Window.partitionBy(*keys)
    return weighted.select(*keys, "term",
                           (F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(norm))).alias("weight"))


def query_vectors(queries: DataFrame, key: str, text_col: str, vocab: DataFrame,
                  stop: list[str] | None = None, bigrams: bool = True) -> DataFrame:
    """Weight query texts with a fitted vocabulary; unknown terms vanish."""
    terms = with_terms(queries.select(key, text_col), text_col, stop or [], bigrams)
    q = terms.select(key, F.explode(term_counts(F.col("terms"))).alias("t"))
    w = (q.select(key, "t.term", "t.tf").join(vocab, "term")
         .select(key, "term", (F.col("tf") * F.col("idf")).alias("w")))
    return l2_normalize(w, [key])


def cosine_scores(qvec: DataFrame, key: str, postings: DataFrame, doc_keys: list[str]) -> DataFrame:
    """``(key, *doc_keys, score)`` for every document sharing a term with a query."""
    return (qvec.withColumnRenamed("weight", "wq").join(postings, "term")
            .groupBy(key, *doc_keys).agg(F.sum(F.col("wq") * F.col("weight")).alias("score")))


def ranked_score(digits: int = 9) -> Column:
    """The score for ranking: rounded, so that sums taken in a different order
    still tie and the stated tie-breaker decides."""
    return F.round(F.col("score"), digits)


def top_k(scores: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """Best ``k`` rows per ``key`` with a positive score, ranked from 1.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so
    only ``k`` candidates per key and partition travel.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (scores.filter(F.col("score") > 0).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def top_terms_by_code(phrases: DataFrame, max_features: int = 50) -> DataFrame:
    """Per code, TF-IDF over its own phrases; the most frequent terms ranked by summed weight.

    Each code is its own corpus (N = its phrases); unigrams of two or more word
    characters; the ``max_features`` terms with the largest total count are kept.
    """
    tf = count_terms(phrases, ["cie10_code", "phrase_hash"], word_terms(F.col("sentence_norm")))
    n_per_code = phrases.groupBy("cie10_code").agg(F.count(F.lit(1)).alias("N"))
    stats = tf.groupBy("cie10_code", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cnt"))
    by_count = Window.partitionBy("cie10_code").orderBy(F.col("cnt").desc(), "term")
    kept = (stats.withColumn("_r", F.row_number().over(by_count)).filter(F.col("_r") <= max_features)
            .join(n_per_code, "cie10_code")
            .select("cie10_code", "term", (F.log((1.0 + F.col("N")) / (1.0 + F.col("df"))) + 1.0).alias("idf")))
    w = tf.join(kept, ["cie10_code", "term"]).select("cie10_code", "phrase_hash", "term",
                                                      (F.col("tf") * F.col("idf")).alias("w"))
    normed = l2_normalize(w, ["cie10_code", "phrase_hash"])
    scores = normed.groupBy("cie10_code", "term").agg(F.sum("weight").alias("score"))
    rank = Window.partitionBy("cie10_code").orderBy(ranked_score().desc(), "term")
    return scores.select("cie10_code", "term", "score", F.row_number().over(rank).alias("rank"))


# ---------------------------------------------------------------- sentences from line corpora

SENTENCE_END = ".!?;:"
# Lines are handled in buckets of consecutive positions (2**20 of them at most).
LINE_BUCKET_BITS = 20
SENTENCE_START = "ABCDEFGHIJKLMNOPQRSTUVWXYZÁÉÍÓÚÑ"


def split_sentences_from_lines(lines: DataFrame, doc_col: str = "doc_id", pos_col: str = "pos",
                               line_col: str = "line") -> DataFrame:
    """Numbered sentences of documents given as lines, without gathering a document.

    ``lines`` holds one row per line with a position that orders the lines of a
    document.  If it has a column ``block``, the position only orders the lines of a block, and blocks come in the order of
    that column (see :func:`codeweave.sources.files.read_corpus_lines`).  The result
    equals :func:`split_sentences` on the joined document, except that a line made
    only of U+FFFD leaves no double space behind.  A document may span many
    partitions and never lands whole in one task:

    1. each line splits at the sentence breaks inside it into fragments;
    2. a line's first fragment starts a sentence when the previous non-empty line
       ends with one of ``.!?;:`` and this one starts with an upper-case letter; the
       previous line is found within the line's group (document and bucket of
       consecutive positions), and for a group's first line in a small table of
       group boundaries;
    3. sentence ids are running counts of sentence starts within the group plus the
       group's offset, the sum of the counts of the document's earlier groups;
    4. fragments regroup by (document, sentence id).
    """
    frags = F.filter(F.transform(F.split(F.replace(trim_ws(F.col(line_col)), F.lit(REPLACEMENT_CHAR), F.lit("")),
                                         SENTENCE_BREAK), lambda p: trim_ws(p)), lambda p: p != "")
    base = (lines.select(F.col(doc_col).alias("doc_id"), F.col(pos_col).alias("pos"), frags.alias("frags"),
                         (F.col("block") if "block" in lines.columns else
                          F.shiftright(F.col(pos_col).cast("bigint"), LINE_BUCKET_BITS)).alias("pid"))
            .filter(F.size("frags") > 0)
            .select("doc_id", "pos", "pid", "frags",
                    F.substring(F.element_at("frags", 1), 1, 1).alias("first_char"),
                    F.substring(F.element_at("frags", -1), -1, 1).alias("last_char")))
    base = cut_lineage(base)
    group = Window.partitionBy("doc_id", "pid").orderBy("pos")
    local = base.withColumn("prev_last", F.lag("last_char").over(group))
    bounds = (base.groupBy("doc_id", "pid")
              .agg(F.max_by("last_char", "pos").alias("group_last"),
                   F.count(F.lit(1)).alias("n_lines"),
                   F.sum(F.size("frags") - 1).alias("inner_starts"),
                   F.min_by("first_char", "pos").alias("group_first")))
    in_doc = Window.partitionBy("doc_id").orderBy("pid")
    bounds = (bounds.withColumn("prev_group_last", F.lag("group_last").over(in_doc))
              .withColumn("first_starts", F.col("prev_group_last").isNull()
                          | F.lit(SENTENCE_END).contains(F.col("prev_group_last"))
                          & F.lit(SENTENCE_START).contains(F.col("group_first"))))
    # starts within a group: inner breaks, plus line starts that begin a sentence (counted below)
    starts = (local.withColumn("is_first", F.col("prev_last").isNull())
              .withColumn("line_starts",
                          F.when(F.col("is_first"), F.lit(False)).otherwise(
                              F.lit(SENTENCE_END).contains(F.col("prev_last"))
                              & F.lit(SENTENCE_START).contains(F.col("first_char")))))
    group_starts = starts.groupBy("doc_id", "pid").agg(F.count_if("line_starts").alias("line_starts_n"))
    bounds = (bounds.join(group_starts, ["doc_id", "pid"])
              .withColumn("group_total", F.col("inner_starts") + F.col("line_starts_n")
                          + F.col("first_starts").cast("int"))
              .withColumn("offset", F.coalesce(F.sum("group_total").over(
                  in_doc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    lines_numbered = (starts.join(bounds.select("doc_id", "pid", "first_starts", "offset"), ["doc_id", "pid"])
                      .withColumn("new", F.when(F.col("is_first"), F.col("first_starts"))
                                  .otherwise(F.col("line_starts")).cast("int"))
                      .withColumn("before", F.coalesce(F.sum(F.col("new") + F.size("frags") - 1).over(
                          group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    pieces = lines_numbered.select(
        "doc_id", "pid", "pos", F.posexplode("frags").alias("j", "frag"),
        (F.col("offset") + F.col("before") + F.col("new") - 1).alias("start_id"))
    pieces = pieces.withColumn("sent_id", (F.col("start_id") + F.col("j")).cast("bigint"))
    return (pieces.groupBy("doc_id", "sent_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pid", "pos", "j", "frag"))),
                                          lambda s: s["frag"]), " ").alias("sentence")))
