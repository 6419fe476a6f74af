"""Jobs over the clinical text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import associations as ac
from ..operators import profile as pf
from ..operators import search as se
from ..operators import text as tx
from ..session import cut_lineage
from ..sources import warehouse as wh
from ..sources.sinks import output_root
from .inputs import catalog, mentions, raw, sentences, stop_list

ALARM_STEMS = ("alarma", "sobredosis", "convuls", "intoxic", "abstinen")
CHARS_PER_TASK = 1 << 21  # sentences whose terms one task of the index counts and sorts


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences(spark, data_dir)


def tag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.tag_mentions(sentences(spark, data_dir), raw(spark, data_dir, "lexico"))


def mention_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a note affirms or denies each substance it mentions."""
    return tx.mention_status(tag_mentions(spark, data_dir), raw(spark, data_dir, "lexico"))


def tag_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the corpus, tag it, write the sentence and mention tables; return the mentions."""
    root = output_root(spark, out_dir, "corpus_tags")
    sent = sentences(spark, data_dir)
    version = wh.publish(spark, root, {"sentences": sent,
                                       "texto_matches": tx.tag_mentions(sent, raw(spark, data_dir, "lexico"))})
    return wh.read(spark, version, "texto_matches")


def dedup_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions(spark, data_dir)


def build_phrase_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``texto_frases`` and ``texto_frases_x_docs``; return the catalog."""
    root = output_root(spark, out_dir, "phrase_catalog")
    m = cut_lineage(mentions(spark, data_dir))  # feeds both tables: split and tag once
    version = wh.publish(spark, root, {"texto_frases": tx.phrase_catalog(m),
                                       "texto_frases_x_docs": tx.phrase_provenance(m)})
    return wh.read(spark, version, "texto_frases")


def phrase_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.phrase_provenance(mentions(spark, data_dir))


def token_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.token_postings(catalog(spark, data_dir))


def text_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.text_by_code(catalog(spark, data_dir))


def top_words_f10(spark: SparkSession, data_dir: str) -> DataFrame:
    phrases = catalog(spark, data_dir).filter(F.col("cie10_code") == "F10")
    return tx.word_frequencies(phrases, stop_list(spark, data_dir, "frecuencias"), 15, weighted=True)


def top_dependence_words_f11(spark: SparkSession, data_dir: str) -> DataFrame:
    phrases = tx.filter_phrases(catalog(spark, data_dir), "F11", ("dependen",))
    return tx.word_frequencies(phrases, stop_list(spark, data_dir, "frecuencias"), 20, weighted=False)


def alarm_phrases_f16(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tx.filter_phrases(catalog(spark, data_dir), "F16", ALARM_STEMS)
            .select("phrase_hash", "cie10_code", "sentence_norm", "n_ocurrencias"))


def mentions_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text mentions per code, counted as they are tagged."""
    return tx.mentions_by_code(mentions(spark, data_dir).select("cie10_code", F.lit(1).alias("n_ocurrencias")))


def multi_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.multi_code_share(mentions(spark, data_dir))


def top_terms_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.top_terms_by_code(catalog(spark, data_dir), 50)


def approx_distinct_phrases_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.approx_distinct_by_code(mentions(spark, data_dir))


def profile_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_mentions(tag_mentions(spark, data_dir))


def _sentence_index(spark: SparkSession, data_dir: str):
    stop = tx._word_list(stop_list(spark, data_dir, "indice"))
    vocab, postings = tx.tfidf_fit(sentences(spark, data_dir), ["doc_id", "sent_id"], "sentence",
                                   stop=stop, min_df=2, max_df=0.8, chars_per_task=CHARS_PER_TASK)
    return vocab, postings, stop


def build_sentence_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the sentence TF-IDF index; write vocabulary and postings; return the vocabulary."""
    root = output_root(spark, out_dir, "sentence_index")
    vocab, postings, _ = _sentence_index(spark, data_dir)
    leveled = cut_lineage(postings.withColumn("level", se.weight_level(F.col("weight"))))
    version = wh.publish(spark, root, {"vocab": vocab, "postings": leveled, "blocks": se.posting_blocks(leveled)},
                         sort_by={"postings": ["term", "level"]})
    return wh.read(spark, version, "vocab")


def search_sentences(spark: SparkSession, data_dir: str, k: int = 10, index_dir: str | None = None) -> DataFrame:
    """Top ``k`` corpus sentences per question by TF-IDF cosine.

    ``index_dir`` names the output folder of :func:`build_sentence_index`, whose current index is then searched
    instead of fitting a new one.
    """
    version = wh.current_version(spark, index_dir) if index_dir else None
    if version:
        vocab, postings, blocks = (wh.read(spark, version, name) for name in ("vocab", "postings", "blocks"))
        stop = tx._word_list(stop_list(spark, data_dir, "indice"))
    else:
        vocab, postings, stop = _sentence_index(spark, data_dir)
        blocks = None
    questions = raw(spark, data_dir, "preguntas")
    qv = tx.query_vectors(questions, "question_id", "pregunta", vocab, stop)
    scores = se.best_documents(qv, "question_id", postings, ["doc_id", "sent_id"], k, vocab, blocks)
    top = cut_lineage(tx.top_k(scores, "question_id", [tx.ranked_score().desc(), "doc_id", "sent_id"], k))
    found = raw(spark, data_dir, "corpus_docs").join(top.select("doc_id").distinct(), "doc_id", "left_semi")
    sent = tx.split_sentences(found)
    return (top.join(sent, ["doc_id", "sent_id"])
            .select("question_id", F.col("rank").cast("int"), "doc_id", "sent_id", "sentence", "score"))


def most_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most repeated (code, sentence) pairs among tagged rows, for spotting boilerplate."""
    tags = tx.tag_mentions(sentences(spark, data_dir), raw(spark, data_dir, "lexico"))
    g = tags.groupBy("cie10", "sentence").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return g.orderBy(F.col("n").desc(), "cie10", "sentence").limit(200)


def text_code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of codes tagged in the same sentence, most frequent first."""
    return (ac.codes_together(mentions(spark, data_dir), F.col("cie10_code"))
            .orderBy(F.col("n_sentences").desc(), "code_a", "code_b"))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words outside the lexicon that lean most towards a code's sentences, such as slang not yet mapped."""
    return ac.lexicon_candidates(sentences(spark, data_dir), mentions(spark, data_dir), raw(spark, data_dir, "lexico"),
                                 stop_list(spark, data_dir, "indice"))
