"""Whole-table runs of the corpus operators.

Each function takes a session and the folder of the corpus tables, and returns
a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (language, merkle, mixing, neighbours, packing, phrases, pseudonyms, quality, rules,
                           sharding, toxicity, whitening)
from shelfwise.llm.documents import EMBEDDINGS, LABELS, read_corpus, read_documents
from shelfwise.llm.jaccard import similar_documents as find_similar
from shelfwise.llm.tokens import tokenize
from shelfwise.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
SHARDS = 16
NEIGHBOURS = 20
PSEUDONYM_KEY_CONF = "spark.shelfwise.pseudonymKey"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key set for this session, or a fresh one that links values within one run only."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    return key.encode() if key else secrets.token_bytes(32)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_corpus(spark, tables, "embeddings", EMBEDDINGS)
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    pieces = tokenize(read_documents(spark, tables), tokenizer_file(), SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame) -> DataFrame:
    """The token ids of all texts, placed in training sequences of 2048.

    One row per piece of a text: ``row_id`` (its row of ``docs``, as a
    ``doc_id`` may have several), ``piece``, ``doc_id``, ``start``, ``length``,
    ``sequence_id``, ``offset`` and ``ids`` (binary, little-endian unsigned
    32-bit). A sequence is the ids of its rows by ``offset``.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id"))
    # Written once, so that row ids are the same for both sides of the join.
    pieces = materialize(tokenize(rows, tokenizer_file(), SEQUENCE_TOKENS, keep=("row_id", "doc_id")), "tokens")
    placed = packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)
    return placed.join(pieces.select("row_id", "piece", "ids"), ["row_id", "piece"])


def hide_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """All texts with pseudonyms for personal data, and the number of values replaced."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def grade_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected quality grade of every document and whether to keep it."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    model = quality.learn_quality(docs, read_corpus(spark, tables, "labels", LABELS))
    return quality.grade_quality(docs, model).drop("text")


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes from each document."""
    return mixing.words_taken(read_documents(spark, tables))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts and equal mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, tables).select(
        "doc_id", "text", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    dealt = sharding.interleave(docs, SHARDS, keep=["doc_id", "size", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class and number of links of every document, by overlap of five-word shingles."""
    return find_similar(read_documents(spark, tables))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = read_documents(spark, tables).select("doc_id", "text", "lang", held_out.alias("held_out"))
    languages = language.learn_languages(docs.where(~F.col("held_out")))
    return language.predict_language(docs.drop("lang"), languages).select(
        "doc_id", "held_out", "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of half-edited versions, and how alike they are."""
    return merkle.half_edited(read_documents(spark, tables))


def grade_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected toxic severity of every document."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    labels = read_corpus(spark, tables, "labels", LABELS)
    model = toxicity.learn_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    return toxicity.grade_toxicity(docs, model).drop("text")


def whiten_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along the 16 leading components of their covariance, with unit variance."""
    vectors = whitening.whole_vectors(read_corpus(spark, tables, "embeddings", EMBEDDINGS))
    fitted = whitening.fit_whitening(vectors)
    if fitted is None:
        none = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], none)
    share = F.element_at(F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]), F.col("component"))
    return whitening.whiten(vectors, fitted).select(
        "vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        share.cast("double").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def mine_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return phrases.collocations(read_documents(spark, tables))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements of every document, the rules that it breaks, and whether the standard policy keeps it."""
    entries = rules.ledger(read_documents(spark, tables).select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.breaks(rules.BASE).alias("base_failed"), (~rules.breaks(rules.STANDARD)).alias("kept"),
        "broken", F.lit(rules.STANDARD.version).alias("policy"))
