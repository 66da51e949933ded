"""Prepare a corpus for training: select, deduplicate, hide personal data, mix, pack.

``STAGES`` lists the steps. Each takes the session, the documents that the step
before it kept, and the folder of the corpus tables. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import mixing, pseudonyms, quality, runs
from shelfwise.llm.documents import DOCUMENTS, LABELS, read_corpus, read_documents
from shelfwise.llm.jaccard import distinct_documents
from shelfwise.sources.workspace import materialize


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are likelier than not to be better than junk."""
    model = quality.learn_quality(docs, read_corpus(spark, tables, "labels", LABELS))
    return quality.grade_quality(docs, model).where("keep").select(*DOCUMENTS.names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document, with the smallest id, of each class of similar ones.

    Documents without an id are not compared and stay.
    """
    return distinct_documents(docs).select(*DOCUMENTS.names)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(docs, runs.pseudonym_key(spark)).select(*DOCUMENTS.names)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mix sources to their target weights; one row per document, or run of its words, in each pass."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENTS.names)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all tokens in as few training sequences as possible; returns their ids with their places."""
    return runs.training_sequences(docs)


STAGES = [
    ("select quality", select_quality),
    ("drop near copies", drop_near_copies),
    ("hide personal data", hide_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``, each on the written result of the one before."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
