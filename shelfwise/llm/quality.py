"""Select documents by graded quality.

Raters' verdicts are read as three grades: 0 for junk, 1 for readable text that
is toxic, 2 for clean text. A document is kept if it is likelier than not to be
better than junk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.ordinal import OrdinalModel, fit_ordinal, with_grades

JUNK, TOXIC, CLEAN = 0, 1, 2
KEEP_FROM = 0.5


def quality_grades(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade`` from the labels ``quality`` and ``toxic``; without a quality, null."""
    grade = (F.when(F.col("quality").isNull(), None).when(F.col("quality") == 0, JUNK)
             .when(F.col("toxic") == 1, TOXIC).otherwise(CLEAN))
    return labels.select("doc_id", grade.alias("grade"))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> OrdinalModel:
    return fit_ordinal(docs, quality_grades(labels), max_rows=max_rows)


def grade_quality(docs: DataFrame, model: OrdinalModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``expected_grade``, ``usable`` (the chance of a grade above junk) and ``keep``.

    All rows and other columns are kept; a null text counts as empty.
    """
    graded = with_grades(docs.drop("keep"), model, "expected_grade", "usable", JUNK)
    return graded.withColumn("keep", F.col("usable") >= keep_from)
