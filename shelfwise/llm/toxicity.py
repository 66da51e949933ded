"""Grade how toxic documents are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.ordinal import OrdinalModel, fit_ordinal, with_grades

TOXIC_FROM = 0.5


def learn_toxicity(docs: DataFrame, severities: DataFrame, max_rows: int = 6000) -> OrdinalModel:
    """Learn from ``severities`` (``doc_id``, ``grade``): 0 is harmless, higher is worse."""
    return fit_ordinal(docs, severities, max_rows=max_rows)


def grade_toxicity(docs: DataFrame, model: OrdinalModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Add ``severity`` (expected grade), ``toxicity`` (the chance of any grade above 0) and ``toxic``.

    All rows and other columns are kept; a null text counts as empty.
    """
    graded = with_grades(docs.drop("toxic"), model, "severity", "toxicity", 0)
    return graded.withColumn("toxic", F.col("toxicity") >= toxic_from)
