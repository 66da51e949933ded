"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas as S


def first_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group by ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle: a hot key contributes one row per input partition,
    not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
            rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def in_order(sort: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort columns from pairs of a name and whether it ascends.

    Nulls come last in an ascending column and first in a descending one.
    """
    return [F.col(name).asc_nulls_last() if up else F.col(name).desc_nulls_first() for name, up in sort]


def priority_of(sources: DataFrame) -> DataFrame:
    """``(source_name, priority)`` for exact, case-sensitive source names."""
    return sources.select(F.col("name").alias("source_name"),
                          F.col("priority").cast("int").alias("priority"))


def with_priority(df: DataFrame, sources: DataFrame, col: str = "source_name") -> DataFrame:
    """Attach the source priority; unknown sources rank last (32767)."""
    pr = priority_of(sources).withColumnRenamed("source_name", "_pr_name")
    return (df.join(pr, df[col] == pr["_pr_name"], "left").drop("_pr_name")
            .withColumn("priority", F.coalesce(F.col("priority"), F.lit(S.UNKNOWN_PRIORITY))))


def known_sources(df: DataFrame, sources: DataFrame, col: str = "source_name") -> DataFrame:
    return df.join(sources.select(F.col("name").alias(col)), col, "left_semi")


def unknown_sources(df: DataFrame, sources: DataFrame, col: str = "source_name") -> DataFrame:
    names = sources.select(F.col("name").alias("_src_name"))
    return df.join(names, df[col] == names["_src_name"], "left_anti")


def distinct_barcodes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``barcodes`` into one row per distinct (keys..., value, type)."""
    return (df.select(*keys, F.explode("barcodes").alias("_bc"))
            .select(*keys, F.col("_bc.value").alias("value"), F.col("_bc.type").alias("type"))
            .dropDuplicates([*keys, "value", "type"]))
