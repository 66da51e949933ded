"""Number rows 1..n in a global order without sending every row through one task.

The rows are range-partitioned and sorted by Spark; ``monotonically_increasing_id``
then encodes (partition, row-in-partition). The sorted rows are written once
and read back so both uses below see the same ids; per-partition counts (one
row per partition) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.workspace import materialize

_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (which must be total)."""
    sorted_rows = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()),
                              "numbered")
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    tagged = sorted_rows.withColumn("_part", part).withColumn("_local", local)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))
