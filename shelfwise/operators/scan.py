"""Running totals, minima and last-seen values over an ordered column, without one hot task.

A running sum over ``seq`` for a whole table, or for one key that holds a
large share of the rows, would put every row through a single window task.
Instead rows are cut into ranges of the order column that hold about equally
many rows, whatever gaps the column has. Each range computes its
local running values with a window; a per-range summary (one row per key and
range) gives the carry from earlier ranges with a small window; the carry is
joined back. Every window partition is bounded by one range of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range"


def range_cuts(df: DataFrame, order: str, n_ranges: int | None = None) -> list[float]:
    """Values of ``order`` that cut ``df`` into ranges of about equally many rows."""
    if n_ranges is None:
        n_ranges = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) * 16)
    shares = [i / n_ranges for i in range(1, n_ranges)]
    return sorted(set(df.approxQuantile(order, shares, 0.25 / n_ranges)))


def with_range(df: DataFrame, order: str, cuts: Sequence[float]) -> DataFrame:
    """Add the number of the range that each row's ``order`` falls into; nulls have one of their own."""
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0.0))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol=BUCKET, handleInvalid="keep").transform(df)


def ordered_scan(df: DataFrame, order: str, *, keys: tuple[str, ...] = (),
                 sums: dict[str, Column] | None = None,
                 lasts: dict[str, Column] | None = None,
                 mins: dict[str, Column] | None = None,
                 inclusive: bool = True, cuts: Sequence[float] | None = None) -> DataFrame:
    """Add running sums, last non-null values and minima over ``order`` within ``keys``.

    ``sums`` maps a new column name to a numeric expression; ``lasts`` maps a
    new column name to an expression whose latest non-null value (by
    ``order``) is wanted; ``mins`` maps one to an expression whose least value
    is wanted. With ``inclusive`` the current row counts, else only
    strictly earlier rows. ``order`` must be unique within ``keys`` and
    integral. Several scans of the same rows can share their
    ``range_cuts``.
    """
    sums = sums or {}
    lasts = lasts or {}
    mins = mins or {}
    ranged = with_range(df, order, range_cuts(df, order) if cuts is None else cuts)
    vals = {f"_s_{n}": c for n, c in sums.items()}
    vals.update({f"_l_{n}": c for n, c in lasts.items()})
    vals.update({f"_m_{n}": c for n, c in mins.items()})
    ranged = ranged.select("*", *[c.alias(n) for n, c in vals.items()])

    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    d = ranged.select("*",
                      *[F.sum(f"_s_{n}").over(local).alias(f"_ls_{n}") for n in sums],
                      *[F.last(f"_l_{n}", ignorenulls=True).over(local).alias(f"_ll_{n}") for n in lasts],
                      *[F.min(f"_m_{n}").over(local).alias(f"_lm_{n}") for n in mins])

    summary = ranged.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_s_{n}").alias(f"_ts_{n}") for n in sums],
        *[F.max_by(f"_l_{n}", F.when(F.col(f"_l_{n}").isNotNull(), F.col(order))).alias(f"_tl_{n}")
          for n in lasts],
        *[F.min(f"_m_{n}").alias(f"_tm_{n}") for n in mins])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, BUCKET,
        *[F.sum(f"_ts_{n}").over(before).alias(f"_cs_{n}") for n in sums],
        *[F.last(f"_tl_{n}", ignorenulls=True).over(before).alias(f"_cl_{n}") for n in lasts],
        *[F.min(f"_tm_{n}").over(before).alias(f"_cm_{n}") for n in mins])

    carry = carry.select(*[F.col(k).alias(f"_ck_{k}") for k in keys], F.col(BUCKET).alias("_cb"),
                         *[c for c in carry.columns if c not in keys and c != BUCKET])
    cond = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys] + [F.col(BUCKET) == F.col("_cb")]
    out = d.join(carry, cond, "left")
    result = [F.col(c) for c in df.columns]
    result += [(F.coalesce(F.col(f"_cs_{n}"), F.lit(0)) + F.coalesce(F.col(f"_ls_{n}"), F.lit(0))).alias(n)
               for n in sums]
    result += [F.coalesce(F.col(f"_ll_{n}"), F.col(f"_cl_{n}")).alias(n) for n in lasts]
    result += [F.least(f"_lm_{n}", f"_cm_{n}").alias(n) for n in mins]
    return out.select(*result)
