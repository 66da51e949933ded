"""Shards that all carry the corpus's mixture of sources and keep equal texts together.

Rows are shuffled by a seeded hash inside each source and ranked. Sorting the
whole corpus by *fractional* rank interleaves the sources in proportion, so
cuts of that order hold every source in its corpus share.

Texts that occur more than once get a shard first, all their rows in one. The
other rows then fill the shards up: the fractional rank of a source runs slower
through shards that already hold many of its rows, so that the mixture comes
out even. All orders are numbered from range-sorted partitions, so a source or
a text with any share of the rows is spread over many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.numbering import number_rows
from shelfwise.sources.workspace import materialize

LARGE = 64  # a group is large from this fraction of a shard on, so a shard has room for no more than this many
_HASHES = 1 << 30


def _numbers(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def _interval(ends: Column, place: Column) -> Column:
    """Number, from 0, of the interval ``(end before, end]`` that holds ``place``."""
    return F.least(F.size(F.filter(ends, lambda end: end < place)), F.size(ends) - 1)


def _homes(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """``rows`` with ``home``: the shard for all rows of a text that occurs more than once, else null.

    The few large groups are placed largest first, each where most room is
    left. Small ones follow by hash, in proportion to the room then left. A group
    that fits nowhere has no home.
    """
    spark = rows.sparkSession
    groups = materialize(rows.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1"), "equal-texts")
    is_large = F.col("n") * LARGE > max(sizes)
    room, homes = list(sizes), {}
    for group in groups.where(is_large).orderBy(F.desc("n"), "text_key").toLocalIterator():
        shard = max(range(len(room)), key=room.__getitem__)
        fits = group["n"] <= room[shard]
        homes[group["text_key"]] = shard if fits else -1
        room[shard] -= group["n"] if fits else 0
    large = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(homes)), "map<string,int>"))
                                  .alias("text_key", "home"))
    ends = [end * _HASHES // max(1, sum(room)) for end in accumulate(room)]
    small = groups.where(~is_large).select("text_key", _interval(
        _numbers(ends), F.pmod(F.xxhash64("text_key"), F.lit(_HASHES)) + 1).alias("home"))
    # Rows of large groups meet their home by broadcast; no other text has many rows.
    found = rows.join(F.broadcast(large), "text_key", "left")
    rest = found.where("home IS NULL").drop("home").join(small, "text_key", "left")
    return (found.where("home IS NOT NULL").unionByName(rest)
            .withColumn("home", F.when(F.col("home") >= 0, F.col("home"))).drop("text_key"))


def interleave(docs: DataFrame, n_shards: int, seed: int = 11,
               keep: Sequence[str] | None = None) -> DataFrame:
    """Deal ``docs`` into shards ``0 .. n_shards - 1`` of equal row counts.

    Returns the columns ``keep`` (default: all) with ``shard`` and ``slot``,
    the row's gapless place in its shard from 0; columns of these names in the
    input are replaced. Row counts of shards differ by one at most, and so do
    the counts of each source, apart from rounding and from groups of equal
    texts that outweigh a source's share.

    Rows with equal texts share a shard, whatever their source. Only a group
    that is larger than the room in any shard is dealt like other rows. Null
    sources form one source of their own, a null text counts as empty, repeated
    rows are all kept, and an empty table gives no rows.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("shard", "slot")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("source").alias("stratum"),
        F.md5(text).alias("text_key"), F.xxhash64(F.lit(seed), text).alias("shuffle"), F.col("doc_id").alias("tie"))
    total = docs.count()
    firsts = [-(-i * total // n_shards) for i in range(n_shards + 1)]
    sizes = [b - a for a, b in zip(firsts, firsts[1:])]
    columns = ["row", "stratum", "shuffle", "tie"]
    placed = materialize(_homes(rows, sizes), "homes")

    # Where small groups overfill a shard after all, the last rows leave it again.
    grouped = placed.where("home IS NOT NULL")
    loads = dict(grouped.groupBy("home").count().collect())
    before = _numbers([0, *accumulate(loads.get(i, 0) for i in range(n_shards))])
    homed = number_rows(grouped, [F.col("home"), F.col("shuffle"), F.col("tie")], "place").withColumn(
        "slot", F.col("place") - 1 - F.get(before, F.col("home")))
    fits = F.col("slot") < F.get(_numbers(sizes), F.col("home"))
    held = homed.where(fits)
    loose = placed.where("home IS NULL").select(*columns).unionByName(homed.where(~fits).select(*columns))

    ranked = number_rows(loose, [F.col("stratum").asc_nulls_last(), F.col("shuffle"), F.col("tie")], "place")
    counts = ranked.groupBy("stratum").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    taken = (held.groupBy("stratum", "home").agg(F.count("*").alias("n")).groupBy(F.col("stratum").alias("of"))
             .agg(F.map_from_entries(F.collect_list(F.struct("home", "n"))).alias("by_shard"), F.sum("n").alias("held")))
    share = (F.col("size") + F.coalesce("held", F.lit(0))) / n_shards
    shards = F.sequence(F.lit(0), F.lit(n_shards - 1))
    room = F.transform(shards, lambda i: F.greatest(F.lit(0.0), share - F.coalesce(F.col("by_shard")[i], F.lit(0))))
    ends = F.transform(shards, lambda i: F.aggregate(F.slice("room", 1, i + 1), F.lit(0.0), lambda a, b: a + b))
    strata = (counts.join(taken, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("room", room)
              .withColumn("ends", ends).withColumn("scale", F.col("size") / F.element_at("ends", -1))
              .select(F.col("stratum").alias("of"), "first", "room",
                      F.transform("ends", lambda end: end * F.col("scale")).alias("ends"), "scale"))
    strata = materialize(strata, "strata")  # its size is known then, so Spark broadcasts it unless it is large
    rank = F.col("place") - F.col("first") + 0.5
    at = _interval(F.col("ends"), rank)
    fraction = at + 1 - (F.get("ends", at) - rank) / (F.get("room", at) * F.col("scale"))
    spread = (ranked.join(strata, F.col("stratum").eqNullSafe(F.col("of")))
              .select("row", "place", fraction.alias("fraction")))
    dealt = number_rows(spread, [F.col("fraction"), F.col("place")], "spot")

    full = [min(loads.get(i, 0), size) for i, size in enumerate(sizes)]
    free = list(accumulate(size - used for size, used in zip(sizes, full)))
    shard = _interval(_numbers(free), F.col("spot"))
    filled = dealt.withColumn("shard", shard).withColumn(
        "slot", F.col("spot") - 1 - F.get(_numbers([0, *free]), F.col("shard")) + F.get(_numbers(full), F.col("shard")))
    return (held.withColumnRenamed("home", "shard").select("row", "shard", "slot")
            .unionByName(filled.select("row", "shard", "slot"))
            .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))
