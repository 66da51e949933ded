"""Nearest vectors by inner product, through an index of binary codes.

Learned rotations turn each vector into a binary code whose Hamming distance
follows the angle between vectors. Codes are split into substrings, each with an
index from its values to rows. Two codes within radius ``r`` differ by at most
``r / substrings`` in one of them, so probing every index for the values that
near finds every code within the radius. Those rows are then ranked by their
exact inner products.

Queries and rows meet block by block: each task indexes one block of rows and
probes it for one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.common import top_per
from shelfwise.sources.workspace import materialize

ROTATIONS = 4
SAMPLE_ROWS = 5000
SAMPLE_QUERIES = 500
#: Share of the sample's true neighbours that the learned radius takes in.
WITHIN = 0.99
ROW_BLOCK = 4096
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class CodeIndex:
    """Rotations, code radius and the length that vectors are padded to."""

    planes: np.ndarray  # (dimensions + 1, bits)
    radius: int
    longest: float

    def codes(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as bytes, one byte to a substring.

        Rows get one more dimension that brings all to the same length, queries
        a zero there: the smallest angle is then the largest inner product.
        """
        lengths = np.linalg.norm(vectors, axis=1)
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest ** 2 - lengths ** 2, 0))
        return np.packbits(np.column_stack([vectors, rest]) @ self.planes > 0, axis=1)


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left[:, None, :] ^ right[None, :, :]).sum(axis=2, dtype=np.int32)


def learn_index(vectors: DataFrame, k: int, rotations: int = ROTATIONS, seed: int = 5) -> CodeIndex:
    """Fit rotations and radius on at most ``SAMPLE_ROWS`` distinct vectors.

    Each rotation starts at random and is turned, step by step, to where the
    sample lies closest to its own signs. The radius is where the ``k`` nearest
    of sample queries lie; in a larger table the nearest are only nearer.
    """
    longest = vectors.agg(F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))).first()[0]
    rows = vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    sample = np.stack(rows.to_numpy()).astype(np.float64)
    rest = np.sqrt(np.maximum(longest ** 2 - (sample ** 2).sum(axis=1), 0))
    padded = np.column_stack([sample, rest])
    rng = np.random.default_rng(seed)
    planes = []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(padded.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(padded.T @ np.sign(padded @ turn))
            turn = left @ right
        planes.append(turn)
    index = CodeIndex(np.hstack(planes), 0, longest)
    own = sample[:SAMPLE_QUERIES]
    products = own @ sample.T
    products[np.arange(len(own)), np.arange(len(own))] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :k]
    apart = np.take_along_axis(_distances(index.codes(own, True), index.codes(sample)), nearest, axis=1)
    few = len(sample) <= k + 1
    radius = index.planes.shape[1] if few else int(np.quantile(apart, WITHIN)) + 1
    return CodeIndex(index.planes, radius, longest)


class _Block:
    """The codes of one block of rows, indexed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, codes: np.ndarray, radius: int, least: int) -> np.ndarray:
        """For each query code, which rows lie within ``radius``.

        Where fewer than ``least`` do, the radius grows until it holds so many.
        """
        near = radius // len(self.tables)
        found = np.zeros((len(codes), len(self.codes)), bool)
        for (values, rows), own in zip(self.tables, codes.T):
            probed = np.bitwise_count(own[:, None] ^ values) <= near
            found |= probed[:, rows]
            if found.all():
                break
        words = self.codes.shape[1] // 8 * 8
        apart = np.zeros(found.shape, np.uint16)
        for at in range(0, words, 8):
            one, other = (np.ascontiguousarray(c[:, at:at + 8]).view(np.uint64)[:, 0] for c in (codes, self.codes))
            apart += np.bitwise_count(one[:, None] ^ other)
        for at in range(words, self.codes.shape[1]):
            apart += np.bitwise_count(codes[:, at, None] ^ self.codes[:, at])
        found &= apart <= radius
        few = found.sum(axis=1) < least
        if few.any():
            nth = min(least, apart.shape[1]) - 1
            found[few] = apart[few] <= np.partition(apart[few], nth, axis=1)[:, nth, None]
        return found


def _nearest_in_block(index: CodeIndex, k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    rows = rows.sort_values("first_id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    block, ids = _Block(index.codes(vectors)), rows["ids"].to_numpy()
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries.iloc[at:at + QUERIES_AT_ONCE]
        own = np.stack(part["asked"].to_numpy()).astype(np.float64)
        products = np.where(block.within(index.codes(own, True), index.radius, k), own @ vectors.T, -np.inf)
        top = np.argsort(-products, axis=1, kind="stable")[:, :k]
        of, place = np.nonzero(np.isfinite(np.take_along_axis(products, top, axis=1)))
        hit = top[of, place]
        yield pd.DataFrame({"query_key": part["query_key"].to_numpy()[of],
                            "score": (own[of] * vectors[hit]).sum(axis=1), "ids": ids[hit]})


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query row, but for itself.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller ``vec_id``. Vectors that aren't ``usable``, have no id
    or another length than most take no part. A query has fewer than ``k`` rows
    only if there are no more.

    Equal vectors are searched once: a row is one distinct vector with its
    ``k + 1`` smallest ids, more of which no result can hold.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common["n"])
    some = top_per(rows.select("vec_id", "vector"), ["vector"], [F.col("vec_id")], k + 1, "_nth")
    distinct = materialize(some.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
                           .withColumn("first_id", F.col("ids")[0]), "vectors")
    index = learn_index(distinct, k)

    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    keyed = materialize(asking.join(distinct.select("vector", "first_id"), "vector")
                        .select("query_id", "first_id").distinct(), "queries")
    queries = (distinct.join(keyed.select("first_id"), "first_id", "left_semi")
               .select(F.col("first_id").alias("query_key"), F.col("vector").alias("asked")))
    row_blocks = -(-distinct.count() // ROW_BLOCK)
    query_blocks = max(1, -(-keyed.count() // QUERY_BLOCK))
    row_block = F.pmod(F.xxhash64("first_id"), F.lit(row_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("query_key"), F.lit(query_blocks)).cast("int")
    left = queries.select("*", query_block.alias("q"),
                          F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("r"))
    right = distinct.select("*", row_block.alias("r"),
                            F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [] if queries.empty or rows.empty else list(_nearest_in_block(index, k + 1, queries, rows))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_key", "score", "ids"])

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(
        search, "query_key long, score double, ids array<long>")
    best = top_per(found, ["query_key"], [F.desc("score"), F.col("ids")[0]], k + 1, "_nth")
    # Distinct vectors with equal products: their ids compete with each other, so sort them all together.
    hits = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("vec_id")))
    lists = best.groupBy("query_key").agg(F.sort_array(F.flatten(F.collect_list(hits))).alias("hits"))
    answers = keyed.join(lists, F.col("first_id") == F.col("query_key"))
    others = F.slice(F.filter("hits", lambda h: h.vec_id != F.col("query_id")), 1, k)
    return (answers.select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id",
                    (-F.col("hit.far")).alias("score")))
