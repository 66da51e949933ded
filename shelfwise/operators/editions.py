"""Editions of one work: books that share an author and have nearly the same title.

Equal titles of an author are compared once, whatever the number of books that
carry them. Different ones meet only if they share a rare trigram and have
fitting sizes, which no pair at the wanted similarity can avoid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as X
from shelfwise.operators.components import connected_components
from shelfwise.operators.search import prefix_tokens
from shelfwise.sources.workspace import materialize

ALIKE_TENTHS = 7


def _pieces(title: str) -> Column:
    return F.array_sort(X.trigrams(F.col(title))).alias("pieces")


def _size_class(n: Column) -> Column:
    """Sizes of sets in classes so wide that alike sets are in one or in neighbouring ones."""
    return F.floor(F.log(n) / math.log(10 / ALIKE_TENTHS)).cast("int")


def _alike_titles(titles: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of titles (``id``, ``author_volume``, ``title``) that are similar enough.

    Only titles that share their author and volume with another one are cut into trigrams.
    """
    several = titles.groupBy("author_volume").agg(F.count("*").alias("n")).where("n > 1")
    titles = materialize(titles.join(several, "author_volume", "left_semi").select(
        F.monotonically_increasing_id().alias("no"), "id", "author_volume", _pieces("title")), "titles-to-compare")
    freq = titles.select(F.explode("pieces").alias("tri")).groupBy("tri").agg(F.count("*").alias("df"))
    # A hash stands for author, volume and trigram: what it mixes up is told apart below.
    tokens = materialize(prefix_tokens(titles, "no", "pieces", freq, ALIKE_TENTHS).join(titles.select("no", "author_volume"), "no")
                         .select("no", F.xxhash64("author_volume", "tri").alias("key"), "_pos", "_n"), "title-prefixes")
    # Sets of n and m trigrams that are alike share at least 7 (n + m) / 17. A trigram at a place
    # in the smaller set leaves room for that only up to a certain m.
    larger = F.expr(f"({10 + ALIKE_TENTHS} * (_n - _pos) - {ALIKE_TENTHS} * _n) div {ALIKE_TENTHS}")
    left = tokens.where(larger >= F.col("_n")).select(
        "key", F.col("no").alias("a"), F.col("_pos").alias("i"), F.col("_n").alias("n"), larger.alias("up_to"),
        F.explode(F.sequence(_size_class(F.col("_n")), _size_class(larger))).alias("sizes"))
    right = tokens.select("key", F.col("no").alias("b"), F.col("_pos").alias("j"), F.col("_n").alias("m"),
                          _size_class(F.col("_n")).alias("sizes"))
    need = F.expr(f"({ALIKE_TENTHS} * (n + m) + {9 + ALIKE_TENTHS}) div {10 + ALIKE_TENTHS}")
    met = (left.join(right, ["key", "sizes"]).where("m BETWEEN n AND up_to")
           .where((F.col("n") < F.col("m")) | (F.col("a") < F.col("b")))
           .where((F.col("i") <= F.col("n") - need) & (F.col("j") <= F.col("m") - need))
           .select("a", "b").distinct())
    whole = titles.select("no", "id", "author_volume", "pieces")
    both = (met.join(whole.toDF("a", "id_a", "group_a", "of_a"), "a").join(whole.toDF("b", "id_b", "group_b", "of_b"), "b")
            .where("group_a = group_b"))
    shared = X.shared_count(F.col("of_a"), F.col("of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.where(X.passes_threshold(shared, union, ALIKE_TENTHS)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def group_editions(books: DataFrame) -> DataFrame:
    """``isbn``, ``work_id`` (the smallest ISBN of its work) and ``editions``, the number of books in the work.

    Two books are linked if they share an author, ignoring case, their titles
    have a trigram similarity of at least 0.7, and these hold the same runs of
    digits, so that volumes of a series stay apart. Linked books, directly or
    through others, are one work. Missing authors link nothing, nor do titles without letters and digits.
    """
    volume = F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit("[0-9]+"), F.lit(0))
    carried = (books.select("isbn", volume.alias("volume"), "title", _pieces("title"),
                            F.explode("authors").alias("author"))
               .where("author IS NOT NULL AND size(pieces) > 0")
               .withColumn("author_volume", F.md5(F.to_json(F.struct(X.fold_case(F.col("author")), "volume")))))
    # Ids of titles sort after those of books, so the smallest id of a component is an ISBN.
    title_id = F.concat(F.lit("title "), F.md5(F.to_json(F.struct("author_volume", "pieces"))))
    carried = materialize(carried.select(F.concat(F.lit("book "), "isbn").alias("book"), title_id.alias("id"),
                                         "author_volume", "title"), "carried-titles")
    titles = materialize(carried.groupBy("id").agg(F.first("author_volume").alias("author_volume"), F.first("title").alias("title"),
                                                   F.count("*").alias("carriers")), "titles")
    alike = materialize(_alike_titles(titles.select("id", "author_volume", "title")), "alike-titles")
    # A title that only one book carries and that is like no other links nothing.
    linking = titles.where("carriers > 1").select("id").union(alike.select("a")).union(alike.select("b"))
    found = connected_components(carried.join(linking, "id", "left_semi").select(F.col("book").alias("a"), F.col("id").alias("b"))
                                 .union(alike))
    works = found.where(F.col("id").startswith("book ")).select(
        F.substr("id", F.lit(6)).alias("isbn"), F.substr("root", F.lit(6)).alias("work_id"))
    placed = materialize(books.select("isbn").join(works, "isbn", "left")
                         .select("isbn", F.coalesce("work_id", "isbn").alias("work_id")), "works")
    sizes = materialize(placed.groupBy("work_id").agg(F.count("*").alias("editions")), "work-sizes")
    return placed.join(sizes, "work_id").select("isbn", "work_id", "editions")
