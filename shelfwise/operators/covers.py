"""Cover images: one per ISBN string, stored as a table ``(isbn, content_type, content, stored_at)``.

A cover's file path is derived from the lower-case hex MD5 of its ISBN:
``h[0:2]/h[2:4]/<isbn>.jpg``. Keeping the path as a column (rather than
partitioning files by 65,536 directories) keeps writes large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators.common import first_per

COVER_COLUMNS = ["isbn", "content_type", "content", "stored_at"]


def cover_path(isbn: Column) -> Column:
    h = F.md5(isbn)
    return F.concat(F.substring(h, 1, 2), F.lit("/"), F.substring(h, 3, 2), F.lit("/"), isbn, F.lit(".jpg"))


def upload_reason(content: Column, content_type: Column) -> Column:
    """Why an upload is refused: empty, no_type or bad_type; null when accepted."""
    return (F.when(F.length(content) == 0, F.lit("empty"))
             .when(content_type.isNull(), F.lit("no_type"))
             .when(~content_type.isin(*S.IMAGE_TYPES), F.lit("bad_type")))


def replace_covers(covers: DataFrame, new: DataFrame) -> DataFrame:
    """Covers with ``new`` rows (one per isbn) replacing any stored cover of the same ISBN."""
    kept = covers.join(new.select("isbn"), "isbn", "left_anti")
    return kept.select(*COVER_COLUMNS).unionByName(new.select(*COVER_COLUMNS))


def ingest_covers(covers: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store accepted uploads ``(seq, ts, isbn, content_type, content)``; latest per ISBN wins.

    Returns the new covers table and the rejects ``(seq, isbn, reason)``.
    """
    checked = uploads.withColumn("reason", upload_reason(F.col("content"), F.col("content_type")))
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "isbn", "reason")
    # The latest upload is found without its bytes, which are fetched once it is known.
    latest = first_per(checked.where(F.col("reason").isNull()).select("isbn", "seq"), ["isbn"], [F.col("seq").desc()])
    new = uploads.join(latest, ["isbn", "seq"]).select("isbn", "content_type", "content", F.col("ts").alias("stored_at"))
    return replace_covers(covers, new), rejects


def cover_manifest(*isbn_columns: DataFrame) -> DataFrame:
    """Hashed path of every distinct ISBN string among the given one-column frames."""
    isbns = None
    for df in isbn_columns:
        one = df.select(F.col(df.columns[0]).alias("isbn"))
        isbns = one if isbns is None else isbns.union(one)
    return isbns.distinct().select("isbn", cover_path(F.col("isbn")).alias("path"))


def lookup_covers(books: DataFrame, covers: DataFrame) -> DataFrame:
    """Cover of each book, or ``found`` false; a stored null type reads as octet-stream."""
    c = covers.select("isbn", F.lit(True).alias("_found"), "content_type", "content")
    return books.select("isbn").join(c, "isbn", "left").select(
        "isbn", F.coalesce("_found", F.lit(False)).alias("found"),
        F.when(F.col("_found"), F.coalesce("content_type", F.lit("application/octet-stream")))
         .alias("content_type"),
        "content")


def copy_covers(covers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Copy covers along ``(seq, ts, invalid_isbn, new_isbn)``; the latest mapping with a
    source cover wins per new ISBN, overwriting. Source covers stay."""
    source = covers.select(F.col("isbn").alias("invalid_isbn"), "content_type", "content")
    with_cover = mapping.join(source.select("invalid_isbn"), "invalid_isbn", "left_semi")
    copies = first_per(with_cover, ["new_isbn"], [F.col("seq").desc()])
    new = copies.join(source, "invalid_isbn").select(F.col("new_isbn").alias("isbn"), "content_type", "content",
                        F.col("ts").alias("stored_at"))
    return replace_covers(covers, new)


def delete_covers(covers: DataFrame, isbns: DataFrame) -> DataFrame:
    """Covers whose ISBN is not listed (column ``isbn``); missing covers are no error."""
    return covers.join(isbns.select("isbn").distinct(), "isbn", "left_anti")


def orphan_covers(covers: DataFrame, books: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Covers of no book and no quarantine row, with their size in bytes."""
    q = quarantine.select(F.col("invalid_isbn").alias("isbn"))
    return (covers.join(books.select("isbn"), "isbn", "left_anti").join(q, "isbn", "left_anti")
            .select("isbn", "content_type", F.length("content").cast("long").alias("size")))
