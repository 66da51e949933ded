"""Read and write catalog tables with their declared schemas.

A table lives in ``<folder>/<name>.parquet`` (a Parquet file or a folder of
Parquet parts). Every read passes an explicit schema, so nothing is inferred
and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    schema = schema or S.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


@dataclass(frozen=True)
class Catalog:
    """The seven catalog tables plus covers, as DataFrames."""

    sources: DataFrame
    books: DataFrame
    barcodes: DataFrame
    quarantine: DataFrame
    quarantine_barcodes: DataFrame
    crawl_jobs: DataFrame
    crawl_job_errors: DataFrame
    covers: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {f.name: getattr(self, f.name) for f in fields(self)}
        return {k: v for k, v in out.items() if v is not None}


def authors_list(col: Column) -> Column:
    """Authors as a list: a JSON text column is decoded, NULL becomes []."""
    return F.coalesce(col, F.array().cast(S.AUTHORS))


def load_catalog(spark: SparkSession, folder: str, with_covers: bool = True) -> Catalog:
    """Scan the catalog tables of ``folder`` with their declared schemas.

    A null ``authors`` list reads as an empty list; author order is kept.
    """
    books = read_table(spark, folder, "books")
    books = books.withColumn("authors", authors_list(F.col("authors")))
    quarantine = read_table(spark, folder, "quarantine")
    quarantine = quarantine.withColumn("authors", authors_list(F.col("authors")))
    return Catalog(
        sources=read_table(spark, folder, "sources"),
        books=books,
        barcodes=read_table(spark, folder, "barcodes"),
        quarantine=quarantine,
        quarantine_barcodes=read_table(spark, folder, "quarantine_barcodes"),
        crawl_jobs=read_table(spark, folder, "crawl_jobs"),
        crawl_job_errors=read_table(spark, folder, "crawl_job_errors"),
        covers=read_table(spark, folder, "covers") if with_covers else None,
    )


def authors_json(col: Column) -> Column:
    """Compact JSON array text of an author list; null or empty gives ``[]``.

    ``to_json`` writes non-ASCII characters raw and escapes quote, backslash
    and control characters, which is the flat-file encoding we want.
    """
    return F.to_json(F.coalesce(col, F.array().cast(S.AUTHORS)))


def export_books(books: DataFrame) -> DataFrame:
    """Flatten books for targets without list columns (authors as JSON text)."""
    return books.select("isbn", "title", authors_json(F.col("authors")).alias("authors_json"),
                        "url", "source_name")


def export_catalog(books: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write books in bulk to ``path`` in format ``fmt`` and return the flat rows."""
    flat = export_books(books)
    writer = flat.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.save(path)
    return flat


FLAT_BOOKS = "isbn string, title string, authors_json string, url string, source_name string"


def import_books(flat: DataFrame) -> DataFrame:
    """Books from their flat form: authors as a list again, empty where the text is null."""
    authors = F.coalesce(F.from_json("authors_json", S.AUTHORS), F.array().cast(S.AUTHORS))
    return flat.select("isbn", "title", authors.alias("authors"), "url", "source_name")


IMAGE_EXTENSIONS = {"jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif",
                    "webp": "image/webp"}


def cover_uploads_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Cover uploads from a folder of image files named ``<isbn>.<extension>``.

    Uses Spark's ``binaryFile`` source. The declared type comes from the
    extension (null when unknown), ``ts`` is the file's modification time and
    ``seq`` its microseconds, so a later file wins. Spark skips empty files and
    names starting with a dot, so empty uploads must come through a table.
    """
    files = spark.read.format("binaryFile").load(folder)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)\z", 1))
    mapping = F.create_map(*[F.lit(x) for kv in IMAGE_EXTENSIONS.items() for x in kv])
    return files.select(
        F.unix_micros("modificationTime").alias("seq"), F.col("modificationTime").alias("ts"),
        F.regexp_replace(name, r"\.[^.]*\z", "").alias("isbn"),
        F.element_at(mapping, ext).alias("content_type"), "content")
