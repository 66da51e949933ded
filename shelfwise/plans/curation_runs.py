"""Curation and cover jobs: quarantine review, approvals, admin edits, cascades, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators import covers as C
from shelfwise.operators import curation as U
from shelfwise.plans.inputs import search_args, sources
from shelfwise.sources.tables import FLAT_BOOKS, import_books, load_catalog, read_table, table_path, write_table
from shelfwise.sources.tables import export_catalog as export
from shelfwise.sources.workspace import run_folder


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _edits(spark: SparkSession, tables_dir: str, action: str | None = None) -> DataFrame:
    e = _t(spark, tables_dir, "book_edits")
    return e if action is None else e.where(F.col("action") == action)


def _read_back(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.schema(S.TABLES[name]).parquet(table_path(out, name))


def pending_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.pending_quarantine(_t(spark, tables_dir, "quarantine"))


def quarantine_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.quarantine_backlog(_t(spark, tables_dir, "quarantine"))


def suggest_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected ISBNs to approve for pending quarantine rows."""
    return U.suggest_corrections(_t(spark, tables_dir, "quarantine"), _t(spark, tables_dir, "books"))


def approve_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply approved corrections; writes books, barcodes, quarantine, its barcodes and covers."""
    out = run_folder(spark, "approve_corrections")
    a = U.approve_corrections(_t(spark, tables_dir, "corrections"), _t(spark, tables_dir, "quarantine"),
                              _t(spark, tables_dir, "quarantine_barcodes"), _t(spark, tables_dir, "books"),
                              _t(spark, tables_dir, "barcodes"), _t(spark, tables_dir, "covers"),
                              sources(spark, tables_dir))
    for name, df in (("books", a.books), ("barcodes", a.barcodes), ("quarantine", a.quarantine),
                     ("quarantine_barcodes", a.quarantine_barcodes), ("covers", a.covers)):
        write_table(df, out, name)
    write_table(a.outcomes, out, "correction_outcomes")
    return spark.read.parquet(table_path(out, "correction_outcomes"))


def discard_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "discard_quarantine")
    outcomes, q, covers = U.discard_quarantine(search_args(spark, tables_dir, "discard"),
                                               _t(spark, tables_dir, "quarantine"), _t(spark, tables_dir, "covers"))
    write_table(q, out, "quarantine")
    write_table(covers, out, "covers")
    write_table(outcomes, out, "discard_outcomes")
    return spark.read.parquet(table_path(out, "discard_outcomes"))


def _apply(spark: SparkSession, tables_dir: str, action: str | None, job: str,
           tables: tuple[str, ...]) -> tuple[str, U.Edits]:
    out = run_folder(spark, job)
    e = U.apply_edits(_edits(spark, tables_dir, action), _t(spark, tables_dir, "books"),
                      _t(spark, tables_dir, "barcodes"), _t(spark, tables_dir, "covers"),
                      _t(spark, tables_dir, "quarantine"), sources(spark, tables_dir))
    for name in tables:
        write_table(getattr(e, name), out, name)
    write_table(e.outcomes, out, "edit_outcomes")
    return out, e


def create_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = _apply(spark, tables_dir, "create", "create_books", ("books", "covers"))
    return spark.read.parquet(table_path(out, "edit_outcomes")).select("seq", "isbn", "outcome")


def update_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = _apply(spark, tables_dir, "update", "update_books", ("books", "barcodes", "covers"))
    return spark.read.parquet(table_path(out, "edit_outcomes")).select("seq", "isbn", "outcome")


def delete_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = _apply(spark, tables_dir, "delete", "delete_books",
                    ("books", "barcodes", "covers", "quarantine"))
    return spark.read.parquet(table_path(out, "edit_outcomes")).select("seq", "isbn", "outcome")


def apply_book_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admin request in seq order; returns the final books."""
    out, _ = _apply(spark, tables_dir, None, "apply_book_edits",
                    ("books", "barcodes", "covers", "quarantine"))
    return _read_back(spark, out, "books")


def cascade_deletes(spark: SparkSession, tables_dir: str, source: str = "stackline",
                    job_status: str = "CANCELLED") -> DataFrame:
    """Remove a source and every job of a status with their dependents; counts what remains."""
    out = run_folder(spark, "cascade_deletes")
    cat = load_catalog(spark, tables_dir, with_covers=False)
    removed_sources = cat.sources.where(F.col("name") == source).select("name")
    removed_jobs = cat.crawl_jobs.where(F.col("status") == job_status).select("id")
    res = U.cascade_deletes(cat.sources, cat.books, cat.barcodes, cat.quarantine, cat.quarantine_barcodes,
                            cat.crawl_jobs, cat.crawl_job_errors, removed_sources, removed_jobs)
    counts = []
    for name, df in res.tables().items():
        write_table(df, out, name)
        counts.append((name, _read_back(spark, out, name).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.check_constraints({name: read_table(spark, tables_dir, name) for name in U.REQUIRED})


def load_catalog_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the seven catalog tables with declared schemas; return the books."""
    return load_catalog(spark, tables_dir).books


def export_catalog(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write books with authors as JSON text to a flat target and return the rows written."""
    out = run_folder(spark, "export_catalog")
    export(_t(spark, tables_dir, "books"), f"{out}/books_export", fmt)
    return spark.read.format(fmt).load(f"{out}/books_export")


def import_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the books to a flat target and read them back from there."""
    flat = f"{run_folder(spark, 'import_catalog')}/books_export"
    export(_t(spark, tables_dir, "books"), flat)
    return import_books(spark.read.schema(FLAT_BOOKS).parquet(flat))


def ingest_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_covers")
    uploads = _edits(spark, tables_dir).where(F.col("content").isNotNull())
    covers, rejects = C.ingest_covers(_t(spark, tables_dir, "covers"), uploads)
    write_table(rejects, out, "cover_rejects")
    write_table(covers, out, "covers")
    return _read_back(spark, out, "covers")


def cover_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cover_manifest(_t(spark, tables_dir, "books").select("isbn"),
                            _t(spark, tables_dir, "quarantine").select("invalid_isbn"),
                            _t(spark, tables_dir, "covers").select("isbn"))


def lookup_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.lookup_covers(_t(spark, tables_dir, "books"), _t(spark, tables_dir, "covers"))


def copy_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covers after copying each approved correction's bad-ISBN cover to its new ISBN."""
    out = run_folder(spark, "copy_covers")
    a = U.approve_corrections(_t(spark, tables_dir, "corrections"), _t(spark, tables_dir, "quarantine"),
                              _t(spark, tables_dir, "quarantine_barcodes"), _t(spark, tables_dir, "books"),
                              _t(spark, tables_dir, "barcodes"), _t(spark, tables_dir, "covers"),
                              sources(spark, tables_dir))
    write_table(a.covers, out, "covers")
    return _read_back(spark, out, "covers")


def delete_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "delete_covers")
    covers = C.delete_covers(_t(spark, tables_dir, "covers"), _edits(spark, tables_dir, "delete").select("isbn"))
    write_table(covers, out, "covers")
    return _read_back(spark, out, "covers")


def orphan_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.orphan_covers(_t(spark, tables_dir, "covers"), _t(spark, tables_dir, "books"),
                           _t(spark, tables_dir, "quarantine"))


# DuckDB statements stating what some of these jobs return, over views named
# after the tables; the test suite compares the jobs with them.
PENDING_QUARANTINE_SQL = """
SELECT id, invalid_isbn, title, authors, url, source_name, created_at
FROM quarantine WHERE resolved_isbn IS NULL AND NOT deleted
"""

QUARANTINE_BACKLOG_SQL = """
SELECT source_name,
       count(*) FILTER (WHERE resolved_isbn IS NULL AND NOT deleted) AS pending,
       count(*) FILTER (WHERE resolved_isbn IS NOT NULL) AS resolved,
       count(*) FILTER (WHERE deleted) AS deleted,
       min(created_at) FILTER (WHERE resolved_isbn IS NULL AND NOT deleted) AS oldest_pending
FROM quarantine GROUP BY source_name
"""

COVER_MANIFEST_SQL = """
SELECT isbn, substr(md5(isbn), 1, 2) || '/' || substr(md5(isbn), 3, 2) || '/' || isbn || '.jpg' AS path
FROM (SELECT isbn FROM books UNION SELECT invalid_isbn FROM quarantine UNION SELECT isbn FROM covers)
"""

ORPHAN_COVERS_SQL = """
SELECT c.isbn, c.content_type, octet_length(c.content) AS size
FROM covers c
WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = c.isbn)
  AND NOT EXISTS (SELECT 1 FROM quarantine q WHERE q.invalid_isbn = c.isbn)
"""

LOOKUP_COVERS_SQL = """
SELECT b.isbn, c.isbn IS NOT NULL AS found,
       CASE WHEN c.isbn IS NOT NULL THEN coalesce(c.content_type, 'application/octet-stream') END AS content_type,
       c.content
FROM books b LEFT JOIN covers c ON c.isbn = b.isbn
"""

DELETE_COVERS_SQL = """
SELECT * FROM covers c
WHERE NOT EXISTS (SELECT 1 FROM book_edits e WHERE e.action = 'delete' AND e.isbn = c.isbn)
"""

CASCADE_DELETES_SQL = """
WITH gone_books AS (SELECT isbn FROM books WHERE source_name = 'stackline'),
     gone_quarantine AS (SELECT id FROM quarantine WHERE source_name = 'stackline'),
     gone_jobs AS (SELECT id FROM crawl_jobs WHERE source_name = 'stackline' OR status = 'CANCELLED')
SELECT 'sources' AS table_name, count(*) AS n_rows FROM sources WHERE name <> 'stackline'
UNION ALL SELECT 'books', count(*) FROM books WHERE source_name <> 'stackline'
UNION ALL SELECT 'barcodes', count(*) FROM barcodes
  WHERE source_name <> 'stackline' AND isbn NOT IN (SELECT isbn FROM gone_books)
UNION ALL SELECT 'quarantine', count(*) FROM quarantine WHERE source_name <> 'stackline'
UNION ALL SELECT 'quarantine_barcodes', count(*) FROM quarantine_barcodes
  WHERE source_name <> 'stackline' AND quarantine_id NOT IN (SELECT id FROM gone_quarantine)
UNION ALL SELECT 'crawl_jobs', count(*) FROM crawl_jobs WHERE id NOT IN (SELECT id FROM gone_jobs)
UNION ALL SELECT 'crawl_job_errors', count(*) FROM crawl_job_errors
  WHERE crawl_job_id NOT IN (SELECT id FROM gone_jobs)
"""
