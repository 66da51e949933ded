"""Search and lookup jobs over the books table and the request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import editions as D
from shelfwise.operators import search as Q
from shelfwise.operators.curation import pending_quarantine
from shelfwise.plans.ingest_runs import ingest_listings
from shelfwise.plans.inputs import search_args
from shelfwise.sources.tables import read_table


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "books")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.search_texts(search_args(spark, tables_dir, "search"))


def match_title_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.match_title_prefix(_books(spark, tables_dir), _texts(spark, tables_dir))


def match_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.match_authors(_books(spark, tables_dir), _texts(spark, tables_dir))


def match_title_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.match_title_fuzzy(_books(spark, tables_dir), _texts(spark, tables_dir))


def search_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.search(_books(spark, tables_dir), search_args(spark, tables_dir, "search"))


def search_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.search_count(_books(spark, tables_dir), search_args(spark, tables_dir, "search"))


def approx_search_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_search_count(_books(spark, tables_dir), search_args(spark, tables_dir, "search"))


def book_search_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First result page of every search, with barcodes and the total match count."""
    books = _books(spark, tables_dir)
    requests = search_args(spark, tables_dir, "search")
    page, totals = Q.search_with_totals(books, requests)
    full = Q.attach_barcodes(books, read_table(spark, tables_dir, "barcodes"))
    return (page.join(full, "isbn").join(totals, "query_id")
            .select("query_id", "rank", "isbn", "title", "authors", "barcodes", "total"))


def books_page_by_relevance(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 20,
                            sort: Sequence[tuple[str, bool]] = (("source_name", True), ("title", False))) -> DataFrame:
    """A page of every search's books, by relevance and in the caller's order."""
    books = _books(spark, tables_dir)
    found = Q.search_pages(books, search_args(spark, tables_dir, "search"), sort, page, size)
    return found.join(books, "isbn").select(
        "query_id", "sorted_by", "position", "isbn", "title", "authors", "url", "source_name")


def paginate(spark: SparkSession, tables_dir: str, sort: Sequence[tuple[str, bool]] = (("title", True),),
             page: int = 2, size: int = 20) -> DataFrame:
    rows = Q.paginate(_books(spark, tables_dir), sort, page, size)
    return rows.select("position", "isbn", "title", "authors", "url", "source_name")


def attach_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.attach_barcodes(_books(spark, tables_dir), read_table(spark, tables_dir, "barcodes"))


def lookup_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lookup_codes(search_args(spark, tables_dir, "code"), _books(spark, tables_dir),
                          read_table(spark, tables_dir, "barcodes"))


def serve_code_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved code lookups with the full book record and its barcodes."""
    books = _books(spark, tables_dir)
    barcodes = read_table(spark, tables_dir, "barcodes")
    found = Q.lookup_codes(search_args(spark, tables_dir, "code"), books, barcodes).where(
        F.col("matched_by") != "none")
    return (found.select("seq", "matched_by", "isbn").join(Q.attach_barcodes(books, barcodes), "isbn")
            .select("seq", "matched_by", "isbn", "title", "authors", "url", "source_name", "barcodes"))


def group_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work of each ingested book, so that a reader finds each work once."""
    return D.group_editions(ingest_listings(spark, tables_dir))


def barcode_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.barcode_conflicts(read_table(spark, tables_dir, "barcodes"))


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_quarantine(read_table(spark, tables_dir, "quarantine"))


def search_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked search over pending quarantine rows, top 20 per request."""
    return Q.search(_pending(spark, tables_dir), search_args(spark, tables_dir, "search"), key="id")


def search_quarantine_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending quarantine rows that each search finds in all."""
    return Q.search_count(_pending(spark, tables_dir), search_args(spark, tables_dir, "search"), key="id")


def rank_quarantine_by_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending quarantine rows, those first that would have answered most requests without an answer."""
    searches = search_args(spark, tables_dir, "search")
    unanswered = search_count(spark, tables_dir).where("total = 0").select(F.col("query_id").alias("seq"))
    codes = lookup_codes(spark, tables_dir).where("matched_by = 'none' AND code IS NOT NULL").select(F.col("code").alias("arg"))
    return Q.rank_by_demand(_pending(spark, tables_dir), read_table(spark, tables_dir, "quarantine_barcodes"),
                            searches.join(unanswered, "seq", "left_semi"), codes)


# DuckDB statements stating what some of these jobs return, over views named
# after the tables; the test suite compares the jobs with them.
LOOKUP_CODES_SQL = """
SELECT r.seq, r.arg AS code,
       CASE WHEN b.isbn IS NOT NULL THEN 'isbn' WHEN o.isbn IS NOT NULL THEN 'barcode' ELSE 'none' END
         AS matched_by,
       coalesce(b.isbn, o.isbn) AS isbn, t.title
FROM api_requests r
LEFT JOIN books b ON b.isbn = r.arg
LEFT JOIN (SELECT value, min(isbn) AS isbn FROM barcodes
           WHERE isbn IN (SELECT isbn FROM books) GROUP BY value) o ON o.value = r.arg
LEFT JOIN books t ON t.isbn = coalesce(b.isbn, o.isbn)
WHERE r.route = 'code'
"""

BARCODE_CONFLICTS_SQL = """
SELECT value, count(DISTINCT isbn) AS n_books, list_sort(list_distinct(list(isbn))) AS isbns
FROM barcodes GROUP BY value HAVING count(DISTINCT isbn) >= 2
"""

BOOKS_PAGE_BY_TITLE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY title ASC NULLS LAST, isbn) AS position,
         isbn, title, authors, url, source_name
  FROM books) WHERE position BETWEEN 41 AND 60
"""
