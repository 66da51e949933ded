"""Jobs against DuckDB statements of what they return, on the sf0.01 tables."""

import datetime
import os

import duckdb
import pytest

from shelfwise.plans import crawl_runs, curation_runs, search_runs

TABLES = ["sources", "books", "barcodes", "quarantine", "quarantine_barcodes", "covers", "crawl_jobs",
          "crawl_job_errors", "api_requests", "book_edits", "corrections"]

CASES = [
    (crawl_runs.list_sources, crawl_runs.LIST_SOURCES_SQL),
    (curation_runs.pending_quarantine, curation_runs.PENDING_QUARANTINE_SQL),
    (curation_runs.quarantine_backlog, curation_runs.QUARANTINE_BACKLOG_SQL),
    (curation_runs.cover_manifest, curation_runs.COVER_MANIFEST_SQL),
    (curation_runs.orphan_covers, curation_runs.ORPHAN_COVERS_SQL),
    (curation_runs.lookup_covers, curation_runs.LOOKUP_COVERS_SQL),
    (curation_runs.delete_covers, curation_runs.DELETE_COVERS_SQL),
    (curation_runs.cascade_deletes, curation_runs.CASCADE_DELETES_SQL),
    (search_runs.lookup_codes, search_runs.LOOKUP_CODES_SQL),
    (search_runs.barcode_conflicts, search_runs.BARCODE_CONFLICTS_SQL),
    (search_runs.paginate, search_runs.BOOKS_PAGE_BY_TITLE_SQL),
]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, small_dir, duck, job, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, small_dir).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert got == want
