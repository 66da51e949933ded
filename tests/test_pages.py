"""Pages and totals against plain sorts, ranges of a gappy log, and the flat import."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import events as E
from shelfwise.operators import jobs as J
from shelfwise.operators.curation import pending_quarantine
from shelfwise.operators.scan import BUCKET, range_cuts, with_range
from shelfwise.plans import crawl_runs, curation_runs, search_runs
from shelfwise.sources.tables import FLAT_BOOKS, import_books, read_table
from tests import search_model as M


def _sorted(rows, sort, ties):
    """Rows by (column, ascending) pairs with nulls last, or first where descending."""
    rows = sorted(rows, key=lambda r: tuple(r[t] for t in ties))
    for name, up in reversed(sort):
        # Python keeps ties in their order, in a reversed sort too.
        known = sorted((r for r in rows if r[name] is not None), key=lambda r: r[name], reverse=not up)
        nulls = [r for r in rows if r[name] is None]
        rows = known + nulls if up else nulls + known
    return rows


def _searches(spark, folder):
    return [r for r in read_table(spark, folder, "api_requests").collect() if r["route"] == "search"]


def test_search_pages(spark, tiny_dir):
    books = [r.asDict() for r in read_table(spark, tiny_dir, "books").collect()]
    searches = _searches(spark, tiny_dir)
    found = M.matches(books, {r["arg"] for r in searches if not M.blank(r["arg"])})[3]
    by_text = {}
    for (q, isbn), (is_prefix, similarity) in found.items():
        by_text.setdefault(q, {})[isbn] = (not is_prefix, -similarity, isbn)
    sort = [("source_name", True), ("title", False)]
    want = {}
    for r in searches:
        hits = ({b["isbn"]: (b["isbn"],) for b in books} if M.blank(r["arg"]) else by_text.get(r["arg"], {}))
        orders = {"relevance": sorted(hits, key=hits.get),
                  "caller": [b["isbn"] for b in _sorted([b for b in books if b["isbn"] in hits], sort, ["isbn"])]}
        for name, isbns in orders.items():
            want |= {(r["seq"], name, at): isbn for at, isbn in enumerate(isbns[5:10], 6)}
    got = search_runs.books_page_by_relevance(spark, tiny_dir, page=1, size=5, sort=sort).collect()
    assert {(r["query_id"], r["sorted_by"], r["position"]): r["isbn"] for r in got} == want
    assert len(got) == len(want) > 0


def test_quarantine_totals(spark, tiny_dir):
    rows = [r.asDict() for r in pending_quarantine(read_table(spark, tiny_dir, "quarantine")).collect()]
    searches = _searches(spark, tiny_dir)
    found = M.matches(rows, {r["arg"] for r in searches if not M.blank(r["arg"])}, key="id")[3]
    want = {r["seq"]: len(rows) if M.blank(r["arg"]) else sum(q == r["arg"] for q, _ in found) for r in searches}
    got = search_runs.search_quarantine_count(spark, tiny_dir).collect()
    assert {r["query_id"]: r["total"] for r in got} == want


def test_jobs_page(spark, tiny_dir):
    jobs = [r.asDict() for r in crawl_runs.job_report(spark, tiny_dir).collect()]
    sort = [("source_name", True), ("finished_at", False)]
    want = [{**r, "position": at} for at, r in enumerate(_sorted(jobs, sort, ["id"]), 1)]
    for page in (0, 1, 10_000):
        got = crawl_runs.jobs_page(spark, tiny_dir, page=page, size=4, sort=sort).collect()
        assert [r.asDict() for r in sorted(got)] == want[page * 4:page * 4 + 4]


def test_job_errors_page(spark):
    # Made-up errors: nulls, ties and an id given twice.
    rows = [(1, 7, "b", None, 3), (1, 7, "a", None, 3), (2, 7, "c", "x", None), (3, 7, "d", "x", 5),
            (4, 7, "e", "X", 1), (5, 8, "f", "x", 1), (6, 9, "g", "x", 1)]
    names = "id long, crawl_job_id long, message string, url string, at int"
    errors = spark.createDataFrame(rows, names).select("*", F.timestamp_seconds("at").alias("occurred_at"))
    ids = spark.createDataFrame([(7,), (8,), (99,)], "id long")
    sort = [("url", True), ("occurred_at", False)]
    got = [J.job_errors_page(errors, ids, sort, page, 2).orderBy("crawl_job_id", "position").collect() for page in range(3)]
    assert [[(r["crawl_job_id"], r["position"], r["message"]) for r in page] for page in got] == [
        [(7, 1, "e"), (7, 2, "c"), (8, 1, "f")], [(7, 3, "d"), (7, 4, "a")], [(7, 5, "b")]]


def test_ranges_hold_few_rows_whatever_the_gaps(spark):
    seqs = spark.range(20_000).select(F.when(F.col("id") == 0, F.lit(1 << 50)).otherwise(F.col("id")).alias("seq"))
    ranged = with_range(seqs, "seq", range_cuts(seqs, "seq", 50))
    assert ranged.groupBy(BUCKET).count().agg(F.max("count")).first()[0] < 1000
    unknown = spark.createDataFrame([(None,), (5,)], "seq long")
    assert with_range(unknown, "seq", [1.0, 3.0]).select(BUCKET).distinct().count() == 2


def test_batches_with_a_far_off_message(spark):
    # Made-up log: 7 books, a terminal event, one book, two terminal events, and a book far behind.
    types = ["book"] * 7 + ["completed", "book", "error", "completed", "book"]
    rows = [(i if i < 11 else 1 << 50, 1, t) for i, t in enumerate(types)]
    events = spark.createDataFrame(rows, "seq long, crawl_id long, type string")
    got = [(r["batch_id"], r["position"]) for r in E.assign_batches(events, size=3).orderBy("seq").collect()]
    assert got == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (4, 1)]
    assert E.assign_batches(events.where("false")).count() == 0


def test_import_restores_the_books(spark, tiny_dir):
    got = curation_runs.import_catalog(spark, tiny_dir)
    assert sorted(got.collect()) == sorted(read_table(spark, tiny_dir, "books").select(*got.columns).collect())
    # Made-up flat rows with escapes, nulls and blanks.
    texts = ['[ "a\\"b" , null, "", "\\u00e9\\n" ]', "[]", None]
    flat = spark.createDataFrame([(str(i), " t ", t, "", None) for i, t in enumerate(texts)], FLAT_BOOKS)
    assert [r["authors"] for r in import_books(flat).orderBy("isbn").collect()] == [['a"b', None, "", "é\n"], [], []]
