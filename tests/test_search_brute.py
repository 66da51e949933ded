"""Search joins against evaluating every (query, book) pair in plain Python."""

import os

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import search_runs
from tests import search_model as M


@pytest.fixture(scope="module")
def brute(small_dir):
    books = pq.read_table(os.path.join(small_dir, "books.parquet")).to_pylist()
    req = pq.read_table(os.path.join(small_dir, "api_requests.parquet")).to_pylist()
    searches = [r for r in req if r["route"] == "search"]
    texts = sorted({r["arg"] for r in searches if not M.blank(r["arg"])})
    return books, searches, M.matches(books, texts)


def test_title_prefix(spark, small_dir, brute):
    got = {(r["q"], r["isbn"]): r["is_prefix"]
           for r in search_runs.match_title_prefix(spark, small_dir).collect()}
    assert got == brute[2][0]


def test_authors(spark, small_dir, brute):
    got = {(r["q"], r["isbn"]) for r in search_runs.match_authors(spark, small_dir).collect()}
    assert got == brute[2][1]


def test_fuzzy(spark, small_dir, brute):
    got = {(r["q"], r["isbn"]): r["similarity"]
           for r in search_runs.match_title_fuzzy(spark, small_dir).collect()}
    want = brute[2][2]
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_search_books_and_counts(spark, small_dir, brute):
    books, searches, (_, _, _, pairs) = brute
    per_q = {}
    for (q, isbn), (is_pre, sim) in pairs.items():
        per_q.setdefault(q, []).append((not is_pre, -sim, isbn))
    all_isbns = sorted(b["isbn"] for b in books)
    want_rank, want_total = {}, {}
    for r in searches:
        if M.blank(r["arg"]):
            want_rank[r["seq"]] = all_isbns[:20]
            want_total[r["seq"]] = len(all_isbns)
        else:
            ranked = sorted(per_q.get(r["arg"], []))
            want_rank[r["seq"]] = [x[2] for x in ranked[:20]]
            want_total[r["seq"]] = len(ranked)
    got_rank = {}
    for row in search_runs.search_books(spark, small_dir).collect():
        got_rank.setdefault(row["query_id"], {})[row["rank"]] = row["isbn"]
    got_rank = {k: [v[i] for i in sorted(v)] for k, v in got_rank.items()}
    assert {k: v for k, v in want_rank.items() if v} == got_rank
    got_total = {r["query_id"]: r["total"] for r in search_runs.search_count(spark, small_dir).collect()}
    assert got_total == want_total
