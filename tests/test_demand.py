"""Demand for quarantine rows against checking every request and row in plain Python."""

from collections import Counter

from shelfwise.plans import search_runs
from tests import search_model as M
from tests.test_curation_model import _rows


def test_rank_by_demand(spark, small_dir):
    books, requests = _rows(small_dir, "books"), _rows(small_dir, "api_requests")
    pending = [dict(q, isbn=q["id"]) for q in _rows(small_dir, "quarantine") if q["resolved_isbn"] is None and not q["deleted"]]
    texts = Counter(r["arg"] for r in requests if r["route"] == "search" and not M.blank(r["arg"]))
    answered = {q for q, _ in M.matches(books, sorted(texts))[3]}
    searches, codes = Counter(), Counter()
    for q, row in M.matches(pending, sorted(set(texts) - answered))[3]:
        searches[row] += texts[q]
    isbns = {b["isbn"] for b in books}
    known = isbns | {b["value"] for b in _rows(small_dir, "barcodes") if b["isbn"] in isbns}
    held = {q["id"]: {q["invalid_isbn"]} for q in pending}
    for code in _rows(small_dir, "quarantine_barcodes"):
        held.get(code["quarantine_id"], set()).add(code["value"])
    for r in requests:
        if r["route"] == "code" and r["arg"] is not None and r["arg"] not in known:
            codes.update(row for row, values in held.items() if r["arg"] in values)
    order = sorted(held, key=lambda row: (-searches[row] - codes[row], row))
    want = {(row, i, searches[row], codes[row]) for i, row in enumerate(order, 1)}
    got = search_runs.rank_quarantine_by_demand(spark, small_dir).collect()
    assert searches and len(got) == len(want) and set(map(tuple, got)) == want
