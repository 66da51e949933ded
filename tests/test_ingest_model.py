"""The Spark ingest against the row-at-a-time model on the sf0.01 tables."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import ingest_runs
from shelfwise.plans.inputs import decoded
from shelfwise.operators import events as E
from tests import sequential_model as M


def _naive(v):
    return v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v


def _rows(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


@pytest.fixture(scope="module")
def model(small_dir):
    raw = [(r["seq"], r["ts"], r["value"]) for r in _rows(small_dir, "crawl_events")]
    return M.run_ingest(raw, _rows(small_dir, "sources"), _rows(small_dir, "books"),
                        _rows(small_dir, "barcodes"), _rows(small_dir, "quarantine"),
                        _rows(small_dir, "quarantine_barcodes"))


@pytest.fixture(scope="module")
def raw_rows(small_dir):
    return [(r["seq"], r["ts"], r["value"]) for r in _rows(small_dir, "crawl_events")]


def test_decode_matches_model(spark, small_dir, raw_rows):
    events, rejects = decoded(spark, small_dir)
    m_events, m_rejects = M.decode(raw_rows)
    got_rejects = {r["seq"]: r["reason"] for r in rejects.collect()}
    assert got_rejects == m_rejects
    got = {r["seq"]: r for r in events.collect()}
    assert set(got) == set(m_events)
    for seq, ev in m_events.items():
        g = got[seq]
        assert (g["type"], g["crawl_id"], g["books_found"], g["error"], g["url"]) == \
            (ev["type"], ev["crawl_id"], ev["books_found"], ev["error"], ev["url"])
        if ev["book"] is not None:
            b = g["book"]
            assert (b["isbn"], b["title"], list(b["authors"]), b["url"], b["source_name"]) == \
                tuple(ev["book"][k] for k in ("isbn", "title", "authors", "url", "source_name"))
            assert [(c["value"], c["type"]) for c in b["barcodes"]] == ev["book"]["barcodes"]


def test_batches_match_model(spark, small_dir, raw_rows):
    events, _ = decoded(spark, small_dir)
    got = {r["seq"]: (r["batch_id"], r["position"]) for r in E.assign_batches(events).collect()}
    m_events, _ = M.decode(raw_rows)
    want = {}
    for bid, batch in M.batches(m_events):
        for pos, ev in enumerate(batch, start=1):
            want[ev["seq"]] = (bid, pos)
    assert got == want


def test_ingest_matches_model(spark, small_dir, model):
    books = {r["isbn"]: r.asDict() for r in ingest_runs.ingest_listings(spark, small_dir).collect()}
    want = model.books
    assert set(books) == set(want)
    for isbn, b in want.items():
        g = books[isbn]
        assert (g["title"], list(g["authors"]), g["url"], g["source_name"]) == \
            (b["title"], list(b["authors"]), b["url"], b["source_name"]), isbn


def test_barcodes_match_model(spark, small_dir, model):
    got = {(r["isbn"], r["source_name"], r["value"], r["type"])
           for r in ingest_runs.replace_barcodes(spark, small_dir).collect()}
    want = {(k[0], k[1], v, t) for k, pairs in model.barcodes.items() for v, t in pairs}
    assert got == want


def test_quarantine_matches_model(spark, small_dir, model):
    rows = ingest_runs.upsert_quarantine(spark, small_dir).collect()
    got = {(r["invalid_isbn"], r["source_name"]): r for r in rows}
    assert set(got) == set(model.quarantine)
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    for key, q in model.quarantine.items():
        g = got[key]
        assert (g["title"], list(g["authors"]), g["url"], g["resolved_isbn"], g["created_at"],
                g["deleted"]) == (q["title"], list(q["authors"]), q["url"], q["resolved_isbn"],
                                  q["created_at"], q["deleted"]), key
        if q["id"] is not None:
            assert g["id"] == q["id"]


def test_quarantine_barcodes_match_model(spark, small_dir, model):
    q_rows = ingest_runs.upsert_quarantine(spark, small_dir).collect()
    key_of = {r["id"]: (r["invalid_isbn"], r["source_name"]) for r in q_rows}
    got = {}
    for r in ingest_runs.replace_quarantine_barcodes(spark, small_dir).collect():
        got.setdefault(r["quarantine_id"], set()).add((r["source_name"], r["value"], r["type"]))
    want = model.quarantine_barcodes()
    want_by_key = {}
    for k, v in want.items():
        if isinstance(k, tuple):
            if v:
                want_by_key[k] = v
        else:
            want_by_key[key_of.get(k, k)] = v
    got_by_key = {key_of.get(k, k): v for k, v in got.items()}
    assert got_by_key == want_by_key


def test_known_urls_match_model(spark, small_dir, model):
    got = {r["url"] for r in ingest_runs.known_urls(spark, small_dir).collect()}
    assert got == model.urls
