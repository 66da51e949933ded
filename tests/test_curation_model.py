"""Curation jobs against applying each request in seq order in Python."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import curation_runs
from shelfwise.sources.tables import table_path
from tests import sequential_model as M

IMAGES = {"image/jpeg", "image/png", "image/gif", "image/webp"}


def _naive(v):
    return v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v


def _rows(folder, name):
    return [{k: _naive(v) for k, v in r.items()}
            for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def _latest_run(spark, job):
    from shelfwise.sources import files
    from shelfwise.sources.workspace import output_root
    root = f"{output_root(spark)}/{job}"
    runs = files.list_names(spark, root)
    newest = max(runs, key=lambda n: os.path.getmtime(f"{root}/{n}".replace("file:", "")))
    return f"{root}/{newest}"


def _edit_model(folder, actions):
    names = {s["name"] for s in _rows(folder, "sources")}
    books = {b["isbn"]: b for b in _rows(folder, "books")}
    barcodes = {(r["isbn"], r["source_name"], r["value"], r["type"]) for r in _rows(folder, "barcodes")}
    covers = {c["isbn"]: (c["content_type"], c["content"], c["stored_at"]) for c in _rows(folder, "covers")}
    quarantine = {q["id"]: q["resolved_isbn"] for q in _rows(folder, "quarantine")}
    outcomes = {}
    for e in sorted(_rows(folder, "book_edits"), key=lambda r: r["seq"]):
        if e["action"] not in actions:
            continue
        isbn, content, ctype = e["isbn"], e["content"], e["content_type"]
        nonempty = content is not None and len(content) > 0
        fields = {k: e[k] for k in ("isbn", "title", "authors", "url", "source_name")}
        if e["action"] == "create":
            if isbn in books:
                out = "exists"
            elif not nonempty:
                out = "empty_image"
            elif ctype not in IMAGES:
                out = "bad_type"
            elif e["source_name"] not in names:
                out = "unknown_source"
            else:
                out = "created"
                books[isbn] = fields
                covers[isbn] = (ctype, content, e["ts"])
        elif e["action"] == "update":
            if isbn not in books:
                out = "not_found"
            elif nonempty and ctype not in IMAGES:
                out = "bad_type"
            elif e["source_name"] not in names:
                out = "unknown_source"
            else:
                out = "updated"
                books[isbn] = fields
                barcodes = {b for b in barcodes if b[0] != isbn}
                barcodes |= {(isbn, e["source_name"], c["value"], c["type"]) for c in (e["barcodes"] or [])}
                if nonempty:
                    covers[isbn] = (ctype, content, e["ts"])
        else:
            if isbn in books:
                out = "deleted"
                del books[isbn]
                barcodes = {b for b in barcodes if b[0] != isbn}
                covers.pop(isbn, None)
                quarantine = {k: (None if v == isbn else v) for k, v in quarantine.items()}
            else:
                out = "not_found"
        outcomes[e["seq"]] = out
    return outcomes, books, barcodes, covers, quarantine


@pytest.mark.parametrize("job,actions", [("create_books", {"create"}), ("update_books", {"update"}),
                                         ("delete_books", {"delete"})])
def test_single_action_outcomes(spark, small_dir, job, actions):
    want = _edit_model(small_dir, actions)[0]
    got = {r["seq"]: r["outcome"] for r in getattr(curation_runs, job)(spark, small_dir).collect()}
    assert got == want


def test_apply_book_edits(spark, small_dir):
    outcomes, books, barcodes, covers, quarantine = _edit_model(small_dir, {"create", "update", "delete"})
    got_books = {r["isbn"]: r.asDict() for r in curation_runs.apply_book_edits(spark, small_dir).collect()}
    assert set(got_books) == set(books)
    for isbn, b in books.items():
        g = got_books[isbn]
        assert (g["title"], list(g["authors"] or []), g["url"], g["source_name"]) == \
            (b["title"], list(b["authors"] or []), b["url"], b["source_name"])
    run = _latest_run(spark, "apply_book_edits")
    got_out = {r["seq"]: r["outcome"] for r in spark.read.parquet(table_path(run, "edit_outcomes")).collect()}
    assert got_out == outcomes
    got_bc = {(r["isbn"], r["source_name"], r["value"], r["type"])
              for r in spark.read.parquet(table_path(run, "barcodes")).collect()}
    assert got_bc == barcodes
    got_cov = {r["isbn"]: (r["content_type"], bytes(r["content"]), r["stored_at"])
               for r in spark.read.parquet(table_path(run, "covers")).collect()}
    assert got_cov == {k: (v[0], bytes(v[1]), v[2]) for k, v in covers.items()}
    got_q = {r["id"]: r["resolved_isbn"] for r in spark.read.parquet(table_path(run, "quarantine")).collect()}
    assert got_q == quarantine


def test_approve_corrections(spark, small_dir):
    prio = {s["name"]: s["priority"] for s in _rows(small_dir, "sources")}
    books = {b["isbn"]: b for b in _rows(small_dir, "books")}
    q = {r["id"]: r for r in _rows(small_dir, "quarantine")}
    qb = {}
    for r in _rows(small_dir, "quarantine_barcodes"):
        qb.setdefault(r["quarantine_id"], set()).add((r["source_name"], r["value"], r["type"]))
    barcodes = {(r["isbn"], r["source_name"], r["value"], r["type"]) for r in _rows(small_dir, "barcodes")}
    given = {c["isbn"]: c for c in _rows(small_dir, "covers")}
    covers = {k: (v["content_type"], v["content"], v["stored_at"]) for k, v in given.items()}
    resolved = {k: v["resolved_isbn"] for k, v in q.items()}
    want = {}
    for c in sorted(_rows(small_dir, "corrections"), key=lambda r: r["seq"]):
        new = c["new_isbn"]
        if not M.is_valid_isbn(new):
            want[c["seq"]] = "invalid_isbn"
            continue
        row = q.get(c["quarantine_id"])
        if row is None:
            want[c["seq"]] = "not_found"
            continue
        want[c["seq"]] = "approved" if row["invalid_isbn"] in given else "approved_cover_missing"
        cur = books.get(new)
        if cur is None or prio.get(row["source_name"], 32767) <= prio.get(cur["source_name"], 32767):
            books[new] = {"isbn": new, **{k: row[k] for k in ("title", "authors", "url", "source_name")}}
        barcodes |= {(new, s, v, t) for s, v, t in qb.pop(row["id"], set())}
        resolved[row["id"]] = new
        src = given.get(row["invalid_isbn"])
        if src is not None:
            covers[new] = (src["content_type"], src["content"], c["ts"])
    got = {r["seq"]: r["outcome"] for r in curation_runs.approve_corrections(spark, small_dir).collect()}
    assert got == want
    run = _latest_run(spark, "approve_corrections")
    got_books = {r["isbn"]: r for r in spark.read.parquet(table_path(run, "books")).collect()}
    assert set(got_books) == set(books)
    for isbn, b in books.items():
        assert (got_books[isbn]["title"], got_books[isbn]["source_name"]) == (b["title"], b["source_name"])
    got_bc = {(r["isbn"], r["source_name"], r["value"], r["type"])
              for r in spark.read.parquet(table_path(run, "barcodes")).collect()}
    assert got_bc == barcodes
    got_res = {r["id"]: r["resolved_isbn"] for r in spark.read.parquet(table_path(run, "quarantine")).collect()}
    assert got_res == resolved
    got_qb = {}
    for r in spark.read.parquet(table_path(run, "quarantine_barcodes")).collect():
        got_qb.setdefault(r["quarantine_id"], set()).add((r["source_name"], r["value"], r["type"]))
    assert got_qb == {k: v for k, v in qb.items() if v}
    got_cov = {r["isbn"]: (r["content_type"], bytes(r["content"]), r["stored_at"])
               for r in spark.read.parquet(table_path(run, "covers")).collect()}
    assert got_cov == {k: (v[0], bytes(v[1]), v[2]) for k, v in covers.items()}


def test_ingest_covers(spark, small_dir):
    covers = {c["isbn"]: (c["content_type"], bytes(c["content"]), c["stored_at"]) for c in _rows(small_dir, "covers")}
    for e in sorted(_rows(small_dir, "book_edits"), key=lambda r: r["seq"]):
        content = e["content"]
        if content is None or len(content) == 0 or e["content_type"] not in IMAGES:
            continue
        covers[e["isbn"]] = (e["content_type"], bytes(content), e["ts"])
    got = {r["isbn"]: (r["content_type"], bytes(r["content"]), r["stored_at"])
           for r in curation_runs.ingest_covers(spark, small_dir).collect()}
    assert got == covers


def test_discard_quarantine(spark, small_dir):
    q = {r["id"]: r for r in _rows(small_dir, "quarantine")}
    covers = {c["isbn"] for c in _rows(small_dir, "covers")}
    want = {}
    for r in sorted((r for r in _rows(small_dir, "api_requests") if r["route"] == "discard"), key=lambda r: r["seq"]):
        a = r["arg"]
        qid = int(a) if a is not None and a.isascii() and a.isdigit() else None
        if qid is not None and qid in q:
            want[r["seq"]] = (qid, "discarded")
            q[qid]["deleted"] = True
            covers.discard(q[qid]["invalid_isbn"])
        else:
            want[r["seq"]] = (qid, "not_found")
    got = {r["seq"]: (r["quarantine_id"], r["outcome"]) for r in curation_runs.discard_quarantine(spark, small_dir).collect()}
    assert got == want
    run = _latest_run(spark, "discard_quarantine")
    assert {r["id"]: r["deleted"] for r in spark.read.parquet(table_path(run, "quarantine")).collect()} == \
        {k: v["deleted"] for k, v in q.items()}
    assert {r["isbn"] for r in spark.read.parquet(table_path(run, "covers")).collect()} == covers
