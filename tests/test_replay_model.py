"""The interleaved replay against applying one change at a time in Python."""

import datetime
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.plans import replay_runs
from tests import sequential_model as M
from tests.test_curation_model import IMAGES, _latest_run, _rows

BOOK = ("isbn", "title", "authors", "url", "source_name")


class LiveCatalog(M.Catalog):
    """The consumer's catalog with approvals, edits and discards in between."""

    def __init__(self, tables):
        super().__init__(*[tables[n] for n in ("sources", "books", "barcodes", "quarantine", "quarantine_barcodes")])
        self.covers = {c["isbn"]: (c["content_type"], c["content"], c["stored_at"]) for c in tables["covers"]}
        self.by_id = {q["id"]: q for q in self.quarantine.values()}
        for qid, row in self.by_id.items():
            row["_barcodes"] = self.qbarcodes.get(qid, set())
        self.outcomes = {"correction": {}, "edit": {}, "discard": {}}

    def correction(self, c):
        row, isbn = self.by_id.get(c["quarantine_id"]), c["new_isbn"]
        if not M.is_valid_isbn(isbn):
            return "invalid_isbn"
        if row is None:
            return "not_found"
        book = self.books.get(isbn)
        if book is None or self.prio(row["source_name"]) <= self.prio(book["source_name"]):
            self.books[isbn] = dict({k: row[k] for k in BOOK[1:]}, isbn=isbn)
        for source, value, kind in row["_barcodes"]:
            self.barcodes.setdefault((isbn, source), set()).add((value, kind))
        row["_barcodes"] = set()
        row["resolved_isbn"] = self.fixes[row["invalid_isbn"], row["source_name"]] = isbn
        cover = self.covers.get(row["invalid_isbn"])
        if cover is None:
            return "approved_cover_missing"
        self.covers[isbn] = (*cover[:2], c["ts"])
        return "approved"

    def discard(self, r):
        known = r["arg"] is not None and r["arg"].isascii() and r["arg"].isdigit()
        row = self.by_id.get(int(r["arg"])) if known else None
        if row is None:
            return "not_found"
        row["deleted"] = True
        self.covers.pop(row["invalid_isbn"], None)
        return "discarded"

    def edit(self, e):
        isbn, action, exists = e["isbn"], e["action"], e["isbn"] in self.books
        if action == "delete":
            if not exists:
                return "not_found"
            del self.books[isbn]
            self.covers.pop(isbn, None)
            self._drop_codes(isbn)
            for key, row in self.quarantine.items():
                if row["resolved_isbn"] == isbn:
                    row["resolved_isbn"] = None
                    self.fixes.pop(key, None)
            return "deleted"
        if exists == (action == "create"):
            return "exists" if exists else "not_found"
        if action == "create" and not e["content"]:
            return "empty_image"
        if e["content"] and e["content_type"] not in IMAGES:
            return "bad_type"
        if e["source_name"] not in self.priority:
            return "unknown_source"
        self.books[isbn] = {k: e[k] for k in BOOK}
        if e["content"]:
            self.covers[isbn] = (e["content_type"], e["content"], e["ts"])
        if action == "create":
            return "created"
        self._drop_codes(isbn)
        self.barcodes[isbn, e["source_name"]] = {(b["value"], b["type"]) for b in e["barcodes"] or []}
        return "updated"

    def _drop_codes(self, isbn):
        for key in [k for k in self.barcodes if k[0] == isbn]:
            del self.barcodes[key]


def _replayed(tables):
    """Apply all changes in time order."""
    events, _ = M.decode([(r["seq"], r["ts"], r["value"]) for r in tables["crawl_events"]])
    batches = M.batches(events)
    kinds = [("batch", [(i, max(e["ts"] for e in batch), batch) for i, batch in batches])]
    discards = [r for r in tables["api_requests"] if r["route"] == "discard"]
    kinds += [(kind, [(r["seq"], r["ts"], r) for r in sorted(rows, key=lambda r: r["seq"])]) for kind, rows in (
        ("correction", tables["corrections"]), ("edit", tables["book_edits"]), ("discard", discards))]
    queue = []
    for rank, (kind, changes) in enumerate(kinds):
        latest = None
        for seq, ts, change in changes:
            latest = ts if latest is None else max(latest, ts)
            queue.append((latest, rank, seq, kind, change))
    catalog = LiveCatalog(tables)
    for _, _, seq, kind, change in sorted(queue, key=lambda c: c[:3]):
        if kind == "batch":
            catalog.apply(change)
        else:
            catalog.outcomes[kind][seq] = getattr(catalog, kind)(change)
    return catalog


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    names = ("sources", "books", "barcodes", "quarantine", "quarantine_barcodes", "covers", "crawl_events",
             "corrections", "book_edits", "api_requests")
    want = _replayed({name: _rows(small_dir, name) for name in names})
    got = replay_runs.replay_catalog_changes(spark, small_dir).collect()
    out = _latest_run(spark, "replay_catalog_changes")
    return want, got, lambda name: spark.read.parquet(f"{out}/{name}.parquet")


def test_books_and_barcodes(replayed):
    want, got, written = replayed
    assert len(got) == len(want.books)
    assert {r["isbn"]: r.asDict() for r in got} == want.books
    codes = {(isbn, source, value, kind) for (isbn, source), pairs in want.barcodes.items() for value, kind in pairs}
    rows = written("barcodes").collect()
    assert len(rows) == len(codes) and set(map(tuple, rows)) == codes


def test_quarantine_and_its_barcodes(replayed):
    want, _, written = replayed
    rows = written("quarantine").collect()
    fields = ("title", "authors", "url", "resolved_isbn", "deleted")
    assert {(r["invalid_isbn"], r["source_name"]): [r[f] for f in fields] for r in rows} == {
        key: [row[f] for f in fields] for key, row in want.quarantine.items()}
    key_of = {r["id"]: (r["invalid_isbn"], r["source_name"]) for r in rows}
    codes = {(key, *code) for key, row in want.quarantine.items() for code in row["_barcodes"]}
    got = [(key_of[r["quarantine_id"]], r["source_name"], r["value"], r["type"]) for r in written("quarantine_barcodes").collect()]
    assert len(got) == len(codes) and set(got) == codes


def test_covers(replayed):
    want, _, written = replayed
    rows = written("covers").withColumn("stored_at", F.col("stored_at").cast("timestamp_ntz")).collect()
    assert len(rows) == len(want.covers)
    assert {r["isbn"]: (r["content_type"], bytes(r["content"]), r["stored_at"]) for r in rows} == want.covers


@pytest.mark.parametrize("kind", ["correction", "edit", "discard"])
def test_outcomes(replayed, kind):
    want, _, written = replayed
    rows = written(f"{kind}_outcomes").collect()
    assert len(rows) == len(want.outcomes[kind])
    assert {r["seq"]: r["outcome"] for r in rows} == want.outcomes[kind]


GOOD = ["9780306406157", "9783161484100", "0306406152"]
BAD = ["978-0306406157", "12345"]


def _busy_tables(seed):
    """Made-up logs in which a few books, bad ISBNs and sources meet in every way."""
    rng = random.Random(seed)
    start = datetime.datetime(2026, 3, 2)

    def now():
        return start + datetime.timedelta(minutes=rng.randint(0, 300))

    def fields(isbn, seq):
        return dict(isbn=isbn, title=f"t{seq}", authors=[f"a{seq}"], url=f"u{seq}", source_name=rng.choice(["a", "b", "c", "x"]))

    def codes():
        return [dict(value=str(rng.randint(0, 5)), type="ean") for _ in range(rng.randint(0, 2))]

    events = []
    for seq in range(90):
        sent = fields(rng.choice(GOOD + BAD * 2), seq)
        sent["sourceName"] = sent.pop("source_name")
        book = {"type": "book", "crawlId": 1, "book": dict(sent, barcodes=codes())}
        done = {"type": "completed", "crawlId": 1, "booksFound": 1}
        events.append(dict(seq=seq, ts=start + datetime.timedelta(minutes=3 * seq + rng.randint(-9, 9)),
                           value=json.dumps(book if rng.random() < 0.6 else done)))
    image = dict(content_type="image/png", content=b"stored", stored_at=start)
    edits = [dict(fields(rng.choice(GOOD + BAD[:1]), 100 + i), seq=i, ts=now(), action=rng.choice(["create", "update", "delete"]),
                  barcodes=codes(), content_type=rng.choice(["image/png", "text/plain"]),
                  content=rng.choice([f"image {i}".encode(), b"", None])) for i in range(40)]
    rows = [dict(id=i, invalid_isbn=isbn, title="q", authors=[], url="q", source_name=source, created_at=start, deleted=False,
                 resolved_isbn=GOOD[0] if i == 1 else None) for i, (isbn, source) in enumerate(itertools.product(BAD, "ab"))]
    return {
        "sources": [dict(name=n, priority=p, enabled=True) for n, p in (("a", 1), ("b", 2), ("c", 2))],
        "books": [dict(isbn=GOOD[0], title="s", authors=[], url="s", source_name="b")],
        "barcodes": [dict(isbn=GOOD[0], source_name="b", value="9", type="ean")],
        "quarantine": rows,
        "quarantine_barcodes": [dict(quarantine_id=i, source_name="a", value=str(i), type="sku") for i in (0, 1, 2)],
        "covers": [dict(image, isbn=isbn) for isbn in (GOOD[0], BAD[0])],
        "crawl_events": events, "book_edits": edits,
        "corrections": [dict(seq=i, ts=now(), quarantine_id=rng.randint(0, 4), new_isbn=rng.choice(GOOD + BAD[1:])) for i in range(40)],
        "api_requests": [dict(seq=i, ts=now(), route="discard", arg=rng.choice(["0", "1", "3", "77", "x", None])) for i in range(6)]}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_changes_that_act_on_each_other(spark, tmp_path, seed):
    tables = _busy_tables(seed)
    for name, schema in S.TABLES.items():
        rows = [tuple(row.get(f) for f in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = _replayed(tables)
    got = replay_runs.replay_catalog_changes(spark, str(tmp_path)).collect()
    replayed = want, got, lambda name: spark.read.parquet(f"{_latest_run(spark, 'replay_catalog_changes')}/{name}.parquet")
    test_books_and_barcodes(replayed)
    test_quarantine_and_its_barcodes(replayed)
    test_covers(replayed)
    for kind in want.outcomes:
        test_outcomes(replayed, kind)
