"""Merging the forms of an ISBN, on made-up books and on an ingested catalog."""

import datetime as dt

from shelfwise import schemas as S
from shelfwise.operators.curation import unify_isbn_forms
from shelfwise.plans import ingest_runs, replay_runs
from tests import sequential_model as M
from tests.test_curation_model import _rows

TEN, THIRTEEN, ARABIC = "0306406152", "9780306406157", "٠٣٠٦٤٠٦١٥٢"


def test_forms_of_a_book_become_one(spark):
    day = dt.datetime(2026, 3, 2)
    sources = spark.createDataFrame([("a", 1, True), ("b", 2, True)], S.SOURCES)
    books = spark.createDataFrame([(TEN, "ten", [], "u", "a"), (THIRTEEN, "thirteen", ["x"], "u", "b"), (ARABIC, "arabic", [], "u", "a"),
                                   ("0-306", "bad", [], "u", "z"), ("080442957X", "bad too", [], "u", "b")], S.BOOKS)
    barcodes = spark.createDataFrame([(TEN, "a", "1", "ean"), (THIRTEEN, "a", "1", "ean"), ("0-306", "b", "2", "ean")], S.BARCODE_ROWS)
    quarantine = spark.createDataFrame([(1, "q", "t", [], "u", "a", ARABIC, day, False), (2, "r", "t", [], "u", "a", None, day, False)],
                                       S.QUARANTINE)
    covers = spark.createDataFrame([(THIRTEEN, None, b"13", day), (ARABIC, None, b"ar", day), ("q", None, b"q", day)], S.COVERS)
    res = unify_isbn_forms(books, barcodes, quarantine, covers, sources)
    assert {r["isbn"]: (r["title"], r["merged_isbns"]) for r in res.books.collect()} == {
        THIRTEEN: ("ten", [TEN, THIRTEEN, ARABIC]), "0-306": ("bad", ["0-306"]), "080442957X": ("bad too", ["080442957X"])}
    assert sorted(map(tuple, res.barcodes.collect())) == [("0-306", "b", "2", "ean"), (THIRTEEN, "a", "1", "ean")]
    assert {r["id"]: r["resolved_isbn"] for r in res.quarantine.collect()} == {1: THIRTEEN, 2: None}
    # The chosen book has no cover, so the first form with one gives it.
    assert {r["isbn"]: bytes(r["content"]) for r in res.covers.collect()} == {THIRTEEN: b"13", "q": b"q"}


def test_ingested_catalog(spark, tiny_dir):
    def unified(isbn):
        digits = "".join(str(int(c)) for c in isbn) if M.is_valid_isbn(isbn) else isbn
        if digits == isbn and not M.is_valid_isbn(isbn) or len(digits) == 13:
            return digits
        body = "978" + digits[:9]
        return body + str(-sum(int(c) * (1, 3)[i % 2] for i, c in enumerate(body)) % 10)

    priority = {s["name"]: s["priority"] for s in _rows(tiny_dir, "sources")}
    groups = {}
    for book in ingest_runs.ingest_listings(spark, tiny_dir).collect():
        groups.setdefault(unified(book["isbn"]), []).append(book)
    got = {r["isbn"]: r for r in replay_runs.unify_isbn_forms(spark, tiny_dir).collect()}
    assert set(got) == set(groups)
    for isbn, books in groups.items():
        best = min(books, key=lambda b: (priority.get(b["source_name"], M.UNKNOWN), b["isbn"] != isbn, b["isbn"]))
        assert tuple(got[isbn])[1:] == (*tuple(best)[1:], sorted(b["isbn"] for b in books))
