"""Versions of books against the row-at-a-time ingest, and suggested ISBNs against every pair."""

from shelfwise import schemas as S
from shelfwise.operators.curation import suggest_corrections
from shelfwise.operators.ingest import book_history
from shelfwise.plans import curation_runs, ingest_runs
from shelfwise.sources.tables import read_table
from tests import search_model
from tests import sequential_model as M

FIELDS = ("title", "authors", "url", "source_name")


class _Traced(M.Catalog):
    """A catalog that remembers which listing last wrote each book."""

    def __init__(self, *tables):
        super().__init__(*tables)
        self.writer, self.touched = {}, set()

    def _upsert(self, winners):
        for w in winners:
            before = self.books.get(w["isbn"])
            super()._upsert([w])
            if self.books[w["isbn"]] is not before:
                self.writer[w["isbn"]] = w["seq"]
                self.touched.add(w["isbn"])


def _content(book):
    return tuple(tuple(book[f]) if f == "authors" else book[f] for f in FIELDS)


def test_book_history(spark, small_dir):
    def rows(name):
        return [r.asDict() for r in read_table(spark, small_dir, name).collect()]

    events, _ = M.decode([(r["seq"], r["ts"], r["value"]) for r in rows("crawl_events")])
    catalog = _Traced(*[rows(t) for t in ("sources", "books", "barcodes", "quarantine", "quarantine_barcodes")])
    latest = {isbn: (0, _content(b)) for isbn, b in catalog.books.items()}
    want = {(isbn, 0): (None, None, None, None, *content) for isbn, (_, content) in latest.items()}
    for batch_id, batch in M.batches(events):
        catalog.touched = set()
        catalog.apply(batch)
        for isbn in catalog.touched:
            version, before = latest.get(isbn, (0, None))
            content = _content(catalog.books[isbn])
            if content != before:
                listing = events[catalog.writer[isbn]]
                latest[isbn] = (version + 1, content)
                want[isbn, version + 1] = (batch_id, listing["seq"], listing["crawl_id"],
                                           listing["book"]["isbn"] != isbn, *content)
    got = ingest_runs.book_history(spark, small_dir).collect()
    assert len(got) == len(want)
    assert {(r["isbn"], r["version"]): (r["batch_id"], r["seq"], r["crawl_id"], r["promoted"], *_content(r))
            for r in got} == want
    assert any(version > 1 for _, version in want) and any(row[3] for row in want.values())


def test_history_deals_books_out_once(spark):
    sources = spark.createDataFrame([("s", 1)], "name string, priority int")
    books = spark.createDataFrame([("1", "River", ["Ann"], "u", "s")], S.BOOKS)
    winners = spark.createDataFrame([(5, 1, 0, 0, 1, "1", "Rivers", ["Ann"], "u", "s")],
                                    "seq long, crawl_id long, batch_id long, phase int, priority int, isbn string, title string, "
                                    "authors array<string>, url string, source_name string")
    history = book_history(books, winners, sources)
    assert history._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(isbn") == 1
    assert [(r["version"], r["title"], r["seq"]) for r in history.orderBy("version").collect()] == [(0, "River", None), (1, "Rivers", 5)]


def _intended(text):
    kept = "".join(c for c in text.replace("x", "X") if c in "0123456789X")
    if len(kept) == 13 and "X" not in kept:
        return kept if M.is_valid_isbn(kept) else None
    if len(kept) != 10 or "X" in kept[:9]:
        return None
    digits = [10 if c == "X" else int(c) for c in kept]
    if sum(d * w for d, w in zip(digits, range(10, 0, -1))) % 11:
        return None
    return next(i for i in (f"978{kept[:9]}{c}" for c in range(10)) if M.is_valid_isbn(i))


def _suggestions(quarantine, books):
    out = {}
    grams = {b["isbn"]: search_model.trigrams(b["title"]) for b in books}
    for q in quarantine:
        if q["deleted"] or q["resolved_isbn"] is not None:
            continue
        form, own = _intended(q["invalid_isbn"]), search_model.trigrams(q["title"])
        found = {b["isbn"] for b in books if M.is_valid_isbn(b["isbn"]) and set(b["authors"]) & set(q["authors"])
                 and own and own == grams[b["isbn"]]}
        out |= {(q["id"], isbn): (isbn == form, isbn in found) for isbn in found | ({form} - {None})}
    return out


def test_suggested_corrections(spark, small_dir):
    quarantine, books = ([r.asDict() for r in read_table(spark, small_dir, t).collect()] for t in ("quarantine", "books"))
    got = curation_runs.suggest_corrections(spark, small_dir).collect()
    want = _suggestions(quarantine, books)
    assert {(r["quarantine_id"], r["suggested_isbn"]): (r["by_form"], r["by_book"]) for r in got} == want
    assert len(got) == len(want) > 0


def test_suggestions_for_made_up_rows(spark):
    # Made-up listings: an ISBN-10 ending in x, a hyphenated ISBN, a title without letters, and null authors.
    bad = [("0-8044-2957-x", "A tale", ["Ann"]), ("978-0-306-40615-7", "Other", ["Bo"]), ("?", "!!", ["Ann"]),
           ("1", "TALE, a", ["Ann", "Ann", "Bo"]), ("2", "A tale", None)]
    quarantine = spark.createDataFrame(
        [(i, *row, "", "s", None, None, False) for i, row in enumerate(bad)],
        "id long, invalid_isbn string, title string, authors array<string>, url string, source_name string, "
        "resolved_isbn string, created_at timestamp, deleted boolean")
    books = spark.createDataFrame([("9780306406157", "a Tale", ["Ann", "Bo"], "", "s"), ("12", "a tale", ["Ann"], "", "s"),
                                   ("9780804429573", "!!", ["Ann"], "", "s")], S.BOOKS)
    got = sorted(tuple(r) for r in suggest_corrections(quarantine, books).collect())
    assert got == [(0, "9780306406157", False, True), (0, "9780804429573", True, False),
                   (1, "9780306406157", True, False), (3, "9780306406157", False, True)]
