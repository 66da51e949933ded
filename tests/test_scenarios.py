"""Ingest, decode and job rules on small made-up message logs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators import events as E
from shelfwise.operators import ingest as I
from shelfwise.operators import jobs as J
from shelfwise.sources.workspace import materialize

T0 = dt.datetime(2026, 3, 2)
SOURCES = [("manual", 0, False), ("shop_a", 10, True), ("shop_b", 15, True), ("shop_c", 20, True),
           ("shop_d", 20, True)]


def book(isbn, src, title="T", barcodes=(), crawl=1):
    # Made-up crawler messages for the tests.
    return json.dumps({"type": "book", "crawlId": crawl, "book": {
        "isbn": isbn, "title": title, "authors": ["A"], "url": f"https://{src}.example/{isbn}/{title}",
        "sourceName": src, "barcodes": [{"value": v, "type": "ean"} for v in barcodes]}})


def done(crawl=1, n=1):
    return json.dumps({"type": "completed", "crawlId": crawl, "booksFound": n})


def log(spark, messages):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, S.CRAWL_EVENTS)


def empty(spark, name):
    return spark.createDataFrame([], S.TABLES[name])


def ingest(spark, messages, books=None, quarantine=None):
    """Run the ingest operators, staging shared steps as the ingest job does."""
    events, _ = E.decode_events(log(spark, messages), stage=materialize)
    events = materialize(events)
    listings, _, _ = E.route_events(events)
    batches = E.assign_batches(events, stage=materialize).select("seq", "batch_id")
    batched = materialize(E.validate_listings(listings).join(batches, "seq"))
    sources = spark.createDataFrame(SOURCES, S.SOURCES)
    return I.ingest_listings(books if books is not None else empty(spark, "books"), empty(spark, "barcodes"),
                             quarantine if quarantine is not None else empty(spark, "quarantine"),
                             empty(spark, "quarantine_barcodes"), sources, batched, stage=materialize)


def winner(res, isbn):
    return res.books.where(F.col("isbn") == isbn).first()["source_name"]


GOOD = "9780306406157"


def test_first_listing_wins_tie_inside_batch(spark):
    assert winner(ingest(spark, [book(GOOD, "shop_c"), book(GOOD, "shop_d")]), GOOD) == "shop_c"


def test_incoming_wins_tie_across_batches(spark):
    assert winner(ingest(spark, [book(GOOD, "shop_c"), done(), book(GOOD, "shop_d")]), GOOD) == "shop_d"


def test_barcodes_follow_batch_winner(spark):
    one = ingest(spark, [book(GOOD, "shop_a", barcodes=["A1"]), book(GOOD, "shop_c", barcodes=["C1"])])
    assert {r["value"] for r in one.barcodes.collect()} == {"A1"}
    two = ingest(spark, [book(GOOD, "shop_a", barcodes=["A1"]), done(), book(GOOD, "shop_c", barcodes=["C1"])])
    assert winner(two, GOOD) == "shop_a"
    assert {r["value"] for r in two.barcodes.collect()} == {"A1", "C1"}
    three = ingest(spark, [book(GOOD, "shop_a", barcodes=["A1"]), book(GOOD, "shop_a", barcodes=["A2"]),
                           done(), book(GOOD, "shop_a")])
    assert three.barcodes.count() == 0


def test_batches_cut_at_size_and_terminal_events(spark):
    msgs = [book(GOOD, "shop_a", title=str(i)) for i in range(301)] + [done()] + \
        [book(GOOD, "shop_a", title="x"), book(GOOD, "shop_a", title="y"), done(), done()]
    events, _ = E.decode_events(log(spark, msgs))
    sizes = sorted(r["count"] for r in E.assign_batches(events).groupBy("batch_id").count().collect())
    assert sizes == [1, 2, 300]
    ids = [r["batch_id"] for r in E.assign_batches(events).orderBy("seq").collect()]
    assert ids[0] == 0 and ids[300] == 1 and ids[-1] == 2


def test_unknown_source_rejected_rest_ingested(spark):
    res = ingest(spark, [book(GOOD, "Shop_A"), book("9780140449136", "shop_b")])
    assert [r["isbn"] for r in res.books.collect()] == ["9780140449136"]
    assert [r["source_name"] for r in res.unknown_source.collect()] == ["Shop_A"]


def test_quarantine_refreshes_and_stays_deleted(spark):
    q = spark.createDataFrame([(5, "978-1", "Old", ["A"], "u", "shop_a", None, T0, True)], S.QUARANTINE)
    res = ingest(spark, [book("978-1", "shop_a", title="New")], quarantine=q)
    row = res.quarantine.where(F.col("id") == 5).first()
    assert (row["title"], row["deleted"]) == ("New", True)


def test_corrections_are_per_source(spark):
    q = spark.createDataFrame([(5, "978-1", "Old", ["A"], "u", "shop_a", GOOD, T0, False)], S.QUARANTINE)
    res = ingest(spark, [book("978-1", "shop_a", title="fixed"), book("978-1", "shop_b", title="other")],
                 quarantine=q)
    assert [(r["isbn"], r["title"]) for r in res.books.collect()] == [(GOOD, "fixed")]
    assert res.quarantine.count() == 2


def test_bad_messages_are_rejected_with_reason(spark):
    msgs = ['{"type":"book","crawlId":1', '{"type":"Book","crawlId":1}', '{"type":"book","crawlId":1}',
            '{"type":"progress","crawlId":1,"booksFound":"4"}', '{"type":"progress","crawlId":"1","booksFound":4}',
            '  {"type":"heartbeat","crawlId":1}\n', '{"type":"progress","crawlId":1,"booksFound":4} x',
            '{"type":"error","crawlId":1,"error":null}', '[1]']
    _, rejects = E.decode_events(log(spark, msgs))
    got = {r["seq"]: r["reason"] for r in rejects.collect()}
    assert got == {1: "not_json", 2: "unknown_type", 3: "bad_field", 4: "bad_field", 5: "bad_field",
                   7: "not_json", 8: "bad_field", 9: "not_json"}


def test_job_fields_take_last_writer(spark):
    msgs = [json.dumps({"type": "progress", "crawlId": 1, "booksFound": 9}),
            json.dumps({"type": "progress", "crawlId": 1, "booksFound": 4}),
            json.dumps({"type": "error", "crawlId": 2, "error": "x" * 2500}),
            json.dumps({"type": "completed", "crawlId": 2, "booksFound": 7}),
            json.dumps({"type": "heartbeat", "crawlId": 99})]
    events, _ = E.decode_events(log(spark, msgs))
    jobs = spark.createDataFrame([(1, "shop_a", T0, None, "RUNNING", 0, None, None),
                                  (2, "shop_b", T0, None, "RUNNING", 0, None, None)], S.CRAWL_JOBS)
    got = {r["id"]: r for r in J.fold_job_events(jobs, events).collect()}
    assert got[1]["books_found"] == 4 and got[1]["status"] == "RUNNING"
    assert got[2]["status"] == "SUCCESS" and got[2]["books_found"] == 7
    assert got[2]["error_message"] == "x" * 2000
    assert set(got) == {1, 2}


def test_stale_bounds_are_strict(spark):
    as_of = T0 + dt.timedelta(hours=1)
    jobs = spark.createDataFrame([
        (1, "a", T0, None, "RUNNING", 0, None, as_of - dt.timedelta(seconds=120)),
        (2, "b", T0, None, "RUNNING", 0, None, as_of - dt.timedelta(seconds=121)),
        (3, "c", as_of - dt.timedelta(seconds=301), None, "RUNNING", 0, None, None),
        (4, "d", as_of - dt.timedelta(seconds=300), None, "RUNNING", 0, None, None),
        (5, "e", T0, None, "SUCCESS", 0, None, None)], S.CRAWL_JOBS)
    got = sorted(r["id"] for r in J.stale_jobs(jobs, F.lit(as_of)).collect())
    assert got == [2, 3]


def test_dispatch_failures_fail_new_jobs(spark):
    jobs = spark.createDataFrame([(5, "shop_a", T0, None, "SUCCESS", 3, None, None)], S.CRAWL_JOBS)
    accepted = spark.createDataFrame([(10, T0, "shop_b"), (11, T0, "shop_c")], "seq long, ts timestamp, source_name string")
    fails = spark.createDataFrame([(11, "shop_c", "queue down")], "seq long, source_name string, message string")
    _, new = J.open_jobs(jobs, accepted, fails)
    got = {r["id"]: (r["source_name"], r["status"], r["error_message"], r["finished_at"]) for r in new.collect()}
    assert got == {6: ("shop_b", "RUNNING", None, None), 7: ("shop_c", "FAILED", "queue down", None)}


def test_cover_uploads_from_files(spark, tmp_path):
    from shelfwise.operators.covers import ingest_covers
    from shelfwise.sources.tables import cover_uploads_from_files
    # Made-up image bytes for the test.
    (tmp_path / "9780306406157.png").write_bytes(b"\x89PNG fake")
    (tmp_path / "9780140449136.svg").write_bytes(b"<svg/>")
    uploads = cover_uploads_from_files(spark, str(tmp_path))
    covers, rejects = ingest_covers(empty(spark, "covers"), uploads)
    assert {r["isbn"]: r["content_type"] for r in covers.collect()} == {"9780306406157": "image/png"}
    assert {r["isbn"]: r["reason"] for r in rejects.collect()} == {"9780140449136": "no_type"}


def test_feed_announces_opened_jobs(spark):
    msgs = [json.dumps({"type": "progress", "crawlId": 6, "booksFound": 2}),
            json.dumps({"type": "completed", "crawlId": 6, "booksFound": 5})]
    events, _ = E.decode_events(log(spark, msgs))
    jobs = spark.createDataFrame([(6, "shop_b", T0, None, "RUNNING", 0, None, None)], S.CRAWL_JOBS)
    accepted = spark.createDataFrame([(100, T0, "shop_c")], "seq long, ts timestamp, source_name string")
    _, new = J.open_jobs(jobs, accepted)
    feed = J.job_change_feed(events, jobs, empty(spark, "crawl_job_errors"), opened=new)
    got = sorted((r["seq"], r["kind"], r["crawl_id"], r["status"], r["books_found"], r["error_count"])
                 for r in feed.collect())
    assert got == [(1, "crawl-job-progress", 6, None, 2, None), (2, "crawl-job-updated", 6, "SUCCESS", 5, 0),
                   (100, "crawl-job-started", 7, "RUNNING", 0, None)]


def test_only_messages_of_wanted_types_are_parsed(spark, monkeypatch):
    # Made-up messages; one spells its type with an escape.
    messages = [book("1", "shop_a", title="progress"), done(), '{"type":"progress","crawlId":1,"booksFound":2}',
                '{"type":"\\u0070rogress","crawlId":1,"booksFound":3}', '{"type":"heartbeat","crawlId":1}', "progress"]
    parsed, judge = [], E.parse_messages
    monkeypatch.setattr(E, "parse_messages", lambda raw, dedup=True: parsed.append(raw.count()) or judge(raw, dedup))
    raw = log(spark, messages + messages[:1])
    for types, seqs in ((["progress"], [3, 4]), (["book"], [1, 7]), (E.JOB_TYPES, [2, 3, 4, 5])):
        found = E.events_of(raw, types)
        every = E.decode_events(raw)[0].where(F.col("type").isin(*types))
        assert sorted(r["seq"] for r in found.collect()) == seqs
        assert sorted(map(str, found.collect())) == sorted(map(str, every.collect()))
    assert parsed[0::2] == [4, 3, 6] and parsed[1::2] == [7, 7, 7]
