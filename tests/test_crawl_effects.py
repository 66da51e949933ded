"""Outcomes of listings, and taking back a crawl, against the row-at-a-time consumer."""

import pytest

from shelfwise.plans import ingest_runs, replay_runs
from tests import sequential_model as M
from tests.test_curation_model import _rows

TABLES = ("sources", "books", "barcodes", "quarantine", "quarantine_barcodes")


def _best(listings, catalog):
    best = {}
    for li in sorted(listings, key=lambda li: (catalog.prio(li["source_name"]), li["seq"])):
        best.setdefault(li["isbn"], li["seq"])
    return best


def _outcomes(folder):
    """(isbn, promoted, outcome, beaten_by) per seq, asked of the catalog before each merge."""
    events, _ = M.decode([(r["seq"], r["ts"], r["value"]) for r in _rows(folder, "crawl_events")])
    catalog, told = M.Catalog(*[_rows(folder, name) for name in TABLES]), {}
    for _, batch in M.batches(events):
        offered, first_seen = ([], []), {}
        for e in batch:
            li = dict(e["book"], seq=e["seq"])
            key = li["isbn"], li["source_name"]
            if li["source_name"] not in catalog.priority:
                told[e["seq"]] = (li["isbn"], False, "unknown_source", None)
            elif M.is_valid_isbn(li["isbn"]):
                offered[0].append(li)
            elif first_seen.setdefault(key, e["seq"]) != e["seq"]:
                told[e["seq"]] = (li["isbn"], False, "repeated", first_seen[key])
            elif key in catalog.fixes:
                offered[1].append(dict(li, isbn=catalog.fixes[key]))
            else:
                told[e["seq"]] = (li["isbn"], False, "quarantined", None)
        stored = {isbn: catalog.prio(b["source_name"]) for isbn, b in catalog.books.items()}
        for promoted, listings in enumerate(offered):
            best = _best(listings, catalog)
            for li in listings:
                winner = best[li["isbn"]]
                beaten = stored.get(li["isbn"], M.UNKNOWN) < catalog.prio(li["source_name"])
                outcome = "repeated" if winner != li["seq"] else "outranked" if beaten else "written"
                told[li["seq"]] = (li["isbn"], bool(promoted), outcome, winner if winner != li["seq"] else None)
            for li in listings:
                if best[li["isbn"]] == li["seq"]:
                    stored[li["isbn"]] = min(stored.get(li["isbn"], M.UNKNOWN), catalog.prio(li["source_name"]))
        catalog.apply(batch)
    return told


def test_listing_outcomes(spark, small_dir):
    rows = ingest_runs.listing_outcomes(spark, small_dir).drop("crawl_id").collect()
    want = _outcomes(small_dir)
    assert len(rows) == len(want)
    assert {r["seq"]: tuple(r)[1:] for r in rows} == want
    assert {"repeated", "quarantined", "outranked", "written", "unknown_source"} == {o[2] for o in want.values()}


@pytest.mark.parametrize("crawl_id", [7])
def test_reverted_crawl_never_happened(spark, small_dir, crawl_id):
    events, _ = M.decode([(r["seq"], r["ts"], r["value"]) for r in _rows(small_dir, "crawl_events")])
    with_it, without = [M.Catalog(*[_rows(small_dir, name) for name in TABLES]) for _ in range(2)]
    for _, batch in M.batches(events):
        with_it.apply(batch)
        without.apply([e for e in batch if e["crawl_id"] != crawl_id])
    books = dict(with_it.books)
    changes = replay_runs.revert_crawl(spark, small_dir, crawl_id).collect()
    for row in changes:
        change = row.asDict()
        if change.pop("change") == "removed":
            del books[row["isbn"]]
        else:
            assert books[row["isbn"]] != change
            books[row["isbn"]] = change
    assert changes and books == without.books


def test_job_facts_are_read_without_storing_the_decoded_log(spark, tiny_dir):
    from shelfwise.plans import crawl_runs
    for job in (crawl_runs.latest_heartbeat, crawl_runs.latest_progress):
        assert all("crawl_events.parquet" in path for path in job(spark, tiny_dir).inputFiles())
    assert not any("/stages/events-" in path for path in crawl_runs.idle_sources(spark, tiny_dir).inputFiles())
