"""Crawl-job operators against applying each event or request in seq order in Python."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import crawl_runs
from tests import sequential_model as M

STATUS = {"completed": "SUCCESS", "error": "FAILED", "cancelled": "CANCELLED"}


def _naive(v):
    return v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v


def _rows(folder, name):
    return [{k: _naive(v) for k, v in r.items()}
            for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


@pytest.fixture(scope="module")
def world(small_dir):
    raw = [(r["seq"], r["ts"], r["value"]) for r in _rows(small_dir, "crawl_events")]
    events, _ = M.decode(raw)
    jobs = {j["id"]: dict(j) for j in _rows(small_dir, "crawl_jobs")}
    for seq in sorted(events):
        e = events[seq]
        j = jobs.get(e["crawl_id"])
        if j is None:
            continue
        t = e["type"]
        if t in STATUS:
            j["status"], j["finished_at"] = STATUS[t], e["ts"]
        if t in ("progress", "completed", "cancelled"):
            j["books_found"] = e["books_found"]
        if t == "error":
            j["error_message"] = e["error"][:2000]
        if t == "heartbeat":
            j["last_heartbeat_at"] = e["ts"]
    return events, jobs


def test_fold_job_events(spark, small_dir, world):
    got = {r["id"]: r.asDict() for r in crawl_runs.fold_job_events(spark, small_dir).collect()}
    assert got == world[1]


def test_latest_progress_and_heartbeat(spark, small_dir, world):
    events = world[0]
    want_p, want_h = {}, {}
    for seq in sorted(events):
        e = events[seq]
        if e["type"] == "progress":
            want_p[e["crawl_id"]] = e["books_found"]
        if e["type"] == "heartbeat":
            want_h[e["crawl_id"]] = e["ts"]
    assert {r["crawl_id"]: r["books_found"] for r in crawl_runs.latest_progress(spark, small_dir).collect()} == want_p
    assert {r["crawl_id"]: r["last_heartbeat_at"]
            for r in crawl_runs.latest_heartbeat(spark, small_dir).collect()} == want_h


def test_error_counts_and_feed(spark, small_dir, world):
    events, _ = world
    stored_jobs = {j["id"]: j for j in _rows(small_dir, "crawl_jobs")}
    counts = {}
    for e in _rows(small_dir, "crawl_job_errors"):
        counts[e["crawl_job_id"]] = counts.get(e["crawl_job_id"], 0) + 1
    feed = {}
    books = {k: j["books_found"] for k, j in stored_jobs.items()}
    running = dict(counts)
    for seq in sorted(events):
        e = events[seq]
        cid, t = e["crawl_id"], e["type"]
        if t == "progress":
            feed[seq] = ("crawl-job-progress", cid, None, e["books_found"], None)
        if cid not in stored_jobs:
            continue
        if t in ("progress", "completed", "cancelled"):
            books[cid] = e["books_found"]
        if t in STATUS:
            feed[seq] = ("crawl-job-updated", cid, STATUS[t], books[cid], running.get(cid, 0))
        if t == "crawl_error":
            running[cid] = running.get(cid, 0) + 1
    got = {r["seq"]: (r["kind"], r["crawl_id"], r["status"], r["books_found"], r["error_count"])
           for r in crawl_runs.job_change_feed(spark, small_dir).collect()}
    assert got == feed
    got_counts = {r["crawl_job_id"]: r["n_errors"] for r in crawl_runs.error_counts(spark, small_dir).collect()}
    assert got_counts == {k: v for k, v in running.items() if v}


def test_classify_and_open(spark, small_dir, world):
    _, jobs = world
    sources = _rows(small_dir, "sources")
    names = {s["name"]: s for s in sources}
    running = {j["source_name"] for j in jobs.values() if j["status"] == "RUNNING"}
    reqs = sorted((r for r in _rows(small_dir, "api_requests") if r["route"] == "crawl"), key=lambda r: r["seq"])
    accepted, want = set(), {}
    for r in reqs:
        if r["arg"] is None:
            for s in sorted(names):
                if names[s]["enabled"] and s not in running and s not in accepted:
                    accepted.add(s)
                    want[(r["seq"], s)] = "accepted"
        elif r["arg"] not in names:
            want[(r["seq"], r["arg"])] = "unknown_source"
        elif r["arg"] in running or r["arg"] in accepted:
            want[(r["seq"], r["arg"])] = "already_running"
        else:
            accepted.add(r["arg"])
            want[(r["seq"], r["arg"])] = "accepted"
    got = {(r["seq"], r["source_name"]): r["outcome"]
           for r in crawl_runs.classify_crawl_requests(spark, small_dir).collect()}
    assert got == want
    max_id = max(jobs)
    new = sorted(k for k, v in want.items() if v == "accepted")
    want_ids = {k: max_id + i for i, k in enumerate(new, start=1)}
    got_t = {(r["seq"], r["source_name"]): r["crawl_id"] for r in crawl_runs.trigger_crawls(spark, small_dir).collect()}
    assert {k: v for k, v in got_t.items() if v is not None} == want_ids


def test_pending_cancellations(spark, small_dir, world):
    events, jobs = world
    flags = {}
    reqs = [r for r in _rows(small_dir, "api_requests") if r["route"] == "cancel"]
    for r in reqs:
        a = r["arg"]
        if a is None or not a.isascii() or not a.isdigit():
            continue
        j = jobs.get(int(a))
        if j and j["status"] == "RUNNING" and j["source_name"] is not None:
            flags.setdefault(j["source_name"], []).append(r["ts"])
    cancels = [(e["ts"], jobs[e["crawl_id"]]["source_name"]) for e in events.values()
               if e["type"] == "cancelled" and e["crawl_id"] in jobs]
    want = {}
    for src, times in flags.items():
        open_ = [t for t in times if not any(ct > t and cs == src for ct, cs in cancels)]
        if open_:
            want[src] = max(open_)
    got = {r["source_name"]: r["flagged_at"] for r in crawl_runs.pending_cancellations(spark, small_dir).collect()}
    assert got == want


def test_stale_and_expire(spark, small_dir, world):
    _, jobs = world
    as_of = datetime.datetime(2026, 4, 1)
    hb, st = datetime.timedelta(minutes=2), datetime.timedelta(minutes=5)
    stale = {i for i, j in jobs.items() if j["status"] == "RUNNING" and (
        (j["last_heartbeat_at"] is not None and j["last_heartbeat_at"] < as_of - hb)
        or (j["last_heartbeat_at"] is None and j["started_at"] < as_of - st))}
    got = {r["id"] for r in crawl_runs.stale_jobs(spark, small_dir, as_of).collect()}
    assert got == stale
    expired = {r["id"]: r for r in crawl_runs.expire_stale_jobs(spark, small_dir, as_of).collect()}
    for i in stale:
        assert expired[i]["status"] == "FAILED"
        assert expired[i]["finished_at"] == as_of
        assert expired[i]["error_message"] == "Job timed out — no heartbeat received"


def test_job_report_positions(spark, small_dir, world):
    _, jobs = world
    counts = {}
    for e in _rows(small_dir, "crawl_job_errors"):
        counts[e["crawl_job_id"]] = counts.get(e["crawl_job_id"], 0) + 1
    events = world[0]
    for e in events.values():
        if e["type"] == "crawl_error" and e["crawl_id"] in jobs:
            counts[e["crawl_id"]] = counts.get(e["crawl_id"], 0) + 1
    order = sorted(jobs.values(), key=lambda j: (j["started_at"], j["id"]), reverse=True)
    want = {j["id"]: (i, counts.get(j["id"], 0)) for i, j in enumerate(order, start=1)}
    got = {r["id"]: (r["position"], r["error_count"]) for r in crawl_runs.job_report(spark, small_dir).collect()}
    assert got == want


def test_idle_sources_and_summary(spark, small_dir, world):
    events, jobs = world
    sources = _rows(small_dir, "sources")
    running = {j["source_name"] for j in jobs.values() if j["status"] == "RUNNING"}
    want_idle = {s["name"]: s["priority"] for s in sources if s["enabled"] and s["name"] not in running}
    assert {r["name"]: r["priority"] for r in crawl_runs.idle_sources(spark, small_dir).collect()} == want_idle
    errors = {}
    for e in _rows(small_dir, "crawl_job_errors"):
        errors[e["crawl_job_id"]] = errors.get(e["crawl_job_id"], 0) + 1
    for e in events.values():
        if e["type"] == "crawl_error" and e["crawl_id"] in jobs:
            errors[e["crawl_id"]] = errors.get(e["crawl_id"], 0) + 1
    want = {}
    for j in jobs.values():
        w = want.setdefault(j["source_name"], [0, 0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1 + ["RUNNING", "SUCCESS", "FAILED", "CANCELLED"].index(j["status"])] += 1
        w[5] += j["books_found"] or 0
        w[6] += errors.get(j["id"], 0)
    got = {r["source_name"]: [r["jobs"], r["running"], r["succeeded"], r["failed"], r["cancelled"],
                              r["books_found"], r["errors"]]
           for r in crawl_runs.source_crawl_summary(spark, small_dir).collect()}
    assert got == want
