"""Time-outs of silent jobs against checking each job's heartbeats one by one."""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise import schemas as S
from shelfwise.streaming import job_streams
from tests import sequential_model as M
from tests.test_curation_model import _rows

START = dt.datetime(2026, 3, 2)


def _after(minutes, seconds=0):
    return START + dt.timedelta(minutes=minutes, seconds=seconds)


def _silent_jobs(jobs, log):
    events, _ = M.decode([(r["seq"], r["ts"], r["value"]) for r in log])
    latest = max(r["ts"] for r in log)
    beats, ends = {}, {}
    for e in events.values():
        if e["type"] == "heartbeat":
            beats.setdefault(e["crawl_id"], []).append(e["ts"])
        elif e["type"] in M.TERMINAL:
            ends[e["crawl_id"]] = min(e["ts"], ends.get(e["crawl_id"], e["ts"]))
    out = set()
    for job in jobs:
        if job["status"] != "RUNNING":
            continue
        due, last = job["started_at"] + dt.timedelta(minutes=5), None
        stored = [job["last_heartbeat_at"]] if job["last_heartbeat_at"] else []
        for beat in sorted(beats.get(job["id"], []) + stored):
            if job["started_at"] <= beat <= due:
                due, last = beat + dt.timedelta(minutes=2), beat
        if due < latest and not ends.get(job["id"], latest) <= due:
            out.add((job["id"], job["source_name"], due, last))
    return out


def _naive(df):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in df.collect()]


def _log(folder, parts):
    """One file per part of the log, read in this order."""
    for i, rows in enumerate(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", "UTC")), ("value", pa.string())])), path)
        os.utime(path, (time.time() - 100 + i,) * 2)
    return str(folder)


@pytest.mark.parametrize("late_first", [False, True])
def test_matches_one_by_one_however_the_log_arrives(spark, small_dir, tmp_path, late_first):
    log = _rows(small_dir, "crawl_events")
    parts = [log[i::3] for i in range(3)] if late_first else [log]
    (tmp_path / "log").mkdir()
    state = str(tmp_path / "state")
    job_streams.start_job_timeouts(spark, _log(tmp_path / "log", parts[::-1]), small_dir, state, 1).awaitTermination()
    want = _silent_jobs(_rows(small_dir, "crawl_jobs"), log)
    got = _naive(job_streams.job_timeouts(spark, state))
    assert want and len(got) == len(want) and set(got) == want


def test_reported_in_time_taken_back_and_kept_over_a_restart(spark, tmp_path):
    """Made-up jobs: 1 beats late in the log, 2 never does, 3 ends in time, 4 beats on its deadline."""
    def event(seq, at, kind, job):
        return dict(seq=seq, ts=at, value=json.dumps({"type": kind, "crawlId": job, "booksFound": 1}))

    jobs = [(i, f"shop{i}", START, None, "RUNNING", 0, None, None) for i in (1, 2, 3, 4)]
    spark.createDataFrame(jobs, S.CRAWL_JOBS).write.parquet(str(tmp_path / "crawl_jobs.parquet"))
    log, state = tmp_path / "log", str(tmp_path / "state")
    log.mkdir()
    first = [event(1, _after(4), "completed", 3), event(2, _after(5), "heartbeat", 4), event(3, _after(5, 30), "progress", 9)]
    second = [event(4, _after(3), "heartbeat", 1), event(5, _after(4, 30), "heartbeat", 1), event(4, _after(3), "heartbeat", 1)]
    _log(log, [first, second])

    def run():
        job_streams.start_job_timeouts(spark, str(log), str(tmp_path), state, 1).awaitTermination()
        return sorted(_naive(job_streams.timeout_notices(spark, state).select("trigger", "id", "timed_out_at", "taken_back")))

    early = [(0, 1, _after(5), False), (0, 2, _after(5), False), (1, 1, _after(5), True)]
    assert run() == early
    third = [event(6, _after(7), "heartbeat", 4), event(7, _after(7, 1), "progress", 9)]
    pq.write_table(pa.Table.from_pylist(third, pq.read_schema(log / "part-0.parquet")), log / "part-3.parquet")
    later = [n for n in run() if n not in early]
    assert [n[1:] for n in later] == [(1, _after(6, 30), False)]
    assert {r[0] for r in _naive(job_streams.job_timeouts(spark, state))} == {1, 2}
