"""Streams equal their batch jobs, also when stopped and restarted mid-way."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from shelfwise.operators import events as events_of
from shelfwise.operators import jobs as jobs_of
from shelfwise.plans import crawl_runs, ingest_runs
from shelfwise.sources.tables import read_table
from shelfwise.streaming import ingest_stream, job_streams


@pytest.fixture(scope="module")
def split_log(small_dir, tmp_path_factory):
    """The sf0.01 crawler log cut into 4 files in seq order, oldest file first."""
    folder = tmp_path_factory.mktemp("log")
    table = pq.read_table(os.path.join(small_dir, "crawl_events.parquet")).sort_by("seq")
    n = table.num_rows
    now = time.time() - 100
    for i in range(4):
        part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
        path = folder / f"part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (now + i, now + i))
    return str(folder)


def _books(df):
    return {r["isbn"]: (r["title"], tuple(r["authors"]), r["url"], r["source_name"]) for r in df.collect()}


def test_stream_ingest_equals_batch_after_restart(spark, small_dir, split_log, tmp_path):
    state = str(tmp_path / "state")
    q, _ = ingest_stream.start_stream_ingest(spark, split_log, small_dir, state, max_files_per_trigger=1,
                                             available_now=False, processing_time="1 second")
    while q.lastProgress is None or q.lastProgress.get("batchId", 0) < 1:
        time.sleep(0.5)
    q.stop()
    q2, job = ingest_stream.start_stream_ingest(spark, split_log, small_dir, state, max_files_per_trigger=1)
    q2.awaitTermination()
    final = job.finish()
    got = _books(spark.read.parquet(f"{final}/books.parquet"))
    assert got == _books(ingest_runs.ingest_listings(spark, small_dir))
    err = job.error_log()
    want_err = crawl_runs.log_crawl_errors(spark, small_dir)
    assert sorted(map(tuple, err.collect())) == sorted(map(tuple, want_err.collect()))


def test_stream_feed_equals_batch_after_restart(spark, small_dir, split_log, tmp_path):
    state = str(tmp_path / "feed")
    q = job_streams.start_job_change_feed(spark, split_log, small_dir, state, max_files_per_trigger=2)
    q.awaitTermination()
    q = job_streams.start_job_change_feed(spark, split_log, small_dir, state, max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(map(tuple, job_streams.read_feed(spark, state).collect()))
    want = sorted(map(tuple, crawl_runs.job_change_feed(spark, small_dir).collect()))
    assert got == want


def _timed_out_by_batch(spark, tables):
    """Folded jobs, with silent ones failed at the log's latest time."""
    events, _ = events_of.decode_events(read_table(spark, tables, "crawl_events"))
    latest = F.lit(events.agg(F.max("ts")).first()[0])
    folded = crawl_runs.fold_job_events(spark, tables)
    return jobs_of.expire_stale_jobs(folded, jobs_of.latest_progress(events), latest)[0]


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_stream_job_state_equals_batch(spark, small_dir, split_log, tmp_path, files_at_once):
    state = str(tmp_path / "js")
    job_streams.start_job_state(spark, split_log, state, files_at_once).awaitTermination()
    states = job_streams.job_states(spark, small_dir, state)
    assert "Python" not in states._jdf.queryExecution().toString()
    want = _timed_out_by_batch(spark, small_dir)
    assert sorted(map(repr, states.drop("timed_out").collect())) == \
        sorted(map(repr, want.withColumnRenamed("id", "crawl_id").collect()))


def test_stream_ingest_equals_batch_in_every_table(spark, small_dir, split_log, tmp_path):
    state = str(tmp_path / "all")
    query, job = ingest_stream.start_stream_ingest(spark, split_log, small_dir, state, max_files_per_trigger=2)
    query.awaitTermination()
    final = job.finish()
    batch = {"quarantine": ingest_runs.upsert_quarantine, "barcodes": ingest_runs.replace_barcodes,
             "quarantine_barcodes": ingest_runs.replace_quarantine_barcodes}
    for name, run in batch.items():
        want = run(spark, small_dir)
        got = spark.read.parquet(f"{final}/{name}.parquet").select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name
    reasons = job.rejects().groupBy("reason").count().collect()
    counts = {r["reason"]: r["count"] for r in reasons}
    assert counts.get("unknown_source", 0) == ingest_runs.unknown_source_listings(spark, small_dir).count()
    undecodable = sum(n for reason, n in counts.items() if not reason.startswith("unknown_") or reason == "unknown_type")
    assert undecodable == ingest_runs.event_rejects(spark, small_dir).count()


def test_a_few_listings_leave_most_partitions_alone(spark, small_dir, tmp_path):
    """Made-up log: a thousand listings, then ten and the end of their crawl."""
    log = pq.read_table(os.path.join(small_dir, "crawl_events.parquet")).sort_by("seq")
    books = [i for i, v in enumerate(log["value"].to_pylist()) if '"type":"book"' in v.replace(" ", "")][:1010]
    end = log.slice(0, 1).to_pylist()[0] | {"seq": 10**9, "value": '{"type":"completed","crawlId":1,"booksFound":0}'}
    (tmp_path / "log").mkdir()
    for i, part in enumerate((log.take(books[:1000]), log.take(books[1000:]))):
        both = pa.concat_tables([part, pa.Table.from_pylist([end | {"seq": 10**9 + i}], log.schema)]) if i else part
        pq.write_table(both, tmp_path / "log" / f"part-{i}.parquet")
        os.utime(tmp_path / "log" / f"part-{i}.parquet", (time.time() - 100 + i,) * 2)
    query, job = ingest_stream.start_stream_ingest(spark, str(tmp_path / "log"), small_dir, str(tmp_path / "s"),
                                                   max_files_per_trigger=1)
    query.awaitTermination()
    latest, meta = job.committed()
    open_books = 1000 % 300
    rewritten = sum(version == latest for version in meta["parts"]["books"].values())
    assert 0 < rewritten < len(meta["parts"]["books"]) and rewritten <= open_books + 10
    kept = {version for table in meta["parts"].values() for version in table.values()}
    assert len(kept) == 2
