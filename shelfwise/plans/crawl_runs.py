"""Jobs over crawl jobs, their events and the error log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators import events as E
from shelfwise.operators import jobs as J
from shelfwise.operators.search import paginate
from shelfwise.plans.inputs import decode_to, events_kept, events_once, raw_events, search_args, sources
from shelfwise.sources.tables import read_table, table_path, write_table
from shelfwise.sources.workspace import materialize, output_root, run_folder

#: What a list of jobs with their errors is made from.
JOB_LOG = (*E.JOB_TYPES, "crawl_error")


def _jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_jobs")


def _folded(spark: SparkSession, tables_dir: str, events: DataFrame | None = None) -> DataFrame:
    if events is None:
        return materialize(J.fold_job_events(_jobs(spark, tables_dir), events_once(spark, tables_dir, E.JOB_TYPES)), "folded-jobs")
    return J.fold_job_events(_jobs(spark, tables_dir), events)


def default_as_of(spark: SparkSession, tables_dir: str) -> Column:
    """The latest arrival time in the crawler log."""
    return raw_events(spark, tables_dir).agg(F.max("ts")).scalar()


def fold_job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "fold_job_events")
    write_table(_folded(spark, tables_dir), out, "crawl_jobs")
    return spark.read.schema(S.CRAWL_JOBS).parquet(table_path(out, "crawl_jobs"))


def latest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.latest_progress(events_once(spark, tables_dir, ["progress"]))


def latest_heartbeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.latest_heartbeat(events_once(spark, tables_dir, ["heartbeat"]))


def stale_jobs(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    at = F.lit(as_of) if as_of is not None else default_as_of(spark, tables_dir)
    return J.stale_jobs(_folded(spark, tables_dir), at)


def expire_stale_jobs(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fail silent jobs; writes the new jobs table and the freed sources."""
    out = run_folder(spark, "expire_stale_jobs")
    events, _ = decode_to(spark, tables_dir, out)
    at = F.lit(as_of) if as_of is not None else default_as_of(spark, tables_dir)
    jobs, freed = J.expire_stale_jobs(_folded(spark, tables_dir, events), J.latest_progress(events), at)
    write_table(jobs, out, "crawl_jobs")
    write_table(freed, out, "freed_sources")
    return spark.read.schema(S.CRAWL_JOBS).parquet(table_path(out, "crawl_jobs"))


def _error_log(spark: SparkSession, tables_dir: str, events: DataFrame | None = None):
    if events is None:
        events = events_kept(spark, tables_dir, ["crawl_error"])
    _, _, crawl_errors = E.route_events(events)
    return J.log_crawl_errors(read_table(spark, tables_dir, "crawl_job_errors"), crawl_errors,
                              _jobs(spark, tables_dir))


def log_crawl_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error log with the crawler's new errors appended; unknown jobs are rejected."""
    out = run_folder(spark, "log_crawl_errors")
    log, rejected = _error_log(spark, tables_dir)
    write_table(log, out, "crawl_job_errors")
    write_table(rejected, out, "error_rejects")
    return spark.read.schema(S.CRAWL_JOB_ERRORS).parquet(table_path(out, "crawl_job_errors"))


def error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.error_counts(_error_log(spark, tables_dir)[0])


def job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = events_kept(spark, tables_dir, JOB_LOG)
    counts = J.error_counts(_error_log(spark, tables_dir, events)[0])
    return J.job_report(_folded(spark, tables_dir, events), counts)


def job_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of every job that ends FAILED after folding its events."""
    events = events_kept(spark, tables_dir, JOB_LOG)
    failed = _folded(spark, tables_dir, events).where(F.col("status") == "FAILED").select("id")
    return J.job_errors(_error_log(spark, tables_dir, events)[0], failed)


def jobs_page(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10,
              sort: Sequence[tuple[str, bool]] = (("source_name", True), ("finished_at", False))) -> DataFrame:
    """One page of the job list with error counts, in the caller's order."""
    events = events_kept(spark, tables_dir, JOB_LOG)
    counts = J.error_counts(_error_log(spark, tables_dir, events)[0])
    jobs = J.with_error_counts(_folded(spark, tables_dir, events), counts)
    return paginate(jobs, sort, page, size, key="id").select("position", *S.JOB_COLUMNS, "error_count")


def job_errors_page(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10,
                    sort: Sequence[tuple[str, bool]] = (("url", True), ("occurred_at", False))) -> DataFrame:
    """One page of every job's errors, in the caller's order."""
    return J.job_errors_page(_error_log(spark, tables_dir)[0], _jobs(spark, tables_dir).select("id"),
                             sort, page, size)


def job_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = events_kept(spark, tables_dir, JOB_LOG)
    return J.job_change_feed(events, _jobs(spark, tables_dir),
                             read_table(spark, tables_dir, "crawl_job_errors"))


def idle_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.idle_sources(sources(spark, tables_dir), _folded(spark, tables_dir))


def classify_crawl_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.classify_crawl_requests(search_args(spark, tables_dir, "crawl"), sources(spark, tables_dir),
                                     _folded(spark, tables_dir))


def _open(spark: SparkSession, tables_dir: str):
    requests = search_args(spark, tables_dir, "crawl")
    folded = _folded(spark, tables_dir)
    classified = J.classify_crawl_requests(requests, sources(spark, tables_dir), folded)
    accepted = (classified.where(F.col("outcome") == "accepted")
                .join(requests.select("seq", "ts"), "seq"))
    all_jobs, new = J.open_jobs(folded, accepted)
    return classified, all_jobs, new


def open_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _open(spark, tables_dir)[1]


def _dispatch(spark: SparkSession, new_jobs: DataFrame) -> DataFrame:
    """Append a command per new job to the outbound folder that crawlers read; returns those commands."""
    commands = materialize(J.crawl_commands(new_jobs), "commands")
    write_table(commands, f"{output_root(spark)}/outbound", "crawl_commands", mode="append")
    return commands


def crawl_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open jobs for accepted requests and send a command for each."""
    return _dispatch(spark, _open(spark, tables_dir)[2])


def trigger_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify crawl requests, open jobs for accepted ones and dispatch commands."""
    out = run_folder(spark, "trigger_crawls")
    classified, all_jobs, new = _open(spark, tables_dir)
    outcomes = classified.join(
        new.select(F.col("request_seq").alias("seq"), "source_name", F.col("id").alias("crawl_id")),
        ["seq", "source_name"], "left")
    write_table(all_jobs, out, "crawl_jobs")
    _dispatch(spark, new)
    write_table(outcomes, out, "crawl_request_outcomes")
    return spark.read.parquet(table_path(out, "crawl_request_outcomes"))


def pending_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = events_kept(spark, tables_dir, E.JOB_TYPES)
    return J.pending_cancellations(search_args(spark, tables_dir, "cancel"),
                                   _folded(spark, tables_dir, events), events)


def list_sources(spark: SparkSession, tables_dir: str, enabled_only: bool = False) -> DataFrame:
    return J.list_sources(sources(spark, tables_dir), enabled_only)


def source_crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = events_kept(spark, tables_dir, JOB_LOG)
    counts = J.error_counts(_error_log(spark, tables_dir, events)[0])
    return J.source_crawl_summary(_folded(spark, tables_dir, events), counts)


# DuckDB statement stating what list_sources returns, over a view named sources.
LIST_SOURCES_SQL = "SELECT name, enabled FROM sources"
