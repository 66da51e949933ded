"""Crawl jobs: fold crawler events into job state, find silent jobs, report errors.

Each job field takes its last writer by ``seq`` with no transition guard:

* ``status``, ``finished_at``: last of completed (SUCCESS), error (FAILED),
  cancelled (CANCELLED);
* ``books_found``: last count of progress, completed or cancelled, even after
  a terminal event;
* ``error_message``: last ``error`` text cut to 2000 characters, never cleared;
* ``last_heartbeat_at``: time of the last heartbeat.

Events of unknown jobs change nothing. Per-field "last writer" is one
``max_by(value, when(writes, seq))`` aggregate, so a job with a large share of
the events is combined map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators.common import in_order, top_per
from shelfwise.operators.events import COUNT_TYPES, JOB_TYPES, TERMINAL_TYPES
from shelfwise.operators.numbering import number_rows
from shelfwise.operators.scan import ordered_scan

TIMEOUT_MESSAGE = "Job timed out — no heartbeat received"
HEARTBEAT_TIMEOUT = dt.timedelta(minutes=2)
START_TIMEOUT = dt.timedelta(minutes=5)
ERROR_MESSAGE_LIMIT = 2000


def _status_of(t: Column) -> Column:
    return (F.when(t == "completed", F.lit("SUCCESS"))
             .when(t == "error", F.lit("FAILED"))
             .when(t == "cancelled", F.lit("CANCELLED")))


def _last(value: Column, writes: Column) -> Column:
    return F.max_by(value, F.when(writes, F.col("seq")))


def job_field_writes(events: DataFrame) -> DataFrame:
    """Per crawl id, the last value each job field received (null when none)."""
    t = F.col("type")
    ev = events.where(t.isin(*JOB_TYPES))
    return ev.groupBy("crawl_id").agg(
        _last(_status_of(t), t.isin(*TERMINAL_TYPES)).alias("w_status"),
        _last(F.col("ts"), t.isin(*TERMINAL_TYPES)).alias("w_finished_at"),
        _last(F.col("books_found"), t.isin(*COUNT_TYPES)).alias("w_books_found"),
        _last(F.substring(F.col("error"), 1, ERROR_MESSAGE_LIMIT), t == "error").alias("w_error_message"),
        _last(F.col("ts"), t == "heartbeat").alias("w_last_heartbeat_at"),
    )


def fold_job_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Jobs with each field replaced by its last writer among the events."""
    w = job_field_writes(events)
    j = jobs.join(w, jobs["id"] == w["crawl_id"], "left")
    return j.select(
        "id", "source_name", "started_at",
        F.coalesce("w_finished_at", "finished_at").alias("finished_at"),
        F.coalesce("w_status", "status").alias("status"),
        F.coalesce("w_books_found", "books_found").alias("books_found"),
        F.coalesce("w_error_message", "error_message").alias("error_message"),
        F.coalesce("w_last_heartbeat_at", "last_heartbeat_at").alias("last_heartbeat_at"),
    )


def latest_progress(events: DataFrame) -> DataFrame:
    """The last reported count per crawl id (by seq), not the largest."""
    return (events.where(F.col("type") == "progress")
            .groupBy("crawl_id").agg(F.max_by("books_found", "seq").alias("books_found")))


def latest_heartbeat(events: DataFrame) -> DataFrame:
    """Time of the heartbeat with the highest seq per crawl id."""
    return (events.where(F.col("type") == "heartbeat")
            .groupBy("crawl_id").agg(F.max_by("ts", "seq").alias("last_heartbeat_at")))


def stale_condition(as_of: Column, heartbeat_timeout: dt.timedelta = HEARTBEAT_TIMEOUT,
                    start_timeout: dt.timedelta = START_TIMEOUT) -> Column:
    hb = F.col("last_heartbeat_at")
    return ((F.col("status") == "RUNNING")
            & (F.when(hb.isNotNull(), hb < as_of - F.lit(heartbeat_timeout))
                .otherwise(F.col("started_at") < as_of - F.lit(start_timeout))))


def stale_jobs(jobs: DataFrame, as_of: Column, heartbeat_timeout: dt.timedelta = HEARTBEAT_TIMEOUT,
               start_timeout: dt.timedelta = START_TIMEOUT) -> DataFrame:
    """RUNNING jobs silent for longer than the timeouts (both bounds strict)."""
    return jobs.where(stale_condition(as_of, heartbeat_timeout, start_timeout)).select(*S.JOB_COLUMNS)


def expire_stale_jobs(jobs: DataFrame, progress: DataFrame, as_of: Column,
                      heartbeat_timeout: dt.timedelta = HEARTBEAT_TIMEOUT,
                      start_timeout: dt.timedelta = START_TIMEOUT) -> tuple[DataFrame, DataFrame]:
    """Mark stale jobs FAILED at ``as_of`` with the timeout message and latest count.

    Returns the new jobs table and the freed source names.
    """
    p = progress.select(F.col("crawl_id").alias("_pid"), F.col("books_found").alias("_p_books"))
    j = (jobs.withColumn("_stale", stale_condition(as_of, heartbeat_timeout, start_timeout))
         .join(p, F.col("id") == F.col("_pid"), "left"))
    stale = F.col("_stale")
    out = j.select(
        "id", "source_name", "started_at",
        F.when(stale, as_of).otherwise(F.col("finished_at")).alias("finished_at"),
        F.when(stale, F.lit("FAILED")).otherwise(F.col("status")).alias("status"),
        F.when(stale & F.col("_pid").isNotNull(), F.col("_p_books"))
         .otherwise(F.col("books_found")).alias("books_found"),
        F.when(stale, F.lit(TIMEOUT_MESSAGE)).otherwise(F.col("error_message")).alias("error_message"),
        "last_heartbeat_at",
        "_stale",
    )
    freed = out.where("_stale AND source_name IS NOT NULL").select("source_name").distinct()
    return out.drop("_stale"), freed


def log_crawl_errors(errors: DataFrame, crawl_errors: DataFrame,
                     jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append one row per crawl_error event of a known job; others are rejected.

    The new row's id is the event's seq; the message is neither cut nor
    deduplicated.
    """
    ids = jobs.select(F.col("id").alias("crawl_id"))
    known = crawl_errors.join(ids, "crawl_id", "left_semi")
    unknown = crawl_errors.join(ids, "crawl_id", "left_anti")
    new = known.select(F.col("seq").alias("id"), F.col("crawl_id").alias("crawl_job_id"),
                       F.col("error").alias("message"), "url", F.col("ts").alias("occurred_at"))
    return errors.select(*new.columns).unionByName(new), unknown


def error_counts(errors: DataFrame) -> DataFrame:
    return errors.groupBy("crawl_job_id").agg(F.count("*").alias("n_errors"))


def with_error_counts(jobs: DataFrame, counts: DataFrame) -> DataFrame:
    """Jobs with their ``error_count``, 0 if they have none."""
    c = counts.select(F.col("crawl_job_id").alias("_cid"), "n_errors")
    return (jobs.join(c, jobs["id"] == c["_cid"], "left")
            .withColumn("error_count", F.coalesce("n_errors", F.lit(0)).cast("long"))
            .drop("_cid", "n_errors"))


def job_report(jobs: DataFrame, counts: DataFrame) -> DataFrame:
    """Jobs with their error count, numbered newest start first."""
    numbered = number_rows(with_error_counts(jobs, counts), [F.col("started_at").desc(), F.col("id").desc()])
    return numbered.select("position", *S.JOB_COLUMNS, "error_count")


def job_errors(errors: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Errors of the given job ids (column ``id``); unknown ids give no rows."""
    ids = job_ids.select(F.col("id").alias("crawl_job_id"))
    return errors.join(ids, "crawl_job_id", "left_semi").select(
        "id", "crawl_job_id", "message", "url", "occurred_at")


def job_errors_page(errors: DataFrame, job_ids: DataFrame, sort: Sequence[tuple[str, bool]], page: int,
                    size: int) -> DataFrame:
    """One page (from 0) of each job's errors in the caller's order.

    ``position`` counts a job's errors from 1. ``sort`` holds pairs of a column
    and whether it ascends; ties go by id, then message.
    """
    first = top_per(job_errors(errors, job_ids), ["crawl_job_id"],
                    [*in_order(sort), F.col("id"), F.col("message")], (page + 1) * size, "position")
    return first.where(F.col("position") > page * size).select(
        "crawl_job_id", F.col("position").cast("long").alias("position"), "id", "message", "url", "occurred_at")


def job_change_feed(events: DataFrame, jobs: DataFrame, errors: DataFrame,
                    opened: DataFrame | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Progress notices for any crawl id, and an update per terminal event of a known job.

    With ``opened`` (new jobs from ``open_jobs``, with ``request_seq``), a
    ``crawl-job-started`` notice is added per new job under its request's seq.

    An update carries the job's status and count as folded up to and including
    its event, and its stored errors plus crawl errors logged before it. A caller
    that has the stored errors counted passes the ``error_counts`` as ``counted``.
    Running values per job come from ``ordered_scan``, which bounds the work
    of a job with very many events.
    """
    t = F.col("type")
    progress = events.where(t == "progress").select(
        "seq", F.lit("crawl-job-progress").alias("kind"), "crawl_id",
        F.lit(None).cast("string").alias("status"), "books_found",
        F.lit(None).cast("long").alias("error_count"))
    ids = jobs.select(F.col("id").alias("crawl_id"))
    relevant = (events.where(t.isin("progress", "crawl_error", *TERMINAL_TYPES))
                .join(ids, "crawl_id", "left_semi")
                .select("seq", "crawl_id", "type", "books_found"))
    scanned = ordered_scan(
        relevant, "seq", keys=("crawl_id",),
        sums={"errors_before": (F.col("type") == "crawl_error").cast("long")},
        lasts={"count_so_far": F.when(F.col("type").isin(*COUNT_TYPES), F.col("books_found"))})
    counted = error_counts(errors) if counted is None else counted
    stored_errors = counted.select(F.col("crawl_job_id").alias("crawl_id"), "n_errors")
    stored = jobs.select(F.col("id").alias("crawl_id"), F.col("books_found").alias("stored_books"))
    updates = (scanned.where(F.col("type").isin(*TERMINAL_TYPES))
               .join(stored, "crawl_id", "left")
               .join(stored_errors, "crawl_id", "left")
               .select("seq", F.lit("crawl-job-updated").alias("kind"), "crawl_id",
                       _status_of(F.col("type")).alias("status"),
                       F.coalesce("count_so_far", "stored_books").alias("books_found"),
                       (F.coalesce("n_errors", F.lit(0)) + F.col("errors_before")).alias("error_count")))
    feed = progress.unionByName(updates)
    if opened is not None:
        started = opened.select(
            F.col("request_seq").alias("seq"), F.lit("crawl-job-started").alias("kind"),
            F.col("id").alias("crawl_id"), F.col("status"), F.col("books_found"),
            F.lit(None).cast("long").alias("error_count"))
        feed = feed.unionByName(started)
    return feed


def idle_sources(sources: DataFrame, jobs: DataFrame) -> DataFrame:
    """Enabled sources with no RUNNING job of exactly that name."""
    running = jobs.where(F.col("status") == "RUNNING").select(F.col("source_name").alias("name"))
    return sources.where("enabled").join(running, "name", "left_anti").select("name", "priority")


def classify_crawl_requests(requests: DataFrame, sources: DataFrame, jobs: DataFrame) -> DataFrame:
    """Label crawl requests in seq order: unknown_source, already_running or accepted.

    A request without a source asks for every enabled source that is idle and
    not yet accepted. Each source is accepted at most once: by the first
    request that names it or, for an enabled source, asks for all. So the
    accepting request of each source is found with one aggregate, and a
    request for all yields rows only for the sources it accepts.
    """
    running = jobs.where(F.col("status") == "RUNNING").select(F.col("source_name").alias("name")).distinct()
    named = requests.where(F.col("arg").isNotNull()).select("seq", "ts", F.col("arg").alias("name"))
    first_named = named.groupBy("name").agg(F.min("seq").alias("first_named"))
    first_all = requests.where(F.col("arg").isNull()).agg(F.min("seq")).scalar()
    src = (sources.join(running.withColumn("_running", F.lit(True)), "name", "left")
           .join(first_named, "name", "left")
           .withColumn("accepted_seq", F.when(
               F.col("_running").isNull(),
               F.least(F.col("first_named"), F.when(F.col("enabled"), first_all)))))
    acc = src.select("name", "accepted_seq", F.col("_running").isNotNull().alias("running"))
    named_out = (named.join(acc, "name", "left")
                 .select("seq", F.col("name").alias("source_name"),
                         F.when(F.col("accepted_seq").isNull() & F.col("running").isNull(),
                                F.lit("unknown_source"))
                          .when(F.col("running") | (F.col("seq") != F.col("accepted_seq"))
                                | F.col("accepted_seq").isNull(), F.lit("already_running"))
                          .otherwise(F.lit("accepted")).alias("outcome")))
    all_reqs = requests.where(F.col("arg").isNull()).select("seq")
    all_out = (all_reqs.join(acc.where(F.col("accepted_seq").isNotNull())
                             .select(F.col("accepted_seq").alias("seq"), F.col("name").alias("source_name")),
                             "seq")
               .join(named.select("seq"), "seq", "left_anti")
               .select("seq", "source_name", F.lit("accepted").alias("outcome")))
    return named_out.unionByName(all_out)


def open_jobs(jobs: DataFrame, accepted: DataFrame,
              dispatch_failures: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Add a RUNNING job with count 0 per accepted row ``(seq, ts, source_name)``.

    New ids follow the largest existing id in ``(seq, source_name)`` order.
    Accepted rows number at most one per source, so ranking them is small.
    ``dispatch_failures`` ``(seq, source_name, message)`` marks jobs whose
    command could not be sent: they are FAILED with that message and no
    finish time. Returns all jobs and the new ones.
    """
    max_id = jobs.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ranked = accepted.withColumn("_rank", F.row_number().over(Window.orderBy("seq", "source_name")))
    new = ranked.select(
        (max_id + F.col("_rank")).cast("long").alias("id"), "source_name",
        F.col("ts").alias("started_at"), F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit("RUNNING").alias("status"), F.lit(0).alias("books_found"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("timestamp").alias("last_heartbeat_at"),
        F.col("seq").alias("request_seq"))
    if dispatch_failures is not None:
        fails = dispatch_failures.select(F.col("seq").alias("request_seq"), "source_name",
                                         F.col("message").alias("_fail"))
        new = (new.join(fails, ["request_seq", "source_name"], "left")
               .withColumn("status", F.when(F.col("_fail").isNotNull(), F.lit("FAILED")).otherwise(F.col("status")))
               .withColumn("error_message", F.coalesce("_fail", "error_message")).drop("_fail"))
    return jobs.select(*S.JOB_COLUMNS).unionByName(new.select(*S.JOB_COLUMNS)), new


def crawl_commands(new_jobs: DataFrame) -> DataFrame:
    """One compact JSON command ``{"crawlId":<id>,"source":"<name>"}`` per new job."""
    msg = F.to_json(F.struct(F.col("id").alias("crawlId"), F.col("source_name").alias("source")))
    return new_jobs.select(F.col("id").alias("crawl_id"), "source_name", msg.alias("message"))


def pending_cancellations(requests: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Sources flagged by a cancel request for a RUNNING job and not cleared since.

    A flag is cleared by a ``cancelled`` event, later than the request, of any
    job of the same source; so a source stays flagged when its latest request
    is no earlier than its latest such event.
    """
    job_id = F.when(F.col("arg").rlike(r"\A[0-9]+\z"), F.expr("try_cast(arg AS BIGINT)"))
    reqs = requests.select("ts", job_id.alias("id")).where(F.col("id").isNotNull())
    running = jobs.where((F.col("status") == "RUNNING") & F.col("source_name").isNotNull())
    flags = reqs.join(running.select("id", "source_name"), "id").groupBy("source_name").agg(
        F.max("ts").alias("flagged_at"))
    job_src = jobs.select(F.col("id").alias("crawl_id"), "source_name")
    clears = (events.where(F.col("type") == "cancelled").join(job_src, "crawl_id")
              .groupBy("source_name").agg(F.max("ts").alias("cleared_at")))
    return (flags.join(clears, "source_name", "left")
            .where(F.col("cleared_at").isNull() | (F.col("cleared_at") <= F.col("flagged_at")))
            .select("source_name", "flagged_at"))


def list_sources(sources: DataFrame, enabled_only: bool = False) -> DataFrame:
    rows = sources.where("enabled") if enabled_only else sources
    return rows.select("name", "enabled")


def source_crawl_summary(jobs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per source (null is its own group): jobs by status, books found, errors logged."""
    c = counts.select(F.col("crawl_job_id").alias("id"), "n_errors")
    s = F.col("status")
    return (jobs.join(c, "id", "left").groupBy("source_name").agg(
        F.count("*").alias("jobs"),
        F.count_if(s == "RUNNING").alias("running"),
        F.count_if(s == "SUCCESS").alias("succeeded"),
        F.count_if(s == "FAILED").alias("failed"),
        F.count_if(s == "CANCELLED").alias("cancelled"),
        F.coalesce(F.sum("books_found"), F.lit(0)).cast("long").alias("books_found"),
        F.coalesce(F.sum("n_errors"), F.lit(0)).cast("long").alias("errors")))
