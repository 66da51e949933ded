"""Streams over crawl jobs: running error counts, the notification feed, live job state and time-outs.

All read the crawler log as a stream with an explicit schema, drop
whole repeated rows with a streaming ``dropDuplicates`` on ``seq`` and keep
their progress in a checkpoint. The feed and the job state run the batch
operators on each micro-batch. What earlier events leave behind per job is a
small table, written once per micro-batch from the one before, so a retried
micro-batch writes the same rows again and a restart neither loses nor repeats
any.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas as S
from shelfwise.operators import events as E
from shelfwise.operators import jobs as J
from shelfwise.operators.common import first_per
from shelfwise.sources import files
from shelfwise.sources.tables import read_table
from shelfwise.sources.workspace import materialize
from shelfwise.streaming.ingest_stream import crawl_event_stream, table_stream

FEED_SCHEMA = ("seq long, kind string, crawl_id long, status string, books_found int, "
               "error_count long")
#: What the feed carries on: the last count and the number of crawl errors per crawl id.
FEED_CARRY = "crawl_id long, books_found int, n_errors long"
#: The events that decide a job's state, and the latest time seen.
DECIDING = "seq long, ts timestamp, type string, crawl_id long, books_found int, error string, latest timestamp"

#: Signs of life: stretches of heartbeats without a missed deadline, and the end of a job (``first`` = ``last``).
SIGNS = "crawl_id long, ended boolean, first timestamp, last timestamp"
TIMEOUTS = "id long, source_name string, timed_out_at timestamp, last_heartbeat_at timestamp"


def _decoded_stream(spark: SparkSession, events_path: str, max_files: int | None) -> DataFrame:
    events, _ = E.decode_events(crawl_event_stream(spark, events_path, max_files), dedup=False)
    return events


def _epoch_folder(folder: str, epoch: int) -> str:
    return f"{folder}/{epoch:012d}"


def _before(spark: SparkSession, folder: str, epoch: int | None, schema: str) -> DataFrame:
    """The table that the last micro-batch before ``epoch`` (None: the last of all) left in ``folder``."""
    done = [name for name in files.list_names(spark, folder)
            if files.exists(spark, f"{folder}/{name}/_SUCCESS") and (epoch is None or int(name) < epoch)]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{max(done)}")


def _start(events: DataFrame, process: Callable[[DataFrame, int], None], state_dir: str) -> StreamingQuery:
    return (events.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def start_error_counts(spark: SparkSession, events_path: str, tables_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running crawl-error counts per known job; each trigger rewrites the small count table."""
    state_dir = state_dir.rstrip("/")
    events = _decoded_stream(spark, events_path, max_files_per_trigger)
    ids = read_table(spark, tables_dir, "crawl_jobs").select(F.col("id").alias("crawl_id"))
    counts = (events.where(F.col("type") == "crawl_error").join(ids, "crawl_id", "left_semi")
              .groupBy("crawl_id").agg(F.count("*").alias("n_errors")))

    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{state_dir}/counts")

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def error_counts_after_stream(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    stored = J.error_counts(read_table(spark, tables_dir, "crawl_job_errors"))
    streamed = spark.read.schema("crawl_id long, n_errors long").parquet(f"{state_dir.rstrip('/')}/counts")
    both = stored.unionByName(streamed.withColumnRenamed("crawl_id", "crawl_job_id"))
    return both.groupBy("crawl_job_id").agg(F.sum("n_errors").cast("long").alias("n_errors"))


def start_job_change_feed(spark: SparkSession, events_path: str, tables_dir: str, state_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the notification feed to ``state_dir``; ``read_feed`` gives its rows."""
    state_dir = state_dir.rstrip("/")

    def process(batch: DataFrame, epoch: int) -> None:
        events = materialize(batch, "feed-events")
        carried = _before(spark, f"{state_dir}/carried", epoch, FEED_CARRY)
        earlier = carried.select("crawl_id", F.col("books_found").alias("counted"))
        jobs = read_table(spark, tables_dir, "crawl_jobs")
        jobs = (jobs.join(earlier, F.col("id") == F.col("crawl_id"), "left")
                .withColumn("books_found", F.coalesce("counted", "books_found")).drop("crawl_id", "counted"))
        errors = read_table(spark, tables_dir, "crawl_job_errors")
        counted = (J.error_counts(errors).union(carried.select("crawl_id", "n_errors"))
                   .groupBy("crawl_job_id").agg(F.sum("n_errors").alias("n_errors")))
        feed = J.job_change_feed(events, jobs, errors, counted=counted)
        feed.write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/feed", epoch))

        has_count = F.col("type").isin(*E.COUNT_TYPES)
        here = events.groupBy("crawl_id").agg(
            F.max_by("books_found", F.when(has_count, F.col("seq"))).alias("last_count"),
            F.count_if(F.col("type") == "crawl_error").alias("errors_here"))
        (carried.join(here, "crawl_id", "full_outer")
         .select("crawl_id", F.coalesce("last_count", "books_found").alias("books_found"),
                 (F.coalesce("n_errors", F.lit(0)) + F.coalesce("errors_here", F.lit(0))).alias("n_errors"))
         .write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/carried", epoch)))

    events = _decoded_stream(spark, events_path, max_files_per_trigger).where(
        F.col("type").isin("progress", "crawl_error", *E.TERMINAL_TYPES))
    return _start(events.select("seq", "crawl_id", "type", "books_found"), process, state_dir)


def read_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """All feed rows so far."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{state_dir.rstrip('/')}/feed/*")


def _deciding(events: DataFrame) -> DataFrame:
    """Of each crawl id, the last event that ended it, counted, failed, beat and told progress.

    All others are overwritten by these, whatever the order they come in.
    """
    t = F.col("type")
    roles = F.array_compact(F.array(
        F.when(t.isin(*E.TERMINAL_TYPES), F.lit("end")), F.when(t.isin(*E.COUNT_TYPES), F.lit("count")),
        F.when(t == "error", F.lit("error")), F.when(t == "heartbeat", F.lit("beat")),
        F.when(t == "progress", F.lit("progress"))))
    last = first_per(events.withColumn("role", F.explode(roles)), ["crawl_id", "role"], [F.col("seq").desc()])
    return last.drop("role").dropDuplicates(["seq"])


def start_job_state(spark: SparkSession, events_path: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the events that decide each job's state, a handful per job, in ``state_dir``.

    Events of jobs that aren't known yet are kept as well, and late events
    count, since nothing is final before ``job_states`` reads it.
    """
    state_dir = state_dir.rstrip("/")

    def process(batch: DataFrame, epoch: int) -> None:
        earlier = _before(spark, f"{state_dir}/deciding", epoch, DECIDING)
        both = materialize(earlier.unionByName(batch.withColumn("latest", F.col("ts"))), "job-events")
        latest = both.agg(F.max("latest")).scalar()
        (_deciding(both.where("type IS NOT NULL")).withColumn("latest", latest)
         .write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/deciding", epoch)))

    events = _decoded_stream(spark, events_path, max_files_per_trigger)
    return _start(events.select("seq", "ts", "type", "crawl_id", "books_found", "error"), process, state_dir)


def job_states(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """The state of every job by the events so far, with ``timed_out``.

    A running job that was silent for too long at the latest event time shows as
    failed. That is worked out when asked, so a later sign of life undoes it.
    """
    deciding = _before(spark, f"{state_dir.rstrip('/')}/deciding", None, DECIDING)
    folded = materialize(J.fold_job_events(read_table(spark, tables_dir, "crawl_jobs"), deciding), "jobs")
    latest = deciding.agg(F.max("latest")).first()[0]
    as_of = F.lit(latest).cast("timestamp")
    states, _ = J.expire_stale_jobs(folded, J.latest_progress(deciding), as_of)
    late = J.stale_jobs(folded, as_of).select("id", F.lit(True).alias("late"))
    return (states.join(late, "id", "left")
            .select(F.col("id").alias("crawl_id"), *[c for c in states.columns if c != "id"],
                    F.coalesce("late", F.lit(False)).alias("timed_out")))


def _stretches(beats: DataFrame) -> DataFrame:
    """Join heartbeats (``crawl_id``, ``first``, ``last``) that follow each other in time into stretches.

    Those in one slot as long as the limit always do, so at most one row per job
    and slot is left to sort, however many heartbeats a job sends.
    """
    limit = int(J.HEARTBEAT_TIMEOUT.total_seconds() * 1_000_000)
    slot = F.expr(f"unix_micros(first) div {limit}")
    slots = beats.groupBy("crawl_id", slot.alias("slot")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("crawl_id").orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + F.lit(J.HEARTBEAT_TIMEOUT), F.lit(True)).cast("int")
    return (slots.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(in_order))
            .groupBy("crawl_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch"))


def missed_deadlines(jobs: DataFrame, signs: DataFrame, latest: Column) -> DataFrame:
    """Running jobs that missed a deadline before ``latest``: when, and their last heartbeat by then.

    A first heartbeat is due 5 minutes after the start, each further one 2
    minutes after the last; on the deadline is in time. Heartbeats from before
    the start don't count, and a job that ended by its deadline didn't miss it.
    """
    running = jobs.where("status = 'RUNNING'")
    stored = running.where("last_heartbeat_at IS NOT NULL").select(
        F.col("id").alias("crawl_id"), F.col("last_heartbeat_at").alias("first"), F.col("last_heartbeat_at").alias("last"))
    alive = _stretches(signs.where("NOT ended").drop("ended").unionByName(stored))
    # A stretch from before the start goes on within 2 minutes of it, so its first heartbeat was in time.
    first = (running.select(F.col("id").alias("crawl_id"), "started_at").join(alive, "crawl_id")
             .where("last >= started_at").groupBy("crawl_id").agg(F.min(F.struct("first", "last")).alias("beats")))
    ends = signs.where("ended").groupBy("crawl_id").agg(F.min("first").alias("ended_at"))
    start_by = F.col("started_at") + F.lit(J.START_TIMEOUT)
    in_time = F.col("beats.first") <= start_by
    judged = (running.join(first, F.col("id") == first["crawl_id"], "left").drop("crawl_id")
              .join(ends, F.col("id") == ends["crawl_id"], "left")
              .withColumn("timed_out_at", F.when(in_time, F.col("beats.last") + F.lit(J.HEARTBEAT_TIMEOUT)).otherwise(start_by)))
    return (judged.where((F.col("timed_out_at") < latest) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("timed_out_at"))))
            .select("id", "source_name", "timed_out_at", F.when(in_time, F.col("beats.last")).alias("last_heartbeat_at")))


def start_job_timeouts(spark: SparkSession, events_path: str, tables_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Report silent jobs as event time passes their deadlines, and take back what late events disprove.

    Each micro-batch writes what changed to ``notices``: jobs that timed out,
    and, with ``taken_back``, those that turn out to have been alive. Only the
    earliest end and the stretches of heartbeats of a job are kept. Repeated
    messages change neither, so none are remembered. Jobs that the table doesn't
    have yet are judged once it does.
    """
    state_dir = state_dir.rstrip("/")

    def process(batch: DataFrame, epoch: int) -> None:
        raw = materialize(batch, "timeout-events")
        clock = _before(spark, f"{state_dir}/clock", epoch, "latest timestamp")
        clock = clock.unionByName(raw.select(F.col("ts").alias("latest"))).agg(F.max("latest").alias("latest"))
        clock.write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/clock", epoch))
        latest = clock.first()["latest"]

        events, _ = E.decode_events(raw, dedup=False)
        ended = F.col("type").isin(*E.TERMINAL_TYPES)
        here = events.where(ended | (F.col("type") == "heartbeat")).select(
            "crawl_id", ended.alias("ended"), F.col("ts").alias("first"), F.col("ts").alias("last"))
        signs = _before(spark, f"{state_dir}/signs", epoch, SIGNS).unionByName(here)
        beats = _stretches(signs.where("NOT ended").drop("ended")).withColumn("ended", F.lit(False))
        ends = signs.where("ended").groupBy("crawl_id", "ended").agg(F.min("first").alias("first"), F.min("last").alias("last"))
        beats.unionByName(ends).write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/signs", epoch))

        signs = spark.read.schema(SIGNS).parquet(_epoch_folder(f"{state_dir}/signs", epoch))
        jobs = read_table(spark, tables_dir, "crawl_jobs")
        (missed_deadlines(jobs, signs, F.lit(latest).cast("timestamp"))
         .write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/timeouts", epoch)))
        now = spark.read.schema(TIMEOUTS).parquet(_epoch_folder(f"{state_dir}/timeouts", epoch))
        reported = _before(spark, f"{state_dir}/timeouts", epoch, TIMEOUTS)
        revived = reported.join(now.select("id"), "id", "left_anti")
        (now.exceptAll(reported).withColumn("taken_back", F.lit(False))
         .unionByName(revived.withColumn("taken_back", F.lit(True)))
         .write.mode("overwrite").parquet(_epoch_folder(f"{state_dir}/notices", epoch)))

    return _start(table_stream(spark, events_path, S.CRAWL_EVENTS, max_files_per_trigger), process, state_dir)


def job_timeouts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Jobs that timed out, by all events so far."""
    return _before(spark, f"{state_dir.rstrip('/')}/timeouts", None, TIMEOUTS)


def timeout_notices(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every time-out reported, and every one taken back, with the number of its micro-batch (``trigger``)."""
    trigger = F.regexp_extract(F.input_file_name(), r"/notices/(\d+)/", 1).cast("long")
    return (spark.read.schema(f"{TIMEOUTS}, taken_back boolean").parquet(f"{state_dir.rstrip('/')}/notices/*")
            .withColumn("trigger", trigger))
