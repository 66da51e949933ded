"""Keep the catalog and the error log current from the crawler message stream.

Each micro-batch reads the last committed catalog version, adds the book
events of the still-open ingest batch carried over from the previous trigger,
and cuts batches exactly as the one shared buffer would (300 books, or any
terminal event). Only closed batches are applied, with the same closed-form
merge as the batch ingest; the open batch is carried to the next trigger and
applied by ``finish`` when the stream ends.

Catalog tables are cut into partitions by a hash of their key. Micro-batch ``n``
reads and writes only those partitions that its listings fall into, as part of
version ``n``. Then a commit marker names the version that holds each partition,
so a retried micro-batch rewrites its own version and restarts never apply a
batch twice. Whole repeated rows are
dropped by a streaming ``dropDuplicates`` on ``seq`` whose state lives in the
query checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas as S
from shelfwise.operators import events as E
from shelfwise.operators import ingest as I
from shelfwise.operators import jobs as J
from shelfwise.operators.common import known_sources, unknown_sources
from shelfwise.sources import files
from shelfwise.sources.tables import read_table, table_path, write_table
from shelfwise.sources.workspace import materialize

CATALOG_PARTS = ("books", "barcodes", "quarantine", "quarantine_barcodes")
PARTITION_KEY = {"books": "isbn", "barcodes": "isbn", "quarantine": "invalid_isbn", "quarantine_barcodes": "quarantine_id"}
MARKER = "_COMMITTED.json"
REJECTS = "seq long, ts timestamp, value string, reason string"


class CatalogStream:
    """State kept in ``state_dir``: ``versions/<n>/`` changed partitions, ``errors/``,
    ``rejects/`` and the query checkpoint.

    ``partitions`` is fixed by the first trigger. More of them save more writing
    per trigger, as long as a partition fills a file.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str, partitions: int = 64):
        self.spark = spark
        self.partitions = partitions
        self.tables_dir = tables_dir
        self.state_dir = state_dir.rstrip("/")

    # -- versions -----------------------------------------------------------------
    def _version_dir(self, name: str) -> str:
        return f"{self.state_dir}/versions/{name}"

    def committed(self, before: int | None = None) -> tuple[str | None, dict]:
        """The latest committed version (optionally with epoch below ``before``)."""
        best = None
        for name in files.list_names(self.spark, f"{self.state_dir}/versions"):
            if not name.startswith("epoch="):
                continue
            epoch = int(name.split("=", 1)[1])
            if before is not None and epoch >= before:
                continue
            if files.exists(self.spark, f"{self._version_dir(name)}/{MARKER}"):
                if best is None or epoch > best[0]:
                    best = (epoch, name)
        if best is None:
            return None, {"next_batch": 0}
        meta = json.loads(files.read_text(self.spark, f"{self._version_dir(best[1])}/{MARKER}"))
        return best[1], meta

    def _part_of(self, key: str, meta: dict) -> Column:
        return F.pmod(F.hash(key), F.lit(meta.get("partitions", self.partitions)))

    def _parts(self, keys: DataFrame, meta: dict) -> set[int] | None:
        """The partitions that one column of keys falls into; None (all) before the first version."""
        if "parts" not in meta:
            return None
        return {row[0] for row in keys.select(self._part_of(keys.columns[0], meta)).distinct().collect()}

    def _stored(self, name: str, meta: dict, parts: set[int] | None = None) -> DataFrame:
        """A catalog table as of the version of ``meta``, or only some partitions of it."""
        if "parts" not in meta:
            return read_table(self.spark, self.tables_dir, name)
        folders = [f"{table_path(self._version_dir(version), name)}/part={part}"
                   for part, version in meta["parts"][name].items() if parts is None or int(part) in parts]
        if not folders:
            return self.spark.createDataFrame([], S.TABLES[name])
        return self.spark.read.schema(S.TABLES[name]).parquet(*folders)

    def _write_parts(self, df: DataFrame, name: str, meta: dict, version: str, parts: set[int] | None) -> dict[str, str]:
        """Write the partitions ``parts`` of a table; returns the version that now holds each partition."""
        held = dict(meta.get("parts", {}).get(name, {}))
        if parts is not None and not parts:
            return held
        path = table_path(self._version_dir(version), name)
        tasks = min(self.partitions if parts is None else len(parts), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        (df.withColumn("part", self._part_of(PARTITION_KEY[name], meta)).repartition(tasks, "part")
         .write.mode("overwrite").partitionBy("part").parquet(path))
        written = {f.split("=", 1)[1]: version for f in files.list_names(self.spark, path) if f.startswith("part=")}
        return {part: v for part, v in held.items() if parts is not None and int(part) not in parts} | written

    def _pending(self, version: str | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], S.CRAWL_EVENTS)
        return self.spark.read.schema(S.CRAWL_EVENTS).parquet(
            table_path(self._version_dir(version), "pending_events"))

    # -- one trigger ----------------------------------------------------------------
    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        version, meta = self.committed(before=epoch)
        raw = batch.select("seq", "ts", "value").unionByName(self._pending(version))
        events, rejects = E.decode_events(raw, stage=lambda p: materialize(p, "stream-parsed"))
        name = f"epoch={epoch:012d}"
        out = self._version_dir(name)
        write_table(events, out, "events")
        events = spark.read.parquet(table_path(out, "events"))

        _, _, crawl_errors = E.route_events(events)
        jobs = read_table(spark, self.tables_dir, "crawl_jobs")
        empty_log = spark.createDataFrame([], S.CRAWL_JOB_ERRORS)
        new_errors, of_unknown_jobs = J.log_crawl_errors(empty_log, crawl_errors, jobs)
        write_table(new_errors, f"{self.state_dir}/errors", f"epoch={epoch:012d}")

        # Pending rows were judged by the trigger that read them.
        fresh = batch.select("seq", "ts", "value")
        sources = read_table(spark, self.tables_dir, "sources")
        of_unknown_sources = unknown_sources(E.route_events(events)[0], sources)
        reasons = (of_unknown_jobs.select("seq", F.lit("unknown_job").alias("reason"))
                   .union(of_unknown_sources.select("seq", F.lit("unknown_source").alias("reason"))))
        rejects = (rejects.select("seq", "ts", "value", "reason").join(fresh.select("seq"), "seq", "left_semi")
                   .unionByName(fresh.join(reasons, "seq")))
        write_table(rejects, f"{self.state_dir}/rejects", f"epoch={epoch:012d}")

        batches = materialize(E.assign_batches(events, stage=materialize), "stream-batches")
        stats = self._open_batch(events, batches)
        listings = E.validate_listings(E.route_events(events)[0]).join(batches.select("seq", "batch_id"), "seq")
        closed = listings.where(F.col("batch_id") < stats["first_open"])
        pending_seqs = batches.where(F.col("batch_id") >= stats["first_open"]).select("seq")
        closed = materialize(closed.withColumn("batch_id", F.col("batch_id") + meta["next_batch"]), "stream-listings")
        shift = self._id_shift(closed, meta)
        parts = self._apply(closed, meta | {"id_shift": shift}, name)
        write_table(raw.join(pending_seqs, "seq", "left_semi").dropDuplicates(["seq"]), out, "pending_events")
        meta = {"next_batch": meta["next_batch"] + stats["first_open"], "epoch": epoch,
                "id_shift": shift, "parts": parts, "partitions": meta.get("partitions", self.partitions)}
        files.write_text(spark, f"{out}/{MARKER}", json.dumps(meta))

    @staticmethod
    def _open_batch(events: DataFrame, batches: DataFrame) -> dict:
        """Id of the first batch not yet closed: the last batch stays open unless it
        is full or a terminal event follows its last book."""
        last = batches.groupBy("batch_id").agg(F.max("position").alias("n"), F.max("seq").alias("last_seq")) \
            .orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not last:
            return {"first_open": 0}
        bid, n, last_seq = last[0]["batch_id"], last[0]["n"], last[0]["last_seq"]
        closer = events.where(F.col("type").isin(*E.TERMINAL_TYPES) & (F.col("seq") > last_seq)).limit(1).count()
        closed = n >= E.BATCH_SIZE or closer > 0
        return {"first_open": bid + 1 if closed else bid}

    def _id_shift(self, listings: DataFrame, meta: dict) -> int | None:
        """What new quarantine ids add to ``seq``, set by the first invalid listing of the stream."""
        if meta.get("id_shift") is not None:
            return meta["id_shift"]
        invalid = known_sources(listings.where(~F.col("is_valid")), read_table(self.spark, self.tables_dir, "sources"))
        return I.quarantine_id_shift(self._stored("quarantine", meta), invalid)

    def _apply(self, listings: DataFrame, meta: dict, version: str) -> dict[str, dict[str, str]]:
        """Write the partitions that ``listings`` change; returns the version that holds each partition."""
        invalid = listings.where(~F.col("is_valid"))
        held = self._parts(invalid.select("isbn"), meta)
        quarantine = self._stored("quarantine", meta, held)
        promoted = I.promote_resolved(invalid, quarantine).select("resolved_isbn")
        listed = self._parts(listings.where("is_valid").select("isbn").union(promoted), meta)
        res = self._ingest(listings, meta, listed, quarantine)
        rows = res.quarantine.withColumnRenamed("invalid_isbn", "isbn").join(
            res.kept_invalid, ["isbn", "source_name"], "left_semi")
        coded = self._parts(rows.select("id"), meta)
        codes = I.replace_quarantine_barcodes(self._stored("quarantine_barcodes", meta, coded), res.quarantine, res.kept_invalid)
        return {name: self._write_parts(df, name, meta, version, parts) for name, df, parts in (
            ("books", res.books, listed), ("barcodes", res.barcodes, listed),
            ("quarantine", res.quarantine, held), ("quarantine_barcodes", codes, coded))}

    def _ingest(self, listings: DataFrame, meta: dict, listed: set[int] | None, quarantine: DataFrame) -> I.IngestResult:
        return I.ingest_listings(
            self._stored("books", meta, listed), self._stored("barcodes", meta, listed), quarantine,
            self._stored("quarantine_barcodes", meta), read_table(self.spark, self.tables_dir, "sources"),
            listings, stage=materialize, id_shift=meta["id_shift"])

    # -- end of stream --------------------------------------------------------------
    def finish(self) -> str:
        """Apply the carried-over open batch as the last batch; returns the folder of the whole final tables."""
        version, meta = self.committed()
        out = f"{self.state_dir}/final"
        pending = self._pending(version)
        events, _ = E.decode_events(pending)
        listings = materialize(E.validate_listings(E.route_events(events)[0]).withColumn(
            "batch_id", F.lit(meta["next_batch"]).cast("long")), "stream-listings")
        meta = meta | {"id_shift": self._id_shift(listings, meta)}
        res = self._ingest(listings, meta, None, self._stored("quarantine", meta))
        for name in CATALOG_PARTS:
            write_table(getattr(res, name), out, name)
        return out

    def rejects(self) -> DataFrame:
        """Messages that changed nothing, with the reason: undecodable, or of an unknown source or job."""
        return self.spark.read.schema(REJECTS).parquet(f"{self.state_dir}/rejects/*.parquet")

    def error_log(self) -> DataFrame:
        stored = read_table(self.spark, self.tables_dir, "crawl_job_errors")
        if not files.exists(self.spark, f"{self.state_dir}/errors"):
            return stored
        added = self.spark.read.schema(S.CRAWL_JOB_ERRORS).parquet(f"{self.state_dir}/errors/*.parquet")
        return stored.unionByName(added)


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table. ``path`` is a folder of parts or one
    ``<name>.parquet`` file, which is read from its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and files.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def crawl_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The crawler log as a stream with an explicit schema; whole repeats dropped."""
    return table_stream(spark, path, S.CRAWL_EVENTS, max_files_per_trigger).dropDuplicates(["seq"])


def start_stream_ingest(spark: SparkSession, events_path: str, tables_dir: str, state_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> tuple[StreamingQuery, CatalogStream]:
    job = CatalogStream(spark, tables_dir, state_dir)
    writer = (crawl_event_stream(spark, events_path, max_files_per_trigger).writeStream
              .foreachBatch(job.process)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), job
