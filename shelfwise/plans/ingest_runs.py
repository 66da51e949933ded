"""Jobs over the crawler log and the catalog: decode, batch, deduplicate, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators import events as E
from shelfwise.operators import ingest as I
from shelfwise.operators.common import known_sources
from shelfwise.plans.inputs import batched_listings, decode_to, decoded, events_kept, listings_of, raw_events, sources
from shelfwise.sources.tables import load_catalog, read_table, table_path, write_table
from shelfwise.sources.workspace import materialize, run_folder


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of the crawler log; rejected messages are written with a reason."""
    events, _ = decode_to(spark, tables_dir, run_folder(spark, "decode_events"))
    return events


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies."""
    return E.decode_events(raw_events(spark, tables_dir))[1]


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings flattened from book events; job events and crawl errors are written aside."""
    out = run_folder(spark, "route_events")
    events, _ = decoded(spark, tables_dir)
    listings, job_events, crawl_errors = E.route_events(events)
    write_table(job_events, out, "job_events")
    write_table(crawl_errors, out, "crawl_errors")
    return listings


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings_of(spark, tables_dir).select("seq", "isbn", "is_valid")


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = events_kept(spark, tables_dir, E.BATCH_TYPES)
    return E.assign_batches(events, stage=lambda df: materialize(df, "seq-counts"))


def _batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batched_listings(events_kept(spark, tables_dir, E.BATCH_TYPES))


def dedup_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _batched(spark, tables_dir).where("is_valid")
    kept = I.dedup_by_priority(valid, sources(spark, tables_dir))
    return kept.select("batch_id", "isbn", "seq", "source_name", "priority")


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    invalid = _batched(spark, tables_dir).where(~F.col("is_valid"))
    return I.dedup_first_seen(invalid).select("batch_id", "isbn", "source_name", "seq")


def promote_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    invalid = _batched(spark, tables_dir).where(~F.col("is_valid"))
    kept = I.dedup_first_seen(invalid)
    promoted = I.promote_resolved(kept, read_table(spark, tables_dir, "quarantine"))
    return promoted.select("seq", "batch_id", F.col("isbn").alias("invalid_isbn"), "source_name",
                           "resolved_isbn")


def upsert_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-branch merge only: per-batch winners of known sources into stored books."""
    src = sources(spark, tables_dir)
    valid = known_sources(_batched(spark, tables_dir).where("is_valid"), src)
    winners = I.dedup_by_priority(valid, src)
    return I.upsert_books(read_table(spark, tables_dir, "books"), winners, src)


def _ingest(spark: SparkSession, tables_dir: str, out: str) -> I.IngestResult:
    events, _ = decode_to(spark, tables_dir, out)
    cat = load_catalog(spark, tables_dir, with_covers=False)
    listings = materialize(batched_listings(events), "batched-listings")
    return I.ingest_listings(cat.books, cat.barcodes, cat.quarantine, cat.quarantine_barcodes,
                             cat.sources, listings, stage=materialize)


def ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole catalog ingest of the crawler log; writes every changed table."""
    out = run_folder(spark, "ingest_listings")
    res = _ingest(spark, tables_dir, out)
    rejects = res.unknown_source.select(
        "seq", "crawl_id", "source_name", "isbn", F.lit("unknown_source").alias("reason"))
    write_table(rejects, out, "listing_rejects")
    write_table(res.books, out, "books")
    write_table(res.barcodes, out, "barcodes")
    write_table(res.quarantine, out, "quarantine")
    write_table(res.quarantine_barcodes, out, "quarantine_barcodes")
    write_table(res.known_urls, out, "known_urls")
    return spark.read.schema(S.BOOKS).parquet(table_path(out, "books"))


def book_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every book during the ingest, with the listing and crawl job behind it."""
    src, quarantine = sources(spark, tables_dir), read_table(spark, tables_dir, "quarantine")
    listings = materialize(known_sources(_batched(spark, tables_dir), src), "batched-listings")
    kept_invalid = I.dedup_first_seen(listings.where(~F.col("is_valid")))
    winners = I.batch_winners(listings.where("is_valid"), kept_invalid, quarantine, src)
    return I.book_history(read_table(spark, tables_dir, "books"), winners, src)


def listing_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every crawled listing, and why."""
    listings = materialize(_batched(spark, tables_dir), "batched-listings")
    return I.listing_outcomes(listings, read_table(spark, tables_dir, "books"), read_table(spark, tables_dir, "quarantine"),
                              sources(spark, tables_dir), stage=materialize)


def replace_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "replace_barcodes")
    res = _ingest(spark, tables_dir, out)
    write_table(res.barcodes, out, "barcodes")
    return spark.read.schema(S.BARCODE_ROWS).parquet(table_path(out, "barcodes"))


def upsert_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "upsert_quarantine")
    res = _ingest(spark, tables_dir, out)
    write_table(res.quarantine, out, "quarantine")
    return spark.read.schema(S.QUARANTINE).parquet(table_path(out, "quarantine"))


def replace_quarantine_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "replace_quarantine_barcodes")
    res = _ingest(spark, tables_dir, out)
    write_table(res.quarantine_barcodes, out, "quarantine_barcodes")
    return spark.read.schema(S.QUARANTINE_BARCODES).parquet(table_path(out, "quarantine_barcodes"))


def known_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = sources(spark, tables_dir)
    valid = known_sources(listings_of(spark, tables_dir).where("is_valid"), src)
    return I.known_urls(read_table(spark, tables_dir, "books"), valid)


def initial_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books built from scratch from every valid listing of a known source."""
    out = run_folder(spark, "initial_catalog")
    books = I.initial_catalog(listings_of(spark, tables_dir), sources(spark, tables_dir))
    write_table(books, out, "books")
    return spark.read.schema(S.BOOKS).parquet(table_path(out, "books"))


def unknown_source_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose source is not registered (ingest rejects them)."""
    from shelfwise.operators.common import unknown_sources
    ls = listings_of(spark, tables_dir)
    return unknown_sources(ls, sources(spark, tables_dir)).select("seq", "crawl_id", "source_name", "isbn")


def listing_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per source as sent: counts of valid and invalid ISBNs, and whether known."""
    ls = listings_of(spark, tables_dir)
    names = sources(spark, tables_dir).select(F.col("name").alias("source_name"),
                                              F.lit(True).alias("known"))
    agg = ls.groupBy("source_name").agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"))
    return (agg.join(names, agg["source_name"].eqNullSafe(names["source_name"]), "left")
            .select(agg["source_name"], "listings", "valid", "invalid",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events per UTC calendar day and type."""
    events, _ = decoded(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return events.groupBy(day.alias("day"), "type").agg(F.count("*").alias("n"))


def approx_distinct_listed_isbns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl job: exact listing count and a HyperLogLog++ estimate of distinct ISBNs."""
    ls = listings_of(spark, tables_dir)
    return ls.groupBy("crawl_id").agg(
        F.count("*").alias("listings"),
        F.approx_count_distinct("isbn", 0.005).alias("approx_isbns"))
