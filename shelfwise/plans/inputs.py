"""Shared first stages of the jobs: decoded events and batched, validated listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import events as E
from shelfwise.sources.tables import read_table, table_path, write_table
from shelfwise.sources.workspace import materialize

EVENT_SCHEMA = ("seq bigint, ts timestamp, type string, crawl_id bigint, books_found int, "
                "error string, url string, book struct<isbn:string,title:string,"
                "authors:array<string>,url:string,source_name:string,"
                "barcodes:array<struct<value:string,type:string>>>")


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_events")


def decoded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decoded events (written once and read back, as several steps reuse them) and rejects."""
    events, rejects = E.decode_events(raw_events(spark, tables_dir))
    return materialize(events, "events"), rejects


def events_once(spark: SparkSession, tables_dir: str, types: Sequence[str]) -> DataFrame:
    """Decoded events of some types for a single use; messages of other types are not parsed."""
    return E.events_of(raw_events(spark, tables_dir), types)


def events_kept(spark: SparkSession, tables_dir: str, types: Sequence[str]) -> DataFrame:
    """Decoded events of some types, written once and read back, as several steps reuse them."""
    return materialize(events_once(spark, tables_dir, types), "events")


def decode_to(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Decode the log once, write events and rejects to ``out`` and read them back."""
    events, rejects = E.decode_events(raw_events(spark, tables_dir), stage=lambda p: materialize(p, "parsed"))
    write_table(events, out, "events")
    write_table(rejects, out, "event_rejects")
    return (spark.read.schema(EVENT_SCHEMA).parquet(table_path(out, "events")),
            spark.read.parquet(table_path(out, "event_rejects")))


def batched_listings(events: DataFrame) -> DataFrame:
    listings, _, _ = E.route_events(events)
    batches = E.assign_batches(events, stage=lambda df: materialize(df, "seq-counts")).select("seq", "batch_id")
    return E.validate_listings(listings).join(batches, "seq")


def listings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.validate_listings(E.route_events(events_once(spark, tables_dir, ["book"]))[0])


def sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sources")


def search_args(spark: SparkSession, tables_dir: str, route: str) -> DataFrame:
    req = read_table(spark, tables_dir, "api_requests")
    return req.where(F.col("route") == route).select("seq", "ts", "arg")

