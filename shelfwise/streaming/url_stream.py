"""Keep the set of crawled URLs current from the crawler message stream.

Each trigger writes only URLs that are new since the catalog and all earlier
triggers, in a folder of its own. A retried trigger writes its folder anew, so no
URL is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas as S
from shelfwise.operators import events as E
from shelfwise.operators.common import known_sources
from shelfwise.sources import files
from shelfwise.sources.tables import read_table, write_table
from shelfwise.streaming.ingest_stream import table_stream


def known_urls(spark: SparkSession, tables_dir: str, state_dir: str, before: int | None = None) -> DataFrame:
    """URLs of the catalog and of all triggers, or of those ``before`` one."""
    stored = read_table(spark, tables_dir, "books").select("url").distinct()
    added = f"{state_dir}/urls"
    names = [n for n in files.list_names(spark, added) if n.startswith("epoch=")] if files.exists(spark, added) else []
    past = [n for n in names if before is None or int(n.split("=")[1].split(".")[0]) < before]
    if not past:
        return stored
    return stored.union(spark.read.schema("url string").parquet(*[f"{added}/{n}" for n in past]))


def start_known_urls(spark: SparkSession, events_path: str, tables_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read all messages that are there, then stop; a later start goes on where this one ended."""
    def add(batch: DataFrame, epoch: int) -> None:
        events = E.events_of(batch.select("seq", "ts", "value"), ["book"])
        valid = E.validate_listings(E.route_events(events)[0]).where("is_valid")
        urls = known_sources(valid, read_table(spark, tables_dir, "sources")).select("url").distinct()
        seen = known_urls(spark, tables_dir, state_dir, before=epoch).withColumnRenamed("url", "seen")
        fresh = urls.join(seen, urls["url"].eqNullSafe(seen["seen"]), "left_anti")
        write_table(fresh, f"{state_dir}/urls", f"epoch={epoch:012d}")

    return (table_stream(spark, events_path, S.CRAWL_EVENTS, max_files_per_trigger).writeStream
            .foreachBatch(add).option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())
