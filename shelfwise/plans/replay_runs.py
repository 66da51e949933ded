"""Jobs that rebuild the catalog: from all its logs, without one crawl job, or under one form of each ISBN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators import ingest as I
from shelfwise.operators.curation import unify_isbn_forms as unify
from shelfwise.operators.replay import replay_changes
from shelfwise.operators.search import changed_titles, refresh_title_index, title_index
from shelfwise.plans.ingest_runs import ingest_listings
from shelfwise.plans.inputs import batched_listings, decode_to, search_args, sources
from shelfwise.sources.tables import load_catalog, read_table, table_path, write_table
from shelfwise.sources.workspace import materialize, run_folder


def replay_catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The books after all batches, corrections, edits and discards in time order; writes every table and outcome."""
    out = run_folder(spark, "replay_catalog_changes")
    events, _ = decode_to(spark, tables_dir, out)
    cat = load_catalog(spark, tables_dir)
    res = replay_changes(
        materialize(batched_listings(events), "batched-listings"), read_table(spark, tables_dir, "corrections"),
        read_table(spark, tables_dir, "book_edits"), search_args(spark, tables_dir, "discard"), sources(spark, tables_dir),
        cat.books, cat.barcodes, cat.quarantine, cat.quarantine_barcodes, cat.covers, stage=materialize)
    for name in ("books", "barcodes", "quarantine", "quarantine_barcodes", "covers",
                 "correction_outcomes", "edit_outcomes", "discard_outcomes"):
        write_table(getattr(res, name), out, name)
    write_table(res.unknown_source.withColumn("reason", F.lit("unknown_source")), out, "listing_rejects")
    return spark.read.schema(S.BOOKS).parquet(table_path(out, "books"))


def revert_crawl(spark: SparkSession, tables_dir: str, crawl_id: int = 7) -> DataFrame:
    """Changes that take one crawl job's listings out of the ingested catalog; writes the tables without it.

    One row per book that differs: ``restored`` with its fields as they are
    without the job, or ``removed``. Batches are cut with the job's listings in
    place, so all others stay in theirs.
    """
    out = run_folder(spark, "revert_crawl")
    events, _ = decode_to(spark, tables_dir, out)
    cat = load_catalog(spark, tables_dir, with_covers=False)
    listings = materialize(batched_listings(events), "batched-listings")

    def ingested(rows: DataFrame) -> I.IngestResult:
        return I.ingest_listings(cat.books, cat.barcodes, cat.quarantine, cat.quarantine_barcodes, cat.sources, rows, stage=materialize)

    without = ingested(listings.where(F.col("crawl_id") != crawl_id))
    for name in ("books", "barcodes", "quarantine", "quarantine_barcodes"):
        write_table(getattr(without, name), out, name)
    fields = ["title", "authors", "url", "source_name"]
    now = ingested(listings).books.select("isbn", F.struct(*fields).alias("now"))
    then = spark.read.schema(S.BOOKS).parquet(table_path(out, "books")).select("isbn", F.struct(*fields).alias("then"))
    change = F.when(F.col("then").isNull(), "removed").otherwise("restored")
    return (now.join(then, "isbn", "full_outer").where(~F.col("now").eqNullSafe(F.col("then")))
            .select("isbn", change.alias("change"), "then.*"))


def refresh_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the title index of the books as given, then bring it up to date with what the ingest changed.

    The stored index is sorted by piece, so that a search reads only the files
    and row groups with the pieces it asks for.
    """
    out = run_folder(spark, "refresh_search_index")
    books = read_table(spark, tables_dir, "books")

    def store(index: DataFrame, name: str) -> DataFrame:
        write_table(index.repartitionByRange("piece").sortWithinPartitions("piece", "isbn"), out, name)
        return spark.read.schema(index.schema).parquet(table_path(out, name))

    stored = store(title_index(books), "title_index_before")
    changed = materialize(changed_titles(books, ingest_listings(spark, tables_dir)), "changed-titles")
    return store(refresh_title_index(stored, changed), "title_index")


def unify_isbn_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested books, each once under the 13-digit form of its ISBN; writes the tables that follow."""
    out = run_folder(spark, "unify_isbn_forms")
    events, _ = decode_to(spark, tables_dir, out)
    cat = load_catalog(spark, tables_dir)
    ingested = I.ingest_listings(cat.books, cat.barcodes, cat.quarantine, cat.quarantine_barcodes, cat.sources,
                                 materialize(batched_listings(events), "batched-listings"), stage=materialize)
    res = unify(materialize(ingested.books, "books"), ingested.barcodes, ingested.quarantine, cat.covers, cat.sources,
                stage=materialize)
    for name in ("barcodes", "quarantine", "covers"):
        write_table(getattr(res, name), out, name)
    write_table(res.books, out, "books")
    return spark.read.parquet(table_path(out, "books"))
