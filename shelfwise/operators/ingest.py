"""Catalog ingest: dedup listings by priority, merge into books, quarantine bad ISBNs.

A history of ingest batches is applied in one pass, without looping over
batches, using the closed form of the sequential rules:

1. Winners: per ``(batch_id, phase, isbn)``, the listing with the lowest
   source priority, ties to the lowest ``seq``. Phase 0 holds valid listings,
   phase 1 listings promoted through an approved correction.
2. Books: per ``isbn``, the candidate with the lowest priority, ties to the
   latest batch, then phase 1 over phase 0; stored books count as the oldest
   batch. (Inside a batch the first listing wins a tie; against the stored row
   the incoming one wins.)
3. Barcodes: per ``(isbn, source_name)``, the set of the winner with the latest
   ``(batch_id, phase)``, even one that lost to the stored book.
4. Quarantine: per ``(invalid_isbn, source_name)``, fields and barcodes from
   the kept listing of the latest batch; ``created_at`` from the earliest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators.common import (distinct_barcodes, first_per, known_sources,
                                        unknown_sources, with_priority)
from shelfwise.operators.scan import ordered_scan

LISTING_FIELDS = ["isbn", "title", "authors", "url", "source_name", "barcodes"]


def with_single_batch(listings: DataFrame) -> DataFrame:
    """Treat listings without a ``batch_id`` as one batch."""
    if "batch_id" in listings.columns:
        return listings
    return listings.withColumn("batch_id", F.lit(0).cast("long"))


def dedup_by_priority(valid: DataFrame, sources: DataFrame) -> DataFrame:
    """Per ``(batch_id, isbn)`` keep the listing with the lowest priority, then seq.

    Returns the kept listings with their ``priority`` (32767 for an unknown
    source). Each group lies inside one batch, so no group is large.
    """
    ranked = with_priority(with_single_batch(valid), sources)
    return first_per(ranked, ["batch_id", "isbn"], [F.col("priority"), F.col("seq")])


def dedup_first_seen(invalid: DataFrame) -> DataFrame:
    """Per ``(batch_id, isbn, source_name)`` keep the earliest listing (lowest seq)."""
    return first_per(with_single_batch(invalid), ["batch_id", "isbn", "source_name"], [F.col("seq")])


def promote_resolved(kept_invalid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Invalid listings whose ``(isbn, source)`` already has an approved correction.

    Corrections are per source and apply to deleted rows too. The promoted
    listing keeps its own fields and gains ``resolved_isbn``.
    """
    fixes = quarantine.where(F.col("resolved_isbn").isNotNull()).select(
        F.col("invalid_isbn").alias("isbn"), "source_name", "resolved_isbn")
    return kept_invalid.join(fixes, ["isbn", "source_name"], "inner")


def _book_candidates(books: DataFrame, sources: DataFrame) -> DataFrame:
    stored = with_priority(books.select(*S.BOOK_COLUMNS), sources)
    return stored.select(*S.BOOK_COLUMNS, "priority",
                         F.lit(-1).cast("long").alias("batch_id"), F.lit(0).alias("phase"))


def batch_winners(valid: DataFrame, kept_invalid: DataFrame, quarantine: DataFrame, sources: DataFrame) -> DataFrame:
    """The listings that each batch offers to the books: valid ones (phase 0), then promoted ones (phase 1)."""
    return winners_of(valid, promote_resolved(kept_invalid, quarantine), sources)


def winners_of(valid: DataFrame, promoted: DataFrame, sources: DataFrame) -> DataFrame:
    """``batch_winners`` where the ``promoted`` listings, with their ``resolved_isbn``, are known."""
    phase0 = dedup_by_priority(valid, sources).withColumn("phase", F.lit(0))
    promoted = promoted.drop("isbn").withColumnRenamed("resolved_isbn", "isbn")
    phase1 = dedup_by_priority(promoted, sources).withColumn("phase", F.lit(1))
    cols = ["seq", "crawl_id", "batch_id", "phase", "priority", *LISTING_FIELDS]
    return phase0.select(*cols).unionByName(phase1.select(*cols))


def upsert_books(books: DataFrame, winners: DataFrame, sources: DataFrame) -> DataFrame:
    """Merge per-batch winners (``batch_id``, ``phase``, ``priority``) into books.

    Per isbn the final row comes from the lowest priority, ties to the latest
    batch and then the later phase; stored rows count as the oldest batch.
    """
    if "phase" not in winners.columns:
        winners = winners.withColumn("phase", F.lit(0))
    incoming = winners.select(*S.BOOK_COLUMNS, "priority", "batch_id", "phase")
    cands = _book_candidates(books, sources).unionByName(incoming)
    best = first_per(cands, ["isbn"],
                     [F.col("priority"), F.col("batch_id").desc(), F.col("phase").desc()])
    return best.select(*S.BOOK_COLUMNS)


def book_history(books: DataFrame, winners: DataFrame, sources: DataFrame) -> DataFrame:
    """Every version that a book had while batches applied, and the listing that supplied it.

    A stored book is version 0, without a listing. Each batch that leaves a book
    with another title, authors, URL or source adds a version, counted from 1. A
    listing is written over the book unless an earlier one had a lower priority
    number. A batch offers at most two winners per ISBN, so even an ISBN that all
    batches list fits one window, and all running values share its sort.
    """
    fields = ["title", "authors", "url", "source_name"]
    stored = _book_candidates(books, sources).select(
        "*", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("crawl_id"))
    offers = stored.unionByName(winners.select(*stored.columns)).withColumn("step", F.col("batch_id") * 2 + F.col("phase"))
    steps = Window.partitionBy("isbn").orderBy("step")
    so_far = steps.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    written = offers.withColumn("least", F.min("priority").over(so_far)).where("priority = least")
    left = written.withColumn("next_batch", F.lead("batch_id").over(steps)).where("next_batch IS NULL OR next_batch <> batch_id")
    content = F.struct(*fields)
    changed = left.withColumn("before", F.lag(content).over(steps)).where(F.col("before").isNull() | (F.col("before") != content))
    listed = F.col("batch_id") >= 0
    return changed.select("isbn", F.sum(listed.cast("long")).over(so_far).alias("version"),
                          F.when(listed, F.col("batch_id")).alias("batch_id"), "seq", "crawl_id",
                          F.when(listed, F.col("phase") == 1).alias("promoted"), *fields)


def listing_outcomes(listings: DataFrame, books: DataFrame, quarantine: DataFrame, sources: DataFrame,
                     stage=lambda df: df) -> DataFrame:
    """What became of every batched, validated listing: ``seq, crawl_id, isbn, promoted, outcome, beaten_by``.

    ``outcome`` is ``unknown_source``; ``repeated`` where its batch kept another
    listing in its place (``beaten_by``); ``quarantined``; ``outranked`` by a
    stored book of lower priority number; or ``written``. ``isbn`` is the
    corrected one for promoted listings. Places are compared within a batch, so
    no window is larger; what was stored before comes from ``ordered_scan``.
    """
    def kept(*keys: str, order: list[str]) -> Column:
        return F.first("seq").over(Window.partitionBy("batch_id", *keys).orderBy(*order))

    fixes = quarantine.where("resolved_isbn IS NOT NULL").select(F.col("invalid_isbn").alias("isbn"), "source_name", "resolved_isbn")
    rows = (with_priority(known_sources(listings, sources), sources)
            .withColumn("first_seen", kept("isbn", "source_name", "is_valid", order=["seq"]))
            .withColumn("is_first", F.col("is_valid") | (F.col("first_seen") == F.col("seq")))
            .join(fixes, ["isbn", "source_name"], "left"))
    promoted = ~F.col("is_valid") & F.col("is_first") & F.col("resolved_isbn").isNotNull()
    rows = (rows.withColumn("promoted", promoted)
            .withColumn("phase", F.when(F.col("is_valid"), 0).when(F.col("promoted"), 1))
            .withColumn("isbn", F.when(F.col("promoted"), F.col("resolved_isbn")).otherwise(F.col("isbn"))))
    rows = stage(rows.withColumn("best", kept("phase", "isbn", order=["priority", "seq"])).select(
        "seq", "crawl_id", "isbn", "promoted", "phase", "batch_id", "priority", "is_first", "first_seen", "best"))

    offers = _book_candidates(books, sources).select("isbn", "priority", "batch_id", "phase", F.lit(None).cast("long").alias("seq"))
    offers = offers.unionByName(rows.where("phase IS NOT NULL AND best = seq").select(*offers.columns))
    ranked = ordered_scan(offers.withColumn("step", F.col("batch_id") * 2 + F.col("phase")), "step", keys=("isbn",),
                          mins={"least": F.col("priority")})
    written = ranked.where("seq IS NOT NULL").select("seq", (F.col("priority") == F.col("least")).alias("written"))
    beaten_by = F.when(~F.col("is_first"), F.col("first_seen")).when(F.col("phase").isNotNull() & (F.col("best") != F.col("seq")), F.col("best"))
    outcome = (F.when(F.col("beaten_by").isNotNull(), "repeated").when(F.col("phase").isNull(), "quarantined")
               .when(F.col("written"), "written").otherwise("outranked"))
    told = rows.withColumn("beaten_by", beaten_by).join(written, "seq", "left").select(
        "seq", "crawl_id", "isbn", "promoted", outcome.alias("outcome"), "beaten_by")
    unknown = unknown_sources(listings, sources).select(
        "seq", "crawl_id", "isbn", F.lit(False).alias("promoted"), F.lit("unknown_source").alias("outcome"),
        F.lit(None).cast("long").alias("beaten_by"))
    return told.unionByName(unknown)


def replace_barcodes(barcodes: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace the barcode set of every ``(isbn, source_name)`` that has a winner.

    The set comes from the winner with the latest ``(batch_id, phase)``; an
    empty list clears it; other barcodes stay.
    """
    if "phase" not in winners.columns:
        winners = winners.withColumn("phase", F.lit(0))
    latest = first_per(winners.select("isbn", "source_name", "batch_id", "phase", "barcodes"),
                       ["isbn", "source_name"], [F.col("batch_id").desc(), F.col("phase").desc()])
    kept = barcodes.join(latest.select("isbn", "source_name"), ["isbn", "source_name"], "left_anti")
    fresh = distinct_barcodes(latest, ["isbn", "source_name"])
    return kept.select("isbn", "source_name", "value", "type").unionByName(fresh)


def quarantine_id_shift(quarantine: DataFrame, kept_invalid: DataFrame) -> int | None:
    """What new quarantine rows add to their first listing's ``seq`` to get their id.

    New ids start above the largest stored one. None without invalid listings.
    """
    first = kept_invalid.agg(F.min("seq")).scalar().alias("first")
    largest = quarantine.agg(F.coalesce(F.max("id"), F.lit(0))).scalar().alias("largest")
    row = quarantine.sparkSession.range(1).select(first, largest).first()
    return None if row["first"] is None else row["largest"] + 1 - row["first"]


def upsert_quarantine(quarantine: DataFrame, kept_invalid: DataFrame,
                      id_shift: int | None = None) -> DataFrame:
    """Upsert kept invalid listings into quarantine, one row per (bad ISBN, source).

    Existing rows keep id, created_at, resolved_isbn and deleted and take
    title, authors and url from their listing of the latest batch. New rows
    also get created_at from their earliest listing and a new id: the largest
    stored id plus the rank of the pair's first ``seq`` above the smallest
    ``seq`` of the input, which is unique without a global sort. A caller that
    applies its input in parts passes the first part's ``quarantine_id_shift``
    to all, so that ids don't depend on the parts.
    """
    latest = first_per(kept_invalid.select("isbn", "source_name", "batch_id", "title", "authors", "url"),
                       ["isbn", "source_name"], [F.col("batch_id").desc()])
    earliest = kept_invalid.groupBy("isbn", "source_name").agg(
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"))
    touched = (latest.join(earliest, ["isbn", "source_name"])
               .withColumnRenamed("isbn", "invalid_isbn"))
    q = quarantine.alias("q")
    t = touched.alias("t")
    joined = q.join(t, ["invalid_isbn", "source_name"], "full_outer")
    if id_shift is None:
        id_shift = (quarantine.agg(F.coalesce(F.max("id"), F.lit(0))).scalar() + 1
                    - kept_invalid.agg(F.min("seq")).scalar())
    new_id = F.col("t.first_seq") + id_shift
    is_new = F.col("q.id").isNull()
    touched_row = F.col("t.first_seq").isNotNull()
    return joined.select(
        F.when(is_new, new_id).otherwise(F.col("q.id")).alias("id"),
        "invalid_isbn",
        F.when(touched_row, F.col("t.title")).otherwise(F.col("q.title")).alias("title"),
        F.when(touched_row, F.col("t.authors")).otherwise(F.col("q.authors")).alias("authors"),
        F.when(touched_row, F.col("t.url")).otherwise(F.col("q.url")).alias("url"),
        "source_name",
        F.col("q.resolved_isbn").alias("resolved_isbn"),
        F.when(is_new, F.col("t.first_ts")).otherwise(F.col("q.created_at")).alias("created_at"),
        F.when(is_new, F.lit(False)).otherwise(F.col("q.deleted")).alias("deleted"),
    )


def replace_quarantine_barcodes(quarantine_barcodes: DataFrame, quarantine: DataFrame,
                                kept_invalid: DataFrame) -> DataFrame:
    """Replace the barcodes of every quarantine row touched by a kept listing.

    The set comes from the row's listing of the latest batch, under the row's
    source; resolved and deleted rows are replaced too.
    """
    latest = first_per(kept_invalid.select("isbn", "source_name", "batch_id", "barcodes"),
                       ["isbn", "source_name"], [F.col("batch_id").desc()])
    ids = quarantine.select("id", F.col("invalid_isbn").alias("isbn"), "source_name")
    touched = latest.join(ids, ["isbn", "source_name"]).select(
        F.col("id").alias("quarantine_id"), "source_name", "barcodes")
    kept = quarantine_barcodes.join(touched.select("quarantine_id"), "quarantine_id", "left_anti")
    fresh = distinct_barcodes(touched, ["quarantine_id", "source_name"])
    return kept.select("quarantine_id", "source_name", "value", "type").unionByName(fresh)


def known_urls(books: DataFrame, valid_known: DataFrame) -> DataFrame:
    """Distinct URLs of the catalog and of every valid listing, winners or losers."""
    return books.select("url").union(valid_known.select("url")).distinct()


@dataclass(frozen=True)
class IngestResult:
    books: DataFrame
    barcodes: DataFrame
    quarantine: DataFrame
    quarantine_barcodes: DataFrame
    known_urls: DataFrame
    unknown_source: DataFrame
    winners: DataFrame
    kept_invalid: DataFrame


def _same(df: DataFrame) -> DataFrame:
    return df


def ingest_listings(books: DataFrame, barcodes: DataFrame, quarantine: DataFrame,
                    quarantine_barcodes: DataFrame, sources: DataFrame,
                    listings: DataFrame, stage=_same, id_shift: int | None = None) -> IngestResult:
    """Apply validated, batched listings to the catalog.

    ``listings`` carries ``seq, ts, batch_id`` (optional), the listing fields
    and ``is_valid``. Listings of unknown sources are returned in
    ``unknown_source`` and take no part. ``stage`` may materialize the
    intermediates (winners, kept invalid listings) that several outputs share.
    ``id_shift`` goes to ``upsert_quarantine``.
    """
    listings = with_single_batch(listings)
    unknown = unknown_sources(listings, sources).select("seq", "crawl_id", "source_name", "isbn")
    known = known_sources(listings, sources)
    valid = known.where("is_valid")
    invalid = known.where(~F.col("is_valid"))

    kept_invalid = stage(dedup_first_seen(invalid))
    winners = stage(batch_winners(valid, kept_invalid, quarantine, sources))

    new_quarantine = stage(upsert_quarantine(quarantine, kept_invalid, id_shift))
    return IngestResult(
        books=upsert_books(books, winners, sources),
        barcodes=replace_barcodes(barcodes, winners),
        quarantine=new_quarantine,
        quarantine_barcodes=replace_quarantine_barcodes(quarantine_barcodes, new_quarantine,
                                                        kept_invalid),
        known_urls=known_urls(books, valid),
        unknown_source=unknown,
        winners=winners,
        kept_invalid=kept_invalid,
    )


def initial_catalog(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """A catalog from scratch: per ISBN the valid listing of a known source with
    the lowest priority, ties to the lowest seq."""
    valid = known_sources(listings.where("is_valid"), sources)
    best = first_per(with_priority(valid, sources), ["isbn"], [F.col("priority"), F.col("seq")])
    return best.select(*S.BOOK_COLUMNS)
