"""Rebuild the catalog from all its logs together, each change seeing what earlier ones left.

Crawl batches, approved corrections, admin edits and discards take turns in time
order. No loop goes over them; each question that a change asks of its past is a
last value per key:

* what a quarantine row held when a correction approved it: its last listing;
* whether a correction still stood when a batch came: the row's last approval,
  and no delete of that book since;
* whether a book existed when an edit came: the last write or delete of its ISBN.

A book, barcode or cover is then what the writes since the last overwriting
change leave. One property keeps these questions apart: a standing correction's
book exists, because the approval wrote it and only a delete removes it. So the
first delete request after an approval always finds the book.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.functions.isbn import is_valid_isbn
from shelfwise.operators import covers as C
from shelfwise.operators import ingest as I
from shelfwise.operators.common import distinct_barcodes, first_per, known_sources, unknown_sources, with_priority
from shelfwise.operators.curation import edit_outcomes, id_arg
from shelfwise.operators.numbering import number_rows
from shelfwise.operators.scan import ordered_scan

KINDS = ("batch", "correction", "edit", "discard")


@dataclass(frozen=True)
class Replay:
    books: DataFrame
    barcodes: DataFrame
    quarantine: DataFrame
    quarantine_barcodes: DataFrame
    covers: DataFrame
    correction_outcomes: DataFrame
    edit_outcomes: DataFrame
    discard_outcomes: DataFrame
    unknown_source: DataFrame


def turns(changes: dict[str, DataFrame]) -> DataFrame:
    """Number the changes of all kinds in time order: ``kind``, ``seq`` and ``at`` (from 1).

    ``changes`` has ``seq`` and ``ts`` per kind. A kind keeps its own order, so a
    change's time is the largest ``ts`` of its kind so far. At equal times, kinds
    follow the order of ``KINDS``.
    """
    timed = None
    for rank, kind in enumerate(KINDS):
        own = changes[kind].groupBy("seq").agg(F.max(F.unix_micros("ts")).alias("ts"))
        own = ordered_scan(own, "seq", mins={"earliest": -F.col("ts")}).select(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), "seq", (-F.col("earliest")).alias("time"))
        timed = own if timed is None else timed.unionByName(own)
    return number_rows(timed, [F.col("time"), F.col("rank"), F.col("seq")], "at").select("kind", "seq", "at")


def _standing(held: DataFrame, deletes: DataFrame) -> DataFrame:
    """Of corrections ``held`` at some time (``at``), those that no delete has ended since (``since``)."""
    asked = held.unionByName(deletes.select(F.col("isbn").alias("resolved_isbn"), "at", F.col("at").alias("gone_at")),
                             allowMissingColumns=True)
    seen = ordered_scan(asked, "at", keys=("resolved_isbn",), lasts={"last_gone": F.col("gone_at")}, inclusive=False)
    return seen.where("gone_at IS NULL AND (last_gone IS NULL OR last_gone < since)").select(*held.columns)


def replay_changes(listings: DataFrame, corrections: DataFrame, edits: DataFrame, discards: DataFrame,
                   sources: DataFrame, books: DataFrame, barcodes: DataFrame, quarantine: DataFrame,
                   quarantine_barcodes: DataFrame, covers: DataFrame, stage=lambda df: df) -> Replay:
    """Apply every change in its turn.

    ``listings`` are validated and batched; ``discards`` are requests with a
    quarantine id as ``arg``. Corrections and discards find only rows of
    ``quarantine``, not those that batches add. Stored corrections are taken to
    name stored books, and quarantined ISBNs to break the check digit rule.
    ``stage`` may materialize intermediates that several outputs share.
    """
    order = stage(turns({
        "batch": listings.select(F.col("batch_id").alias("seq"), "ts"), "correction": corrections,
        "edit": edits, "discard": discards}))

    def placed(df: DataFrame, kind: str, seq: str = "seq") -> DataFrame:
        return df.join(order.where(F.col("kind") == kind).select(F.col("seq").alias(seq), "at"), seq)

    known = placed(known_sources(listings, sources), "batch", "batch_id")
    edits_at = placed(edits, "edit")
    deletes = edits_at.where("action = 'delete'").select("isbn", "at")
    kept_invalid = stage(I.dedup_first_seen(known.where(~F.col("is_valid"))))

    # What each stored quarantine row held when a listing or an approval reached it.
    rows = quarantine.select(F.col("id").alias("quarantine_id"), "invalid_isbn", "source_name")
    asked = placed(corrections, "correction").join(rows, "quarantine_id", "left")
    good = is_valid_isbn(F.col("new_isbn"))
    approvals = asked.where(good & F.col("invalid_isbn").isNotNull())
    refreshed = kept_invalid.withColumnRenamed("isbn", "invalid_isbn").join(rows, ["invalid_isbn", "source_name"])
    touches = approvals.select("quarantine_id", "seq", "ts", "at", "new_isbn", "invalid_isbn", "source_name").unionByName(
        refreshed.drop("is_valid"), allowMissingColumns=True)
    approves = F.col("new_isbn").isNotNull()
    no_codes = F.array().cast(S.BARCODES)
    history = stage(ordered_scan(touches, "at", keys=("quarantine_id",), inclusive=False, lasts={
        "approved": F.when(approves, F.struct(F.col("new_isbn").alias("resolved_isbn"), F.col("at").alias("since"))),
        "text": F.when(~approves, F.struct("title", "authors", "url")),
        "codes": F.when(approves, no_codes).otherwise(F.coalesce("barcodes", no_codes))}))

    stored_fix = quarantine.select(F.col("id").alias("quarantine_id"), "resolved_isbn")
    listed = history.where(~approves).join(stored_fix, "quarantine_id").select(
        "quarantine_id", "seq", "crawl_id", "batch_id", "at", "title", "authors", "url", "source_name", "barcodes",
        F.coalesce("approved.resolved_isbn", "resolved_isbn").alias("resolved_isbn"),
        F.coalesce("approved.since", F.lit(0)).alias("since"))
    promoted = _standing(listed.where("resolved_isbn IS NOT NULL"), deletes).withColumn("isbn", F.lit(None).cast("string"))
    winners = stage(placed(I.winners_of(known.where("is_valid"), promoted, sources), "batch", "batch_id"))

    held = quarantine.select(F.col("id").alias("quarantine_id"), *[F.col(c).alias(f"stored_{c}") for c in ("title", "authors", "url")])
    approved = stage(history.where(approves).join(held, "quarantine_id").select(
        "quarantine_id", "seq", "ts", "at", "invalid_isbn", "source_name", "codes", F.col("new_isbn").alias("isbn"),
        *[F.when(F.col("text").isNotNull(), F.col(f"text.{c}")).otherwise(F.col(f"stored_{c}")).alias(c)
          for c in ("title", "authors", "url")]))

    written = winners.select("isbn", "at").union(approved.select("isbn", "at"))
    edited = stage(edit_outcomes(edits_at, books, sources, order="at", written=written))
    done = edited.where(F.col("outcome").isin("created", "updated", "deleted"))

    requests = placed(discards.select("seq", id_arg(F.col("arg")).alias("quarantine_id")), "discard").join(
        rows, "quarantine_id", "left")
    discarded = requests.where("invalid_isbn IS NOT NULL")
    new_covers, with_cover = _covers(covers, edits, done, discarded, approved, discards)
    outcome = (F.when(~good, "invalid_isbn").when(F.col("invalid_isbn").isNull(), "not_found")
               .when(F.col("has_cover"), "approved").otherwise("approved_cover_missing"))
    new_quarantine = stage(I.upsert_quarantine(
        _decided(quarantine, approved, deletes, discarded), kept_invalid, _id_shift(quarantine, kept_invalid)))
    return Replay(
        books=_books(books, winners, approved, done, sources),
        barcodes=_barcodes(barcodes, quarantine_barcodes, winners, approved, done),
        quarantine=new_quarantine,
        quarantine_barcodes=_quarantine_barcodes(quarantine_barcodes, new_quarantine, kept_invalid, approved, refreshed),
        covers=new_covers,
        correction_outcomes=asked.join(with_cover, "at", "left").select("seq", "quarantine_id", "new_isbn", outcome.alias("outcome")),
        edit_outcomes=edited.select("seq", "isbn", "action", "outcome"),
        discard_outcomes=requests.select("seq", "quarantine_id", F.when(
            F.col("invalid_isbn").isNotNull(), "discarded").otherwise("not_found").alias("outcome")),
        unknown_source=unknown_sources(listings, sources).select("seq", "crawl_id", "source_name", "isbn"))


def _id_shift(quarantine: DataFrame, kept_invalid: DataFrame) -> int:
    return I.quarantine_id_shift(quarantine, kept_invalid) or 0


def _last_per_isbn(changes: DataFrame, *columns: str) -> DataFrame:
    return changes.groupBy("isbn").agg(F.max_by(F.struct("at", *columns), "at").alias("last"))


def _books(books: DataFrame, winners: DataFrame, approved: DataFrame, done: DataFrame, sources: DataFrame) -> DataFrame:
    """Edits overwrite a book; since the last one, the lowest priority wins, ties to the latest offer."""
    columns = [*S.BOOK_COLUMNS, "at", "phase"]
    offers = (books.withColumns({"at": F.lit(0).cast("long"), "phase": F.lit(0)}).select(*columns)
              .unionByName(winners.select(*columns))
              .unionByName(approved.withColumn("phase", F.lit(0)).select(*columns))
              .unionByName(done.where("outcome <> 'deleted'").withColumn("phase", F.lit(0)).select(*columns)))
    since = _last_per_isbn(done)
    standing = with_priority(offers, sources).join(since, "isbn", "left").where("last IS NULL OR at >= last.at")
    return first_per(standing, ["isbn"], [F.col("priority"), F.col("at").desc(), F.col("phase").desc()]).select(*S.BOOK_COLUMNS)


def _barcodes(barcodes: DataFrame, quarantine_barcodes: DataFrame, winners: DataFrame, approved: DataFrame,
              done: DataFrame) -> DataFrame:
    """A batch's winner replaces its source's codes, an update or delete all codes; approvals add to them."""
    columns = ["isbn", "source_name", "value", "type"]
    replaced = _last_per_isbn(done.where("outcome <> 'created'"), "outcome", "source_name", "barcodes")
    updated = replaced.where("last.outcome = 'updated'").select("isbn", "last.*")
    latest = first_per(winners.select("isbn", "source_name", "at", "phase", "barcodes"), ["isbn", "source_name"],
                       [F.col("at").desc(), F.col("phase").desc()])
    moved_first = (approved.where("codes IS NULL").select("quarantine_id", "isbn", "at")
                   .join(quarantine_barcodes, "quarantine_id").select(*columns, "at"))
    moved_later = distinct_barcodes(approved.withColumnRenamed("codes", "barcodes").where("barcodes IS NOT NULL"),
                                    ["isbn", "source_name", "at"]).select(*columns, "at")
    codes = (barcodes.select(*columns, F.lit(0).cast("long").alias("at"))
             .unionByName(distinct_barcodes(updated, ["isbn", "source_name", "at"]))
             .unionByName(distinct_barcodes(latest, ["isbn", "source_name", "at"]))
             .unionByName(moved_first).unionByName(moved_later))
    own = latest.select("isbn", "source_name", F.col("at").alias("listed_at"))
    return (codes.join(replaced.select("isbn", F.col("last.at").alias("replaced_at")), "isbn", "left")
            .join(own, ["isbn", "source_name"], "left")
            .where(F.col("at") >= F.greatest(F.coalesce("replaced_at", F.lit(0)), F.coalesce("listed_at", F.lit(0))))
            .select(*columns).distinct())


def _covers(covers: DataFrame, edits: DataFrame, done: DataFrame, discarded: DataFrame, approved: DataFrame,
            discards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last cover of each ISBN, and the turns (``at``) of approvals with ``has_cover``.

    Covers are followed by where their bytes are: ``edit`` is the request that
    brought them, ``stored`` the ISBN they were stored under. Bytes are read last.
    """
    none = F.lit(None)
    from_edits = done.where("outcome <> 'updated' OR has_image").select(
        "isbn", "at", "ts", F.when(F.col("outcome") != "deleted", F.col("seq")).alias("edit"), none.cast("string").alias("stored"))
    dropped = discarded.join(discards.select("seq", "ts"), "seq").select(
        F.col("invalid_isbn").alias("isbn"), "at", "ts", none.cast("long").alias("edit"), none.cast("string").alias("stored"))
    changes = from_edits.unionByName(dropped)
    asked = changes.withColumn("to_isbn", none.cast("string")).unionByName(
        approved.select(F.col("invalid_isbn").alias("isbn"), "at", "ts", F.col("isbn").alias("to_isbn")), allowMissingColumns=True)
    place = F.when(F.col("to_isbn").isNull(), F.struct("edit", "stored"))
    seen = ordered_scan(asked, "at", keys=("isbn",), lasts={"place": place}, inclusive=False).where("to_isbn IS NOT NULL")
    at_start = covers.select("isbn", F.col("isbn").alias("first_stored"))
    copied = seen.join(at_start, "isbn", "left").select(
        F.col("to_isbn").alias("isbn"), "at", "ts", F.col("place.edit").alias("edit"),
        F.when(F.col("place").isNull(), F.col("first_stored")).alias("stored")).where("edit IS NOT NULL OR stored IS NOT NULL")

    last = _last_per_isbn(changes.unionByName(copied), "ts", "edit", "stored").select("isbn", "last.*")
    image = ["content_type", "content"]
    brought = last.join(edits.select(F.col("seq").alias("edit"), *image).where("content IS NOT NULL"), "edit")
    kept = last.join(covers.select(F.col("isbn").alias("stored"), *image), "stored")
    new = brought.select("isbn", *image, F.col("ts").alias("stored_at")).unionByName(
        kept.select("isbn", *image, F.col("ts").alias("stored_at")))
    untouched = covers.join(last.select("isbn"), "isbn", "left_anti").select(*C.COVER_COLUMNS)
    return untouched.unionByName(new.select(*C.COVER_COLUMNS)), copied.select("at", F.lit(True).alias("has_cover"))


def _decided(quarantine: DataFrame, approved: DataFrame, deletes: DataFrame, discarded: DataFrame) -> DataFrame:
    """Stored quarantine rows with the correction that stands in the end, and whether they were discarded."""
    last = approved.groupBy("quarantine_id").agg(F.max_by(F.struct("isbn", "at"), "at").alias("last"))
    rows = quarantine.select(F.col("id").alias("quarantine_id"), "resolved_isbn").join(last, "quarantine_id", "left")
    held = rows.select("quarantine_id", F.coalesce("last.isbn", "resolved_isbn").alias("resolved_isbn"),
                       F.coalesce("last.at", F.lit(0)).alias("since")).where("resolved_isbn IS NOT NULL")
    gone = deletes.groupBy(F.col("isbn").alias("resolved_isbn")).agg(F.max("at").alias("gone_at"))
    standing = (held.join(gone, "resolved_isbn", "left").where("gone_at IS NULL OR gone_at < since")
                .select(F.col("quarantine_id").alias("id"), "resolved_isbn"))
    dropped = discarded.select(F.col("quarantine_id").alias("id"), F.lit(True).alias("dropped")).distinct()
    return (quarantine.drop("resolved_isbn").join(standing, "id", "left").join(dropped, "id", "left")
            .withColumn("deleted", F.col("deleted") | F.coalesce("dropped", F.lit(False)))
            .select(*[f.name for f in S.QUARANTINE.fields]))


def _quarantine_barcodes(quarantine_barcodes: DataFrame, quarantine: DataFrame, kept_invalid: DataFrame,
                         approved: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Listings replace a row's codes, and an approval takes them away."""
    listed = refreshed.groupBy("quarantine_id").agg(F.max("at").alias("listed_at"))
    emptied = (approved.groupBy("quarantine_id").agg(F.max("at").alias("approved_at"))
               .join(listed, "quarantine_id", "left").where("listed_at IS NULL OR approved_at > listed_at"))
    return I.replace_quarantine_barcodes(quarantine_barcodes, quarantine, kept_invalid).join(
        emptied.select("quarantine_id"), "quarantine_id", "left_anti")
