"""Curation of the catalog: quarantine review, approvals, admin edits, cascades, checks.

Requests are tables with a ``seq`` column and are applied in ``seq`` order.
Where one request can depend on an earlier one, the dependency is a running
"last value" per key (``ordered_scan``), not a loop over requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.functions.isbn import intended_isbn, is_valid_isbn, unified_isbn
from shelfwise.functions.text import trigrams
from shelfwise.operators import covers as C
from shelfwise.operators.common import distinct_barcodes, first_per, with_priority
from shelfwise.operators.scan import ordered_scan

PENDING_COLUMNS = ["id", "invalid_isbn", "title", "authors", "url", "source_name", "created_at"]


def is_pending() -> Column:
    return F.col("resolved_isbn").isNull() & ~F.col("deleted")


def pending_quarantine(quarantine: DataFrame) -> DataFrame:
    """Quarantine rows awaiting a decision: not resolved and not deleted."""
    return quarantine.where(is_pending()).select(*PENDING_COLUMNS)


def quarantine_backlog(quarantine: DataFrame) -> DataFrame:
    """Per source: pending, resolved and deleted rows, and the oldest pending row."""
    pending = is_pending()
    return quarantine.groupBy("source_name").agg(
        F.count_if(pending).alias("pending"),
        F.count_if(F.col("resolved_isbn").isNotNull()).alias("resolved"),
        F.count_if(F.col("deleted")).alias("deleted"),
        F.min(F.when(pending, F.col("created_at"))).alias("oldest_pending"))


def _works(rows: DataFrame, key: str) -> DataFrame:
    """``key`` with each author and a digest of the title's trigrams; equal sets have a similarity of 1."""
    grams = trigrams(F.col("title"))
    return (rows.select(key, grams.alias("grams"), F.explode(F.array_distinct("authors")).alias("author"))
            .where(F.size("grams") > 0)
            .select(key, "author", F.sha2(F.array_join(F.array_sort("grams"), ""), 256).alias("title_key")))


def suggest_corrections(quarantine: DataFrame, books: DataFrame) -> DataFrame:
    """Valid ISBNs that pending quarantine rows may have meant, one row per suggestion.

    ``by_form``: the bad ISBN is a good one written with other characters or as
    an ISBN-10. ``by_book``: a stored book shares an author and has the same
    title but for case, punctuation and word order.
    """
    pending = pending_quarantine(quarantine).select(F.col("id").alias("quarantine_id"), "invalid_isbn", "title", "authors")
    by_form = pending.select("quarantine_id", intended_isbn(F.col("invalid_isbn")).alias("suggested_isbn"),
                             F.lit(True).alias("by_form"), F.lit(False).alias("by_book"))
    same = _works(pending, "quarantine_id").join(
        _works(books.where(is_valid_isbn(F.col("isbn"))), "isbn"), ["author", "title_key"])
    by_book = same.select("quarantine_id", "isbn", F.lit(False), F.lit(True))
    return (by_form.where("suggested_isbn IS NOT NULL").union(by_book).groupBy("quarantine_id", "suggested_isbn")
            .agg(F.max("by_form").alias("by_form"), F.max("by_book").alias("by_book")))


def id_arg(arg: Column) -> Column:
    """A request argument as an id: one or more ASCII digits and nothing else."""
    return F.when(arg.rlike(r"\A[0-9]+\z"), F.expr("try_cast(arg AS BIGINT)"))


@dataclass(frozen=True)
class Approvals:
    outcomes: DataFrame
    books: DataFrame
    barcodes: DataFrame
    quarantine: DataFrame
    quarantine_barcodes: DataFrame
    covers: DataFrame


def approve_corrections(corrections: DataFrame, quarantine: DataFrame, quarantine_barcodes: DataFrame,
                        books: DataFrame, barcodes: DataFrame, covers: DataFrame,
                        sources: DataFrame) -> Approvals:
    """Apply ISBN corrections ``(seq, ts, quarantine_id, new_isbn)`` in seq order.

    Approved rows compete for their new ISBN by source priority, the latest
    approval winning a tie and the stored book counting oldest; the first
    approval of a row moves its quarantine barcodes; the latest sets
    ``resolved_isbn``; covers are copied from the bad ISBN. Deleted and
    already resolved rows are approved too.
    """
    q = quarantine.select(F.col("id").alias("quarantine_id"), "invalid_isbn", "title", "authors",
                          "url", "source_name")
    has_cover = covers.select(F.col("isbn").alias("invalid_isbn"), F.lit(True).alias("_cover"))
    c = (corrections.join(q, "quarantine_id", "left")
         .join(has_cover, "invalid_isbn", "left"))
    outcome = (F.when(~is_valid_isbn(F.col("new_isbn")), F.lit("invalid_isbn"))
                .when(F.col("source_name").isNull(), F.lit("not_found"))
                .when(F.col("_cover").isNull(), F.lit("approved_cover_missing"))
                .otherwise(F.lit("approved")))
    c = c.withColumn("outcome", outcome)
    outcomes = c.select("seq", "quarantine_id", "new_isbn", "outcome")
    ok = c.where(F.col("outcome").startswith("approved"))

    cands = with_priority(ok.select("seq", F.col("new_isbn").alias("isbn"), "title", "authors", "url",
                                    "source_name"), sources)
    stored = with_priority(books.select(*S.BOOK_COLUMNS), sources).withColumn(
        "seq", F.lit(None).cast("long"))
    best = first_per(cands.unionByName(stored), ["isbn"],
                     [F.col("priority"), F.col("seq").desc_nulls_last()])
    new_books = best.select(*S.BOOK_COLUMNS)

    first_ok = first_per(ok.select("seq", "quarantine_id", "new_isbn"), ["quarantine_id"], [F.col("seq")])
    moved = (quarantine_barcodes.join(first_ok, "quarantine_id")
             .select(F.col("new_isbn").alias("isbn"), "source_name", "value", "type"))
    new_barcodes = barcodes.select("isbn", "source_name", "value", "type").union(moved).distinct()
    new_qb = quarantine_barcodes.join(ok.select("quarantine_id").distinct(), "quarantine_id", "left_anti")

    last_ok = first_per(ok.select("seq", "quarantine_id", "new_isbn"), ["quarantine_id"],
                        [F.col("seq").desc()]).select(F.col("quarantine_id").alias("id"),
                                                      F.col("new_isbn").alias("_resolved"))
    new_q = (quarantine.join(last_ok, "id", "left")
             .withColumn("resolved_isbn", F.coalesce("_resolved", "resolved_isbn")).drop("_resolved")
             .select(*[f.name for f in S.QUARANTINE.fields]))

    mapping = ok.select("seq", "ts", "invalid_isbn", "new_isbn")
    return Approvals(outcomes, new_books, new_barcodes, new_q, new_qb, C.copy_covers(covers, mapping))


def discard_quarantine(requests: DataFrame, quarantine: DataFrame,
                       covers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mark requested rows deleted and drop the covers of their bad ISBNs.

    Returns outcomes ``(seq, quarantine_id, outcome)``, the new quarantine and
    the new covers. Quarantine barcodes stay.
    """
    r = requests.select("seq", id_arg(F.col("arg")).alias("quarantine_id"))
    ids = quarantine.select(F.col("id").alias("quarantine_id"), "invalid_isbn")
    j = r.join(ids, "quarantine_id", "left")
    outcomes = j.select("seq", "quarantine_id",
                        F.when(F.col("invalid_isbn").isNotNull(), F.lit("discarded"))
                         .otherwise(F.lit("not_found")).alias("outcome"))
    hit = j.where(F.col("invalid_isbn").isNotNull())
    hit_ids = hit.select(F.col("quarantine_id").alias("id"), F.lit(True).alias("_hit")).distinct()
    new_q = (quarantine.join(hit_ids, "id", "left")
             .withColumn("deleted", F.col("deleted") | F.coalesce("_hit", F.lit(False))).drop("_hit"))
    new_covers = C.delete_covers(covers, hit.select(F.col("invalid_isbn").alias("isbn")))
    return outcomes, new_q, new_covers


@dataclass(frozen=True)
class Edits:
    outcomes: DataFrame
    books: DataFrame
    barcodes: DataFrame
    covers: DataFrame
    quarantine: DataFrame


def _nonempty(content: Column) -> Column:
    return content.isNotNull() & (F.length(content) > 0)


def edit_outcomes(edits: DataFrame, books: DataFrame, sources: DataFrame, order: str = "seq",
                  written: DataFrame | None = None) -> DataFrame:
    """Outcome of every create, update and delete request, by ``order`` per ISBN.

    Whether a book exists before a request is the last effect of an earlier
    request on that ISBN (an accepted create makes it exist, a delete removes
    it), else whether it is stored. ``written`` has the ``isbn`` and ``order``
    of books that something else than these requests stored. ``has_image``
    replaces the uploaded bytes.
    """
    edits = edits.withColumn("has_image", _nonempty(F.col("content"))).drop("content")
    if written is not None:
        others = written.select("isbn", order, F.lit("written").alias("action"))
        edits = edits.unionByName(others, allowMissingColumns=True)
    names = sources.select(F.col("name").alias("source_name"), F.lit(True).alias("_known"))
    stored = books.select("isbn", F.lit(True).alias("_stored"))
    e = edits.join(names, "source_name", "left").join(stored, "isbn", "left")
    act = F.col("action")
    known = F.col("_known").isNotNull()
    good_type = F.coalesce(F.col("content_type").isin(*S.IMAGE_TYPES), F.lit(False))
    create_fail = (F.when(~F.col("has_image"), F.lit("empty_image"))
                    .when(~good_type, F.lit("bad_type"))
                    .when(~known, F.lit("unknown_source")))
    e = e.withColumn("_create_fail", F.when(act == "create", create_fail))
    effect = (F.when(act == "delete", F.lit(False))
               .when((act == "written") | (act == "create") & F.col("_create_fail").isNull(), F.lit(True)))
    scanned = ordered_scan(e.withColumn("_effect", effect), order, keys=("isbn",),
                           lasts={"_before": F.col("_effect")}, inclusive=False).where(act != "written")
    exists = F.coalesce(F.col("_before"), F.col("_stored").isNotNull())
    update_fail = (F.when(F.col("has_image") & ~good_type, F.lit("bad_type"))
                    .when(~known, F.lit("unknown_source")))
    outcome = (F.when(act == "create", F.when(exists, F.lit("exists"))
                      .otherwise(F.coalesce(F.col("_create_fail"), F.lit("created"))))
                .when(act == "update", F.when(~exists, F.lit("not_found"))
                      .otherwise(F.coalesce(update_fail, F.lit("updated"))))
                .when(act == "delete", F.when(exists, F.lit("deleted")).otherwise(F.lit("not_found"))))
    return scanned.withColumn("outcome", outcome).withColumn(
        "_after", F.coalesce(F.col("_effect"), exists)).drop("_known", "_create_fail", "_before")


def apply_edits(edits: DataFrame, books: DataFrame, barcodes: DataFrame, covers: DataFrame,
                quarantine: DataFrame, sources: DataFrame) -> Edits:
    """Apply admin requests ``(seq, ts, action, isbn, fields..., content_type, content)``.

    Per ISBN the final book is the latest created or updated fields if the
    book exists after the last request; barcodes follow the last update (all
    sources replaced by its pairs) or delete (none); the cover follows the
    last create, update with content, or delete; a delete frees quarantine
    rows resolved to that ISBN.
    """
    o = edit_outcomes(edits, books, sources)
    out = F.col("outcome")
    fields = F.struct(*[F.col(c) for c in S.BOOK_COLUMNS])
    cover = F.struct(F.col("outcome").alias("kind"), "seq", F.col("ts").alias("stored_at"))
    bcs = F.struct(F.col("outcome").alias("kind"), "source_name", "barcodes")
    writes_cover = out.isin("created", "deleted") | ((out == "updated") & F.col("has_image"))
    final = o.groupBy("isbn").agg(
        F.max_by("_after", "seq").alias("_exists"),
        F.max_by(fields, F.when(out.isin("created", "updated"), F.col("seq"))).alias("fields"),
        F.max_by(bcs, F.when(out.isin("updated", "deleted"), F.col("seq"))).alias("bc"),
        F.max_by(cover, F.when(writes_cover, F.col("seq"))).alias("cover"),
        F.max(out == "deleted").alias("any_deleted"))

    rewritten = final.where(F.col("_exists") & F.col("fields").isNotNull()).select("fields.*")
    gone = final.where(~F.col("_exists")).select("isbn")
    new_books = (books.join(gone, "isbn", "left_anti")
                 .join(rewritten.select("isbn"), "isbn", "left_anti")
                 .select(*S.BOOK_COLUMNS).unionByName(rewritten.select(*S.BOOK_COLUMNS)))

    replaced = final.where("bc IS NOT NULL").select("isbn", "bc.*")
    fresh = distinct_barcodes(replaced.where(F.col("kind") == "updated"), ["isbn", "source_name"])
    new_barcodes = (barcodes.join(replaced.select("isbn"), "isbn", "left_anti")
                    .select("isbn", "source_name", "value", "type").unionByName(fresh))

    covered = final.where("cover IS NOT NULL").select("isbn", "cover.*")
    stored = covered.where(F.col("kind") != "deleted").join(
        edits.select("seq", "isbn", "content_type", "content"), ["seq", "isbn"])
    new_covers = (covers.join(covered.select("isbn"), "isbn", "left_anti").select(*C.COVER_COLUMNS)
                  .unionByName(stored.select(*C.COVER_COLUMNS)))

    freed = final.where("any_deleted").select(F.col("isbn").alias("resolved_isbn"), F.lit(True).alias("_freed"))
    new_q = (quarantine.join(freed, "resolved_isbn", "left")
             .withColumn("resolved_isbn", F.when(F.col("_freed").isNull(), F.col("resolved_isbn")))
             .select(*[f.name for f in S.QUARANTINE.fields]))
    return Edits(o.select("seq", "isbn", "action", "outcome"), new_books, new_barcodes, new_covers, new_q)


@dataclass(frozen=True)
class Unified:
    books: DataFrame
    barcodes: DataFrame
    quarantine: DataFrame
    covers: DataFrame


def unify_isbn_forms(books: DataFrame, barcodes: DataFrame, quarantine: DataFrame, covers: DataFrame,
                     sources: DataFrame, stage=lambda df: df) -> Unified:
    """Merge books that are stored under several forms of one ISBN.

    The lowest source priority supplies the fields, ties to the book already
    under the 13-digit form, then to the smallest ISBN. ``merged_isbns`` lists
    the forms. Barcodes and corrections follow; the cover is the chosen book's,
    else that of the first form with one.
    """
    forms = with_priority(books, sources).withColumn("unified", unified_isbn(F.col("isbn")))
    chosen = first_per(forms, ["unified"], [F.col("priority"), (F.col("isbn") == F.col("unified")).desc(), F.col("isbn")])
    merged = forms.groupBy("unified").agg(F.sort_array(F.collect_set("isbn")).alias("merged_isbns"))
    new_books = stage(chosen.withColumnRenamed("isbn", "chosen").join(merged, "unified"))
    moved = stage(new_books.select(F.explode("merged_isbns").alias("isbn"), "unified", "chosen"))

    to = F.coalesce("unified", "isbn")
    new_barcodes = barcodes.join(moved, "isbn", "left").select(to.alias("isbn"), "source_name", "value", "type").distinct()
    resolved = moved.select(F.col("isbn").alias("resolved_isbn"), "unified")
    new_quarantine = (quarantine.join(resolved, "resolved_isbn", "left")
                      .withColumn("resolved_isbn", F.coalesce("unified", "resolved_isbn")).select(*S.QUARANTINE.names))
    # The cover is picked by its ISBN, and its bytes are fetched once.
    own = first_per(covers.select("isbn").join(moved, "isbn"), ["unified"], [(F.col("isbn") == F.col("chosen")).desc(), F.col("isbn")])
    picked = covers.join(own.select("isbn", "unified"), "isbn").drop("isbn").withColumnRenamed("unified", "isbn")
    others = covers.join(moved.select("isbn"), "isbn", "left_anti")
    return Unified(new_books.select(F.col("unified").alias("isbn"), *S.BOOK_COLUMNS[1:], "merged_isbns"),
                   new_barcodes, new_quarantine, C.replace_covers(others, picked))


@dataclass(frozen=True)
class Cascade:
    sources: DataFrame
    books: DataFrame
    barcodes: DataFrame
    quarantine: DataFrame
    quarantine_barcodes: DataFrame
    crawl_jobs: DataFrame
    crawl_job_errors: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def cascade_deletes(sources: DataFrame, books: DataFrame, barcodes: DataFrame, quarantine: DataFrame,
                    quarantine_barcodes: DataFrame, jobs: DataFrame, errors: DataFrame,
                    removed_sources: DataFrame, removed_jobs: DataFrame) -> Cascade:
    """Remove sources (column ``name``) and jobs (column ``id``) with their dependents.

    Parents go first: books, barcodes, quarantine rows and jobs of a removed
    source; barcodes of removed books; quarantine barcodes of removed rows;
    errors of removed jobs. Remaining rows resolved to a removed book lose
    ``resolved_isbn``.
    """
    gone_src = removed_sources.select(F.col("name").alias("source_name")).distinct()
    new_sources = sources.join(removed_sources.select("name"), "name", "left_anti")
    gone_books = books.join(gone_src, "source_name", "left_semi").select("isbn")
    new_books = books.join(gone_src, "source_name", "left_anti")
    new_barcodes = (barcodes.join(gone_src, "source_name", "left_anti")
                    .join(gone_books, "isbn", "left_anti"))
    gone_q = quarantine.join(gone_src, "source_name", "left_semi").select(F.col("id").alias("quarantine_id"))
    freed = gone_books.select(F.col("isbn").alias("resolved_isbn"), F.lit(True).alias("_freed"))
    new_q = (quarantine.join(gone_src, "source_name", "left_anti")
             .join(freed, "resolved_isbn", "left")
             .withColumn("resolved_isbn", F.when(F.col("_freed").isNull(), F.col("resolved_isbn")))
             .select(*[f.name for f in S.QUARANTINE.fields]))
    new_qb = (quarantine_barcodes.join(gone_src, "source_name", "left_anti")
              .join(gone_q, "quarantine_id", "left_anti"))
    by_source = jobs.join(gone_src, "source_name", "left_semi").select("id")
    gone_jobs = by_source.union(removed_jobs.select("id")).distinct()
    new_jobs = jobs.join(gone_jobs, "id", "left_anti")
    new_errors = errors.join(gone_jobs.select(F.col("id").alias("crawl_job_id")), "crawl_job_id", "left_anti")
    return Cascade(new_sources, new_books, new_barcodes, new_q, new_qb, new_jobs, new_errors)


REQUIRED = {
    "sources": ["name", "priority", "enabled"],
    "books": ["isbn", "title", "authors", "url", "source_name"],
    "barcodes": ["isbn", "source_name", "value", "type"],
    "quarantine": ["id", "invalid_isbn", "title", "authors", "url", "source_name", "created_at", "deleted"],
    "quarantine_barcodes": ["quarantine_id", "source_name", "value", "type"],
    "crawl_jobs": ["id", "started_at", "status"],
    "crawl_job_errors": ["id", "crawl_job_id", "message", "occurred_at"],
}
KEYS = {
    "sources": [["name"]],
    "books": [["isbn"]],
    "barcodes": [["isbn", "source_name", "value", "type"]],
    "quarantine": [["id"], ["invalid_isbn", "source_name"]],
    "quarantine_barcodes": [["quarantine_id", "source_name", "value", "type"]],
    "crawl_jobs": [["id"]],
    "crawl_job_errors": [["id"]],
}
ROW_KEY = {
    "sources": ["name"], "books": ["isbn"], "barcodes": ["isbn", "source_name", "value", "type"],
    "quarantine": ["id"], "quarantine_barcodes": ["quarantine_id", "source_name", "value", "type"],
    "crawl_jobs": ["id"], "crawl_job_errors": ["id"],
}


def _row_key(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _violations(df: DataFrame, table: str, rule: str, key_cols: list[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     _row_key(key_cols).alias("row_key"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken not-null, key, status or reference rule: ``(table_name, rule, row_key)``.

    A row with several null columns breaks the not-null rule once for each.
    """
    parts = []
    for table, cols in REQUIRED.items():
        df = tables[table]
        nulls = F.filter(F.array(*[F.col(c).isNull() for c in cols]), lambda is_null: is_null)
        broken = df.withColumn("_null", F.explode(nulls))
        parts.append(_violations(broken, table, "not_null", ROW_KEY[table]))
    for table, keysets in KEYS.items():
        for key in keysets:
            extra = (tables[table].groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
                     .select(*key, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")))
            parts.append(_violations(extra, table, "duplicate_key", key))
    jobs = tables["crawl_jobs"]
    parts.append(_violations(jobs.where(~F.col("status").isin(*S.JOB_STATUSES)), "crawl_jobs",
                             "bad_status", ["id"]))
    names = tables["sources"].select(F.col("name").alias("source_name"))
    for table in ("books", "barcodes", "quarantine", "quarantine_barcodes", "crawl_jobs"):
        df = tables[table].where(F.col("source_name").isNotNull())
        parts.append(_violations(df.join(names, "source_name", "left_anti"), table, "missing_parent",
                                 ROW_KEY[table]))
    isbns = tables["books"].select("isbn")
    parts.append(_violations(tables["barcodes"].join(isbns, "isbn", "left_anti"), "barcodes",
                             "missing_parent", ROW_KEY["barcodes"]))
    resolved = tables["quarantine"].where(F.col("resolved_isbn").isNotNull())
    parts.append(_violations(resolved.join(isbns.withColumnRenamed("isbn", "resolved_isbn"),
                                           "resolved_isbn", "left_anti"),
                             "quarantine", "missing_parent", ROW_KEY["quarantine"]))
    qids = tables["quarantine"].select(F.col("id").alias("quarantine_id"))
    parts.append(_violations(tables["quarantine_barcodes"].join(qids, "quarantine_id", "left_anti"),
                             "quarantine_barcodes", "missing_parent", ROW_KEY["quarantine_barcodes"]))
    jids = jobs.select(F.col("id").alias("crawl_job_id"))
    parts.append(_violations(tables["crawl_job_errors"].join(jids, "crawl_job_id", "left_anti"),
                             "crawl_job_errors", "missing_parent", ROW_KEY["crawl_job_errors"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
