"""Crawler messages: decode, reject, route, validate and cut into ingest batches.

The crawler sends JSON messages tagged by ``type``; the log stores them as
``(seq, ts, value)`` where ``seq`` is delivery order. Decoding checks JSON
types exactly with Spark's VARIANT functions, so a number sent as a string or
a float sent for an integer is rejected instead of coerced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.functions.isbn import is_valid_isbn
from shelfwise.operators.scan import ordered_scan, range_cuts

EVENT_TYPES = ("book", "progress", "heartbeat", "crawl_error", "completed", "error", "cancelled")
COUNT_TYPES = ("progress", "completed", "cancelled")
TERMINAL_TYPES = ("completed", "error", "cancelled")
JOB_TYPES = ("progress", "heartbeat", *TERMINAL_TYPES)
BATCH_TYPES = ("book", *TERMINAL_TYPES)
TERMINAL_STATUS = {"completed": "SUCCESS", "error": "FAILED", "cancelled": "CANCELLED"}
BATCH_SIZE = 300
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

EVENT_COLUMNS = ["seq", "ts", "type", "crawl_id", "books_found", "error", "url", "book"]


def _kind(v: Column, path: str) -> Column:
    """JSON kind of the value at ``path``: STRING, BIGINT, OBJECT<...>, VOID, or null if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_kind(v, path) == "STRING", F.lit(False))


def _all_elements(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, lambda e: F.coalesce(pred(e), F.lit(False))), F.lit(False))


def _book_ok(v: Column) -> Column:
    strings = [_is_string(v, f"$.book.{k}") for k in ("isbn", "title", "url", "sourceName")]
    authors = F.try_variant_get(v, "$.book.authors", "array<variant>")
    barcodes = F.try_variant_get(v, "$.book.barcodes", "array<variant>")
    authors_ok = _all_elements(authors, lambda e: F.schema_of_variant(e) == "STRING")
    barcodes_ok = _all_elements(
        barcodes,
        lambda e: (F.schema_of_variant(F.variant_get(e, "$.value", "variant")) == "STRING")
        & (F.schema_of_variant(F.variant_get(e, "$.type", "variant")) == "STRING"))
    ok = authors_ok & barcodes_ok
    for s in strings:
        ok = ok & s
    return ok


def parse_messages(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Deduplicate the log and attach each message's type and a reject reason.

    Rows repeated whole count once (rows with one ``seq`` are copies); a
    message redelivered under a new ``seq`` is a separate event. ``reason`` is
    the first that applies of ``not_json``, ``unknown_type`` and ``bad_field``.
    """
    if dedup:
        # Dealt out first, rows are sorted once instead of before and after the shuffle.
        raw = raw.repartition("seq").dropDuplicates(["seq"])
    columns = ["seq", "ts", "value"]
    # One step per column that later ones use more than once: Spark then compiles them and computes each once.
    text = raw.select(*columns, F.btrim("value", F.lit(" \t\n\r")).alias("text"))
    marked = text.select("*", F.xxhash64("text").alias("mark"))
    message = marked.select("*", _wrapped(F.col("text"), F.col("mark")).alias("wrapped")).select(
        *columns, _alone(F.col("wrapped"), F.col("mark")).alias("message"))
    v = F.col("message")
    named = message.select("*", F.when(_is_string(v, "$.type"), F.variant_get(v, "$.type", "string")).alias("named"))
    typed = named.select(*columns, "message", F.when(F.col("named").isin(*EVENT_TYPES), F.col("named")).alias("type_sent"))
    judged = typed.select(*columns, "type_sent", _reason(v, F.col("type_sent")).alias("verdict"))
    # A filter on a generated column stays behind it; on a plain one it would judge each message again.
    return judged.select(*columns, F.inline(F.array(F.struct(F.col("type_sent").alias("type"), F.col("verdict").alias("reason")))))


def _wrapped(text: Column, mark: Column) -> Column:
    """An array of the object that ``text`` opens with, and what follows it; null if it is no object."""
    # What opens with a brace and parses is an object. The parser stops at the first
    # array that closes, so a mark that the message cannot contain by chance must come
    # right after its object.
    return F.when(text.startswith("{") & text.endswith("}"),
                  F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))


def _alone(wrapped: Column, mark: Column) -> Column:
    """The one JSON object that a message consists of; null if it is anything else."""
    return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == mark, F.variant_get(wrapped, "$[0]", "variant"))


def _reason(v: Column, t: Column) -> Column:
    crawl_ok = F.coalesce(_kind(v, "$.crawlId").isin(*INTEGER_KINDS), F.lit(False))
    count_ok = (F.coalesce(_kind(v, "$.booksFound").isin(*INTEGER_KINDS), F.lit(False))
                & F.try_variant_get(v, "$.booksFound", "int").isNotNull())
    url_kind = _kind(v, "$.url")
    fields_ok = (crawl_ok
                 & F.when(t.isin(*COUNT_TYPES), count_ok).otherwise(F.lit(True))
                 & F.when(t.isin("error", "crawl_error"), _is_string(v, "$.error")).otherwise(F.lit(True))
                 & F.when(t == "crawl_error", url_kind.isNull() | url_kind.isin("STRING", "VOID"))
                    .otherwise(F.lit(True))
                 & F.when(t == "book", _book_ok(v)).otherwise(F.lit(True)))
    return (F.when(v.isNull(), F.lit("not_json"))
             .when(t.isNull(), F.lit("unknown_type"))
             .when(~fields_ok, F.lit("bad_field")))


MESSAGE_SCHEMA = ("type string, crawlId bigint, booksFound int, error string, url string, "
                  "book struct<isbn:string,title:string,authors:array<string>,url:string,"
                  "sourceName:string,barcodes:array<struct<value:string,type:string>>>")


def _typed_event(p: DataFrame) -> DataFrame:
    """Typed columns of accepted messages. Their JSON types were checked
    exactly, so ``from_json`` reads each field without coercion."""
    t = F.col("type")
    # Generated columns are read once, whatever later steps filter on.
    j = p.select("seq", "ts", "type", F.inline(F.array(F.from_json(F.col("value"), MESSAGE_SCHEMA))).alias(
        "_type", "_crawl_id", "_books_found", "_error", "_url", "_book"))
    return j.select(
        "seq", "ts", "type",
        F.col("_crawl_id").alias("crawl_id"),
        F.when(t.isin(*COUNT_TYPES), F.col("_books_found")).alias("books_found"),
        F.when(t.isin("error", "crawl_error"), F.col("_error")).alias("error"),
        F.when(t == "crawl_error", F.col("_url")).alias("url"),
        F.when(t == "book", F.struct(
            F.col("_book.isbn").alias("isbn"), F.col("_book.title").alias("title"),
            F.col("_book.authors").alias("authors"), F.col("_book.url").alias("url"),
            F.col("_book.sourceName").alias("source_name"),
            F.col("_book.barcodes").alias("barcodes"))).alias("book"),
    )


def decode_events(raw: DataFrame, dedup: bool = True, stage=None) -> tuple[DataFrame, DataFrame]:
    """Typed events and rejected messages ``(seq, ts, value, reason)``.

    ``dedup=False`` skips dropping repeated rows, for input already
    deduplicated. ``stage``, when given, materializes the parsed messages so
    events and rejects share one parse.
    """
    p = parse_messages(raw, dedup)
    if stage is not None:
        p = stage(p)
    events = _typed_event(p.where(F.col("reason").isNull()))
    rejects = p.where(F.col("reason").isNotNull()).select("seq", "ts", "value", "reason")
    return events, rejects


def events_of(raw: DataFrame, types: Sequence[str]) -> DataFrame:
    """Typed events of ``types`` only.

    A message that neither holds the name of one in quotes nor spells letters as
    escapes (``\\u0070``) is of another type, so it is not parsed.
    """
    may_be = F.col("value").rlike(r"\\u00[567]")
    for name in types:
        may_be = F.contains("value", F.lit(f'"{name}"')) | may_be
    return decode_events(raw.where(may_be))[0].where(F.col("type").isin(*types))


def route_events(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split events into listings, job events and crawl errors.

    Listings flatten the book payload; nothing is validated and strings stay
    as sent. Every event lands in exactly one output.
    """
    listings = events.where(F.col("type") == "book").select(
        "seq", "ts", "crawl_id", "book.isbn", "book.title", "book.authors", "book.url",
        "book.source_name", "book.barcodes")
    job_events = events.where(F.col("type").isin(*JOB_TYPES)).select(
        "seq", "ts", "crawl_id", "type", "books_found", "error")
    crawl_errors = events.where(F.col("type") == "crawl_error").select(
        "seq", "ts", "crawl_id", "error", "url")
    return listings, job_events, crawl_errors


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add ``is_valid``: the ISBN-10 / ISBN-13 check-digit rule on the raw string."""
    return listings.withColumn("is_valid", is_valid_isbn(F.col("isbn")))


def assign_batches(events: DataFrame, size: int = BATCH_SIZE, stage=None) -> DataFrame:
    """Cut book events into the batches one shared buffer would form.

    The buffer closes at ``size`` books, or at any terminal event when it is
    not empty; the last partial batch counts too. Returns ``(seq, crawl_id,
    batch_id, position)`` per book event, batch ids 0, 1, 2, ... in seq order.
    Every running value comes from ``ordered_scan``, so neither the log nor a
    long stretch without a terminal event lands in a single task. ``stage``,
    when given, materializes the scans that the next ones build on.
    """
    stage = stage or (lambda df: df)
    is_book = F.col("is_book")
    ev = events.where(F.col("type").isin(*BATCH_TYPES)).select(
        "seq", "crawl_id", (F.col("type") == "book").alias("is_book"))
    cuts = range_cuts(ev, "seq")
    counted = stage(ordered_scan(ev, "seq", sums={"books_upto": is_book.cast("long")}, cuts=cuts))
    flushed = F.when(~is_book, F.col("books_upto"))
    since = stage(ordered_scan(counted, "seq", lasts={"base": flushed}, inclusive=False, cuts=cuts)
                  .withColumn("position", F.col("books_upto") - F.coalesce("base", F.lit(0))))
    cut_here = F.when(~is_book, F.expr(f"(position + {size - 1}) div {size}"))
    numbered = ordered_scan(since, "seq", sums={"first_batch": cut_here}, cuts=cuts)
    return numbered.where(is_book).select(
        "seq", "crawl_id", F.expr(f"first_batch + (position - 1) div {size}").alias("batch_id"),
        F.expr(f"cast((position - 1) % {size} + 1 as int)").alias("position"))
