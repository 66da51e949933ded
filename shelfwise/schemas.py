"""Declared schemas of the catalog tables, the crawler message log and requests.

Tables are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

BARCODE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("type", T.StringType()),
])
BARCODES = T.ArrayType(BARCODE)
AUTHORS = T.ArrayType(T.StringType())

SOURCES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("priority", T.ShortType(), False),
    T.StructField("enabled", T.BooleanType(), False),
])

BOOKS = T.StructType([
    T.StructField("isbn", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("authors", AUTHORS, False),
    T.StructField("url", T.StringType(), False),
    T.StructField("source_name", T.StringType(), False),
])

BARCODE_ROWS = T.StructType([
    T.StructField("isbn", T.StringType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
])

QUARANTINE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("invalid_isbn", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("authors", AUTHORS, False),
    T.StructField("url", T.StringType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("resolved_isbn", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("deleted", T.BooleanType(), False),
])

QUARANTINE_BARCODES = T.StructType([
    T.StructField("quarantine_id", T.LongType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
])

COVERS = T.StructType([
    T.StructField("isbn", T.StringType(), False),
    T.StructField("content_type", T.StringType(), True),
    T.StructField("content", T.BinaryType(), False),
    T.StructField("stored_at", T.TimestampType(), False),
])

CRAWL_JOBS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source_name", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("books_found", T.IntegerType(), True),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("last_heartbeat_at", T.TimestampType(), True),
])

CRAWL_JOB_ERRORS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("crawl_job_id", T.LongType(), False),
    T.StructField("message", T.StringType(), False),
    T.StructField("url", T.StringType(), True),
    T.StructField("occurred_at", T.TimestampType(), False),
])

CRAWL_EVENTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

CORRECTIONS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("quarantine_id", T.LongType(), False),
    T.StructField("new_isbn", T.StringType(), False),
])

BOOK_EDITS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("isbn", T.StringType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("authors", AUTHORS, True),
    T.StructField("url", T.StringType(), True),
    T.StructField("source_name", T.StringType(), True),
    T.StructField("barcodes", BARCODES, True),
    T.StructField("content_type", T.StringType(), True),
    T.StructField("content", T.BinaryType(), True),
])

API_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("route", T.StringType(), False),
    T.StructField("arg", T.StringType(), True),
])

# Listing payload of a decoded `book` message.
BOOK_PAYLOAD = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", AUTHORS),
    T.StructField("url", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("barcodes", BARCODES),
])

TABLES = {
    "sources": SOURCES,
    "books": BOOKS,
    "barcodes": BARCODE_ROWS,
    "quarantine": QUARANTINE,
    "quarantine_barcodes": QUARANTINE_BARCODES,
    "covers": COVERS,
    "crawl_jobs": CRAWL_JOBS,
    "crawl_job_errors": CRAWL_JOB_ERRORS,
    "crawl_events": CRAWL_EVENTS,
    "corrections": CORRECTIONS,
    "book_edits": BOOK_EDITS,
    "api_requests": API_REQUESTS,
}

CATALOG_TABLES = ("sources", "books", "barcodes", "quarantine", "quarantine_barcodes",
                  "crawl_jobs", "crawl_job_errors")

BOOK_COLUMNS = ["isbn", "title", "authors", "url", "source_name"]
JOB_COLUMNS = [f.name for f in CRAWL_JOBS.fields]
UNKNOWN_PRIORITY = 32767
JOB_STATUSES = ("RUNNING", "SUCCESS", "FAILED", "CANCELLED")
IMAGE_TYPES = ("image/jpeg", "image/png", "image/gif", "image/webp")
