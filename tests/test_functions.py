"""Column functions on small hand-built rows, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import isbn
from shelfwise.operators.covers import cover_path

ISBN_CASES = [
    ("9780306406157", True), ("9780140449136", True), ("9780262033848", True),
    ("0306406152", True), ("0000000000", True), ("4006381333931", True),
    ("０３０６４０６１５２", True),          # full-width digits
    ("٠٣٠٦٤٠٦١٥٢", True),                    # Arabic-Indic digits
    ("9780306406158", False), ("0306406153", False), ("080442957X", False),
    ("978-0-306-40615-7", False), ("", False), (" 0306406152", False), ("0306406152\n", False),
    ("ISBN 0306406152", False), ("978030640615", False), (None, False),
]


def test_isbn_validity(spark):
    df = spark.createDataFrame(ISBN_CASES, "s string, want boolean")
    rows = df.select("s", "want", isbn.is_valid_isbn(F.col("s")).alias("got")).collect()
    assert [(r["s"], r["got"]) for r in rows] == [(r["s"], r["want"]) for r in rows]


TRIGRAM_CASES = [
    ("word", "two words", 4, 11), ("Harry Potter", "hary poter", 9, 15), ("Война и мир", "война", 6, 12),
    ("Rīga", "riga", 2, 8), ("red widget", "widget red", 11, 11), ("red widget", "red widgit", 8, 14),
    ("abcdef", "abcxy", 3, 10), ("abcdef", "abcxyz", 3, 11), ("!!!", "???", 0, 0),
]


def test_cover_paths(spark):
    df = spark.createDataFrame([("9780306406157",), ("080442957X",), ("",)], "isbn string")
    got = [r["p"] for r in df.select(cover_path(F.col("isbn")).alias("p")).collect()]
    assert got == ["ca/d7/9780306406157.jpg", "bf/4c/080442957X.jpg", "d4/1d/.jpg"]
