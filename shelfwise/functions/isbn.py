"""ISBN check-digit validation as one Spark column expression.

An ISBN is valid when it is exactly 10 or 13 Unicode decimal digits: for 10,
the digits weighted 10 down to 1 sum to a multiple of 11; for 13, weights
1, 3, 1, 3, ... sum to a multiple of 10. Nothing is trimmed, hyphens are not
removed and a final ``X`` is invalid. Decimal digits of any script count by
their numeric value, so the string is first mapped to ASCII digits with
``translate`` (a table derived from the Unicode database, not listed by hand).
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Map decimal digits of every script to ASCII digits; other characters stay."""
    src, dst = decimal_digit_map()
    return F.translate(col, src, dst)


def _weighted_sum(digits: Column, weights: list[int]) -> Column:
    total = None
    for i, w in enumerate(weights, start=1):
        term = (F.ascii(F.substring(digits, i, 1)) - F.lit(48)) * F.lit(w)
        total = term if total is None else total + term
    return total


def is_valid_isbn(col: Column) -> Column:
    """True when ``col`` passes the ISBN-10 or ISBN-13 check; null input is invalid."""
    d = ascii_digits(col)
    w10 = list(range(10, 0, -1))
    w13 = [1 if i % 2 == 0 else 3 for i in range(13)]
    return (F.when(d.rlike(r"\A[0-9]{10}\z"), _weighted_sum(d, w10) % 11 == 0)
             .when(d.rlike(r"\A[0-9]{13}\z"), _weighted_sum(d, w13) % 10 == 0)
             .otherwise(F.lit(False)))


def unified_isbn(col: Column) -> Column:
    """One form for each valid ISBN: 13 ASCII digits. Anything else stays as it is."""
    digits = ascii_digits(col)
    body = F.concat(F.lit("978"), F.substring(digits, 1, 9))
    check = F.pmod(-_weighted_sum(body, [1, 3] * 6), F.lit(10)).cast("string")
    return F.when(~is_valid_isbn(col), col).when(F.length(digits) == 13, digits).otherwise(F.concat(body, check))


def intended_isbn(col: Column) -> Column:
    """The 13-digit ISBN that a badly written one stands for, or null.

    Everything but ASCII digits and X is ignored. Thirteen digits must pass the
    check; an ISBN-10, whose check digit may be X for 10, is given its 13-digit form.
    """
    kept = F.regexp_replace(F.translate(col, "x", "X"), "[^0-9X]", "")
    last = F.when(kept.endswith("X"), F.lit(10)).otherwise(F.ascii(F.substring(kept, 10, 1)) - F.lit(48))
    is_ten = kept.rlike(r"\A[0-9]{9}[0-9X]\z") & ((_weighted_sum(kept, list(range(10, 1, -1))) + last) % 11 == 0)
    body = F.concat(F.lit("978"), F.substring(kept, 1, 9))
    check = F.pmod(-_weighted_sum(body, [1, 3] * 6), F.lit(10))
    return (F.when(kept.rlike(r"\A[0-9]{13}\z") & is_valid_isbn(kept), kept)
             .when(is_ten, F.concat(body, check.cast("string"))))
