"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, social security numbers, IP addresses, e-mail
addresses, passwords, access keys and dates are found by pattern and checked by the rules
of their kind. Each valid value is numbered among all values of its format, and
a keyed Feistel network permutes those numbers. So a pseudonym looks like what
it stands for, different values stay different, equal values stay equal in all
documents, and only the holder of the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY = datetime.date(1900, 1, 1)
DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of ``0 .. size - 1``.

    An alternating Feistel network on a rectangle of at least ``size`` cells;
    values that leave the range are permuted on until they are back in it.
    """
    width = math.isqrt(size - 1) + 1 if size > 1 else 1
    height = -(-size // width)
    if size <= 1:
        return value

    def mix(round_no: int, half: int) -> int:
        text = f"{kind}:{size}:{round_no}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=32).digest(), "big")

    while True:
        left, right = divmod(value, height)
        for round_no in range(0, ROUNDS, 2):
            left = (left + mix(round_no, right)) % width
            right = (right + mix(round_no + 1, left)) % height
        value = left * height + right
        if value < size:
            return value


def _check_digit(digits: str) -> str:
    """The digit that makes ``digits`` with it a valid card number (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in turn."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in pattern)


def _digits(found: str) -> str:
    return re.sub(r"\D", "", found)


def _number(digits: str, key: bytes, kind: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, kind)).zfill(len(digits))


def _card(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    if _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = _number(digits[:-1], key, "card")
    return _refill(found, body + _check_digit(body))


#: One to three digits before a separator, or else as the international numbering plan has them.
_COUNTRY = re.compile(r"\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")


def _phone(found: str, key: bytes) -> str:
    """The country code stays."""
    country = _COUNTRY.match(found)
    kept = country.end() if country else 0
    return found[:kept] + _refill(found[kept:], _number(_digits(found[kept:]), key, "phone"))


def _social_security(found: str, key: bytes) -> str | None:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = _digits(found)
    if not valid(digits):
        return None
    while not valid(digits := _number(digits, key, "ssn")):
        pass
    return _refill(found, digits)


def _ip_address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    address = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, address.to_bytes(4, "big")))


def _date(found: str, key: bytes) -> str | None:
    """ISO dates, day-first dates and, where a slashed date can't be one, month-first dates from 1900 to 2099."""
    numbers = [int(n) for n in re.findall(r"\d+", found)]
    iso = found[4] == "-"
    year, month, day = numbers if iso else reversed(numbers)
    month_first = found[2] == "/" and month > 12
    if month_first:
        month, day = day, month
    try:
        at = (datetime.date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= at < DAYS:
        return None
    while True:
        at = permute(at, DAYS, key, "date")
        fresh = FIRST_DAY + datetime.timedelta(at)
        if not month_first:
            break
        if fresh.day > 12:  # else it would read as day-first
            return f"{fresh:%m/%d/%Y}"
    return fresh.isoformat() if iso else f"{fresh:%d}{found[2]}{fresh:%m}{found[2]}{fresh:%Y}"


@lru_cache(maxsize=4096)
def _like(letter: str) -> str:
    """All characters of the letter's kind (small, capital, digit) in its part of Unicode."""
    kind, first = unicodedata.category(letter), ord(letter) & ~0x7F
    return "".join(c for c in map(chr, range(first, first + 0x80)) if unicodedata.category(c) == kind)


def _letters(found: str, key: bytes, kind: str, kept: str = "") -> str:
    """Each letter or digit becomes one of its kind; the text is permuted as one number."""
    value, size, alphabets = 0, 1, [_like(c) if c.isalnum() and c not in kept else c for c in found]
    for letter, alphabet in zip(found, alphabets):
        value, size = value * len(alphabet) + alphabet.index(letter), size * len(alphabet)
    value, out = permute(value, size, key, kind), []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _email(found: str, key: bytes) -> str:
    """The domain stays."""
    name, _, domain = found.rpartition("@")
    return f"{_letters(name, key, 'email')}@{domain}"


def _hex_key(found: str, key: bytes) -> str:
    return f"{permute(int(found, 16), 16 ** len(found), key, 'hex'):0{len(found)}x}"


#: Kind -> its pattern and what makes its pseudonym, or gives None if the value isn't valid. First match wins.
FORMATS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]+\.)+[^\W\d_]{2,}", _email),
    "access_key": (r"\bAKIA[A-Z0-9]{16}\b", lambda found, key: "AKIA" + _letters(found[4:], key, "access_key")),
    "hex_key": (r"\b[0-9a-f]{32,128}\b", _hex_key),
    "password": (r"(?<=[Pp]assword=)\w{4,}", lambda found, key: _letters(found, key, "password")),
    "card": (r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])", _card),
    "phone": (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
              r"|(?<!\w)\+\(?\d(?:[ .()/-]{0,3}\d){7,14}(?!\w)", _phone),
    "social_security": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social_security),
    "date": (r"(?<![\w-])\d{4}-\d\d-\d\d(?![\d-])"
             r"|(?<![\w./])(?:\d\d\.\d\d\.|\d\d/\d\d/)\d{4}(?![\d/])", _date),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _ip_address),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items()))
_HINT = re.compile(r"[@\d]|AKIA|assword=")  # every format holds one of these


def pseudonymize_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with each valid value replaced, and how many there were."""
    if not _HINT.search(text):
        return text, 0
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        fresh = FORMATS[match.lastgroup][1](match[0], key)
        count += fresh is not None
        return match[0] if fresh is None else fresh

    return _ANY.sub(replace, text), count


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text``; ``replaced`` counts the values found.

    ``key`` has 16 to 64 bytes and is worth guarding like the data. Values that
    fail their format's check stay, as does everything outside a value. A null
    text stays null with count 0. All other columns are kept, repeated rows too;
    an input column named ``replaced`` is overwritten.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")
    kept = docs.drop("replaced")

    @F.pandas_udf("text string, replaced int")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if t is None else pseudonymize_text(t, key) for t in texts]
        return pd.DataFrame(found, columns=["text", "replaced"])

    return kept.withColumn("_found", run("text")).select(
        *[F.col("_found.text" if c == "text" else f"`{c}`") for c in kept.columns], "_found.replaced")
