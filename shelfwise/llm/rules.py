"""Quality rules kept in a ledger: measured once, judged by any policy afterwards.

``ledger`` measures every text and stores, next to the measurements, one number
whose bits say which rules the text breaks. A policy is a set of rules under a
version name; applying one is a bitwise test on stored numbers, so policies can
change without reading a text again. ``ablations`` tells from the counts of
equal numbers what each rule of a policy costs.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")

#: Name -> condition that a text breaks. A rule's place is its bit, so add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 10 * n_dup_lines > 3 * n_lines",
    "few_letters": "10 * n_letters < 7 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """Rules that a text has to keep, under a version of their own."""
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_bits(*self.rules)


def rule_bits(*names: str) -> int:
    """The ledger's bits of some rules."""
    places = list(RULES)
    return sum(1 << places.index(name) for name in set(names))


BASE = Policy("base", ("few_words", "repeats_itself"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    repeated, past = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            repeated += at + 3 - max(at, past)
            past = at + 3
    return repeated


def _measured(text: str) -> tuple[int, ...]:
    # As bytes, texts split at ASCII white space alone, and white space has one byte a character.
    whole = text.encode()
    words = whole.split()
    blanks = len(whole) - sum(map(len, words))
    lines = [line for line in whole.split(b"\n") if line.strip()]
    letters = len(text) if text.isalpha() else sum(map(str.isalpha, text))
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(words), len(lines), letters)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(_measured, texts)), columns=MEASURES)


def ledger(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its measurements and ``broken``, the bits of all rules that it breaks.

    Words are runs of anything but ASCII white space. A null or empty text has
    no words. Input columns named as a measurement are replaced; all rows and
    other columns stay.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*MEASURES, "text", "broken")]
    measured = docs.select(*kept, _measures(F.coalesce("text", F.lit(""))).alias("broken"))
    measured = measured.select(*kept, "broken.*")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, condition in enumerate(RULES.values())]
    broken = bits[0]
    for bit in bits[1:]:
        broken = broken.bitwiseOR(bit)
    return measured.withColumn("broken", broken)


def breaks(policy: Policy) -> Column:
    """Whether a row of a ledger breaks a rule of ``policy``."""
    return F.col("broken").bitwiseAND(F.lit(policy.mask)) != 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` rejects: ``rule``, ``rejected`` and ``rejected_alone``.

    ``rejected_alone`` counts the documents that would stay without the rule.
    Rows of a ledger are counted by their bits first, so what is compared with
    the rules has at most one row for each set of rules.
    """
    by_bits = entries.where(breaks(policy)).groupBy(
        F.col("broken").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.map_from_arrays(
        F.array(*map(F.lit, policy.rules)), F.array(*[F.lit(rule_bits(r)).cast("long") for r in policy.rules])))
    rules = entries.sparkSession.range(1).select(rules.alias("rule", "bit"))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (rules.join(by_bits, hit, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_alone")))
