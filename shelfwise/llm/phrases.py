"""Phrases whose words keep company more often than apart.

Every run of one to four words has a fingerprint: a polynomial over its words'
hashes, read off prefix sums, so that a batch of texts is hashed by a few numpy
operations. A run can only be frequent where all runs inside it are, so counting
goes in three passes over the texts:

1. Fingerprints of single words and pairs are counted. Those frequent enough
   set bits in a map of fixed size.
2. Fingerprints of runs of three whose pairs are in the map are counted, and the
   frequent ones join it.
3. Runs that the map lets through are counted with a pointer to one occurrence.

Only then are frequent phrases read from the texts at their pointers. A second,
independent fingerprint tells whether two phrases shared one; those are counted
again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.common import top_per
from shelfwise.sources.workspace import materialize

MOST_WORDS = 4
LEAST_COUNT = 30
#: Size of the map of frequent fingerprints. Beyond some tens of millions of frequent pairs a larger
#: one saves more of the second pass; results don't depend on it.
MAP_BITS = 1 << 26
#: A single word is part of many phrases, so its count is copied and its phrases are spread over the copies.
SPREAD = 16
#: Keys of texts (8 bytes each) that are sent to every executor; more are joined by a shuffle.
MOST_KEYS_SENT = 1 << 20

_BLANK, _BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
_WINDOW = 1 << 18
_GROUP_BYTES = 1 << 20
_PRINTS_AT_ONCE = 1 << 22
_BYTES_PER_MAP_ROW = 4096
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_IN_WORD = ~np.isin(np.arange(256), list(_BLANK + _BREAK))
_ENDS_PIECE = np.isin(np.arange(256), list(_BREAK))
_RANDOM = np.random.default_rng(20_011)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, (2, 256), np.uint64)
_BASES = [int(b) | 5 for b in _RANDOM.integers(0, 1 << 62, 4)]


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse modulo 2**64, from 0 to ``n``."""
    def of(b: int) -> np.ndarray:
        row = np.full(n + 1, b, np.uint64)
        row[0] = 1
        return np.cumprod(row)
    return of(base), of(pow(base, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all others, as low bits of polynomials are weak."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _of_runs(values: np.ndarray, first: np.ndarray, past: np.ndarray, base: int) -> np.ndarray:
    """Hash of each run ``values[first:past]``, wherever it lies."""
    room = 1 << max(10, len(values).bit_length())
    up, down = _powers(base, room)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])
    return _mixed((prefix[past] - prefix[first]) * down[first])


class Words:
    """The words of some texts that lie in one buffer: places, pieces and two hashes each."""

    def __init__(self, text: np.ndarray):
        starts, ends, hashes, at = [], [], [], 0
        inside = _IN_WORD[text]
        while at < len(text):
            past = min(at + _WINDOW, len(text))
            if past < len(text) and inside[past] and inside[past - 1]:
                gaps = np.flatnonzero(~inside[at:past])
                if len(gaps):
                    past = at + int(gaps[-1]) + 1
                else:  # one word longer than the window
                    after = np.flatnonzero(~inside[past:])
                    past = past + int(after[0]) if len(after) else len(text)
            edges = np.flatnonzero(np.diff(inside[at:past], prepend=False, append=False))
            first, last = edges[::2], edges[1::2]
            lowered = _LOWER[text[at:past]]
            hashes.append([_of_runs(_BYTE_VALUES[k][lowered], first, last, _BASES[k]) for k in (0, 1)])
            starts.append(first + at)
            ends.append(last + at)
            at = past
        self.starts, self.ends = np.concatenate(starts), np.concatenate(ends)
        self.hashes = [np.concatenate([h[k] for h in hashes]) for k in (0, 1)]
        self.piece = np.cumsum(_ENDS_PIECE[text])[self.starts] if len(self.starts) else self.starts

    def runs(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words within a piece."""
        m = max(0, len(self.starts) - n + 1)
        return np.flatnonzero(self.piece[:m] == self.piece[n - 1:n - 1 + m])

    def prints(self, first: np.ndarray, n: int, k: int) -> np.ndarray:
        return _of_runs(self.hashes[k], first, first + n, _BASES[2 + k])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Groups of rows with their texts as one buffer, and where each text ends there."""
    for batch in batches:
        column = batch.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        row = 0
        while row < len(batch):
            past = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _GROUP_BYTES, "right")) - 1)
            text = np.frombuffer(column.buffers()[2], np.uint8)[offsets[row]:offsets[past]]
            yield batch.slice(row, past - row), text, offsets[row + 1:past + 1] - offsets[row]
            row = past


def _begins(ranked: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])


def _grouped(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal fingerprints together, and where each group begins in it."""
    order = np.argsort(prints, kind="stable")
    return order, _begins(prints[order])


def _in_language(prints: np.ndarray, salt: np.ndarray, bits: int) -> np.ndarray:
    return _mixed(prints ^ salt) >> np.uint64(64 - bits)


def _inner_allowed(first: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Of runs from ``first``, those whose two runs of one word less are ``allowed``."""
    return first[allowed[first] & allowed[first + 1]]


def _count_prints(bits: int, pairs: Broadcast | None = None):
    """Count fingerprints, a few million occurrences at a time.

    Without a map they are those of words and pairs, else those of runs of three
    whose pairs are in it.
    """
    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        prints = np.concatenate(waiting)
        prints.sort()
        begin = _begins(prints)
        return pa.record_batch({"print": prints[begin].view(np.int64), "n": np.diff(np.append(begin, len(prints)))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for rows, text, ends in _texts(batches):
            words = Words(text)
            salts = rows.column("salt").to_numpy().view(np.uint64)
            salt = salts[np.searchsorted(ends, words.starts, "right")]
            for n in (1, 2) if pairs is None else (3,):
                first = words.runs(n)
                if pairs is not None:
                    two = words.runs(2)
                    allowed = np.zeros(len(salt) + 1, bool)
                    allowed[two] = _allowed(_in_language(words.prints(two, 2, 0), salt[two], bits),
                                            np.frombuffer(pairs.value, np.uint8))
                    first = _inner_allowed(first, allowed)
                waiting.append(_in_language(words.prints(first, n, 0), salt[first], bits))
            if sum(map(len, waiting)) > _PRINTS_AT_ONCE:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)
    return run


def _allowed(prints: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = prints % np.uint64(len(bitmap) * 8)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _point_out(bitmap: Broadcast, bits: int, spelled: bool):
    """Count runs that the map lets through, with a pointer to one occurrence of each.

    When ``spelled``, the map holds the runs wanted themselves, and each comes
    with its text instead.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed_bits = np.frombuffer(bitmap.value, np.uint8)
        for rows, text, ends in _texts(batches):
            words = Words(text)
            row = np.searchsorted(ends, words.starts, "right")
            salt = rows.column("salt").to_numpy().view(np.uint64)[row]
            inner = np.zeros(len(row) + 1, bool)
            for n in range(1, MOST_WORDS + 1):
                first = words.runs(n)
                if n > 2 and not spelled:
                    first = _inner_allowed(first, inner)
                prints = _in_language(words.prints(first, n, 0), salt[first], bits)
                if n < MOST_WORDS or spelled:
                    allowed = _allowed(prints, allowed_bits)
                    first, prints = first[allowed], prints[allowed]
                    inner = np.zeros(len(row) + 1, bool)
                    inner[first] = True
                # Halved, so that it sorts alike with and without a sign.
                check = _in_language(words.prints(first, n, 1), salt[first], 63)
                order, begin = _grouped(_mixed(prints) ^ check if spelled else prints)
                if not len(begin):
                    continue
                one = first[order[begin]]
                start, length = words.starts[one], words.ends[one + n - 1] - words.starts[one]
                of = row[one]
                found = {"print": prints[order[begin]].view(np.int64), "n": np.diff(np.append(begin, len(prints))),
                         "lang": rows.column("lang").take(pa.array(of)), "words": np.full(len(one), n, np.int32)}
                if spelled:
                    found["bytes"] = pa.array([text[s:s + k].tobytes() for s, k in zip(start, length)], pa.binary())
                else:
                    found |= {"least": np.minimum.reduceat(check[order], begin).view(np.int64),
                              "most": np.maximum.reduceat(check[order], begin).view(np.int64),
                              "doc": rows.column("doc").take(pa.array(of)),
                              "start": start - np.append(0, ends)[of], "length": length}
                yield pa.record_batch(found)
    return run


def _bitmap(prints: DataFrame, map_bits: int, onto: Broadcast | None = None) -> Broadcast:
    """A map of ``map_bits`` bits, 8 MB by default, with those of ``prints`` set; sent to every executor.

    It also has the bits of the map ``onto``.
    """
    at = F.pmod("print", F.lit(map_bits))
    # Row numbers of these bitmaps start at 1 for positions from 1, so positions are moved by one.
    rows = (prints.select((at + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    full = bytearray(map_bits // 8)
    for row, bits in rows:
        full[(row - 1) * _BYTES_PER_MAP_ROW:row * _BYTES_PER_MAP_ROW] = bits
    if onto is not None:
        full = np.frombuffer(full, np.uint8) | np.frombuffer(onto.value, np.uint8)
    return prints.sparkSession.sparkContext.broadcast(bytes(full))


def _spelled(found: Column) -> Column:
    """A phrase's bytes as text, in lower case (A to Z only) with single spaces."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.decode(found, "UTF-8"), upper, upper.lower())
    return F.regexp_replace(text, "[ \\t]+", " ")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, *, map_bits: int = MAP_BITS,
                     print_bits: int = 63) -> DataFrame:
    """All phrases of one to four words with at least ``least`` occurrences, per language.

    Returns ``lang`` (``und`` where it is null), ``phrase``, ``words`` and ``n``.
    Case of A to Z doesn't count. Phrases don't cross punctuation marks or line
    ends; overlapping occurrences all count. Null and empty texts hold none, and
    repeated rows count each time. Counts are exact: ``print_bits`` and
    ``map_bits`` (a power of two from 32,768) only change how much is counted twice.
    A task's memory grows with its longest text, by about 20 times its size.
    """
    if map_bits < _BYTES_PER_MAP_ROW * 8 or map_bits & (map_bits - 1):
        raise ValueError(f"map_bits must be a power of two from {_BYTES_PER_MAP_ROW * 8}, not {map_bits}")
    lang = F.coalesce("lang", F.lit("und"))
    whole = F.coalesce("text", F.lit(""))
    # The line end keeps phrases from crossing into the next text.
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.xxhash64("doc_id", whole).alias("doc"),
                        F.concat(whole, F.lit("\n")).cast("binary").alias("text"))

    def frequent(counting) -> DataFrame:
        return (texts.select("salt", "text").mapInArrow(counting, "print long, n long")
                .groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least))

    pairs = _bitmap(frequent(_count_prints(print_bits)), map_bits)
    triples = _bitmap(frequent(_count_prints(print_bits, pairs)), map_bits, onto=pairs)
    pointed = texts.mapInArrow(
        _point_out(triples, print_bits, spelled=False),
        "print long, n long, lang string, words int, least long, most long, doc long, start long, length long")
    found = materialize(
        pointed.groupBy("print").agg(
            F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"),
            F.min(F.struct("doc", "start", "length", "lang", "words")).alias("at"))
        .where(F.col("n") >= least), "phrases")

    single = found.where(F.col("least") == F.col("most")).select("n", "at.*")
    # Pointers go to the least key, so they meet in few texts; sending their keys out saves moving all others.
    wanted = materialize(single.select("doc").distinct(), "pointed-texts")
    if wanted.count() <= MOST_KEYS_SENT:
        wanted = F.broadcast(wanted)
    sources = texts.select("doc", "text").join(wanted, "doc", "left_semi").dropDuplicates(["doc"])
    here = F.substring("text", (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    phrases = single.join(sources, "doc").select("lang", _spelled(here).alias("phrase"), "words", "n")

    shared = found.where(F.col("least") != F.col("most")).select("print")
    if shared.isEmpty():
        return phrases
    again = (texts.mapInArrow(_point_out(_bitmap(shared, map_bits), print_bits, spelled=True),
                              "print long, n long, lang string, words int, bytes binary")
             .join(shared, "print", "left_semi")
             .groupBy("lang", _spelled(F.col("bytes")).alias("phrase"), "words").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least))
    return phrases.unionByName(again)


def _parts(phrase: DataFrame, counts: DataFrame, *keep: str) -> DataFrame:
    """Look up the count (``part_n``) of each row's ``part``, with its words in ``part_words``."""
    copies = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"), F.explode(copies).alias("copy"))
    copy = F.when(F.col("part_words") == 1, F.pmod(F.hash("phrase"), F.lit(SPREAD))).otherwise(0)
    return phrase.withColumn("copy", copy).join(known, ["lang", "part", "copy"]).select(*keep, "part_n")


def collocations(docs: DataFrame, *, least: int = LEAST_COUNT, per_language: int = 2000,
                 absorbed_percent: int = 80) -> DataFrame:
    """The phrases of two to four words that stick together most, best first, per language.

    A phrase of ``a`` occurrences is cut in two after each of its words; with
    ``l`` and ``r`` occurrences of the parts the cut scores
    ``floor(2,000,000 * a / (l + r))``, and the lowest score counts. A phrase
    inside a longer frequent one that has ``absorbed_percent`` of its
    occurrences or more is left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``; ties go to
    more occurrences, then to the phrase that sorts first. Texts without a
    frequent phrase give no rows.
    """
    counts = materialize(frequent_phrases(docs, least), "phrase-counts")
    candidates = counts.where("words > 1").withColumn("split", F.split("phrase", " "))

    def text_of(first: Column | int, n: Column) -> Column:
        return F.array_join(F.slice("split", first, n), " ")

    ends = F.explode(F.expr("flatten(transform(sequence(1, words - 1), k -> array("
                            "struct(k, true AS head), struct(k, false AS head))))")).alias("end")
    halves = candidates.select("lang", "phrase", "words", "split", F.col("n").alias("a"), ends).select("*", "end.*")
    part_words = F.when(F.col("head"), F.col("k")).otherwise(F.col("words") - F.col("k"))
    halves = halves.withColumn("part_words", part_words).withColumn(
        "part", text_of(F.when(F.col("head"), 1).otherwise(F.col("k") + 1), F.col("part_words")))
    cuts = (_parts(halves, counts, "lang", "phrase", "a", "k", "head").groupBy("lang", "phrase", "a", "k")
            .agg(F.max(F.when(F.col("head"), F.col("part_n"))).alias("l"),
                 F.max(F.when(~F.col("head"), F.col("part_n"))).alias("r")))
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), m -> "
                             "transform(sequence(1, words - m + 1), i -> struct(i, m))))")).alias("inner")
    absorbed = (candidates.where("words > 2").select("lang", "split", "n", inner)
                .select("lang", text_of(F.col("inner.i"), F.col("inner.m")).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    swallowed = F.expr(f"cast(longer AS decimal(20, 0)) * 100 >= cast(a AS decimal(20, 0)) * {absorbed_percent}")
    free = scored.join(absorbed, ["lang", "phrase"], "left").where(~F.coalesce(swallowed, F.lit(False)))

    lang = F.coalesce("lang", F.lit("und"))
    word = F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+")
    totals = docs.groupBy(lang.alias("lang")).agg(
        F.sum(F.coalesce(F.regexp_count("text", word), F.lit(0))).cast("long").alias("n"))
    best = top_per(free, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], per_language)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
