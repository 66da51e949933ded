"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
of its letters' vectors, each rotated by its place, so different trigrams are
nearly orthogonal. A text is the sum of its trigrams' vectors, a language the
sum of its texts' unit vectors, and a text is in the language whose sum has the
smallest angle to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
#: Texts whose trigrams are counted in one matrix, and trigrams per product; both bound memory.
TEXTS_AT_ONCE = 128
TRIGRAMS_AT_ONCE = 8192


@lru_cache(maxsize=1)
def _letters_by_code() -> np.ndarray:
    """For each code point the letter's lower-case code point, or 0 for a gap between words."""
    codes = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            codes[code] = ord(letter.lower()[0])
    return codes


@lru_cache(maxsize=65536)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams as numbers, and their counts; gaps count as one letter."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    letters = _letters_by_code()[codes]
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)].astype(np.int64)
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique(letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:], return_counts=True)


def _trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    bound = np.ones((len(trigrams), dimensions), np.int8)
    for place in range(3):
        letters, at = np.unique(trigrams >> 21 * (2 - place) & 0x1FFFFF, return_inverse=True)
        vectors = np.stack([np.roll(_letter_vector(int(c), dimensions), place) for c in letters])
        bound *= vectors[at]
    return bound.astype(np.float32)


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """Unit vectors of whole texts; zero where a text is null or has no letter."""
    found = [_trigrams(text or "") for text in texts]
    rows = np.repeat(np.arange(len(texts)), [len(grams) for grams, _ in found])
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    counts = np.concatenate([c for _, c in found]).astype(np.float32)
    sums = np.zeros((len(texts), dimensions), np.float32)
    for first in range(0, len(grams), TRIGRAMS_AT_ONCE):
        own = (at >= first) & (at < first + TRIGRAMS_AT_ONCE)
        part = grams[first:first + TRIGRAMS_AT_ONCE]
        table = np.zeros((len(texts), len(part)), np.float32)
        table[rows[own], at[own] - first] = counts[own]
        sums += table @ _trigram_vectors(part, dimensions)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    return sums / np.where(lengths > 0, lengths, 1)


def learn_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One unit vector per language, from the ``text`` and ``lang`` of all rows.

    Rows with a null in either, and texts without letters, teach nothing. Tasks
    add up their texts, so one vector per language and task is shuffled and one
    per language reaches the driver.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                vectors = text_vectors(part["text"].tolist(), dimensions)
                for lang in part["lang"].unique():
                    own = vectors[(part["lang"] == lang).to_numpy()].sum(axis=0, dtype=np.float64)
                    sums[lang] = sums.get(lang, 0) + own
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": list(sums.values())})

    sums = (docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInPandas(add_up, "lang string, total array<double>"))
    totals = (sums.select("lang", F.posexplode("total").alias("at", "value"))
              .groupBy("lang", "at").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("total"))
              .select("lang", F.col("total.value").alias("total")))
    learned = {}
    for lang, total in sorted(totals.collect()):
        vector = np.array(total)
        if np.linalg.norm(vector) > 0:
            learned[lang] = vector / np.linalg.norm(vector)
    return learned


def predict_language(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and its cosine ``score`` (0 to 1) to each row, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned. Ties go to the first language in
    alphabetical order. Columns of these names in the input are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    names = np.array([*sorted(languages), UNKNOWN], object)
    table = np.array([languages[n] for n in names[:-1]], np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(table)), np.zeros(len(texts))
        for at in range(0, len(texts), TEXTS_AT_ONCE) if len(table) else ():
            vectors = text_vectors(texts.iloc[at:at + TEXTS_AT_ONCE].tolist(), table.shape[1])
            near = vectors @ table.T
            own = slice(at, at + len(vectors))
            best[own] = np.where(vectors.any(axis=1), near.argmax(axis=1), len(table))
            score[own] = np.where(vectors.any(axis=1), near.max(axis=1).clip(0, 1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    return kept.withColumn("_found", nearest("text")).select(
        *[F.col(f"`{c}`") for c in kept.columns], "_found.lang_pred", "_found.score")
