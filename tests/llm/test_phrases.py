"""Phrase mining against counting every phrase of small, made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import phrases
from shelfwise.llm.documents import DOCUMENTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counts(rows):
    """Occurrences of each phrase (a tuple of words) per language."""
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                found[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    return found


def _best(rows, least, top):
    out = []
    for lang, f in _counts(rows).items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i:i + m]] = max(longer[p[i:i + m]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["new", "New", "york", "städte", "Ärzte", "the", "the", "a b", "x", "\U0001f600"]
    gaps = [" ", " ", " ", "\t ", ", ", ".", "\n", "  ", "\x0b"]
    made = [("".join(w + rng.choice(gaps) for w in rng.choices(words, k=rng.randint(0, 120))), rng.choice(["en", "de", None]))
            for _ in range(150)]
    long_text = "new york state of " * 60_000 + "z" * 1_500_000 + " new york"
    return made + [(None, "en"), ("", None), ("  .. ", "fr"), (long_text, "de"), ("said und", "und")] + [made[0]] * 40


@pytest.fixture(scope="module")
def docs(spark, rows):
    full = [(i % 170 or None, text, lang, None, None) for i, (text, lang) in enumerate(rows)]
    return spark.createDataFrame(full, DOCUMENTS).selectExpr("*", "1 AS phrase", "2 AS n").repartition(3)


def test_collocations_match_brute_force(docs, rows):
    got = phrases.collocations(docs, least=8, per_language=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _best(rows, 8, 40)


def test_phrases_that_share_a_fingerprint_are_told_apart(docs, rows):
    want = {(lang, " ".join(p), len(p), n) for lang, f in _counts(rows).items() for p, n in f.items() if n >= 8}
    for bits in (6, 63):
        got = phrases.frequent_phrases(docs, 8, print_bits=bits, map_bits=1 << 15).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_rows_no_phrases(docs):
    assert phrases.collocations(docs.where("doc_id < 0")).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        phrases.frequent_phrases(docs, map_bits=100_000)
