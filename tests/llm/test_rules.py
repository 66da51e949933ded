"""The rule ledger against plain counting on small texts, odd ones among them."""

import random
import re

import pytest

from shelfwise.llm import rules

SPACE = "[^\\x20\\x09-\\x0D]+"


def _measured(text):
    words = re.findall(SPACE, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = ["".join(rng.choice(["ab", "é€", "c#", "\x1c", " ", "<d>", "12"]) + rng.choice([" ", " ", "\n", "\t\x0b"])
                    for _ in range(rng.randint(0, 90))) for _ in range(120)]
    clean = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))
    return [*made, None, "", "\n \n", "same line\n" * 40, "word " * 3000, clean, clean, "x" * 200_000]


@pytest.fixture(scope="module")
def entries(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, note string, n_words int")
    return rules.ledger(docs).cache()


def test_measurements(entries, texts):
    assert entries.columns == ["doc_id", "note", *rules.MEASURES, "broken"]
    got = {r["doc_id"]: tuple(r[m] for m in rules.MEASURES[:5]) for r in entries.collect()}
    assert got == {i: _measured(t) for i, t in enumerate(texts)}


def test_policies_read_the_ledger(entries, texts):
    for row in entries.withColumn("base", rules.breaks(rules.BASE)).collect():
        words, _, _, _, repeated = _measured(texts[row["doc_id"]])
        assert row["base"] == (words < 50 or 100 * repeated > 50 * words)
    kept = {r["doc_id"] for r in entries.where(~rules.breaks(rules.STANDARD)).collect()}
    assert {len(texts) - 3, len(texts) - 2} <= kept and len(texts) - 1 not in kept


def test_ablations(entries):
    policy = rules.Policy("two", ("few_words", "many_symbols"))
    broken = [r["broken"] & policy.mask for r in entries.collect()]
    want = {(n, sum(b & rules.rule_bits(n) > 0 for b in broken), broken.count(rules.rule_bits(n))) for n in policy.rules}
    assert set(map(tuple, rules.ablations(entries, policy).collect())) == want
    assert {tuple(r) for r in rules.ablations(entries.where("false"), policy).collect()} == {
        ("few_words", 0, 0), ("many_symbols", 0, 0)}
