"""Sharding, mixing and fingerprints on small rows, odd ones among them."""

import hashlib
import random
from collections import Counter

import pytest

from shelfwise.llm import merkle, mixing, sharding
from shelfwise.llm.documents import DOCUMENTS


def _docs(spark, rows):
    """Documents from (doc_id, text, source), with a column that clashes with the operators' own."""
    full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
    return spark.createDataFrame(full, DOCUMENTS).selectExpr("*", "1 AS shard", "2 AS taken")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    made = [(i, " ".join(rng.choices(["ab", "cd", "ef\n", "gh"], k=rng.randint(1, 60))), f"s{min(i % 7, 3)}")
            for i in range(300)]
    return made + [(300, None, "s0"), (301, "", None), (302, "x " * 5000, None), (302, "x " * 5000, None),
                   (303, "only", "tiny"), (None, "no id", "s1")]


def test_shards_are_even_and_match_the_mixture(spark, rows):
    dealt = sharding.interleave(_docs(spark, rows), 4).select("doc_id", "text", "source", "shard", "slot").collect()
    assert Counter(r[:3] for r in dealt) == Counter(rows)
    sizes = Counter(r["shard"] for r in dealt)
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in dealt if r["shard"] == shard) == list(range(n))
    by_source = Counter((r["source"], r["shard"]) for r in dealt)
    for source, n in Counter(r["source"] for r in dealt).items():
        assert all(abs(by_source[source, shard] - n / 4) < 2 for shard in sizes)


def test_equal_texts_share_a_shard(spark):
    sizes = [1] * 300 + [2] * 60 + [3] * 20 + [30, 45, 90, 250]  # the last is larger than one of 5 shards
    made = [(f"text {g}", f"s{(g * 7 + i) % 3}") for g, n in enumerate(sizes) for i in range(n)]
    dealt = sharding.interleave(_docs(spark, [(i, t, s) for i, (t, s) in enumerate(made)]), 5).collect()
    assert sorted(r["doc_id"] for r in dealt) == list(range(len(made)))
    slots = {shard: sorted(r["slot"] for r in dealt if r["shard"] == shard) for shard in range(5)}
    assert all(got == list(range(len(got))) for got in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards = {}
    for r in dealt:
        shards.setdefault(r["text"], set()).add(r["shard"])
    assert {text for text, of in shards.items() if len(of) > 1} == {f"text {len(sizes) - 1}"}
    by_source = Counter((r["source"], r["shard"]) for r in dealt)
    for source, n in Counter(s for _, s in made).items():
        assert all(abs(by_source[source, shard] - n / 5) < 3 for shard in range(5))


def test_shards_of_copies_only_stay_even(spark):
    dealt = sharding.interleave(_docs(spark, [(i, f"text {i // 4}", "s") for i in range(42)]), 4).collect()
    assert sorted(Counter(r["shard"] for r in dealt).values()) == [10, 10, 11, 11]


def test_permutation_hits_every_index(spark):
    from pyspark.sql import functions as F
    for size in (1, 2, 7, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(size))


def _targets(sizes):
    """Share by weight, cap at three times the size and share the rest anew, step by step."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        level = (total - sum(capped.values())) / max(1, sum(w for s, w in weights.items() if s not in capped))
        over = [s for s in names if s not in capped and weights[s] * level > 3 * sizes[s]]
        if not over:
            return {s: capped.get(s, weights[s] * level) for s in names}
        capped |= {s: 3 * sizes[s] for s in over}


def test_mix_meets_targets(spark, rows):
    docs = _docs(spark, rows)
    taken = mixing.words_taken(docs, block_words=16).collect()
    assert len(taken) == len(rows)
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    want = _targets(size)
    by_source = Counter()
    for r in taken:
        source = next(s for i, t, s in rows if i == r["doc_id"])
        assert r["target"] == pytest.approx(want[source]) and r["source_size"] == size[source]
        assert r["taken"] <= 3 * r["size"]
        by_source[source] += r["taken"]
    assert all(abs(by_source[s] - want[s]) <= 16 for s in want)
    mixed = Counter()
    for r in mixing.mix(docs, block_words=16).collect():
        mixed[r["doc_id"]] += len(r["text"].split())
    by_id = Counter()
    for r in taken:
        by_id[r["doc_id"]] += r["taken"]
    assert mixed == +by_id


def test_full_passes_keep_documents_whole(spark):
    # "a" is wanted less than once and "b" more than once.
    rows = [(i, " ".join(f"{i}.{n}" for n in range(20 + i)), "ab"[i % 2]) for i in range(40)]
    rows.append((1, " ".join(f"again.{n}" for n in range(50)), "b"))
    docs = _docs(spark, rows)
    mixed = [(r["doc_id"], r["source"], r["text"].strip()) for r in mixing.mix_documents(docs, block_words=16).collect()]
    pieces = mixing.mix(docs, block_words=16).collect()
    assert Counter(w for *_, text in mixed for w in text.split()) == Counter(w for r in pieces for w in r["text"].split())
    whole = Counter(mixed)
    assert all(whole[i, source, text] >= 1 for i, text, source in rows if source == "b")
    texts = {(i, source): [t for j, t, _ in rows if j == i] for i, _, source in rows}
    assert all(any(text in t for t in texts[i, source]) for i, source, text in mixed)
    assert len(mixed) < len(pieces)


def test_half_edited_texts(spark, rows):
    own = sorted({i: t or "" for i, t, _ in rows if i is not None}.items(), reverse=True) + [(None, "no id")]
    got = {r["doc_id"]: r for r in merkle.half_edited(_docs(spark, rows).dropDuplicates(["doc_id"])).collect()}
    assert len(got) == len(own)
    for (i, text), (_, after) in zip(own, own[1:] + own[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i]["fingerprint"] == got[i]["edited_fingerprint"]) == (text == edited)
        assert 0 <= got[i]["near_next"] <= 1 and (text != edited or got[i]["near_edited"] == 1)
    prints = {text: got[i]["fingerprint"] for i, text in own}
    assert len(set(prints.values())) == len(prints)


def test_texts_without_an_id_have_fingerprints(spark):
    texts = [*(f"text {i}" for i in range(300)), "text 7", None]
    got = merkle.half_edited(_docs(spark, [(None, t, "s") for t in texts] + [(1, "one", "s")])).collect()
    assert len(got) == len(texts) + 1 and len({r["fingerprint"] for r in got}) == len(texts)
    assert all(r["edited_sha256"] for r in got)


def test_near_copies_share_most_pieces(spark):
    rng = random.Random(6)
    words = ["and", "of", "many", "the", "said", "ships,", "sea", "wind.", "old", "harbour"]
    line = rng.choices(words, k=200)
    edited = ["An", "unusually", *line[1:100], "lighthouse", *line[101:]]
    bare = [w.strip(",.") for w in line]
    texts = [" ".join(t) for t in (line, edited, bare, ["longer", *bare])]
    got = merkle.fingerprints(_docs(spark, [(i, t, "s") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    pieces = [{p for section in r["pieces"] for line in section for p in line} for r in got]
    for a, b in ((0, 1), (2, 3)):
        assert 2 * len(pieces[a] & pieces[b]) >= 0.8 * (len(pieces[a]) + len(pieces[b]))


def test_pieces_cover_their_line(spark):
    from pyspark.sql import functions as F
    lines = ["x" * 1000, "x" * 300 + "d  , .", "a\r", "\U0001f600" * 600 + "。ab", "?!" * 400, " ", "d ", ""]
    pieces = F.regexp_extract_all("text", F.lit(merkle.PIECE), F.lit(0))
    for r in _docs(spark, [(i, t, "s") for i, t in enumerate(lines)]).select("text", pieces.alias("p")).collect():
        assert "".join(r["p"]) == r["text"] and all(r["p"])


def test_edits_are_located(spark):
    old = merkle.fingerprints(_docs(spark, [(1, "a\nb\n\nc\nd", "s"), (2, "same", "s")]))
    new = merkle.fingerprints(_docs(spark, [(1, "a\nb\n\nc\nX\ne", "s"), (2, "same", "s")]))
    assert sorted(map(tuple, merkle.edited_paragraphs(old, new).collect())) == [(1, 1, 1), (1, 1, 2)]


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert sharding.interleave(none, 4).count() == 0
    assert mixing.words_taken(none).count() == 0 and mixing.mix(none).count() == 0
    assert merkle.half_edited(none).count() == 0


def test_mix_moves_each_text_once(spark, rows):
    plan = mixing.mix_documents(_docs(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
