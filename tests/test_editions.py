"""Works against a comparison of every two books of an author; components against a search of the graph."""

import random
import re
from shelfwise.operators.components import connected_components
from shelfwise.operators.editions import group_editions
from shelfwise.plans import ingest_runs
from tests import search_model as M


def _roots(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


def _works(books):
    by_author, edges = {}, [(b["isbn"], b["isbn"]) for b in books]
    for b in books:
        grams, volume = set(M.trigrams(b["title"])), tuple(re.findall("[0-9]+", b["title"]))
        for author in {a.lower() for a in b["authors"] or [] if a is not None}:
            by_author.setdefault((author, volume), []).append((b["isbn"], grams))
    for same in by_author.values():
        for i, (a, x) in enumerate(same):
            edges += [(a, b) for b, y in same[:i] if x | y and len(x & y) * 10 >= len(x | y) * 7]
    roots = _roots(edges)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {(isbn, root, sizes[root]) for isbn, root in roots.items()}


def test_works_of_the_ingested_books(spark, tiny_dir):
    books = ingest_runs.ingest_listings(spark, tiny_dir)
    got = group_editions(books).collect()
    assert len(got) == books.count() and set(map(tuple, got)) == _works(books.collect())


def test_works_of_many_near_titles(spark):
    rng = random.Random(4)
    words = ["river", "rivers", "stone", "stones", "night", "of", "the", "winter", "garden"]
    authors = [["Ann Lee"], ["ANN LEE", "Bo"], ["bo", None], [None], [], None]
    rows = [(str(1000 + i), " ".join(rng.choices(words, k=rng.randint(1, 6))) + rng.choice(["", "", " 1", " 2", "!"]),
             rng.choice(authors), "u", "s") for i in range(400)]
    rows += [("1", "...", ["Bo"], "u", "s"), ("2", "...", ["Bo"], "u", "s"), ("3", "", ["Bo"], "u", "s")]
    books = spark.createDataFrame(rows, "isbn string, title string, authors array<string>, url string, source_name string")
    got = group_editions(books).collect()
    want = _works(books.collect())
    assert len(got) == len(rows) and set(map(tuple, got)) == want
    assert max(n for _, _, n in want) > 10
    assert group_editions(books.limit(0)).count() == 0


def test_components_of_a_hub_a_chain_and_loops(spark):
    edges = [(5000, i) for i in range(3000)] + [(i, i + 1) for i in range(6000, 6100)] + [(7000, 7000), (7001, 7002), (7002, 7001)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = _roots([(a, b) for a, b in edges if a != b])
    assert len(got) == len(want) and dict(map(tuple, got)) == want
