"""Join documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

The join follows chosen paths. Each text has a sketch of minima of its shingles'
hashes; two texts share a minimum as often as they are similar. A run splits all
texts on a sampled position of the sketch, then splits the buckets that are
still large on further positions, chosen by the path that led there. Similar
texts meet in some small bucket of most runs, and the runs together miss a pair
at the threshold less than once in a hundred times. Texts in a bucket are
compared by sketch, which ties likely copies into clusters; inside a cluster all
pairs are compared by their exact shingle sets, large clusters block by block.

Equal texts are compared once. No step gathers a group in one task: large
buckets and clusters are cut into pairs of blocks, and only counts and a tie to
the group leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.common import first_per
from shelfwise.operators.components import connected_components
from shelfwise.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 128
#: Sketches agree in at least this share of positions for texts to be compared in full; four
#: standard deviations below the threshold.
LIKELY = 0.65
RUNS = 8
SMALL_BUCKET = 64
SPLITS = 4
BLOCK = 256
#: Documents that share a task's call; clusters are dealt to so many calls.
CALL_DOCS = 1000
COLUMNS_AT_ONCE = 8192

_RNG = np.random.default_rng(3)
_FACTORS = _RNG.integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text, from its words' 64-bit hashes.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = np.asarray(words, np.int64).view(np.uint64)
    if len(words) == 0:
        return words
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        out = _mixed(out ^ words[at:len(words) - width + 1 + at]) + np.uint64(at)
    return np.unique(out)


def _sketch(own: np.ndarray) -> np.ndarray:
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for at in range(0, len(own), 256):  # fits the processor's cache
        least = np.minimum(least, (own[at:at + 256, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _word_hashes(text: str):
    """Hashes of the words between white space."""
    return F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(words) for words in batch["words"]]
        sketch = [_sketch(own) if len(own) else None for own in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "copy_of": batch["copy_of"],
            "sketch": [None if s is None else s.tobytes() for s in sketch],
            "marks": [None if s is None else s.astype(np.uint8).tobytes() for s in sketch]})


def _next_paths(path: pd.Series, sketch: pd.Series) -> pd.Series:
    """Where each text goes from its path: to one bucket, or to two in a quarter of all cases.

    That is 1 / ``SIMILARITY`` buckets on average, so that a pair at the
    threshold goes on sharing one.
    """
    values = np.stack([np.frombuffer(s, np.uint32) for s in sketch]).astype(np.uint64)
    path = _mixed(path.to_numpy(np.int64).view(np.uint64))
    out = []
    for nth in (1, 2):
        at = _mixed(path + np.uint64(nth)) % np.uint64(SKETCH)
        value = values[np.arange(len(values)), at.astype(np.int64)]
        out.append(_mixed(path ^ _mixed(value << np.uint64(8) | at)).view(np.int64))
    twice = path % np.uint64(1000) < np.uint64(round(1000 / SIMILARITY - 1000))
    return pd.Series([[a, b] if t else [a] for a, b, t in zip(*(o.tolist() for o in out), twice)])


def _tied(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row it is connected to."""
    root = np.arange(len(alike))
    while True:
        least = np.where(alike, root[None, :], len(alike)).min(axis=1)
        least = np.minimum(least, root)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _likely_ties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ties between texts of a bucket whose sketches agree."""
    for batch in batches:
        ties = []
        for ids, marks in zip(batch["ids"], batch["marks"]):
            ids, marks = np.asarray(ids), np.stack([np.frombuffer(m, np.uint8) for m in marks])
            alike = np.empty((len(ids), len(ids)), bool)
            for at in range(len(ids)):
                alike[at] = (marks == marks[at]).sum(axis=1) >= LIKELY * SKETCH
            root = _tied(alike)
            own = root != np.arange(len(ids))
            ties.append(np.column_stack([ids[own], ids[root[own]]]))
        if ties:
            yield pd.DataFrame(np.concatenate(ties), columns=["a", "b"])


def _in_block_pairs(rows: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Deal each group of more than ``block`` rows into pairs of blocks that hold all its pairs.

    Adds ``blocks`` (their number), the row's ``own`` block and the pair
    ``low <= high``. A group of up to ``block`` rows is the pair (0, 0).
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.withColumn("blocks", blocks).withColumn("own", own).select("*", other.alias("other"))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other"))


def _likely_clusters(sets: DataFrame) -> DataFrame:
    """``id`` and ``root`` of all texts that some bucket ties to another."""
    next_paths = F.pandas_udf(_next_paths, "array<long>")
    known = sets.select("id", "sketch").where("sketch IS NOT NULL")
    rows = known.select("id", "sketch", F.explode(F.array(*[F.lit(r).cast("long") for r in range(RUNS)])).alias("path"))
    ties = []
    for split in range(1, SPLITS + 1):
        rows = materialize(rows.select("id", F.explode(next_paths("path", "sketch")).alias("path")), "paths")
        sizes = rows.groupBy("path").count().where("count > 1")
        shared = rows.join(sizes, "path")
        last = split == SPLITS
        found = shared if last else shared.where(F.col("count") <= SMALL_BUCKET)
        found = _in_block_pairs(found, "path", "count", BLOCK if last else SMALL_BUCKET)
        buckets = (found.join(sets.select("id", "marks"), "id").groupBy("path", "low", "high")
                   .agg(F.collect_list("id").alias("ids"), F.collect_list("marks").alias("marks"))
                   .select("ids", "marks"))
        ties.append(materialize(buckets.mapInPandas(_likely_ties, "a long, b long"), "ties"))
        if not last:
            large = materialize(shared.where(F.col("count") > SMALL_BUCKET).select("id", "path"), "large")
            if large.isEmpty():
                break
            rows = large.join(known, "id")
    edges = ties[0]
    for more in ties[1:]:
        edges = edges.union(more)
    return connected_components(edges)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    sets = left + right
    tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(at, kind="stable")
    at, of = at[order], of[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(tokens), COLUMNS_AT_ONCE):
        start, stop = np.searchsorted(at, [first, first + COLUMNS_AT_ONCE])
        table = np.zeros((len(sets), min(COLUMNS_AT_ONCE, len(tokens) - first)), np.float32)
        table[of[start:stop], at[start:stop] - first] = 1
        out += table[:len(left)] @ table[len(left):].T
    return out


def _exact_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each text within its pair of blocks, and the text that ties it to the others there."""
    out = []
    for (_, low, high), part in rows.groupby(["root", "low", "high"], sort=False):
        part = part.drop_duplicates("id").sort_values("id")
        left, right = part[part["own"] == low], part[part["own"] == high]
        if left.empty or right.empty:
            continue
        sets = {i: shingles(words) for i, words in zip(part["id"], part["words"])}
        shared = _overlaps([sets[i] for i in left["id"]], [sets[i] for i in right["id"]])
        sizes = [np.array([len(sets[i]) for i in side["id"]], np.float64) for side in (left, right)]
        linked = shared >= SIMILARITY * (sizes[0][:, None] + sizes[1] - shared) - 1e-6
        if low == high:
            np.fill_diagonal(linked, False)
        ids = [side["id"].to_numpy() for side in (left, right)]
        copies = [side["copies"].to_numpy() for side in (left, right)]
        whole = np.zeros((len(part), len(part)), bool)
        place = [np.searchsorted(part["id"].to_numpy(), side) for side in ids]
        whole[np.ix_(place[0], place[1])] = linked
        whole |= whole.T
        tie = part["id"].to_numpy()[_tied(whole)]
        links = np.zeros(len(part), np.int64)
        links[place[0]] += linked @ copies[1]
        if low != high:
            links[place[1]] += linked.T @ copies[0]
        out.append(pd.DataFrame({"id": part["id"], "links": links, "tie": tie}))
    return pd.concat(out) if out else pd.DataFrame(columns=["id", "links", "tie"])


def _copy_of() -> Column:
    """What equal texts have in common."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def similar_documents(docs: DataFrame) -> DataFrame:
    """The class and number of links of every document.

    Returns ``doc_id``, ``class_id`` and ``n_links``. Documents are linked when
    their shingle sets are similar enough; a class holds all that links connect
    and is named by its smallest ``doc_id``. ``n_links`` counts the other
    documents that this one is linked to, equal texts among them.

    Texts without a word are linked only to equal texts. Repeated rows count as
    copies, each with its row. Rows without a ``doc_id`` are not compared: their
    class is null and they have no links.
    """
    marked, found = _classes(docs)
    compared = marked.select("doc_id", "copy_of").join(found, "copy_of").select("doc_id", "class_id", "n_links")
    unnamed = docs.where("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return compared.union(unnamed)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each class of similar ones: the one with the smallest ``doc_id``.

    Texts that share a ``doc_id`` without being similar are in different classes,
    so each class keeps its own. Rows without a ``doc_id`` all stay.
    """
    _, found = _classes(docs)
    chosen = found.groupBy("class").agg(F.min(F.struct("first_id", "copy_of")).alias("kept")).select(
        F.col("kept.first_id").alias("doc_id"), "kept.copy_of")
    key = ["doc_id", "copy_of"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    kept = docs.select("doc_id", _copy_of().alias("copy_of"), row).join(chosen, key, "left_semi")
    return first_per(kept, key, [F.col("doc_id")]).select("row.*").union(docs.where("doc_id IS NULL"))


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with an id and what their text is a ``copy_of``; and of each text the class and number of links."""
    rows = docs.select("doc_id", _copy_of().alias("copy_of"), _word_hashes("text").alias("words")).where("doc_id IS NOT NULL")
    words = F.coalesce("words", F.array().cast("array<long>")).alias("words")
    marked = materialize(rows.select("doc_id", "copy_of", words).mapInPandas(
        _sketches, "doc_id long, copy_of binary, sketch binary, marks binary"), "sketches")
    first = F.min(F.struct("doc_id", "sketch", "marks"))
    sets = materialize(marked.groupBy("copy_of").agg(first.alias("first"), F.count("*").alias("copies"))
                       .select("copy_of", F.xxhash64("copy_of").alias("id"), "first.*", "copies"), "sets")

    clusters = _likely_clusters(sets)
    sizes = clusters.groupBy("root").count()
    members = _in_block_pairs(
        clusters.join(sizes, "root").join(sets.select("id", "doc_id", "copy_of", "copies"), "id"),
        "root", "count", BLOCK)
    calls = max(1, clusters.count() // CALL_DOCS)
    call = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(calls))).otherwise(
        F.xxhash64("root", "low", "high"))
    exact = (members.withColumn("call", call).join(rows.select("doc_id", "copy_of", words), ["doc_id", "copy_of"])
             .select("call", "root", "low", "high", "own", "id", "copies", "words").groupBy("call")
             .applyInPandas(_exact_links, "id long, links long, tie long"))
    exact = materialize(exact, "links")
    classes = connected_components(exact.select(F.col("id").alias("a"), F.col("tie").alias("b")))
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))

    named = classes.join(sets.select("id", "doc_id"), "id").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    found = (sets.select("copy_of", "id", "doc_id", "copies").join(links, "id", "left")
             .join(classes.join(named, "root"), "id", "left")
             .select("copy_of", F.col("doc_id").alias("first_id"), F.coalesce("root", "id").alias("class"),
                     F.coalesce("class_id", "doc_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return marked, found
