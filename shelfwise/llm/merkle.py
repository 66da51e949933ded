"""Document fingerprints that say whether and where two texts differ.

A text is a tree: sections (parted by an empty line) of paragraphs (lines) of
pieces, which end where the text itself says so: after punctuation and after
words with certain last letters. So an edit changes the pieces it touches and
leaves those behind it as they were. Each node is the SHA-256 of its children's
hashes, up to one root per text. Equal roots mean equal texts; where roots
differ, following the unequal branches down leads to the edited pieces without
reading the texts again.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Last letters of words that end a piece, for lines with little punctuation; common ones in several alphabets.
LAST_LETTERS = "diyςйяםתةن"
#: The length limit holds only where no such place is found.
PIECE = rf"(?s)(?!\z).{{0,255}}?(?:\p{{P}}++|[{LAST_LETTERS}]\s++|\z)|.{{1,256}}"
CHUNK_ROWS = 128
MAX_CHUNKS = 100_000


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def piece_hashes(text: Column) -> Column:
    """The lowest level: hashes of pieces by section and paragraph."""
    def paragraph(line: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda piece: F.sha2(piece, 256))

    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    return F.transform(sections, lambda section: F.transform(F.split(section, "\n"), paragraph))


def section_hashes(pieces: Column) -> Column:
    return F.transform(pieces, lambda section: _node(F.transform(section, _node)))


def root_hash(pieces: Column) -> Column:
    """The fingerprint of a text, from its ``piece_hashes``."""
    return _node(section_hashes(pieces))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct pieces that two texts have in common, 0 to 1 (Dice).

    Takes the texts' distinct piece hashes. Two texts without any piece are
    alike (1); a text without pieces has nothing in common with another (0).
    """
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / total)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's tree: ``doc_id``, root ``fingerprint``, ``sections`` and ``pieces``.

    ``sections`` has a hash per section and ``pieces`` the hashes below, by
    section and paragraph. A null text counts as empty. Repeated rows each keep
    their row.
    """
    trees = docs.select("doc_id", piece_hashes(F.col("text")).alias("pieces"))
    return trees.select("doc_id", root_hash(F.col("pieces")).alias("fingerprint"),
                        section_hashes(F.col("pieces")).alias("sections"), "pieces")


def edited_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Where two versions of a corpus differ, from their ``fingerprints`` alone.

    Gives ``doc_id``, ``section`` and ``paragraph`` (both from 0) of each
    paragraph whose branch differs or that only one version has. Documents with
    equal roots are passed over at the root; documents that only one side holds
    are left out.
    """
    pairs = (old.alias("a").join(new.alias("b"), "doc_id").where("a.fingerprint <> b.fingerprint")
             .select("doc_id", F.arrays_zip(F.col("a.pieces").alias("a"), F.col("b.pieces").alias("b"))
                     .alias("sections")))
    sections = pairs.select("doc_id", F.posexplode("sections").alias("section", "s"))
    empty = F.array().cast("array<array<string>>")
    lines = sections.select("doc_id", "section", F.posexplode(F.arrays_zip(
        F.coalesce("s.a", empty).alias("a"), F.coalesce("s.b", empty).alias("b"))).alias("paragraph", "p"))
    return lines.where(~F.col("p.a").eqNullSafe(F.col("p.b"))).select("doc_id", "section", "paragraph")


def _chunks(docs: DataFrame) -> DataFrame:
    """Add ``chunk``, ranges of ``doc_id`` that hold about equally many rows, and ``rank``, the order within.

    Rows without an id are ranked by a hash of their text, in chunks below all others.
    """
    unnamed = docs.where("doc_id IS NULL").withColumn("rank", F.xxhash64("text"))
    parts = min(MAX_CHUNKS, max(1, unnamed.count() // CHUNK_ROWS))
    unnamed = unnamed.withColumn("chunk", (-1 - F.pmod("rank", F.lit(parts))).cast("double"))
    return _id_ranges(docs.where("doc_id IS NOT NULL")).withColumn("rank", F.col("doc_id")).unionByName(unnamed)


def _id_ranges(docs: DataFrame) -> DataFrame:
    parts = min(MAX_CHUNKS, max(1, docs.count() // CHUNK_ROWS))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        return docs.withColumn("chunk", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="doc_id", outputCol="chunk").transform(docs)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document in descending ``doc_id``.

    Rows without an id come last, and after them the first again. Rows are cut into ranges of ids, each
    with a guest: the first row of the range that follows. So the texts are
    shuffled once and no task sees more than a range.
    """
    rows = _chunks(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    heads = rows.groupBy("chunk").agg(F.max("rank").alias("head"))
    down = Window.orderBy(F.col("chunk").desc())
    first_of_all = Window.partitionBy()
    hosts = heads.select(
        F.col("chunk").alias("of"), "head",
        F.coalesce(F.lag("chunk").over(down), F.min("chunk").over(first_of_all)).alias("host"))
    # At most MAX_CHUNKS rows of three numbers.
    placed = rows.join(F.broadcast(hosts), F.col("chunk") == F.col("of"))
    own = F.struct(F.col("chunk").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("host").alias("at"), F.lit(True).alias("guest"))
    seats = F.when(F.col("rank") == F.col("head"), F.array(own, guest)).otherwise(F.array(own))
    seated = placed.select("doc_id", "text", "rank", F.explode(seats).alias("seat")).select(
        "doc_id", "text", "rank", "seat.*")
    order = Window.partitionBy("at").orderBy("guest", F.col("rank").desc(), "text")
    return (seated.withColumn("next_text", F.lead("text").over(order))
            .where(~F.col("guest")).select("doc_id", "text", "next_text"))


def half_edited(docs: DataFrame) -> DataFrame:
    """Compare each text with itself half rewritten, and with the next document.

    The edit replaces the last half of the characters (rounded down) by as many
    from the start of the next document, or by all it has. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, the ``fingerprint`` of both versions, and
    the likeness of the text to its edit and to the next document. Null texts
    count as empty; equal texts have equal fingerprints.
    """
    half = F.expr("n_chars div 2")
    rows = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half.cast("int")))
    trees = (rows.withColumn("edited", edited)
             .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                     *[piece_hashes(F.col(c)).alias(c) for c in ("text", "edited", "next_text")]))
    flat = {c: F.array_distinct(F.flatten(F.flatten(c))) for c in ("text", "edited", "next_text")}
    compared = trees.select(
        "doc_id", "n_chars", "edited_sha256", root_hash(F.col("text")).alias("fingerprint"),
        root_hash(F.col("edited")).alias("edited_fingerprint"),
        *[pieces.alias(c) for c, pieces in flat.items()])
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next_text")).alias("near_next"))
