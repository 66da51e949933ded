"""Mix the sources of a corpus to target weights.

Each source's documents are laid end to end, in hashed order, and cut into
blocks of a fixed number of words. The mix is a sequence of slots, each filled
by one block. Every source gets as many slots as its target needs; a
pseudorandom permutation of all slots deals them to output shards, so each
shard's source counts are a multinomial draw given the corpus totals. A second
permutation per source and pass says which block fills which slot, so no block
is used again before all of its source were used. Slots and blocks then meet in
a join on the block's index.

Documents are placed by running sums within hashed chunks, so a source with any
share of the corpus is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
MAX_REPEATS = 3
ROUNDS = 20
RUN_SLOTS = 1 << 12


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Pseudorandom permutation of ``0 .. size - 1``, keyed by ``keys``.

    A swap-or-not shuffle: each round pairs every index with a partner by
    reflection and swaps the pair on a hashed coin, so any size is permuted
    exactly, without a table of indexes.
    """
    def swap(at: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(round_no, *keys), size) - at, size)
        coin = F.xxhash64(round_no, F.greatest(at, partner), *keys).bitwiseAND(F.lit(1))
        return F.when(coin == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` words to one row per source with its ``size`` in words.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share the total size by weight. No target exceeds ``max_repeats`` times its
    source's size; what is above goes to the others by weight. Seen from the
    sources that reach their cap first, the level (words per unit of weight)
    that the rest can have is known from running sums, and the first source
    below its cap fixes it for all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("size") * max_repeats)
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    level = ((F.sum("size").over(all_rows)
              - F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
    below_cap = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    everywhere = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (caps.withColumn("level", level)
            .withColumn("level", F.first(below_cap, ignorenulls=True).over(everywhere))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .drop("cap", "level", "weight"))


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: its place, and the block and words that fill it.

    Made from a few rows, this looks small to Spark's planner but grows with the
    corpus, so joins with it need a hint against a broadcast.
    """
    blocks = F.ceil(F.col("size") / block_words)
    passes = F.floor(F.col("target") / F.col("size")).cast("long")
    rest = F.round("target").cast("long") - F.col("passes") * F.col("size")
    plan = (targets.where("size > 0").withColumn("blocks", blocks).withColumn("passes", passes)
            .withColumn("rest", rest)
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    plan = (plan.withColumn("before", F.sum("slots").over(by_name) - F.col("slots"))
            .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).where("slots > 0"))
    # A source may have billions of slots: first one row per run of slots, spread out, then the slots.
    runs = plan.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                                 F.lit(RUN_SLOTS).cast("long"))).alias("run"))
    last = F.least(F.col("run") + RUN_SLOTS, F.col("slots")) - 1
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "name", "run").select("*", F.explode(F.sequence("run", last)).alias("nth"))
    turn = F.expr("nth div blocks")
    in_turn = F.pmod("nth", "blocks")
    block = permuted(in_turn, F.col("blocks"), F.lit(seed), F.col("name"), turn)
    place = permuted(F.col("before") + F.col("nth"), F.col("all_slots"), F.lit(seed))
    words = F.when(turn < F.col("passes"), block_words).otherwise(
        F.least(F.lit(block_words), F.col("rest") - in_turn * block_words))
    return (slots.select("name", turn.alias("turn"), block.alias("block"), words.alias("slot_words"),
                         place.alias("place"))
            .select("name", "turn", "block", "slot_words", F.expr(f"place div {shard_slots}").alias("shard"),
                    F.pmod("place", F.lit(shard_slots)).alias("slot")))


def _sized(docs: DataFrame) -> DataFrame:
    """Add ``size`` in words and ``name``, a source key that is never null."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "name": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))})


def _fragments(sized: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Cut documents at block borders, once all of a source lie end to end.

    A document without words gives one row with a null block. ``start`` is a
    document's place among the words of its source.
    """
    n_chunks = max(1, math.isqrt(sized.count()))
    placed = sized.withColumn("chunk", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_chunks)))
    sums = placed.groupBy("name", "chunk").agg(F.sum("size").alias("chunk_size"))
    before = Window.partitionBy("name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("name", "chunk", F.coalesce(F.sum("chunk_size").over(before), F.lit(0)).alias("carry"))
    local = Window.partitionBy("name", "chunk").orderBy("doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (placed.withColumn("end", F.sum("size").over(local)).join(sums, ["name", "chunk"])
              .withColumn("end", F.col("carry") + F.col("end"))
              .withColumn("start", F.col("end") - F.col("size")))
    b = block_words
    covered = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {b}"), F.expr(f"(end - 1) div {b}")))

    def cut(block: Column) -> Column:
        first = F.greatest(F.col("start"), block * b)
        past = F.least(F.col("end"), (block + 1) * b)
        return F.struct(block.alias("block"), (first - block * b).alias("from_word"), (past - block * b).alias("to_word"))

    kept = [*sized.columns, "start"]
    return placed.select(*kept, F.explode_outer(F.transform(covered, cut)).alias("cut")).select(*kept, "cut.*")


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add ``key`` and ``check``, which know a document by its id and text."""
    return docs.withColumns({"key": F.xxhash64("doc_id", "text"), "check": F.xxhash64(F.lit(1), "text", "doc_id")})


def _pieces(docs: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """All pieces of documents in slots, by their places: ``used`` words after the first ``skipped``.

    ``turn`` is the pass over the source that takes a piece.
    """
    sized = materialize(_sized(_with_keys(docs.select("doc_id", "text", "lang", "source"))).drop("text"), "sized")
    slots = _slots(source_targets(_sizes(sized)), block_words, shard_slots, seed)
    used = F.least("to_word", "slot_words") - F.col("from_word")
    skipped = F.col("block") * block_words + F.col("from_word") - F.col("start")
    return (_fragments(sized, block_words, seed).join(slots.hint("merge"), ["name", "block"])
            .where(used > 0).withColumns({"skipped": skipped, "used": used}))


def _cut_out(pieces: DataFrame, docs: DataFrame, *keep: str) -> DataFrame:
    """Cut the ``text`` of every piece out of its document; returns it with the columns ``keep``.

    A document's text is moved once and cut once, whatever the number of its pieces.
    """
    places = pieces.groupBy("name", "start", "key", "check", "size").agg(
        F.collect_list(F.struct("skipped", "used", *keep)).alias("pieces"))
    texts = _with_keys(docs.select("doc_id", "text")).select("key", "check", "text").dropDuplicates(["key", "check"])
    whole = F.regexp_replace("text", r"^[\x20\x09-\x0D]+", "")
    is_cut = F.exists("pieces", lambda piece: piece["used"] < F.col("size"))
    words = F.when(is_cut, F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)))

    def cut(words: Column, piece: Column) -> Column:
        part = F.slice(words, (piece["skipped"] + 1).cast("int"), piece["used"].cast("int"))
        text = F.when(piece["used"] < F.col("size"), F.array_join(part, "")).otherwise(whole)
        return F.struct(*[piece[c].alias(c) for c in keep], text.alias("text"))

    # As the one element of an array, the words are found once and not for every piece.
    all_cut = F.flatten(F.transform(F.array(words), lambda w: F.transform("pieces", lambda piece: cut(w, piece))))
    return texts.join(places.hint("merge"), ["key", "check"]).select(F.explode(all_cut).alias("cut")).select("cut.*")


def mix(docs: DataFrame, *, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
        seed: int = 23) -> DataFrame:
    """The mixed corpus: one row per piece of a document in a slot.

    Returns ``shard``, ``slot``, ``from_word`` (the piece's place in its block),
    ``doc_id``, ``source``, ``lang`` and ``text``, the piece with its own white
    space. Documents without words are in no slot; a document is repeated up to
    ``MAX_REPEATS`` times. Null sources form one source; an empty table gives
    no rows.
    """
    return _cut_out(_pieces(docs, block_words, shard_slots, seed), docs,
                    "shard", "slot", "from_word", "doc_id", "source", "lang")


def mix_documents(docs: DataFrame, *, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                  seed: int = 23) -> DataFrame:
    """The words of ``mix``, with documents as whole as each pass takes them.

    Neighbouring pieces that one pass over a source takes from a document are
    one row: ``doc_id``, ``source``, ``lang`` and ``text``. So a full pass gives
    each document whole, and only a last, partial pass cuts some.
    """
    document = ["name", "start", "turn"]  # documents with words differ in where they start
    in_order = Window.partitionBy(*document).orderBy("skipped")
    apart = F.coalesce(F.col("skipped") != F.lag(F.col("skipped") + F.col("used")).over(in_order), F.lit(True))
    pieces = _pieces(docs, block_words, shard_slots, seed).withColumn("apart", apart.cast("int"))
    runs = (pieces.withColumn("run", F.sum("apart").over(in_order))
            .groupBy(*document, "run", "key", "check", "size", "doc_id", "source", "lang")
            .agg(F.min("skipped").alias("skipped"), F.sum("used").alias("used")))
    return _cut_out(runs, docs, "doc_id", "source", "lang")


def words_taken(docs: DataFrame, *, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                seed: int = 23) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    One row per row of ``docs``, also for those that the mix leaves out: ``doc_id``,
    ``size``, its source's ``source_size`` and ``target``, and ``taken``.
    """
    # Ids may be missing or shared, so each row gets a key; written once, it stays the same.
    sized = materialize(_sized(docs.select("doc_id", "text", "source")).drop("text")
                        .withColumn("row_id", F.monotonically_increasing_id()), "sized")
    targets = source_targets(_sizes(sized))
    # Uses of a block are few; adding them up first leaves one row per block and length.
    slots = (_slots(targets, block_words, shard_slots, seed)
             .groupBy("name", "block", "slot_words").agg(F.count("*").alias("uses")))
    used = F.greatest(F.least("to_word", "slot_words") - F.col("from_word"), F.lit(0)) * F.col("uses")
    taken = (_fragments(sized, block_words, seed).join(slots.hint("merge"), ["name", "block"], "left")
             .groupBy("row_id", "doc_id", "name", "size").agg(F.coalesce(F.sum(used), F.lit(0)).cast("long").alias("taken")))
    per_source = targets.select("name", F.col("size").alias("source_size"), "target")
    return taken.join(per_source, "name").select("doc_id", "size", "source_size", "target", "taken")


def _sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("source", "name").agg(F.sum("size").alias("size"))
