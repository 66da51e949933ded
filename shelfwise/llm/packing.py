"""Pack pieces of documents into as few fixed-length sequences as possible.

Every partition packs its own pieces by best-fit decreasing. Dual feasible
functions give a lower bound on the sequences that any packing of those pieces
needs. A partition that meets its bound keeps all sequences but its emptiest; a
partition with a gap also gives up those it might do without, half of them at
most. The pieces given up are exchanged and packed anew, together, until a single
partition holds what is left. So every round settles at least half of its
sequences, and few rounds do for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.workspace import materialize

PART_ROWS = 20_000
#: Sequences given up for each sequence of gap between a packing and its bound.
FREED_PER_GAP = 8


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of ``lengths`` need.

    The largest bound of two families of dual feasible functions: one rounds
    pieces above ``capacity - e`` up to a whole sequence and drops those below
    ``e``, for every ``e``; the other rounds to multiples of ``1 / k``.
    """
    if len(lengths) == 0:
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    return least_sequences_of_counts(counts, capacity)


def least_sequences_of_counts(counts: np.ndarray, capacity: int) -> int:
    sizes = np.arange(capacity + 1)
    pieces = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * sizes)])
    e = np.arange(0, capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - e + 1]
    kept = tokens[capacity - e + 1] - tokens[e]
    best = int(np.max(large + -(-kept // capacity)))
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        whole = scaled % capacity == 0
        # In units of 1 / (k * capacity), so that all sums are exact.
        value = np.where(whole, k * sizes, scaled // capacity * capacity)
        best = max(best, int(-(-int(np.sum(value * counts)) // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put pieces, in the order given, where they fit tightest.

    Returns each piece's sequence and offset, and each sequence's free space.
    """
    free: list[int] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s: a sequence with s free places exists
    at, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        fits = spaces >> n
        if fits:
            space = n + (fits & -fits).bit_length() - 1
            seq = with_space[space].pop()
            if not with_space[space]:
                spaces &= ~(1 << space)
        else:
            space, seq = capacity, len(free)
            free.append(capacity)
        at[i], offset[i] = seq, capacity - space
        free[seq] = space - n
        if space > n:
            with_space[space - n].append(seq)
            spaces |= 1 << (space - n)
    return at, offset, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its
    other columns are carried along, so keep them narrow. Every row is placed,
    also repeated ones; an empty table gives no rows.
    """
    plain = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset", "settled")]
    schema = T.StructType([*plain, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("settled", T.BooleanType())])
    names = [f.name for f in plain]

    def packer(round_no: int, last: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = [b for b in batches if len(b)]
            if not frames:
                return
            rows = pd.concat(frames, ignore_index=True)
            rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
            lengths = rows["length"].to_numpy(np.int64)
            at, offset, free = best_fit(lengths, capacity)
            gap = len(free) - least_sequences(lengths, capacity)
            given_up = np.zeros(len(free), bool)
            if not last:
                emptiest = np.argsort(-free, kind="stable")
                given_up[emptiest[:min(1 + FREED_PER_GAP * gap, len(free) // 2)]] = True
                given_up &= free > 0
            base = (round_no << 56) + (TaskContext.get().partitionId() << 32)
            yield rows.assign(sequence_id=base + at, offset=offset, settled=~given_up[at])
        return run

    todo = materialize(pieces.select(*names), "pieces")
    done: list[DataFrame] = []
    while True:
        parts = -(-todo.count() // PART_ROWS)
        last = parts <= 1
        dealt = todo.repartition(1) if last else todo.repartition(parts, "doc_id", "piece")
        packed = materialize(dealt.mapInPandas(packer(len(done), last), schema), "packed")
        done.append(packed.where("settled").drop("settled"))
        if last:
            break
        todo = packed.where(~F.col("settled")).select(*names)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def sequence_bound(pieces: DataFrame, capacity: int) -> int:
    """The fewest sequences that any packing of the whole table can have.

    Only the count of each length, at most ``capacity`` rows, reaches the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    return least_sequences_of_counts(counts, capacity)
