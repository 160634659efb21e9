"""Best-fit packing of document pieces into sequences of bounded length.

Pieces are taken from long to short, and each goes into the fullest sequence that still has room. All
pieces of one length form a superstep: they are ranked, swept over the gaps from the smallest that holds
them upwards, and placed by rank, so that no two claim the same room. Then the gaps are updated and the
next shorter length follows.

Lengths and gaps are at most the sequence length, so what the sweeps need of the corpus is one count per
length, however many documents there are. Ranking and placing the pieces run distributed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwatch.llm import tokens
from barwatch.session import checkpoint_root

# Pieces of one length are ranked in so many groups, so that a frequent length is no single task.
RANK_GROUPS = 256


def sweep(counts: dict[int, int], limit: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of consecutive ranks.

    A run says: pieces of ``length`` from rank ``first`` on fill the sequences from ``sequence`` on, each
    with ``each`` pieces starting at ``offset``. The result is that of best fit decreasing.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> runs of sequences
    free: list[int] = []  # the rooms that occur, ascending
    runs, opened = [], 0

    def add(room: int, start: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                insort(free, room)
            gaps[room].append((start, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                start, n = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], free[at]
            else:
                room, start, n = limit, opened, -(-left // (limit // length))
                opened += n
            each = room // length
            full, rest = divmod(min(left, n * each), each)
            runs.append((length, rank, start, each, limit - room))
            placed = full * each + rest
            add(room - each * length, start, full)
            if rest:
                add(room - rest * length, start + full, 1)
            add(room, start + full + bool(rest), n - full - bool(rest))
            rank, left = rank + placed, left - placed
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: the number of each piece among those of its length, from 0, without gaps."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("rank_group", group)
    sizes = grouped.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("n")
    starts = sizes.select("length", "rank_group", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece"))
    return (
        grouped.withColumn("inside", inside)
        .join(starts, ["length", "rank_group"])
        .withColumn("rank", F.col("before") + F.col("inside") - 1)
        .drop("rank_group", "inside", "before")
    )


def pack(pieces: DataFrame, limit: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length (1 to ``limit``).

    The pieces of a sequence follow each other from offset 0 without gaps and fill at most ``limit``.
    Other columns stay. Store ``pieces`` first if they are costly: they are read twice. (doc_id, piece)
    must be unique. An empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    plan = sweep(counts, limit)
    lengths, first = plan["length"].to_numpy(), plan["first"].to_numpy()
    # One ascending key per run, so that a piece finds its run by binary search.
    span = max(counts.values(), default=0) + 1
    keys = lengths * span + first
    order = np.argsort(keys)
    keys, rows = keys[order], plan.to_numpy()[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = rows[np.searchsorted(keys, length * span + rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * length})

    placed = ranked(pieces).withColumn("place", place("length", "rank"))
    return placed.select(*(c for c in pieces.columns if c not in ("sequence_id", "offset")), "place.sequence_id", "place.offset")


def packed_documents(documents: DataFrame, vocabulary: str, limit: int = tokens.SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document's tokens goes.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null text counts as empty; its
    document is its end mark alone. doc_id must be unique.
    """
    checkpoint_root(documents.sparkSession)
    cut = tokens.pieces(documents, vocabulary, limit)
    return pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint(), limit)
