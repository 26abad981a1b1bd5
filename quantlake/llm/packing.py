"""Pack documents into training sequences of several permitted lengths.

Documents longer than the longest permitted sequence are cut into full
sequences and a rest. The pieces are then placed best fit first: each piece,
longest first, goes to the open sequence it fills up most. If none has room, a
new one is opened in the size that costs least for each token it is likely to
hold: a long sequence costs more per token, since attention compares all its
tokens with each other, and a short one leaves less room to be filled by what is
still to come. In the end every sequence shrinks to the smallest permitted length
that holds its contents.

Only ids and lengths are gathered for this, in groups of bounded size that are
packed by themselves, so any number of documents can be packed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from quantlake.llm.tables import materialised, read_table

#: Permitted sequence lengths, in tokens.
CAPACITIES = (512, 1024, 2048, 4096)
#: Tokens of a sequence in which comparing tokens with each other costs as much as all other work on them.
ATTENTION_TOKENS = 8192
#: Pieces that are packed together, about; the loss at a group's end is one part-filled sequence.
GROUP_PIECES = 5_000


def word_count(text: str | Column) -> Column:
    """Words and separate punctuation marks of a text, the default measure of its length."""
    return F.regexp_count(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")),
                          F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, int, int]]:
    """(sequence, position in it, capacity) of every piece; pieces must fit the largest capacity.

    A sequence is opened in the permitted size with the least cost per token
    that it is expected to hold. Equal lengths are placed in the given order.
    """
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    sizes = sorted(capacities)
    falling = [-lengths[i] for i in order]
    to_come = [*accumulate(reversed(falling), initial=0)][::-1]  # minus the tokens from each place in the order on
    room: list[tuple[int, int]] = []  # open sequences by free room
    open_room = 0
    used: list[int] = []
    places = [(0, 0)] * len(lengths)
    for at, i in enumerate(order, 1):
        length = lengths[i]

        def cost(size: int) -> float:
            """Cost per token: what fits into the new room is shared by all open sequences according to their room."""
            free = size - length
            fitting = -to_come[max(at, bisect_left(falling, -free))]
            held = length + (free * min(1.0, fitting / (open_room + free)) if free else 0)
            return size * (1 + size / ATTENTION_TOKENS) / held

        found = bisect_left(room, (length, -1))
        if found < len(room):
            free, sequence = room.pop(found)
            open_room -= free
        else:
            free, sequence = min((size for size in sizes if size >= length), key=cost), len(used)
            used.append(0)
        places[i] = (sequence, used[sequence])
        used[sequence] += length
        if free > length:
            insort(room, (free - length, sequence))
            open_room += free - length
    final = [sizes[bisect_left(sizes, total)] for total in used]
    return [(sequence, position, final[sequence]) for sequence, position in places]


def pack(pieces: DataFrame, capacities: Sequence[int] = CAPACITIES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document of ``pieces`` (doc_id, n_tokens) in sequences.

    Returns doc_id, n_tokens, start (first token of the piece in its document),
    length, group, sequence (its number in the group), position (first token
    in the sequence) and capacity. Documents with a missing or zero length
    take no room and have no row; repeated rows are each placed.
    """
    largest = max(capacities)
    sized = materialised(pieces.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens")).filter("n_tokens > 0"))
    groups = sized.agg(F.coalesce(F.sum(F.ceil(F.col("n_tokens") / largest)), F.lit(0))).first()[0] // group_pieces + 1
    cut = sized.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(largest).cast("long"))))
    cut = cut.withColumn("length", F.least(F.lit(largest), F.col("n_tokens") - F.col("start")))
    # Documents are dealt by id and length, the pieces of one document by their start as well.
    grouped = cut.withColumn("group", F.pmod(F.xxhash64("doc_id", "n_tokens", "start"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        placed = best_fit(rows["length"].tolist(), capacities)
        rows["sequence"], rows["position"], rows["capacity"] = zip(*placed)
        return rows

    added = [T.StructField(name, T.LongType()) for name in ("sequence", "position", "capacity")]
    return grouped.groupBy("group").applyInPandas(place, T.StructType([*grouped.schema.fields, *added]))


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its capacity, the tokens it holds, and its pieces in order."""
    return placed.groupBy("group", "sequence").agg(
        F.first("capacity").alias("capacity"),
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("position", "doc_id", "start", "length"))).alias("pieces"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per sequence."""
    docs = read_table(spark, data_dir, "documents")
    return sequences(pack(docs.select("doc_id", word_count("text").alias("n_tokens"))))
