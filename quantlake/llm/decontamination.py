"""Find benchmark passages in training texts, also with some words replaced.

Spaced seeds do the search: a mask of kept and ignored word positions is laid
over every position of the benchmark and of the training texts, and positions
whose kept words hash alike are candidates. A replaced word hides only from
masks that keep its position, so several masks together find passages that a
run of consecutive equal words would miss. Around each candidate the two texts
are compared word by word, and overlaps that are long and alike enough count.

The hashes of both tables meet in a join. A bitmap of fixed size tells the
tasks which hashes the benchmark may hold, so that few of the training texts'
hashes leave the task that computed them, and the texts are never shuffled
unless the candidates outgrow a broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quantlake.llm.tables import materialised, read_table, utf8
from quantlake.llm.text import MULTIPLIER, HashedTexts, hashed_texts, mix
from quantlake.operators.joins import anti_join_small, broadcast_if_small

#: Kept (1) and ignored (0) word positions.
MASKS = ("111010010111", "110110100111", "111011100101")
#: Equal words that make an overlap; of an item with fewer than 17 words, four fifths.
LEAST_EQUAL = 13
#: Items with fewer words count only where they stand word for word.
SHORTEST_TOLERANT = 8
#: Equal words from which an overlap is a reason to remove a document; fewer stand in many clean texts.
LEAST_EVIDENCE = 8
#: What a differing word costs in an overlap, where an equal one gains 1.
DIFFERENCE = 3

_BITMAP_BITS = 26  # 8 MB in every task


def seeds(texts: HashedTexts, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the mask and its kept words at every position where it fits into one text, and the positions."""
    runs = len(texts.hashes) - len(mask) + 1
    if runs <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(runs, np.uint64)
    for place, kept in enumerate(mask):
        if kept == "1":
            total *= MULTIPLIER
            total += texts.hashes[place : place + runs]
    rows = texts.rows
    inside = np.flatnonzero(rows[:runs] == rows[len(mask) - 1 :])
    return mix(total[inside] + np.uint64(int("1" + mask, 2))), inside


def whole_masks(words: int) -> list[str]:
    """Masks for all words of an item too short for the others.

    A fifth of the words may be replaced. Each mask keeps one of so many groups
    of positions that the replaced words leave one group whole.
    """
    groups = words - least_equal(words) + 1
    return ["".join("1" if i % groups == group else "0" for i in range(words)) for group in range(groups)]


def least_equal(words: int) -> int:
    """Equal words that an overlap with an item of ``words`` words needs."""
    return words if words < SHORTEST_TOLERANT else min(LEAST_EQUAL, int(np.ceil(0.8 * words)))


def masks_for(words: int) -> list[str]:
    """The masks that find an item of ``words`` words."""
    return list(MASKS) if words >= len(MASKS[0]) else whole_masks(words)


def _item_seeds(batches):
    """Rows of (seed, item_key, item_word, n_words) for benchmark items (item_key, text)."""
    for batch in batches:
        keys, found = iter(batch["item_key"]), []
        for part in hashed_texts(batch["text"]):
            for words in part:
                key, one = next(keys), HashedTexts(words, np.array([0, len(words)]), words)
                for mask in masks_for(len(words)) if len(words) else ():
                    values, places = seeds(one, mask)
                    found.append(pd.DataFrame({"seed": values.view(np.int64), "item_key": key, "item_word": places, "n_words": len(words)}))
        if found:
            yield pd.concat(found)


def _likely_seeds(masks: list[str], bitmap):
    """Rows of (seed, text_key, text_word) for those seeds of texts (text_key, text) that the bitmap holds."""

    def search(batches):
        for batch in batches:
            keys, first = batch["text_key"].to_numpy(), 0
            for part in hashed_texts(batch["text"]):
                rows = part.rows
                for mask in masks:
                    values, places = seeds(part, mask)
                    bits = values >> np.uint64(64 - _BITMAP_BITS)
                    likely = np.flatnonzero(bitmap.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)
                    places = places[likely]
                    text = rows[places]
                    yield pd.DataFrame({"seed": values[likely].view(np.int64), "text_key": keys[first + text], "text_word": places - part.ends[text]})
                first += len(part)

    return search


def _bitmap(found: DataFrame) -> np.ndarray:
    """Bitmap of the first bits of all seeds; its size does not depend on their number."""
    bit = F.shiftrightunsigned("seed", 64 - _BITMAP_BITS) + 1  # Spark's bitmaps count from 1
    slices = found.groupBy(F.bitmap_bucket_number(bit).alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = np.zeros(2**_BITMAP_BITS // 8, np.uint8)
    for row in slices.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        whole[(row["slice"] - 1) * len(part) :][: len(part)] = part
    return whole


def _passages(batches):
    """Word hashes of the texts where an item may stand, for rows of (doc_id, text, places)."""
    for batch in batches:
        rows, texts = [], (words for part in hashed_texts(batch["text"]) for words in part)
        for doc_id, places, words in zip(batch["doc_id"], batch["places"], texts):
            for place in places:
                start, end = max(place["shift"], 0), min(place["shift"] + place["n_words"], len(words))
                rows.append((doc_id, place["item_key"], place["shift"], words[start:end].tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "item_key", "shift", "passage"])


def _compared(batches):
    """The best overlap of each passage with its item, where it is long and alike enough."""
    for batch in batches:
        rows, items = [], (words for part in hashed_texts(batch["text"]) for words in part)
        for doc_id, item_id, shift, passage, item in zip(batch["doc_id"], batch["item_id"], batch["shift"], batch["passage"], items):
            skipped = max(-shift, 0)  # words of the item before the text begins
            words = np.frombuffer(passage, np.uint64)
            equal = words == item[skipped : skipped + len(words)] if len(item) >= skipped + len(words) else np.zeros(0, bool)
            gains = np.append(0, np.cumsum(np.where(equal, 1, -DIFFERENCE)))
            last = int(np.argmax(gains - np.minimum.accumulate(gains)))
            first = int(np.argmin(gains[: last + 1]))
            if len(item) < len(MASKS[0]):
                first, last = 0, len(equal)  # a short item counts as a whole
            same = int(equal[first:last].sum())
            if same and same >= least_equal(len(item)):
                rows.append((doc_id, item_id, max(shift, 0) + first, skipped + first, last - first, same))
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"])


def _folded(text: str) -> Column:
    """A text column as UTF-8 bytes without letter case; ß is written SS in capitals, and Σ stands for both σ and ς."""
    return utf8(F.translate(F.replace(F.lower(text), F.lit("ß"), F.lit("ss")), "ς", "σ"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) that stand in ``docs`` (doc_id, text).

    One row per document, item and place: doc_id, item_id, the first word of
    the overlap in either text (from 0), its number of words and how many of
    them are equal. Words are plain words, letter case aside in every script. Missing and
    empty texts overlap with nothing; repeated rows are reported each time.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text <> ''")
    items = benchmark.select("item_id", _folded("text").alias("text")).withColumn("item_key", F.xxhash64("text"))
    sought = materialised(items.select("item_key", "text").distinct().mapInPandas(_item_seeds, "seed long, item_key long, item_word long, n_words long"))
    lengths = [row[0] for row in sought.select(F.least("n_words", F.lit(len(MASKS[0])))).distinct().collect()]
    masks = sorted({mask for length in lengths for mask in masks_for(length)})
    likely = _likely_seeds(masks, spark.sparkContext.broadcast(_bitmap(sought)))
    found = texts.select("text_key", _folded("text").alias("text")).mapInPandas(likely, "seed long, text_key long, text_word long")
    hits = found.join(broadcast_if_small(sought), "seed").select(
        "text_key", "item_key", (F.col("text_word") - F.col("item_word")).alias("shift"), "n_words").distinct()
    places = materialised(hits.groupBy("text_key").agg(F.collect_list(F.struct("item_key", "shift", "n_words")).alias("places")))

    # Ids pass through pandas as text, which keeps large numbers exact beside missing ones.
    suspects = texts.join(broadcast_if_small(places, 100_000), "text_key").select(
        F.col("doc_id").cast("string"), _folded("text").alias("text"), "places")
    passages = suspects.mapInPandas(_passages, "doc_id string, item_key long, shift long, passage binary")
    named = items.withColumn("item_id", F.col("item_id").cast("string"))
    overlaps = passages.join(broadcast_if_small(named, 100_000), "item_key").mapInPandas(
        _compared, "doc_id string, item_id string, doc_word long, item_word long, n_words long, n_equal long")
    return overlaps.withColumns({
        "doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "item_id": F.col("item_id").cast(benchmark.schema["item_id"].dataType)})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_evidence: int = LEAST_EVIDENCE) -> DataFrame:
    """``docs`` without the documents that share ``least_evidence`` words or more with a passage of the benchmark.

    Rows without an id stay.
    """
    leaks = materialised(benchmark_overlaps(docs, benchmark).where(F.col("n_equal") >= least_evidence).select("doc_id"))
    return anti_join_small(docs, leaks, "doc_id").select(*docs.columns)


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
