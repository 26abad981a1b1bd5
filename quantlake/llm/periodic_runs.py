"""Find and collapse runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``q`` apart are equal,
``q`` being the smallest such number, that holds the period three times at
least and that no neighbouring word extends. Runs of all periods are found:

1. Periods are taken by octave (1, 2-3, 4-7, ...). For each octave the words are
   cut into overlapping tiles whose size grows with the period, so every octave
   needs the same number of words. Tiles in which no block of words comes again
   at a distance of the octave are left out.
2. Each tile is solved by itself, wherever it lies: the Z-function of the words
   on both sides of its boundary tells how far each period holds to the left and
   to the right.
3. These fragments are brought together by document and period and stitched
   where they overlap.

A very long text is thus spread over many tasks, and only tiles with repeated
words move between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from quantlake.llm.tables import materialised, utf8
from quantlake.llm.text import MULTIPLIER, mix

#: A run has this many words at least, and its period this many times.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words to each side of the boundary of the smallest tiles.
_LEAST_REACH = 16
#: Texts are searched, and tiles handed on, together until they reach this many bytes.
_TOGETHER_BYTES = 4 << 20

_PARTS = "row long, doc_id string, text binary, suspect boolean, octave int, at long, before int, words binary"
_PART_COLUMNS = [part.split()[0] for part in _PARTS.split(", ")]
_FRAGMENTS = "row long, period long, start long, stop long"
RUN = "struct<start:long,length:long,period:long>"


def _reach(octave: int) -> int:
    """Words that a tile of an octave's first period covers to each side of its boundary.

    Words of a run that equal the word one period later number twice the period
    or more, so they always include a boundary.
    """
    return max(_LEAST_REACH, 2 * octave)


def boundaries_to_solve(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each octave, the boundaries next to a block of words that comes again within the octave's distance.

    ``words`` are numbers, equal for equal words; ``longest`` is the number of words in the longest text among them.
    """
    hashes, size, octave = mix(words.astype(np.uint64) * MULTIPLIER), 1, 1
    while longest >= max(LEAST_WORDS, LEAST_PERIODS * octave):
        reach = _reach(octave)
        while size < reach // 2:
            hashes = mix(hashes[:-size] * MULTIPLIER + hashes[size:])
            size *= 2
        # Blocks of half the reach, one after each boundary and one before it.
        ahead = np.append(hashes[octave:], np.zeros(octave, np.uint64))
        later = np.lib.stride_tricks.sliding_window_view(ahead, octave)[::size]
        blocks = np.flatnonzero((later == hashes[::size][: len(later), None]).any(axis=1))
        yield octave, np.unique((blocks + 1) // 2 * reach)
        octave *= 2


def z_function(words: Sequence[int]) -> list[int]:
    """For each position, how many words from there on equal those at the beginning."""
    n = len(words)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(words: list[int], before: int, octave: int) -> list[tuple[int, int, int]]:
    """(period, matches before the boundary, matches from it on) for every period of the octave that the tile shows.

    A match is a word that equals the one a period later. ``before`` words of
    the tile lie before its boundary. A period is left out if the words repeat
    with a smaller one too.
    """
    reach = _reach(octave)
    after = len(words) - before
    ahead = z_function(words[before:])
    shifted = min(2 * octave - 1, after)
    back = z_function([*words[:before][::-1], -1, *words[: before + shifted][::-1]])
    found = []
    for period in range(octave, shifted + 1):
        left = back[before + 1 + shifted - period]
        right = min(ahead[period], reach) if period < after else 0
        if left + right >= reach:
            found.append((period, left, right))
    if found:
        smaller = set()
        for root in range(1, min(octave, after)):
            if ahead[root] >= root:
                first = -(-octave // root) * root
                smaller.update(range(max(first, 2 * root), min(root + ahead[root], shifted) + 1, root))
        found = [f for f in found if f[0] not in smaller]
    return found


def _numbered(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of texts; all of them as numbers, with a number of its own after each text; and where each text begins."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    for words in split:
        for word in dict.fromkeys(words):
            numbers.setdefault(word, len(numbers))
    starts = np.cumsum([0, *[len(words) + 1 for words in split]])
    joined = np.empty(starts[-1], np.int32)
    for i, words in enumerate(split):
        joined[starts[i] : starts[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        joined[starts[i + 1] - 1] = len(numbers) + i
    return split, joined, starts


def _tiles(joined: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(text, octave, boundary in the text, words before it, words) of all tiles to solve."""
    longest = int(np.diff(starts).max()) - 1
    for octave, boundaries in boundaries_to_solve(joined, longest):
        reach = _reach(octave)
        texts = np.searchsorted(starts, boundaries, "right") - 1
        for at, text in zip(boundaries.tolist(), texts.tolist()):
            if text + 1 == len(starts):
                continue
            begin, end = int(starts[text]), int(starts[text + 1]) - 1
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * octave) and at < end:
                first = max(begin, at - reach)
                yield text, octave, at - begin, at - first, joined[first : min(end, at + 2 * reach)].tobytes()


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The tiles of each text as rows of their own, then the texts with single spaces between their words."""
    def parts(rows: list[int], ids: list[str | None], texts: list[bytes]) -> Iterator[pd.DataFrame]:
        split, joined, starts = _numbered(texts)
        suspect = np.zeros(len(rows), bool)
        tiles, size = [], 0
        for text, *tile in _tiles(joined, starts):
            suspect[text] = True
            tiles.append((rows[text], None, None, None, *tile))
            size += len(tile[-1])
            if size >= _TOGETHER_BYTES:
                yield pd.DataFrame(tiles, columns=_PART_COLUMNS)
                tiles, size = [], 0
        if tiles:
            yield pd.DataFrame(tiles, columns=_PART_COLUMNS)
        texts = [b" ".join(words) for words in split]
        none = dict.fromkeys(("octave", "at", "before", "words"))
        yield pd.DataFrame({"row": rows, "doc_id": ids, "text": texts, "suspect": suspect} | none)

    for batch in batches:
        first, size = 0, 0
        rows, ids, texts = (batch[c].tolist() for c in ("row", "doc_id", "text"))
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= _TOGETHER_BYTES or i == len(texts):
                yield from parts(rows[first:i], ids[first:i], texts[first:i])
                first, size = i, 0


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [
            (row, period, at - left, at + right)
            for row, octave, at, before, words in batch.itertuples(index=False)
            for period, left, right in solve_tile(np.frombuffer(words, np.int32).tolist(), before, octave)
        ]
        yield pd.DataFrame(found, columns=["row", "period", "start", "stop"], dtype="int64")


def _stitched(fragments: DataFrame) -> DataFrame:
    """(row, start, length, period) of the runs that overlapping fragments make up."""
    earlier = Window.partitionBy("row", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True))
    runs = (
        fragments.withColumn("new", new.cast("long")).withColumn("run", F.sum("new").over(so_far))
        .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    length = F.col("stop") - F.col("start") + F.col("period")
    runs = runs.select("row", "start", length.alias("length"), "period")
    return runs.filter((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))


@F.pandas_udf(T.BinaryType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts without the words that follow the first period of a run."""
    out = []
    for text, found in zip(texts, runs):
        words = text.split(b" ")
        kept = np.ones(len(words), bool)
        for run in found:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        out.append(b" ".join([words[i] for i in np.flatnonzero(kept)]))
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text of ``docs`` (doc_id, text), and the text with only the first period of each run.

    Returns doc_id, runs (start, length and period in words, by start, then
    period) and text, its words separated by single spaces. Words are what
    stands between ASCII white space, letter case counts. A missing text is an
    empty one, which has no runs; rows with equal or missing ids each stay as
    they are. Other columns are left out.
    """
    # The row number tells rows with equal ids apart. Ids pass through pandas as text: it would round large ones beside a missing one.
    row, doc_id = F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id")
    parts = materialised(docs.select(row, doc_id, utf8("text").alias("text")).mapInPandas(_cut, _PARTS), compression="zstd")
    # A set number of partitions: solving tiles takes more time than their size suggests.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = parts.filter("octave IS NOT NULL").select("row", "octave", "at", "before", "words")
    runs = _stitched(tiles.repartition(tasks, "row", "octave", "at").mapInPandas(_solve, _FRAGMENTS))
    runs = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    texts = parts.filter("octave IS NULL").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    none = F.array().cast(f"array<{RUN}>")
    found = F.transform("runs", lambda run: F.struct(run["start"], run["length"], run["period"])).cast(f"array<{RUN}>")
    # Only texts with tiles of repeated words are moved to meet their runs.
    suspects = texts.filter("suspect").select("row", "doc_id", "text").join(runs, "row", "left")
    suspects = suspects.select("doc_id", F.coalesce(found, none).alias("runs"), "text")
    suspects = suspects.withColumn("text", F.when(F.size("runs") > 0, _collapsed("text", "runs")).otherwise(F.col("text")))
    clean = texts.filter("NOT suspect").select("doc_id", none.alias("runs"), "text")
    return clean.union(suspects).withColumn("text", F.col("text").cast("string"))


def most_periodic(runs: str) -> Column:
    """The run of an array that holds its period most often, without rounding; of equal ones the first."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs``: its runs' number and digest, the most periodic run, and the collapsed text's digest."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listed = F.concat_ws("", F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))))
    return collapse_runs(docs).withColumn("best", most_periodic("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
