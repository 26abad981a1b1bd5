"""Quality scores from gradient-boosted trees over document statistics.

Each statistic is cut into bins once, and a tree level is found from sums of
gradients per node and bin (histograms). All trees have the same depth and are
kept as flat arrays, so that a batch of documents walks down them all at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from quantlake.llm.tables import read_table, utf8
from quantlake.llm.text import CHUNKS, hashed_texts
from quantlake.llm.toxicity import thinned

#: Labelled documents that one model is fitted on, at most; only their statistics leave the tasks.
TRAINING_ROWS = 50_000

_CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyz",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t",
    "line_ends": b"\n",
    "sentence_marks": b".,;:?",
    "exclamations": b"!",
    "brackets": b"()[]{}<>",
    "quotes": b"\"'`",
    "other_marks": b"#$%&*+-/=@\\^_|~",
    "control": bytes(range(9)) + bytes(range(11, 32)),
}
_CLASS_OF = np.zeros(256, np.intp)
for _number, _members in enumerate(_CLASSES.values(), 1):
    _CLASS_OF[list(_members)] = _number

STATISTICS = (
    "log_bytes", "log_words", "bytes_per_word", "distinct_words", "commonest_word", "repeated_neighbours",
    "repeated_pairs", *_CLASSES, "other_bytes",
)


def statistics(texts: Sequence[bytes | None]) -> np.ndarray:
    """One row of :data:`STATISTICS` per text: sizes, repetition of words, and shares of kinds of bytes.

    A missing text counts as an empty one, for which all statistics are 0.
    """
    rows = []
    words = (own for part in hashed_texts(texts, CHUNKS) for own in part)
    for text, own in zip(texts, words):
        text = text or b""
        size, n = max(len(text), 1), max(len(own), 1)
        counts = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1) / size
        repeats = np.unique(own, return_counts=True)[1] if len(own) else np.zeros(1)
        pairs = own[:-1] * np.uint64(3) + own[1:]
        rows.append([
            np.log1p(len(text)), np.log1p(len(own)), len(text) / n, len(repeats) / n if len(own) else 0.0,
            repeats.max() / n, (own[:-1] == own[1:]).sum() / n,
            1 - len(np.unique(pairs)) / len(pairs) if len(pairs) else 0.0, *counts[1:], counts[0],
        ])
    return np.array(rows, float).reshape(len(rows), len(STATISTICS))


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth. Node k of a tree has the children 2k+1 and 2k+2; ``feature`` and
    ``threshold`` hold the inner nodes of all trees, ``leaf`` the gains of the nodes below them."""

    depth: int
    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        inner, trees = 2**self.depth - 1, np.arange(len(self.leaf))
        node = np.zeros((len(rows), len(trees)), np.intp)
        for _ in range(self.depth):
            right = rows[np.arange(len(rows))[:, None], self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def boost(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
    rate: float = 0.2, l2: float = 5.0,
) -> Trees:
    """Fit trees to the log loss; with no rows, or one class only, they all gain nothing or little."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner, features = 2**depth - 1, rows.shape[1]
    feature, threshold = np.zeros((trees, inner), np.intp), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(rows):
        return Trees(depth, start, feature, threshold, leaf)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(features)])
    total = np.full(len(rows), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.intp)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = (node - first) * bins
            sums = np.array([
                [np.bincount(place + binned[f], w, count * bins).reshape(count, bins) for w in (slope, bend)]
                for f in range(features)
            ])
            left = sums.cumsum(axis=3)[..., :-1]
            whole = sums.sum(axis=3, keepdims=True)
            right = whole - left
            gain = (left[:, 0] ** 2 / (left[:, 1] + l2) + right[:, 0] ** 2 / (right[:, 1] + l2)
                    - whole[:, 0] ** 2 / (whole[:, 1] + l2))
            for k in range(count):
                f, cut = np.unravel_index(np.argmax(gain[:, k]), gain[:, k].shape)
                if gain[f, k, cut] > 1e-6:
                    feature[tree, first + k], threshold[tree, first + k] = f, edges[cut, f]
            own = feature[tree, node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), own] > threshold[tree, node])
        at = node - inner
        leaf[tree] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + l2)
        total += leaf[tree, at]
    return Trees(depth, start, feature, threshold, leaf)


def _measure(texts: pd.Series) -> pd.Series:
    return pd.Series(list(statistics(texts)), dtype=object)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit trees to ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    Rows with a missing label or id are left out. Statistics are computed where
    the texts are; those of about ``training_rows`` documents at most are
    gathered for the fit.
    """
    chosen = thinned(labels.select("doc_id", "quality").dropna(), "doc_id", training_rows)
    sample = docs.select("doc_id", utf8("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    measure = F.pandas_udf(_measure, T.ArrayType(T.DoubleType()))
    rows = sample.select("doc_id", "quality", measure("text").alias("statistics")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    matrix = np.array(rows["statistics"].tolist(), float).reshape(len(rows), len(STATISTICS))
    return boost(matrix, rows["quality"].to_numpy(float))


def quality(text: str | Column, trees: Trees) -> Column:
    """Score (0 to 1) of a text; a missing text scores as an empty one."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.scores(statistics(texts)))

    return score(utf8(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by trees that never saw the held-out third of the labels.

    A document is held out when the CRC-32 of its id, written as text, leaves
    1 when divided by 3. ``predicted`` is 1 from a score of 0.5 on.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = train(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality("text", trees).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
