"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is a logistic regression trained by FTRL-proximal: every coordinate
has its own learning rate, and an L1 penalty keeps all but the telling
features at exactly zero, so the weights are a small table that is sent to
every task. Features are the presence of single words, word pairs, pairs with
one word skipped, and word beginnings, which carry over to unseen endings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from quantlake.llm.tables import in_parts, read_table, utf8
from quantlake.llm.text import MULTIPLIER, HashedTexts, hashed_texts, mix

#: Labelled documents that one model is fitted on, at most; a larger set is thinned by a hash of the id.
TRAINING_ROWS = 20_000
#: Features are hashed to this many bits.
FEATURE_BITS = 22
#: UTF-8 bytes of a word that count as its beginning.
STEM_BYTES = 6
#: Bytes of text whose features leave a task together.
_TOGETHER = 1 << 20

_SHIFT = np.uint64(64 - FEATURE_BITS)


def features_of(texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers found in the texts, and the text of each; repeats included."""
    rows, words = texts.rows, texts.hashes
    found, of = [words, texts.stems(STEM_BYTES) + np.uint64(1)], [rows, rows]
    for gap in (1, 2):
        together = np.flatnonzero(rows[:-gap] == rows[gap:])
        found.append(words[together] * MULTIPLIER + words[together + gap] + np.uint64(gap))
        of.append(rows[together])
    return (mix(np.concatenate(found)) >> _SHIFT).astype(np.int64), np.concatenate(of)


def distinct_features(texts: HashedTexts) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    found, of = features_of(texts)
    once = np.unique(of << FEATURE_BITS | found)
    cuts = np.searchsorted(once, np.arange(1, len(texts)) << FEATURE_BITS)
    return np.split((once & (2**FEATURE_BITS - 1)).astype(np.int32), cuts)


@dataclass(frozen=True)
class LinearModel:
    """The non-zero weights by feature number, and the bias, which alone scores a text without features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Score of every text; a feature counts once per text, however often it occurs."""
        weight = np.zeros(2**FEATURE_BITS, np.float32)
        weight[self.features] = self.weights
        totals = []
        for part in hashed_texts(texts):
            found, of = features_of(part)
            used = np.flatnonzero(weight[found])
            once = np.unique(of[used] << FEATURE_BITS | found[used])
            sums = np.bincount(once >> FEATURE_BITS, weight[once & (2**FEATURE_BITS - 1)], len(part))
            totals.append(sums + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(totals), -35, 35))) if totals else np.empty(0)


def ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 6.0, l2: float = 1.0, passes: int = 4, seed: int = 7,
) -> LinearModel:
    """Fit by FTRL-proximal over rows of distinct feature numbers, in a fixed random order.

    The bias has no penalty. Without rows the model scores 0.5 minus a
    rounding's breadth, that is, it predicts nothing.
    """
    z, n = np.zeros(2**FEATURE_BITS), np.zeros(2**FEATURE_BITS)
    bias_z, bias_n = 0.0, 0.0
    order = np.random.default_rng(seed)

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    def bias():
        return -bias_z / ((beta + np.sqrt(bias_n)) / alpha)

    for _ in range(passes):
        for row in order.permutation(len(rows)):
            found = rows[row]
            w = weight(z[found], n[found])
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias(), -35, 35)))
            g = p - labels[row]
            step = (np.sqrt(n[found] + g * g) - np.sqrt(n[found])) / alpha
            z[found] += g - step * w
            n[found] += g * g
            bias_step = (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha
            bias_z += g - bias_step * bias()
            bias_n += g * g
    used = np.flatnonzero(np.abs(z) > l1)
    return LinearModel(used, weight(z[used], n[used]), float(bias()) if len(rows) else -1e-9)


def thinned(labels: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``; the same rows at every run."""
    share = most / max(labels.count(), most)
    return labels.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit a model to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Rows with a missing label or id are left out. At most about
    ``training_rows`` labelled documents are used, whole texts each; they are
    fitted in one task, since FTRL learns row after row.
    """
    chosen = thinned(labels.select("doc_id", "toxic").dropna(), "doc_id", training_rows)
    sample = docs.select("doc_id", utf8("text").alias("text")).join(F.broadcast(chosen), "doc_id")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, "text", _TOGETHER):
            features = [row.tobytes() for texts in hashed_texts(part["text"].to_pylist()) for row in distinct_features(texts)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], pa.array(features, pa.binary())], ["doc_id", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            rows += [np.frombuffer(row.as_buffer(), np.int32) for row in batch["features"]]  # views, not copies
            marks += batch["toxic"].to_pylist()
        model = ftrl(rows, np.array(marks, float))
        yield pa.RecordBatch.from_pydict({"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.bias)})

    sample = sample.select("doc_id", "toxic", "text")
    columns = [sample.schema["doc_id"], sample.schema["toxic"], T.StructField("features", T.BinaryType())]
    ordered = sample.mapInArrow(found, T.StructType(columns)).repartition(1).sortWithinPartitions("doc_id", "features")
    weights = ordered.mapInArrow(fit, "feature long, weight double").toPandas().sort_values("feature")
    if weights.empty:
        return ftrl([], np.empty(0))
    values = weights["weight"].to_numpy()
    return LinearModel(weights["feature"].to_numpy()[1:], values[1:], float(values[0]))


def toxicity(text: str | Column, model: LinearModel) -> Column:
    """Score (0 to 1) of a text; missing and empty texts get the model's base score."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() for text in texts))

    return score(utf8(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth of the labels.

    A document is held out when the CRC-32 of its id, written as text, is a
    multiple of 5. ``predicted`` is 1 from a score of 0.5 on.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
