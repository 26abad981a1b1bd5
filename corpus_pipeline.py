"""Prepare a document corpus for training: filter, de-duplicate, decontaminate and pack it.

``run(spark, data_dir)`` applies the stages in order. Each stage is written to
the session's shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quantlake.llm.decontamination import without_benchmark
from quantlake.llm.line_dedup import without_repeated_lines
from quantlake.llm.near_dedup import without_near_duplicates
from quantlake.llm.packing import pack, sequences, word_count
from quantlake.llm.tables import materialised, read_table
from quantlake.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the toxicity labels does not find toxic."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity("text", model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those with nothing left go, ``n_chars`` follows the text."""
    kept = without_repeated_lines(docs).filter("n_removed = 0 OR trim(text) <> ''")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences, each with the document parts it is made of."""
    return sequences(pack(docs.select("doc_id", word_count("text").alias("n_tokens"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialised(stage(spark, docs, data_dir))
    return docs
