"""Readers of the corpus tables, and tables kept for the length of a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quantlake.sources.lake import scratch_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, a missing text as no bytes."""
    column = F.col(f"`{column}`") if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def in_parts(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in parts with about ``size`` bytes of ``column`` each, or one longer value.

    Spark's batches have a fixed number of rows, which may be long texts; what is made of them part by part stays small.
    """
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(int(np.searchsorted(total, before + size, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this run only, in the session's shared checkpoint folder."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialised(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that several later steps
    read it, also after executors are lost."""
    path = new_folder(df.sparkSession, "table")
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
