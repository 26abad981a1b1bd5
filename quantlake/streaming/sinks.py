"""Idempotent upserts of streaming micro-batch results into Parquet tables.

A micro-batch from an ``update``-mode aggregation carries the complete new
value of every changed key. Writing it replaces those keys (and, for a
partitioned table, only the partitions they live in), so a micro-batch that
is re-run after a failure writes exactly the same table again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.operators.joins import broadcast_if_small
from quantlake.sources.lake import finish_pending_write, read_partitions, replace_partitions, scratch_root, table_exists, write_partitioned


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: list[str],
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
) -> list:
    """Replace the rows of ``updates``' keys in the table at ``path``; return the touched partitions.

    With ``partition_by`` only the partitions holding updated keys are read
    and rewritten (dynamic overwrite); otherwise the table is small and is
    rewritten whole.
    """
    if len(partition_by) == 1:
        finish_pending_write(spark, path, partition_by, tuple(key))
    updates = updates.select(*schema.fieldNames())
    touched: list = []
    if partition_by:
        touched = [tuple(r) for r in updates.select(*partition_by).distinct().collect()]
        if not touched:
            return []
    combined = updates
    stored = None
    if len(partition_by) == 1:
        # Only the touched partition folders are listed and read.
        stored = read_partitions(spark, path, partition_by[0], sorted({v[0] for v in touched}), schema)
    elif table_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path)
        for i, c in enumerate(partition_by):
            stored = stored.where(F.col(c).isin(sorted({values[i] for values in touched})))
    if stored is not None:
        stored = stored.select(*schema.fieldNames())
        keys = broadcast_if_small(updates.select(*[F.col(c).alias(f"_{c}") for c in key]))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
        combined = stored.join(keys, same, "left_anti").unionByName(updates)
    if len(partition_by) == 1:
        replace_partitions(combined, path, partition_by[0], [v[0] for v in touched], sort_by=tuple(key))
        return touched
    scratch_root(spark)
    staged = combined.checkpoint(eager=True)
    write_partitioned(staged, path, partition_by, sort_by=tuple(key), dynamic=bool(partition_by))
    return touched
