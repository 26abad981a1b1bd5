"""Number the rows of a whole table without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.sources.lake import scratch_root


def with_row_numbers(df: DataFrame, order: list[str], name: str = "row_index") -> DataFrame:
    """``df`` with ``name`` numbering all rows from 0, without gaps, in the order of the ``order`` columns.

    Rows are dealt to tasks in ranges of the order and numbered within each
    range; a range's first number is the size of the ranges before it. Only these
    sizes pass through the driver. Rows equal in all ``order`` columns get
    their numbers in any order. ``name`` may replace a column, also one of ``order``.
    """
    spark = df.sparkSession
    scratch_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    # The upper bits of this id number the range, the lower 33 the row within it.
    placed = dealt.withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_place", 33)
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    before = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    starts = F.array(*[F.lit(n).cast("long") for n in before])
    return placed.withColumn(name, F.get(starts, part.cast("int")) + within).select(*dict.fromkeys([*df.columns, name]))
