"""The watchlist as a JSON file: ``{"default_tickers": [...], "extra_tickers": [...]}``.

The file is one JSON document (possibly spread over several lines). It is
read into the shape of a saved config version, so the watchlist operators
treat it like the newest version; an absent ``extra_tickers`` list reads as
NULL and counts as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.sources.lake import MissingInputError, require_files

WATCHLIST_FILE = T.StructType([
    T.StructField("default_tickers", T.ArrayType(T.StringType())),
    T.StructField("extra_tickers", T.ArrayType(T.StringType())),
])


def read_watchlist_json(spark: SparkSession, path: str, version: int = 0) -> DataFrame:
    """Read a watchlist JSON file as a one-row config version."""
    try:
        df = spark.read.schema(WATCHLIST_FILE).option("multiLine", True).json(path)
    except AnalysisException as err:
        raise MissingInputError(f"no watchlist file at {path}") from err
    require_files(df, path)
    return df.select(
        F.lit(version).cast("long").alias("config_version"),
        F.lit(None).cast("timestamp").alias("saved_at"),
        "default_tickers",
        "extra_tickers",
    )


def write_watchlist_json(watchlist: DataFrame, path: str) -> None:
    """Write a watchlist (``symbol``, ``is_default``) as one JSON document with sorted lists."""
    lists = watchlist.agg(
        F.sort_array(F.collect_list(F.when(F.col("is_default"), F.col("symbol")))).alias("default_tickers"),
        F.sort_array(F.collect_list(F.when(~F.col("is_default"), F.col("symbol")))).alias("extra_tickers"),
    )
    lists.coalesce(1).write.mode("overwrite").json(path)
