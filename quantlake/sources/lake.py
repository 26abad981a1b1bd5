"""The lake: zone folders under one root URI, partitioned Parquet writes and typed reads.

Zones (any Hadoop filesystem URI works as the root):

* ``raw/trades``          landed trades, partitioned by ``day``
* ``raw/quarantine``      unusable tick records, partitioned by day of arrival
* ``curated/bars_5m``     5-minute bars, partitioned by ``day``
* ``curated/ml_features`` features and labels, partitioned by ``day``
* ``curated/trade_signals``, ``curated/positions``  signals by ``day``, and the positions they open
* ``config/watchlist``    saved watchlist versions

Writes are idempotent: curated tables are replaced, and raw landings add what
the zone lacks of each batch file, so repeating or restarting a run never
duplicates rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


class MissingInputError(FileNotFoundError):
    """Raised when a job finds no input files to read."""


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake root."""

    root: str

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_trades(self) -> str:
        return self._join("raw", "trades")

    @property
    def quarantine(self) -> str:
        return self._join("raw", "quarantine")

    @property
    def bars(self) -> str:
        return self._join("curated", "bars_5m")

    @property
    def features(self) -> str:
        return self._join("curated", "ml_features")

    @property
    def signals(self) -> str:
        return self._join("curated", "trade_signals")

    @property
    def positions(self) -> str:
        return self._join("curated", "positions")

    @property
    def bar_history(self) -> str:
        return self._join("curated", "bar_history")

    @property
    def watchlist(self) -> str:
        return self._join("config", "watchlist")

    def path(self, *parts: str) -> str:
        return self._join(*parts)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job output: the session's checkpoint directory.

    When none is configured and Spark runs in local mode, a fresh local
    folder is created and set as the checkpoint directory; on a cluster a
    missing setting is an error, because machine-local folders are not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="quantlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh, uniquely named lake under the shared scratch root."""
    return Lake(f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("day",),
    sort_by: tuple[str, ...] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
    cluster: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    Rows are sorted within each task by partition and ``sort_by`` columns, so a
    task writes one file at a time and files carry tight min/max statistics.
    With ``cluster`` the rows are first hash-partitioned on the partition
    columns, so each partition folder gets one file. Use it only for tables
    whose partitions have a bounded size, such as bars (at most one row per
    symbol and bucket of the day); raw data is written without a shuffle.
    ``dynamic`` replaces only the partitions present in ``df``.
    """
    order = [*partition_by, *sort_by]
    if cluster and partition_by:
        df = df.repartition(*partition_by)
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a fixed schema (partition columns keep their declared
    types, so a symbol folder ``0731`` stays the text ``"0731"``). A folder that was written
    without rows is an empty table; a missing folder is an error."""
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        raise MissingInputError(f"no input files under {path}") from err
    return df.select(*schema.fieldNames())


def require_files(df: DataFrame, path: str) -> DataFrame:
    """Raise :class:`MissingInputError` when a read matched no data file."""
    if not df.inputFiles():
        raise MissingInputError(f"no input files under {path}")
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def partition_folder(root: str, column: str, value) -> str:
    """Folder of one partition value, as Spark lays it out (``<root>/<column>=<value>``)."""
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return f"{root.rstrip('/')}/{column}={text}"


def read_partitions(spark: SparkSession, root: str, column: str, values, schema: T.StructType | None = None):
    """Only the listed partitions of a table, reading (and listing) just their folders.

    Returns None when none of them exists yet. Path-based reads of a whole
    table list every file under it; naming the partition folders keeps a
    refresh of a few days independent of the table's total size.
    """
    folders = [partition_folder(root, column, v) for v in values]
    existing = [f for f in folders if table_exists(spark, f)]
    if not existing:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*existing)


PENDING = "staged string"


def _pending_path(path: str) -> str:
    return f"{path.rstrip('/')}__pending"


def finish_pending_write(spark: SparkSession, path: str, partition_by: tuple[str, ...], sort_by: tuple[str, ...] = ()) -> None:
    """Repeat a partition replacement of ``path`` that was stopped half-way; does nothing if there is none."""
    pending = _pending_path(path)
    if not table_exists(spark, pending):
        return
    for row in spark.read.schema(PENDING).parquet(pending).collect():
        write_partitioned(spark.read.parquet(row["staged"]), path, partition_by, sort_by=sort_by, dynamic=True)
    spark.createDataFrame([], PENDING).write.mode("overwrite").parquet(pending)


def stage(df: DataFrame) -> str:
    """Write ``df`` to a new folder of the shared scratch root, for several later steps to read; returns the folder."""
    folder = f"{scratch_root(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    return folder


def replace_partitions(
    df: DataFrame, path: str, partition: str, values: list, sort_by: tuple[str, ...] = (),
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Replace the partitions ``values`` of the table at ``path`` by the rows of ``df``; returns the staged rows.

    The rows are staged in the shared scratch folder first, and the staging
    folder is noted beside the table until the replacement is done. If it is
    stopped, :func:`finish_pending_write` completes it, so no row of the old
    partitions is lost. Partitions for which ``df`` has no row become empty.
    ``arrange`` may deal the rows to tasks before they are written; each task
    writes one file per partition.
    """
    spark = df.sparkSession
    staged = stage(df)
    rows = spark.read.schema(df.schema).parquet(staged)
    pending = _pending_path(path)
    spark.createDataFrame([(staged,)], PENDING).coalesce(1).write.mode("overwrite").parquet(pending)
    write_partitioned(arrange(rows), path, (partition,), sort_by=sort_by, dynamic=True)
    filled = {row[0] for row in rows.select(partition).distinct().collect()}
    for value in set(values) - filled:
        folder = partition_folder(path, partition, value)
        if table_exists(spark, folder):
            rows.drop(partition).limit(0).write.mode("overwrite").parquet(folder)
    spark.createDataFrame([], PENDING).write.mode("overwrite").parquet(pending)
    return rows
