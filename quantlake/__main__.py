"""Command line for the lake jobs.

    python -m quantlake land     --ticks DIR --config DIR --lake URI
    python -m quantlake refresh  --ticks DIR --lake URI [--keep-state] [--chunk-days N]
    python -m quantlake apply    --ticks DIR --lake URI
    python -m quantlake features --snapshots DIR --lake URI
    python -m quantlake register --lake URI

``--ticks`` is a folder of raw batch files (``trades_batch_*.parquet``) or a
single tick table holding ``batch_file`` and ``row_index``; on a batch-file
folder, ``apply`` merges only the files the lake has not seen yet; ``--config`` a
folder of saved watchlist versions; ``--snapshots`` a folder of bar snapshot
files (``bars_5m_*.parquet``) or one table holding ``snapshot_file``. Each command runs in the current Spark
session (``spark-submit`` settings apply) and prints its run report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quantlake import schemas
from quantlake.plans import jobs
from quantlake.session import configure
from quantlake.sources import catalog
from quantlake.sources.lake import Lake
from quantlake.sources.raw_batches import read_raw_batches, read_snapshot_files


def _is_tick_table(spark: SparkSession, path: str) -> bool:
    columns = spark.read.parquet(path).columns
    return "batch_file" in columns and "row_index" in columns


def _ticks(spark: SparkSession, path: str):
    if _is_tick_table(spark, path):
        return spark.read.schema(schemas.TICKS).parquet(path)
    return read_raw_batches(spark, path)


def _snapshots(spark: SparkSession, path: str):
    if "snapshot_file" in spark.read.parquet(path).columns:
        return spark.read.parquet(path)
    return read_snapshot_files(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quantlake", description="Market-data lake jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("land", "refresh", "apply"):
        p = sub.add_parser(name)
        p.add_argument("--ticks", required=True)
        p.add_argument("--lake", required=True)
        if name == "land":
            p.add_argument("--config", required=True)
        if name == "refresh":
            p.add_argument("--keep-state", action=argparse.BooleanOptionalAction, default=True,
                           help="keep what later incremental runs need")
            p.add_argument("--chunk-days", type=int, default=None,
                           help="compute feature windows per time chunk of this many days")
    p = sub.add_parser("features")
    p.add_argument("--snapshots", required=True)
    p.add_argument("--lake", required=True)
    sub.add_parser("register").add_argument("--lake", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"quantlake-{args.command}").getOrCreate())
    lake = Lake(args.lake)
    if args.command == "land":
        config = spark.read.schema(schemas.TICKER_CONFIG).parquet(args.config)
        print(jobs.land_trades(spark, _ticks(spark, args.ticks), config, lake))
    elif args.command == "refresh":
        for report in jobs.refresh_lake(
            spark, _ticks(spark, args.ticks), lake, keep_state=args.keep_state, chunk_days=args.chunk_days
        ):
            print(report)
    elif args.command == "apply":
        if _is_tick_table(spark, args.ticks):
            print(jobs.refresh_incremental(spark, _ticks(spark, args.ticks), lake))
        else:
            print(jobs.apply_new_raw_batches(spark, args.ticks, lake))
    elif args.command == "features":
        print(jobs.build_features_from_snapshots(spark, _snapshots(spark, args.snapshots), lake))
    else:
        catalog.register_lake_tables(spark, lake).show(truncate=False)


if __name__ == "__main__":
    main()
