"""Catalog registration of lake folders, and crawler-style partition discovery.

Tables are external (``USING parquet ... LOCATION``): dropping or
re-registering a table never touches its files. Database folders are placed
under the lake root, never in the process's working directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake import schemas
from quantlake.sources.lake import Lake, table_exists

RAW_DB = "market_raw"
CURATED_DB = "market_curated"


@dataclass(frozen=True)
class TableSpec:
    """One lake table: where it is registered, its schema, partition columns and folder."""

    database: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...]
    location: str

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.name}`"


def lake_tables(lake: Lake, raw_db: str = RAW_DB, curated_db: str = CURATED_DB) -> list[TableSpec]:
    """The three lake tables: landed trades, 5-minute bars and features."""
    return [
        TableSpec(raw_db, "trades", schemas.TRADES, ("day",), lake.raw_trades),
        TableSpec(curated_db, "bars_5m", schemas.BARS, ("day",), lake.bars),
        TableSpec(curated_db, "ml_features_5m", schemas.FEATURES, ("day",), lake.features),
    ]


def _ddl_columns(spec: TableSpec) -> str:
    # Partition columns go last in a partitioned data source table.
    ordered = [f for f in spec.schema.fields if f.name not in spec.partition_by] + [
        spec.schema[c] for c in spec.partition_by
    ]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)


def _location_of(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _same_location(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return a is not None and norm(a) == norm(b)


def register_table(spark: SparkSession, spec: TableSpec, replace: bool = False) -> None:
    """Create the external table over its folder if absent, then register its partitions.

    A table of the same name over another folder is an error, or with
    ``replace`` is re-pointed to this one; its files stay.
    """
    has_data = table_exists(spark, spec.location)
    if spark.catalog.tableExists(f"{spec.database}.{spec.name}"):
        if _same_location(_location_of(spark, spec.qualified), spec.location):
            if has_data:
                spark.sql(f"ALTER TABLE {spec.qualified} RECOVER PARTITIONS")
            return
        if not replace:
            raise ValueError(f"table {spec.qualified} exists over another folder; pass replace=True to re-point it")
        spark.sql(f"DROP TABLE {spec.qualified}")
    parts = ", ".join(f"`{c}`" for c in spec.partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {spec.qualified} ({_ddl_columns(spec)}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{spec.location}'"
    )
    if has_data:
        spark.sql(f"ALTER TABLE {spec.qualified} RECOVER PARTITIONS")


def create_database(spark: SparkSession, name: str, lake: Lake) -> None:
    """Create ``name`` if absent, with its folder under the lake root."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{lake.path('catalog', name + '.db')}'")


def register_lake_tables(spark: SparkSession, lake: Lake, raw_db: str = RAW_DB, curated_db: str = CURATED_DB, replace: bool = False) -> DataFrame:
    """Register the lake's three tables and the declared-shape trades view.

    Returns one row per table: database, table_name, n_columns (partition
    columns included) and n_rows read back through the catalog by name.
    """
    for db in (raw_db, curated_db):
        create_database(spark, db, lake)
    specs = lake_tables(lake, raw_db, curated_db)
    for spec in specs:
        register_table(spark, spec, replace)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{raw_db}`.`trades_ddl` AS "
        f"SELECT symbol, event_time AS trade_time, price, CAST(size AS DOUBLE) AS size FROM `{raw_db}`.`trades`"
    )
    parts = []
    for spec in specs:
        table = spark.table(f"{spec.database}.{spec.name}")
        parts.append(
            table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(spec.database).alias("database"),
                F.lit(spec.name).alias("table_name"),
                F.lit(len(table.columns)).cast("long").alias("n_columns"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discover_partitions(spark: SparkSession, folders: dict[str, str], database: str, lake: Lake) -> DataFrame:
    """Crawl folders: infer each one's schema and partitions, register it as a table in
    ``database`` with its partitions, and report rows per ``day`` partition.

    Partition values are inferred, with ``day`` kept as a date; days with no
    rows have no folder and so no row.
    """
    create_database(spark, database, lake)
    parts = []
    for name, folder in folders.items():
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet")
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        table = spark.table(f"{database}.{name}")
        parts.append(
            table.groupBy(F.col("day").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "day", "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
