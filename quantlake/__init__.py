"""quantlake: a PySpark engine for market tick data.

Raw trade records are landed in a partitioned Parquet lake, aggregated into
OHLCV bars, turned into rolling features and next-bar labels for model
training, and summarised by reporting and data-quality queries. Everything is
expressed as lazy DataFrame operations that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
