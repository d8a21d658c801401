"""Access to the landed Parquet tables: one ``<name>.parquet`` per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table.  Later projections and filters are pushed into the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Collapse exact copies of rows that are known to be equal whenever ``key`` is equal.

    Grouping on the key alone is cheaper than hashing every column, and the aggregate is
    partial (map-side), so copies in one partition never cross the network twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
