"""Writing fact, entity and report tables.

Facts and entities are published load by load (:mod:`adspark.sources.versions`).
Reports are plain Parquet tables, overwritten whole. A report computed from the
table it replaces is first materialised with a reliable ``checkpoint()`` in the
session's checkpoint folder, which cuts the lineage to the files about to go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adspark.session import checkpoint_root
from adspark.sources.tables import guarded_scan
from adspark.sources.versions import read_published


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A target table with its declared schema and column order, or None when absent.

    The table may have been published by loads or be plain Parquet.
    """
    df = read_published(spark, path, schema)
    df = guarded_scan(spark, path, schema) if df is None else df
    return None if df is None else df.select(*schema.fieldNames())


def staged(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint folder, independent of its input files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append typed rows, creating the table if absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table with ``df``, staging it first in case it reads the table."""
    writer = staged(df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
