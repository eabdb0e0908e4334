"""Reading landing and target tables.

Tables live as Parquet under a base directory, one ``<name>.parquet`` path
each. A missing landing table makes a load a no-op rather than an error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def guarded_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when it does not exist."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_landing(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    return guarded_scan(spark, table_path(base, name))


def ensure_columns(df: DataFrame, columns: dict[str, str] | list[tuple[str, str]]) -> DataFrame:
    """Add each absent column as a typed NULL; present columns are untouched."""
    items = columns.items() if isinstance(columns, dict) else columns
    present = set(df.columns)
    missing = {name: F.lit(None).cast(t) for name, t in items if name not in present}
    return df.withColumns(missing) if missing else df


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
