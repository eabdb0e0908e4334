"""Tables and reliable intermediate results shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.session import checkpoint_root, scratch_dir
from adspark.sources.tables import table_path


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def without_clashes(df: DataFrame, *taken: str) -> DataFrame:
    """``df`` with columns renamed that bear a name in ``taken``; ``toDF`` with its own column names turns them back."""
    return df.toDF(*(f"{c}__given" if c.lower() in taken else c for c in df.columns))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` written to a new folder of the shared checkpoint folder and read back, and that folder's path."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`written` has made in this run, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
