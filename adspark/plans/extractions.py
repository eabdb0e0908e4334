"""Description of the extraction batches of a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import lenient_date
from adspark.operators.batches import assign_batches, bucket_runs, extraction_gaps
from adspark.sources.tables import empty, read_landing

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("first_extracted", T.TimestampType()),
        T.StructField("last_extracted", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("min_date", T.DateType()),
        T.StructField("max_date", T.DateType()),
        T.StructField("account_count", T.LongType()),
    ]
)


def describe_batches(landing: DataFrame) -> DataFrame:
    """One row per batch: run id, stamp span, rows, date span and distinct accounts.

    Stamp bounds and row counts come from the bucket summary; the date span
    and account count from one aggregation of the rows by ``run_id``.
    """
    runs = bucket_runs(landing)
    rows = assign_batches(landing.select("_time_extracted", "date_start", "account_id"), runs=runs)
    per_run = rows.groupBy("run_id").agg(
        F.min("_time_extracted").alias("first_extracted"),
        F.max("_time_extracted").alias("last_extracted"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(lenient_date("date_start")).alias("min_date"),
        F.max(lenient_date("date_start")).alias("max_date"),
        F.count_distinct("account_id").alias("account_count"),
    )
    return per_run.select(*BATCH_SCHEMA.fieldNames()).orderBy("run_id")


def extraction_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every extraction batch of the ad insights landing table."""
    landing = read_landing(spark, base, "insights_ad")
    return empty(spark, BATCH_SCHEMA) if landing is None else describe_batches(landing)


GAP_SCHEMA = T.StructType(
    [
        T.StructField("_time_extracted", T.TimestampType()),
        T.StructField("gap_seconds", T.LongType()),
        T.StructField("starts_batch", T.BooleanType()),
    ]
)


def extraction_gaps_query(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct stamp of the ad insights landing table with its gap to the previous one.

    An audit of the batch split: ``starts_batch`` marks the stamps where
    :func:`extraction_batches` opens a new batch.
    """
    landing = read_landing(spark, base, "insights_ad")
    return empty(spark, GAP_SCHEMA) if landing is None else extraction_gaps(landing)
