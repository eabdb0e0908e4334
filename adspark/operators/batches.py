"""Extraction batches of a landing table.

A landing table keeps every extraction. Its rows form *batches*: runs of
stamps whose consecutive gaps, cut to whole seconds, are at most
``gap_seconds`` (120 by default). ``run_id`` numbers the batches from 1 in
stamp order over the whole table.

A literal window over every stamp would sort the whole table in one task.
Instead stamps are bucketed by ``floor(micros / width)`` with
``width = (gap_seconds + 1)`` seconds: two stamps in one bucket are less than
``width`` apart, so no split falls inside a bucket. The ordered window then
runs over the bucket summary only, whose size is bounded by the time span
covered (at most 715 buckets a day for the default gap), not by the row count.
The bucket-to-run map is joined back on the bucket number. It is broadcast
explicitly, so the landing rows are never shuffled for it: its size is bounded
by the time span (two longs per bucket, under 12 KB a day of stamps), not by
the row count.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 120
STAMP = "_time_extracted"


def _width(gap_seconds: int) -> int:
    # A gap splits when floor(gap_us / 1e6) > gap_seconds, i.e. gap_us >= width.
    return (gap_seconds + 1) * 1_000_000


def _bucket(us: Column, width: int) -> Column:
    """Floor division in integer arithmetic, exact for any micros value."""
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("bigint")


def bucket_summary(df: DataFrame, ts: str = STAMP, gap_seconds: int = DEFAULT_GAP_SECONDS, feeds: tuple[str, ...] = ()) -> DataFrame:
    """Per stamp bucket: first and last stamp in micros and the row count.

    NULL stamps form one bucket with NULL bounds. ``feeds`` names the column, if
    any, that tells apart feeds which share the table but are extracted on their own.
    """
    us = F.unix_micros(F.col(ts))
    return (
        df.select(us.alias("_us"), *feeds)
        .groupBy(*feeds, _bucket(F.col("_us"), _width(gap_seconds)).alias("bucket"))
        .agg(F.min("_us").alias("lo_us"), F.max("_us").alias("hi_us"), F.count(F.lit(1)).alias("rows"))
    )


def bucket_runs(df: DataFrame, ts: str = STAMP, gap_seconds: int = DEFAULT_GAP_SECONDS, feeds: tuple[str, ...] = ()) -> DataFrame:
    """Map each stamp bucket to its ``run_id``.

    Columns: bucket, lo_us, hi_us, rows, run_id. NULL stamps sort first and
    each counts as a batch start, as an ordered running count over the raw
    rows would; so they share the run id equal to their number, and later
    runs are shifted by it.
    """
    return runs_from_summary(bucket_summary(df, ts, gap_seconds, feeds), gap_seconds, feeds)


def runs_from_summary(summary: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, feeds: tuple[str, ...] = ()) -> DataFrame:
    """Number the batches of a bucket summary; see :func:`bucket_runs`."""
    width = _width(gap_seconds)
    order = Window.partitionBy(*feeds).orderBy(F.col("bucket").asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_hi = F.lag("hi_us").over(order)
    starts = F.when(F.col("bucket").isNull(), F.col("rows")).when(
        prev_hi.isNull() | (F.col("lo_us") - prev_hi >= width), F.lit(1)
    ).otherwise(F.lit(0))
    return summary.withColumn("_starts", starts).withColumn(
        "run_id", F.sum("_starts").over(running).cast("bigint")
    ).drop("_starts")


def assign_batches(
    df: DataFrame,
    ts: str = STAMP,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    runs: DataFrame | None = None,
    name: str = "run_id",
    feeds: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with a column ``name`` giving each row's batch number, per feed where ``feeds`` names one."""
    runs = bucket_runs(df, ts, gap_seconds, feeds) if runs is None else runs
    bucket = _bucket(F.unix_micros(F.col(ts)), _width(gap_seconds))
    keyed = df.withColumn("_bucket", bucket)
    # At most one row per 121 s of the covered time span (64k rows for 90
    # days, 2.6M for ten years), whatever the number of landed rows.
    mapping = F.broadcast(runs.select(F.col("bucket").alias("_bucket"), F.col("run_id").alias(name), *[F.col(f).alias(f"_of_{f}") for f in feeds]))
    same = reduce(and_, [keyed[f].eqNullSafe(mapping[f"_of_{f}"]) for f in feeds], keyed["_bucket"].eqNullSafe(mapping["_bucket"]))
    return keyed.join(mapping, same, "left").drop("_bucket", *[f"_of_{f}" for f in feeds])


def extraction_gaps(
    df: DataFrame, ts: str = STAMP, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Every distinct stamp with the whole seconds since the previous one.

    Columns: the stamp (named ``ts``), ``gap_seconds`` (NULL for the first
    stamp) and ``starts_batch`` (the first stamp, or a gap over
    ``gap_seconds``), the split rule of :func:`bucket_runs`.

    The previous stamp is found in three levels, so no window sorts more than
    one second of distinct stamps, one hour of seconds, or one row per hour
    of the covered span: within its second; else the last stamp of the
    previous non-empty second of its hour; else the last stamp of the
    previous non-empty hour.
    """
    us = F.col("_us")
    stamps = (
        df.select(F.col(ts).alias(ts), F.unix_micros(F.col(ts)).alias("_us"))
        .where(us.isNotNull())
        .distinct()
        .withColumn("_sec", _bucket(us, 1_000_000))
        .withColumn("_hour", _bucket(us, 3_600_000_000))
    )
    seconds = stamps.groupBy("_hour", "_sec").agg(F.max("_us").alias("_sec_hi"))
    hours = seconds.groupBy("_hour").agg(F.max("_sec_hi").alias("_hour_hi"))
    # One row per non-empty hour of the span: 87,600 rows for ten years.
    prev_hour = hours.select("_hour", F.lag("_hour_hi").over(Window.orderBy("_hour")).alias("_prev_hour_hi"))
    prev_second = seconds.join(F.broadcast(prev_hour), "_hour").select(
        "_sec",
        F.coalesce(
            F.lag("_sec_hi").over(Window.partitionBy("_hour").orderBy("_sec")), F.col("_prev_hour_hi")
        ).alias("_prev_sec_hi"),
    )
    prev = F.coalesce(F.lag("_us").over(Window.partitionBy("_sec").orderBy("_us")), F.col("_prev_sec_hi"))
    gap = F.floor((us - prev) / F.lit(1_000_000)).cast("bigint")
    return (
        stamps.join(prev_second, "_sec")
        .select(ts, gap.alias("gap_seconds"))
        .withColumn("starts_batch", F.col("gap_seconds").isNull() | (F.col("gap_seconds") > gap_seconds))
    )


def latest_batch(df: DataFrame, ts: str = STAMP, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every row of the newest batch, found as the stamps at or after its first stamp.

    The first stamp is taken in one pass over the bucket summary: the bucket
    with the highest run id and, within it, the lowest first stamp.
    """
    runs = bucket_runs(df, ts, gap_seconds)
    cutoff = runs.agg(F.max_by("lo_us", F.struct(F.col("run_id"), -F.col("lo_us")))).scalar()
    return df.where(F.unix_micros(F.col(ts)) >= cutoff)
