"""Streaming loads: any split of the landing table into files and triggers ends in the batch result."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from adspark.plans import entities
from adspark.plans.registry import ENTITIES, FACTS
from adspark.sources.sinks import read_target
from adspark.sources.tables import table_path
from adspark.streaming import loads


def split_into_files(spark, source, table, out_dir, parts):
    """Write ``table`` as ``parts`` files cut at stamp quantiles, with rising modification times.

    The cut points fall inside extractions, so batches straddle files.
    """
    df = spark.read.parquet(table_path(source, table))
    cuts = df.select(F.unix_micros("_time_extracted").alias("u")).approxQuantile(
        "u", [i / parts for i in range(1, parts)], 0.0
    )
    bounds = [None, *cuts, None]
    files = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.where(F.unix_micros("_time_extracted") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("_time_extracted") <= bounds[i + 1])
        tmp = os.path.join(out_dir, f"tmp-{i}")
        part.coalesce(1).write.parquet(tmp)
        files.append(glob.glob(os.path.join(tmp, "*.parquet"))[0])
    return files


def land(files, landing, first, last, table):
    os.makedirs(landing, exist_ok=True)
    for i in range(first, last):
        dest = os.path.join(landing, f"{table}-{i:02d}.parquet")
        shutil.copy(files[i], dest)
        os.utime(dest, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def test_files_that_wait_are_loaded_together(spark, scratch):
    """Three made-up files make one load of each fact, and a file that lands later makes the next."""
    schema = "ad_id string, account_id string, date_start string, device_platform string, clicks string, impressions string, spend string, actions string, tenant string, _time_extracted timestamp"
    folder, found = table_path(scratch, "insights_device"), loads.table_files(scratch, "insights_device")
    targets = {name: os.path.join(scratch, name) for name in loads.DEVICE_FACTS}
    for days, done in ((range(1, 4), 1), (range(4, 5), 2)):
        for day in days:
            row = (str(day), "7", f"2026-04-{day:02d}", "mobile", "1", "2", "0.5", None, "t", datetime(2026, 4, day, 12))
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
        assert loads.stream_feed_load(spark, found, targets, os.path.join(scratch, "checkpoint"))
        for path in targets.values():
            assert spark.read.parquet(os.path.join(path, "loads")).select("load").distinct().count() == done
    got = read_target(spark, targets["device_report"], FACTS["device_report"].schema())
    assert sorted(r["ad_id"] for r in got.collect()) == ["1", "2", "3", "4"]


def test_landing_a_trigger_moves_no_rows_between_tasks(spark, scratch):
    """Made-up rows in three partitions land as three files of their epoch."""
    rows = spark.range(0, 30, numPartitions=3)
    assert loads.land(rows, 4, scratch).count() == 30
    assert len(glob.glob(os.path.join(scratch, "rows", "*", "_epoch=4", "*.parquet"))) == 3


def test_late_snapshots_of_one_id_change_the_runs_of_others(spark, scratch):
    """Made-up snapshots: the late one joins two runs, so the other id keeps only its newest version of both."""
    at = lambda s: datetime(2026, 4, 1) + timedelta(seconds=s)
    schema = "account_id string, id string, name string, _time_extracted timestamp"
    first = spark.createDataFrame([("1", "a", "v1", at(0)), ("1", "a", "v2", at(200))], schema)
    late = spark.createDataFrame([("1", "b", "w", at(100))], schema)
    state, target = os.path.join(scratch, "state"), os.path.join(scratch, "target")
    name = "custom_conversions_history"
    for epoch, rows in enumerate((first, late)):
        loads.apply_entity_trigger(rows, epoch, name, target, state)
    got = read_target(spark, target, entities.entity_schema(ENTITIES[name]))
    assert sorted((r["id"], r["name"], r["is_current"]) for r in got.collect()) == [("a", "v2", True), ("b", "w", True)]
