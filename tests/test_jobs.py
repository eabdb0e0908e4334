"""Recurring jobs that write tables, and report configuration."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from oracle import compare, duck

from adspark.operators.batches import assign_batches
from adspark.plans import entities, facts, jobs, reports
from adspark.plans.registry import ENTITIES, FACTS
from adspark.plans.specs import Conversion, Field, RegexFilter
from adspark.plans.sql import reference_sql
from adspark.sources.sinks import overwrite_table, read_target
from adspark.sources.tables import table_path
from adspark.sources.versions import publish, read_notes


def _split_landing(spark, data_dir, scratch, table):
    """A landing folder holding every batch of ``table`` but the last, and one holding all."""
    full = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.01"), table))
    runs = assign_batches(full)
    last = runs.agg(F.max("run_id")).first()[0]
    early, whole = os.path.join(scratch, "early"), os.path.join(scratch, "whole")
    runs.where(F.col("run_id") < last).drop("run_id").write.parquet(table_path(early, table))
    full.write.parquet(table_path(whole, table))
    return early, whole


def test_replaced_partitions_may_end_up_empty(spark, scratch):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("date", T.DateType())])
    rows = spark.createDataFrame([(1, date(2026, 4, 1)), (2, date(2026, 4, 2)), (3, date(2026, 4, 3))], schema)
    target = os.path.join(scratch, "t")
    publish(rows, target, "date")
    publish(rows.where("n = 2"), target, "date", [date(2026, 4, 1), date(2026, 4, 2)])
    assert sorted(r["n"] for r in read_target(spark, target, schema).collect()) == [2, 3]
    publish(rows.where("n = 0"), target, "date")
    assert read_target(spark, target, schema).count() == 0


def test_a_load_that_stops_halfway_leaves_the_table_as_it_was(spark, scratch):
    rows = spark.range(5).withColumn("date", F.lit(date(2026, 4, 1)))
    target = os.path.join(scratch, "t")
    publish(rows, target, "date", notes=spark.range(1))
    fails = F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="stop"):
        publish(rows.withColumn("id", fails), target, "date", notes=spark.range(9))
    with pytest.raises(Exception, match="stop"):
        publish(rows.limit(1), target, "date", notes=spark.range(9).withColumn("id", fails))
    assert read_target(spark, target, rows.schema).count() == 5 and read_notes(spark, target).count() == 1


def test_history_job_merges_new_runs_and_rebuilds_ids_with_late_snapshots(spark, data_dir, scratch):
    base, table, name = os.path.join(data_dir, "sf0.001"), "creative_snapshots", "creative_history"
    runs = assign_batches(spark.read.parquet(table_path(base, table)), name="_batch")
    last, target = runs.agg(F.max("_batch")).first()[0], os.path.join(scratch, name)
    late = F.col("_batch") == last // 3
    for step, landed in enumerate([~late & (F.col("_batch") < last // 2), ~late & (F.col("_batch") < last - 3), ~late, F.lit(True), F.lit(True)]):
        folder = os.path.join(scratch, str(step))
        runs.where(landed).drop("_batch").write.parquet(table_path(folder, table))
        jobs.run_entity_load(spark, folder, target, name)
    missing, extra = compare(read_target(spark, target, entities.entity_schema(ENTITIES[name])), duck(base), reference_sql(name))
    assert not missing and not extra
    assert spark.read.parquet(os.path.join(target, "loads")).count() == 4


def test_fact_job_is_a_no_op_without_landing_table(spark, scratch):
    assert not jobs.run_fact_load(spark, os.path.join(scratch, "none"), os.path.join(scratch, "t"), "ad_report")
    assert read_target(spark, os.path.join(scratch, "t"), FACTS["ad_report"].schema()) is None


def test_versioned_entity_job_merges_new_runs(spark, data_dir, scratch):
    early, whole = _split_landing(spark, data_dir, scratch, "creative_snapshots")
    spec = ENTITIES["creative_history"]
    target = os.path.join(scratch, "creative_history")
    overwrite_table(entities.load_entity(spark.read.parquet(table_path(early, "creative_snapshots")), spec), target)
    jobs.run_entity_load(spark, whole, target, "creative_history")
    got = read_target(spark, target, entities.entity_schema(spec))
    missing, extra = compare(got, duck(os.path.join(data_dir, "sf0.01")), reference_sql("creative_history"))
    assert not missing and not extra


def test_overwrite_entity_job_upserts(spark, data_dir, scratch):
    target = os.path.join(scratch, "ad_history")
    base = os.path.join(data_dir, "sf0.01")
    jobs.run_entity_load(spark, base, target, "ad_history")
    jobs.run_entity_load(spark, base, target, "ad_history")
    got = read_target(spark, target, entities.entity_schema(ENTITIES["ad_history"]))
    missing, extra = compare(got, duck(base), reference_sql("ad_history"))
    assert not missing and not extra


def test_report_columns_carry_their_descriptions_and_inactive_reports_are_empty(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    path = os.path.join(scratch, "report")
    jobs.run_report(reports.report_ad(spark, base), path)
    written = spark.read.parquet(path)
    assert written.count() > 0
    assert all(f.metadata.get("comment") == f.name for f in written.schema.fields)
    inactive = replace(reports.AD_REPORT_CONFIG, active=False)
    jobs.run_report(reports.report_ad(spark, base, inactive), path)
    empty = spark.read.parquet(path)
    assert empty.count() == 0 and empty.columns == written.columns


def test_unknown_ads_keep_null_names_and_allow_lists_remove_them(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    dims = (Field("ad_id", "string", "ad_id", default=True), Field("campaign_name", "string", "campaign_name", default=True))
    metrics = (
        Field("cost", "double", "sum(cost)", default=True),
        Field("actions_never", "double", "sum(actions_never)", default=True),
    )
    config = replace(
        reports.AD_REPORT_CONFIG,
        dimensions=dims,
        metrics=metrics,
        regexp_filters=(),
        conversions=(Conversion("never_happens", "never"),),
    )
    out = reports.report_ad(spark, base, config)
    assert out.where("campaign_name IS NULL").count() > 0
    assert out.where("actions_never IS NOT NULL").count() == 0
    total = facts.ad_report(spark, base).agg(F.sum("spend")).first()[0]
    assert abs(out.agg(F.sum("cost")).first()[0] - total) < 1e-6
    allowed = reports.report_ad(spark, base, replace(config, account_ids=("101000000001086",)))
    assert allowed.where("campaign_name IS NULL").count() == 0
    excluded = reports.report_ad(spark, base, replace(config, regexp_filters=(RegexFilter("campaign_name", "EU", False),)))
    assert excluded.where("campaign_name IS NULL OR campaign_name LIKE '%EU%'").count() == 0


def test_configured_fractions_are_rounded_to_integers(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    metrics = tuple(Field(n, t, e, default=True) for n, t, e in (("up", "bigint", "max(2.5D)"), ("down", "bigint", "max(-2.5D)"), ("near", "bigint", "max(1.4D)"), ("kept", "bigint", "max(9007199254740993)")))
    config = replace(reports.AD_REPORT_CONFIG, dimensions=(Field("day", "date", "date", default=True),), metrics=metrics, regexp_filters=())
    assert {r[1:] for r in reports.report_ad(spark, base, config).collect()} == {(3, -3, 1, 9007199254740993)}


def test_incremental_report_skips_dates_at_or_before_the_watermark(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    first = reports.report_ad_incremental(spark, base)
    mark = first.agg(F.max("last_data_date")).first()[0]
    target = first.where(F.col("date") < mark)
    again = reports.report_ad_incremental(spark, base, target=target)
    assert again.count() == target.count()
