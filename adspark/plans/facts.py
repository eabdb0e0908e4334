"""Fact loads: insights landing rows to typed metric, action and pair facts.

Every fact load runs the same plan:

1. number the extraction batches of the landing table (``run_id``);
2. type the batch rows: strict date, lenient metrics, the account id the
   batch scope compares;
3. apply the batches to the target by date-range replacement;
4. shape the rows (metrics, exploded actions or pairs), hash the grain into
   ``_row_id`` and project the spec's columns.

``load_fact`` replays every batch in order onto an empty target, which is
the state a recurring load reaches, using the closed form in
:mod:`adspark.operators.replace`. Replacement is decided on the unexploded
batch rows, before any explode, so a restated row whose actions are now
empty still clears older action rows and the explode only runs on rows
that survive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import fail_if, parse_date, required, row_hash, to_double, to_long
from adspark.operators.batches import assign_batches
from adspark.operators.explode import explode_actions, explode_pairs
from adspark.operators.replace import batch_scope, replay_survivors, rows_in_scope
from adspark.plans.registry import FACTS
from adspark.plans.specs import ACTION_COLUMNS, OPTIONAL_SOURCE_COLUMNS, FactSpec
from adspark.sources.tables import empty, ensure_columns, read_landing

LONG_METRICS = ("clicks", "impressions", "reach")
DOUBLE_METRICS = ("spend", "frequency")
DERIVED = {"date", "_row_id", "_synced", "_loaded_at", "run_id", "conversion_type", "conversion_count", "conversion_value"} | set(ACTION_COLUMNS)
SCOPE_ACCOUNT = "_scope_account"


def landing_columns(spec: FactSpec) -> list[str]:
    """Landing columns a spec reads besides the stamp and ``date_start``."""
    names = [c for c in spec.columns if c not in DERIVED]
    names += [c for c in spec.hash_fields if c not in DERIVED and c not in names]
    if "account_id" not in names:
        names.append("account_id")
    if spec.source_column and spec.source_column not in names:
        names.append(spec.source_column)
    return names


def read_feed(spark: SparkSession, base: str, spec: FactSpec) -> DataFrame | None:
    """The landed rows of the spec's feed, or None when its landing table is missing."""
    landing = read_landing(spark, base, spec.landing)
    return None if landing is None else feed_rows(landing, spec)


def feed_rows(landing: DataFrame, spec: FactSpec) -> DataFrame:
    """The rows of the spec's feed in its landing table, which several feeds may share."""
    if spec.feed is None:
        return landing
    return landing.where(F.col("breakdown") == spec.feed).withColumnRenamed("breakdown_value", spec.feed_column)


def invalid(spec: FactSpec) -> Column:
    """Whether a batch row breaks the spec: a required value is missing, or a pair has no colon."""
    missing = [_value(c, spec, F.current_timestamp()).isNull() for c in spec.required if c != "date"]
    if "date" in spec.required:
        missing.append(F.col("date_start").isNull())
    if spec.shape == "pairs":
        missing.append(F.coalesce(F.exists(F.split(spec.source_column, ",", -1), lambda p: ~p.contains(":")), F.lit(False)))
    return reduce(or_, missing, F.lit(False))


def batch_rows(landing: DataFrame, spec: FactSpec, runs: DataFrame | None = None, checked: list[FactSpec] | None = None, run: str | None = None) -> DataFrame:
    """Landing rows with ``run_id``, the parsed ``date`` and the scope account.

    A row that breaks the spec, or any of ``checked``, fails the load, also
    when a later batch replaces it. ``run`` names a column that already numbers the batches.
    """
    optional = {c: "string" for c in (*OPTIONAL_SOURCE_COLUMNS, *landing_columns(spec))}
    df = ensure_columns(landing, optional)
    df = assign_batches(df, runs=runs) if run is None else df.withColumnRenamed(run, "run_id")
    scope = F.col("account_id") if spec.scope_as_text else to_long("account_id")
    date = parse_date("date_start")
    for s in checked or [spec]:
        date = fail_if(invalid(s), date, f"{s.name}: a required value is NULL or a pair has no ':'")
    return df.withColumn("date", date).withColumn(SCOPE_ACCOUNT, scope)


def _value(name: str, spec: FactSpec, loaded_at: Column) -> Column:
    if name == "account_id":
        c = to_long("account_id") if spec.account_type == "bigint" else F.col("account_id")
    elif name in LONG_METRICS:
        c = to_long(name)
    elif name in DOUBLE_METRICS:
        c = to_double(name)
    elif name == "_synced":
        c = F.col("_time_extracted")
    elif name == "_loaded_at":
        c = loaded_at
    elif name == "_row_id":
        texts = [F.col("date").cast("string") if f == "date" else F.col(f) for f in spec.hash_fields]
        c = row_hash(*texts)
    else:
        c = F.col(name)
    return c


def _column(name: str, spec: FactSpec, loaded_at: Column) -> Column:
    c = _value(name, spec, loaded_at)
    if name in spec.required:
        c = required(c, f"{spec.name}.{name}")
    return c.alias(name)


def shape(rows: DataFrame, spec: FactSpec, loaded_at: Column | None = None) -> DataFrame:
    """Turn surviving batch rows into the spec's output rows and columns."""
    loaded_at = F.current_timestamp() if loaded_at is None else loaded_at
    if spec.shape == "actions":
        rows = explode_actions(rows, spec.source_column)
    elif spec.shape == "pairs":
        value_name = next(c for c in spec.columns if c in ("conversion_count", "conversion_value"))
        value_type = "bigint" if value_name == "conversion_count" else "double"
        rows = explode_pairs(rows, spec.source_column, value_name, value_type)
    return rows.select(*[_column(c, spec, loaded_at) for c in spec.columns])


def load_fact(landing: DataFrame, spec: FactSpec, loaded_at: Column | None = None) -> DataFrame:
    """Target state after applying every batch of ``landing`` in order to an empty target."""
    rows = batch_rows(landing, spec)
    kept = replay_survivors(rows, SCOPE_ACCOUNT, "date", "run_id")
    return shape(kept, spec, loaded_at)


def replayed_rows(landing: DataFrame, specs: list[FactSpec]) -> DataFrame:
    """Batch rows that survive the replay, with every landing column ``specs`` read.

    The facts of one feed share their landing table and their replacement
    (decided on the unexploded rows), so one replay serves them all; each
    fact is then ``shape(rows, spec)``.
    """
    optional = {c: "string" for spec in specs for c in (*OPTIONAL_SOURCE_COLUMNS, *landing_columns(spec))}
    rows = batch_rows(ensure_columns(landing, optional), specs[0], checked=specs)
    return replay_survivors(rows, SCOPE_ACCOUNT, "date", "run_id")


def replayed_feeds(landing: DataFrame, specs: list[FactSpec]) -> DataFrame:
    """As :func:`replayed_rows` for a landing table that several feeds share, all in one replay.

    Every feed has batches and scopes of its own, so its name goes with both into
    the keys. A fact is then ``shape(feed_rows(rows, spec), spec)``.
    """
    own = {s.feed_column for s in specs}
    optional = {c: "string" for s in specs for c in (*OPTIONAL_SOURCE_COLUMNS, *landing_columns(s)) if c not in own}
    landing = ensure_columns(landing, optional)
    rows = batch_rows(assign_batches(landing, name="_run", feeds=("breakdown",)), specs[0], checked=specs, run="_run")
    account = F.when(F.col(SCOPE_ACCOUNT).isNotNull(), F.struct("breakdown", SCOPE_ACCOUNT))
    rows = rows.withColumns({SCOPE_ACCOUNT: account, "run_id": F.struct("breakdown", "run_id")})
    kept = replay_survivors(rows, SCOPE_ACCOUNT, "date", "run_id")
    return kept.withColumn("run_id", F.col("run_id.run_id")).drop(*own)


def typed(spec: FactSpec, names: list[str]) -> list[Column]:
    """The spec's typed output columns ``names``, computed from batch rows."""
    return [_column(n, spec, F.current_timestamp()) for n in names]


def newest_batch_changes(landing: DataFrame, spec: FactSpec) -> DataFrame:
    """What applying the newest batch to the state left by all earlier ones does.

    Rows of the earlier state inside the newest batch's scope come out with
    ``change = 'replaced'``, the newest batch's rows with ``'inserted'``;
    the columns are the spec's without the load clock. The earlier state is
    the closed-form replay of the earlier batches and the scope is one row
    per account of the newest batch, so this is one pass over the landing
    rows plus a semi-join on the account.
    """
    rows = batch_rows(landing, spec)
    last = rows.agg(F.max("run_id")).scalar()
    newest = rows.where(F.col("run_id") == last)
    before = replay_survivors(rows.where(F.col("run_id") < last), SCOPE_ACCOUNT, "date", "run_id")
    replaced = rows_in_scope(before, batch_scope(newest, SCOPE_ACCOUNT, "date"), SCOPE_ACCOUNT)
    columns = [c for c in spec.columns if c != "_loaded_at"]
    return (
        shape(replaced, spec).select(*columns, F.lit("replaced").alias("change"))
        .unionByName(shape(newest, spec).select(*columns, F.lit("inserted").alias("change")))
    )

def fact_query(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load fact ``name`` from its landing table under ``base``; empty if the table is missing."""
    spec = FACTS[name]
    landing = read_feed(spark, base, spec)
    if landing is None:
        return empty(spark, spec.schema())
    return load_fact(landing, spec)


def ad_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics, typed, after replaying every extraction batch."""
    return fact_query(spark, base, "ad_report")


def ad_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """One row per action type and ad-day: counts of each action."""
    return fact_query(spark, base, "ad_report_actions")


def ad_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """One row per action type and ad-day: money value of each action."""
    return fact_query(spark, base, "ad_report_action_values")


def ad_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """One row per conversion type and ad-day: conversion counts."""
    return fact_query(spark, base, "ad_report_conversions")


def ad_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """One row per conversion type and ad-day: conversion values."""
    return fact_query(spark, base, "ad_report_conversion_values")


def device_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics by device platform."""
    return fact_query(spark, base, "device_report")


def device_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Actions per ad, day and device platform."""
    return fact_query(spark, base, "device_report_actions")


def device_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Action values per ad, day and device platform."""
    return fact_query(spark, base, "device_report_action_values")


def device_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Conversions per ad, day and device platform."""
    return fact_query(spark, base, "device_report_conversions")


def device_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Conversion values per ad, day and device platform."""
    return fact_query(spark, base, "device_report_conversion_values")


def region_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics by region; account ids stay text."""
    return fact_query(spark, base, "region_report")


def region_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Actions per ad, day and region."""
    return fact_query(spark, base, "region_report_actions")


def region_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Action values per ad, day and region."""
    return fact_query(spark, base, "region_report_action_values")


def region_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Conversion counts per ad, day and region, split from ``type:n`` pairs."""
    return fact_query(spark, base, "region_report_conversions")


def region_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Conversion values per ad, day and region, split from ``type:n`` pairs."""
    return fact_query(spark, base, "region_report_conversion_values")


def monthly_campaign_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly campaign metrics with reach and frequency as sent."""
    return fact_query(spark, base, "monthly_campaign_report")


def monthly_campaign_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Actions per campaign and month."""
    return fact_query(spark, base, "monthly_campaign_report_actions")


def monthly_campaign_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Action values per campaign and month."""
    return fact_query(spark, base, "monthly_campaign_report_action_values")


def daily_publisher_platform_account_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily account metrics by publisher platform."""
    return fact_query(spark, base, "daily_publisher_platform_account_report")


def daily_publisher_platform_account_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Actions per account, day and publisher platform."""
    return fact_query(spark, base, "daily_publisher_platform_account_report_actions")


def latest_batch_load(spark: SparkSession, base: str) -> DataFrame:
    """Rows the newest ad insights batch replaces in, and inserts into, the ad fact."""
    spec = FACTS["ad_report"]
    landing = read_landing(spark, base, spec.landing)
    if landing is None:
        fields = [f for f in spec.schema().fields if f.name != "_loaded_at"]
        return empty(spark, T.StructType([*fields, T.StructField("change", T.StringType())]))
    return newest_batch_changes(landing, spec)
