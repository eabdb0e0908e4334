"""The building blocks of the loads and reports, each run alone over whole tables.

Every load and report composes these steps; run one at a time they let a
data team inspect an intermediate result over the real landing tables: how
rows fall into extraction batches, what a batch's scope is, how every landed
row types and explodes before any replacement, and the stats, pivots and
joins a report is built from. Each function takes ``(spark, base)`` like the
loads and returns a DataFrame; a missing landing table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import name_piece
from adspark.operators.batches import assign_batches, latest_batch
from adspark.operators.replace import batch_scope
from adspark.plans import entities, facts, reports
from adspark.plans.facts import SCOPE_ACCOUNT
from adspark.plans.registry import FACTS
from adspark.session import scratch_dir
from adspark.sources.sinks import append_rows, overwrite_table, read_target
from adspark.sources.tables import empty, read_landing

BATCH_ROW_COLUMNS = ["_time_extracted", "ad_id", "date_start", "account_id"]
BATCH_ROW_SCHEMA = T.StructType(
    [
        T.StructField("_time_extracted", T.TimestampType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("date_start", T.StringType()),
        T.StructField("account_id", T.StringType()),
    ]
)


def _ad_landing(spark: SparkSession, base: str) -> DataFrame | None:
    return read_landing(spark, base, "insights_ad")


def assign_batches_query(spark: SparkSession, base: str) -> DataFrame:
    """Every ad insights landing row with the number of its extraction batch."""
    landing = _ad_landing(spark, base)
    if landing is None:
        return empty(spark, T.StructType([*BATCH_ROW_SCHEMA.fields, T.StructField("run_id", T.LongType())]))
    return assign_batches(landing.select(*BATCH_ROW_COLUMNS))


def latest_batch_query(spark: SparkSession, base: str) -> DataFrame:
    """The ad insights landing rows of the newest extraction batch, the input of a recurring load."""
    landing = _ad_landing(spark, base)
    if landing is None:
        return empty(spark, BATCH_ROW_SCHEMA)
    return latest_batch(landing.select(*BATCH_ROW_COLUMNS))


def batch_scope_query(spark: SparkSession, base: str) -> DataFrame:
    """Per ad insights batch: each account it restates and the batch's date range.

    Columns run_id, account_id (typed as the fact's), lo, hi. A load of the
    batch replaces exactly the fact rows of these accounts dated in [lo, hi].
    """
    spec = FACTS["ad_report"]
    landing = _ad_landing(spark, base)
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("lo", T.DateType()),
            T.StructField("hi", T.DateType()),
        ]
    )
    if landing is None:
        return empty(spark, schema)
    scope = batch_scope(facts.batch_rows(landing, spec), SCOPE_ACCOUNT, "date", "run_id")
    return scope.select("run_id", F.col(SCOPE_ACCOUNT).alias("account_id"), "lo", "hi")


def _every_landed_row(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Fact ``name`` shaped from every landed row, before any replacement."""
    spec = FACTS[name]
    columns = [c for c in spec.columns if c != "_loaded_at"]
    landing = read_landing(spark, base, spec.landing)
    if landing is None:
        return empty(spark, T.StructType([f for f in spec.schema().fields if f.name in columns]))
    return facts.shape(facts.batch_rows(landing, spec), spec).select(*columns)


def typed_projection_query(spark: SparkSession, base: str) -> DataFrame:
    """Every landed ad insights row typed as the ad fact, with its batch number."""
    return _every_landed_row(spark, base, "ad_report")


def explode_actions_query(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per action element of every landed ad insights row."""
    return _every_landed_row(spark, base, "ad_report_actions")


def explode_pairs_query(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per ``type:count`` conversion pair of every landed region insights row."""
    return _every_landed_row(spark, base, "region_report_conversions")


def ad_stats_query(spark: SparkSession, base: str) -> DataFrame:
    """Cost, clicks and impressions per ad and day of the ad fact, as the ad report sums them."""
    return reports.ad_stats(facts.ad_report(spark, base))


def campaign_stats_query(spark: SparkSession, base: str) -> DataFrame:
    """Campaign-month sums of the monthly campaign fact, as the monthly report takes them."""
    return reports.campaign_stats(facts.monthly_campaign_report(spark, base))


def pivot_actions_query(spark: SparkSession, base: str) -> DataFrame:
    """Link-click and purchase action counts per ad and day, one column each."""
    conversions = reports.MONTHLY_CAMPAIGN_CONFIG.conversions
    return reports.pivot_actions(facts.ad_report_actions(spark, base), ["ad_id", "date"], conversions, "actions")


def join_hierarchy_query(spark: SparkSession, base: str) -> DataFrame:
    """Ad-day stats with the ad, ad set, campaign and account they belong to."""
    return reports.join_hierarchy(
        reports.ad_stats(facts.ad_report(spark, base)),
        entities.ad_history(spark, base),
        entities.ad_set_history(spark, base),
        entities.campaign_history(spark, base),
        entities.account_history(spark, base),
    )


def join_creative_images_query(spark: SparkSession, base: str) -> DataFrame:
    """Each current creative with the permalink and thumbnail of the newest image of its hash."""
    creatives = entities.creative_history(spark, base).where("is_current")
    joined = reports.join_creative_images(creatives, entities.ad_image_history(spark, base))
    return joined.select("id", "image_hash", "image_permalink_url", "image_url_128")


def name_taxonomy_query(spark: SparkSession, base: str) -> DataFrame:
    """Each campaign's name split into the five taxonomy pieces the ad report exposes."""
    delimiter = reports.AD_REPORT_CONFIG.campaign_delimiter
    campaigns = entities.campaign_history(spark, base)
    pieces = [name_piece("name", delimiter, i).alias(f"campaign_pos_{i}") for i in range(1, reports.TAXONOMY_DEPTH + 1)]
    return campaigns.select("id", "name", *pieces)


def rows_in_scope_query(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the ad fact left by the earlier batches that the newest batch's scope covers.

    These are the rows a recurring load of the newest batch deletes before
    inserting the batch.
    """
    changes = facts.latest_batch_load(spark, base)
    return changes.where(F.col("change") == "replaced").drop("change")


def join_campaign_account_query(spark: SparkSession, base: str) -> DataFrame:
    """Campaign-month sums with the campaign and account names, as the monthly report joins them."""
    return reports.join_campaign_account(
        reports.campaign_stats(facts.monthly_campaign_report(spark, base)),
        entities.campaign_history(spark, base),
        entities.account_history(spark, base),
    )


def current_rows_query(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every creative in the versioned creative history."""
    return entities.creative_history(spark, base).where("is_current")


def append_rows_query(spark: SparkSession, base: str) -> DataFrame:
    """Every landed ad insights row, typed, appended to a new date-partitioned table and read back.

    The table is created by the append in a new folder under the session's
    checkpoint folder; reading it back with the declared schema restores the
    partition column's type.
    """
    rows = typed_projection_query(spark, base)
    target = f"{scratch_dir(spark, 'append-ad-rows')}/typed_ad_rows"
    append_rows(rows, target, partition_by=["date"])
    out = read_target(spark, target, rows.schema)
    return empty(spark, rows.schema) if out is None else out


def replace_table_query(spark: SparkSession, base: str) -> DataFrame:
    """The ad report written as a table, with its column descriptions, and read back."""
    report = reports.report_ad(spark, base)
    target = f"{scratch_dir(spark, 'replace-report')}/ad_report"
    overwrite_table(report, target)
    out = read_target(spark, target, report.schema)
    return empty(spark, report.schema) if out is None else out
