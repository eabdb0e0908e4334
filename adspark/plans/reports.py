"""Configurable reports: facts joined to the entity hierarchy, pivoted and grouped.

The plan keeps the shape that prevents fan-out: facts are reduced to one row
per (entity, date) and action facts to one pivoted row per (entity, date)
before any join; entity tables hold one row per id, so every left join
keeps the row count. Columns a configuration never references do not cost
a join: creative, image and freshness inputs are joined only when a
selected field or filter uses them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import concat_hash, iso_date_part, local_datetime, name_piece, post_url
from adspark.operators.explode import element_total
from adspark.operators.latest import latest_per_key
from adspark.operators.merge import merge_upsert
from adspark.plans import entities, facts
from adspark.plans.creatives import creative_utm
from adspark.plans.registry import ENTITIES, FACTS
from adspark.plans.specs import Conversion, Field, RegexFilter, ReportConfig
from adspark.session import scratch_dir
from adspark.sources.tables import empty, ensure_columns, read_landing
from adspark.sources.versions import publish, read_published

TAXONOMY_DEPTH = 5
EPOCH = "1970-01-01"
STORED_REPORT = (
    "date date, ad_id string, ad_name string, ad_set_id string, ad_set_name string, campaign_id string, campaign_name string, "
    "account_id string, account_name string, creative_id string, image_url string, campaign_start_date date, "
    "campaign_end_date date, cost double, clicks long, impressions long, conversions double, last_synced_at timestamp, "
    "last_data_date date, _row_id string"
)


# Aggregations and pivots.

def pivot_actions(long: DataFrame, keys: list[str], conversions: tuple[Conversion, ...], prefix: str) -> DataFrame:
    """``sum(value)`` per configured action type, one column ``<prefix>_<output>`` each.

    An event that never occurs for a key is NULL, not 0. Rows of other
    types are dropped before the shuffle.
    """
    events = [c.event_name for c in conversions]
    wanted = long.where(F.col("action_type").isin(events))
    return wanted.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("action_type") == c.event_name, F.col("value"))).alias(f"{prefix}_{c.output_name}")
            for c in conversions
        ]
    )


def join_pivots(stats: DataFrame, pivots: list[DataFrame], keys: list[str]) -> DataFrame:
    for p in pivots:
        stats = stats.join(p, keys, "left")
    return stats


def filter_accounts(df: DataFrame, account_ids: tuple[str, ...]) -> DataFrame:
    """Account allow-list compared as text; an empty list keeps every row."""
    if not account_ids:
        return df
    return df.where(F.col("account_id").cast("string").isin(list(account_ids)))


def filter_regex(df: DataFrame, rules: tuple[RegexFilter, ...]) -> DataFrame:
    """AND of ``dimension contains pattern == result``; a NULL dimension fails every rule."""
    for r in rules:
        df = df.where(F.expr(r.dimension).rlike(r.pattern) == F.lit(r.result))
    return df


def _field_column(f: Field, of: Callable[[Column], DataFrame]) -> Column:
    """The field's typed value; ``of`` selects a column, which tells its own type. Fractions are rounded to integers, not cut."""
    value = F.expr(f.expression)
    if f.type == "bigint" and isinstance(of(value).schema[0].dataType, T.FractionalType):
        value = F.round(value)
    return value.cast(f.type).alias(f.name, metadata={"comment": f.description or f.name})


def configured_rollup(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Group by every selected dimension and evaluate every selected metric."""
    dims = config.selected(config.dimensions)
    metrics = config.selected(config.metrics)
    out = df.groupBy(*[_field_column(d, df.select) for d in dims]).agg(*[_field_column(m, df.agg) for m in metrics])
    if not (config.active and config.model_active):
        out = out.limit(0)
    return out


def references(config: ReportConfig, names: tuple[str, ...]) -> bool:
    """Whether any selected field or filter mentions one of ``names``."""
    texts = [f.expression for f in config.selected(config.dimensions) + config.selected(config.metrics)]
    texts += [r.dimension for r in config.regexp_filters]
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, names)) + r")\b")
    return any(pattern.search(t) for t in texts)


# Entity hierarchy.

def _key(c: str) -> Column:
    return F.col(c).cast("string")


def ad_dimension(ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per ad with its ad set, campaign and account, joined by ids compared as text.

    Each parent id comes from the joined entity, so a missing link blanks
    everything above it. The chain runs over the entity tables alone, which
    are far smaller than the facts, so a fact is joined to it only once.
    """
    a = ads.select(
        _key("id").alias("_ad"), F.col("name").alias("ad_name"), _key("ad_set_id").alias("_ad_set"), "creative_id"
    )
    s = ad_sets.select(
        _key("id").alias("ad_set_id"), F.col("name").alias("ad_set_name"), _key("campaign_id").alias("_campaign")
    )
    c = campaigns.select(
        _key("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        _key("account_id").alias("_account"),
        *[x for x in ("start_time", "stop_time") if x in campaigns.columns],
    )
    acc = accounts.select(F.col("account_id"), _key("account_id").alias("_acct_key"), F.col("name").alias("account_name"))
    dim = a.join(s, a["_ad_set"] == s["ad_set_id"], "left").drop("_ad_set")
    dim = dim.join(c, dim["_campaign"] == c["campaign_id"], "left").drop("_campaign")
    return dim.join(acc, dim["_account"] == acc["_acct_key"], "left").drop("_account", "_acct_key")


def join_hierarchy(
    stats: DataFrame, ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Left join of ad-keyed stats to the ad dimension; unknown ads keep NULL names."""
    dim = ad_dimension(ads, ad_sets, campaigns, accounts)
    return stats.join(dim, stats["ad_id"] == dim["_ad"], "left").drop("_ad")


def join_campaign_account(stats: DataFrame, campaigns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Campaign and account names for a campaign-grain fact; ids stay the fact's."""
    c = campaigns.select(_key("id").alias("_c"), F.col("name").alias("campaign_name"), _key("account_id").alias("_ca"))
    acc = accounts.select(_key("account_id").alias("_a"), F.col("name").alias("account_name"))
    out = stats.join(c, stats["campaign_id"] == c["_c"], "left").drop("_c")
    return out.join(acc, out["_ca"] == acc["_a"], "left").drop("_ca", "_a")


def join_creative_images(creatives: DataFrame, images: DataFrame, newest_by: str = "effective_from") -> DataFrame:
    """Newest image per hash (the part of its id after ``:``) joined to each creative.

    NULL never matches NULL: the creative side defaults to '' and the image
    side to '999'.
    """
    img = images.withColumn("_hash", F.try_element_at(F.split("id", ":", -1), F.lit(2)))
    newest = latest_per_key(img, ["_hash"], [F.col(newest_by).desc(), F.col("_row_id").desc()])
    right = newest.select(
        F.coalesce(F.col("_hash"), F.lit("999")).alias("_h"),
        F.col("permalink_url").alias("image_permalink_url"),
        F.col("url_128").alias("image_url_128"),
    )
    left = creatives.withColumn("_ih", F.coalesce(F.col("image_hash"), F.lit("")))
    return left.join(right, left["_ih"] == right["_h"], "left").drop("_ih", "_h")


# The ad report.

def _f(name: str, type_: str, expression: str | None = None, default: bool = True) -> Field:
    return Field(name, type_, expression or name, default=default)


AD_REPORT_CONFIG = ReportConfig(
    dimensions=(
        _f("date", "date"),
        _f("account_id", "bigint"),
        _f("account_name", "string"),
        _f("campaign_name", "string"),
        _f("campaign_pos_1", "string"),
        _f("campaign_pos_2", "string"),
        _f("ad_set_pos_1", "string"),
    ),
    metrics=(
        _f("cost", "double", "sum(cost)"),
        _f("clicks", "bigint", "sum(clicks)"),
        _f("impressions", "bigint", "sum(impressions)"),
        _f("actions_purchase", "double", "sum(actions_purchase)"),
        _f("action_values_purchase", "double", "sum(action_values_purchase)"),
    ),
    regexp_filters=(RegexFilter("campaign_name", "Awareness", False),),
    conversions=(Conversion("purchase", "purchase"),),
)

#: One row per ad and day with the creative it shows, its image and what it led to.
CREATIVE_REPORT_CONFIG = ReportConfig(
    dimensions=(
        _f("date", "date"),
        _f("ad_id", "string"),
        *[_f(name, "string") for name in ("ad_name", "ad_set_name", "campaign_name", "account_name")],
        _f("campaign_start_date", "date"),
        _f("campaign_end_date", "date"),
        *[_f(name, "string") for name in ("creative_id", "post_id", "post_body", "image_permalink_url", "utm_campaign")],
        _f("has_actions", "boolean"),
        _f("has_action_values", "boolean"),
    ),
    metrics=(
        _f("cost", "double", "sum(cost)"),
        _f("clicks", "bigint", "sum(clicks)"),
        _f("impressions", "bigint", "sum(impressions)"),
        _f("actions_link_click", "double", "sum(actions_link_click)"),
        _f("action_values_purchase", "double", "sum(action_values_purchase)"),
    ),
    conversions=(Conversion("link_click", "link_click"), Conversion("purchase", "purchase")),
    image_order="updated_time",
)

CREATIVE_FIELDS = ("post_id", "post_body", "post_url", "image_permalink_url", "image_url_128", "utm_campaign")


@dataclass(frozen=True)
class AdReportInputs:
    """Loaded tables an ad report reads; creatives and images are optional.

    ``rows``, when given, are the replayed ad insights landing rows the
    three facts are shaped from; stats and pivots are then taken from them
    in one aggregation.
    """

    fact: DataFrame
    actions: DataFrame | None
    action_values: DataFrame | None
    ads: DataFrame
    ad_sets: DataFrame
    campaigns: DataFrame
    accounts: DataFrame
    creatives: DataFrame | None = None
    images: DataFrame | None = None
    creative_utms: DataFrame | None = None
    rows: DataFrame | None = None


def ad_stats(fact: DataFrame) -> DataFrame:
    """Spend as cost, clicks and impressions per date and ad; reach, frequency and conversions are 0."""
    sums = fact.groupBy("ad_id", "date").agg(
        F.sum("spend").alias("cost"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    return sums.withColumns(
        {"reach": F.lit(0).cast("bigint"), "frequency": F.lit(0.0), "conversions": F.lit(0.0)}
    )



def event_sum(source: str, event: str) -> Column:
    """Sum of the parsed values of ``event`` elements in one row's JSON actions; NULL if none has a value."""
    return element_total(source, "value", event)

def _configured_event_sums(config: ReportConfig) -> dict[str, Column]:
    sums = {}
    for enabled, source in ((config.actions, "actions"), (config.action_values, "action_values")):
        if enabled and config.conversions:
            sums.update({f"{source}_{c.output_name}": event_sum(source, c.event_name) for c in config.conversions})
    return sums


def ad_stats_with_pivots(rows: DataFrame, config: ReportConfig) -> DataFrame:
    """:func:`ad_stats` joined with the configured pivots, in one aggregation of replayed rows.

    Each row's event sums are taken from its JSON arrays, so the action facts
    are neither exploded nor joined; the sums per (ad, date) equal the pivots
    of the exploded facts, NULL where no element of the event has a value.
    """
    spec = FACTS["ad_report"]
    base = rows.select(*facts.typed(spec, ["ad_id", "date", "spend", "clicks", "impressions"]), "actions", "action_values")
    sums = [F.sum("spend").alias("cost"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")]
    sums += [F.sum(e).alias(n) for n, e in _configured_event_sums(config).items()]
    stats = base.groupBy("ad_id", "date").agg(*sums)
    return stats.withColumns({"reach": F.lit(0).cast("bigint"), "frequency": F.lit(0.0), "conversions": F.lit(0.0)})

def ad_report_rows(inputs: AdReportInputs, config: ReportConfig) -> DataFrame:
    """The enriched ad-day rows every ad report field is evaluated on."""
    keys = ["ad_id", "date"]
    if inputs.rows is not None:
        rows = ad_stats_with_pivots(inputs.rows, config)
    else:
        stats = ad_stats(inputs.fact)
        pivots = []
        if config.actions and inputs.actions is not None and config.conversions:
            pivots.append(pivot_actions(inputs.actions, keys, config.conversions, "actions"))
        if config.action_values and inputs.action_values is not None and config.conversions:
            pivots.append(pivot_actions(inputs.action_values, keys, config.conversions, "action_values"))
        rows = join_pivots(stats, pivots, keys)
    rows = join_hierarchy(rows, inputs.ads, inputs.ad_sets, inputs.campaigns, inputs.accounts)
    taxonomy = {
        f"campaign_pos_{i}": name_piece("campaign_name", config.campaign_delimiter, i) for i in range(1, TAXONOMY_DEPTH + 1)
    }
    taxonomy.update(
        {f"ad_set_pos_{i}": name_piece("ad_set_name", config.ad_set_delimiter, i) for i in range(1, TAXONOMY_DEPTH + 1)}
    )
    rows = rows.withColumns(taxonomy)
    if references(config, ("campaign_start_date", "campaign_end_date")):
        rows = ensure_columns(rows, {"start_time": "string", "stop_time": "string"}).withColumns(
            {"campaign_start_date": iso_date_part("start_time"), "campaign_end_date": iso_date_part("stop_time")}
        )
    if references(config, ("has_actions", "has_action_values")):
        rows = rows.withColumns({"has_actions": F.lit(config.actions), "has_action_values": F.lit(config.action_values)})
    if inputs.creatives is None:
        rows = ensure_columns(rows, {name: "string" for name in CREATIVE_FIELDS})
    elif references(config, CREATIVE_FIELDS):
        creatives = inputs.creatives
        if inputs.images is not None:
            creatives = join_creative_images(creatives, inputs.images, config.image_order)
        creatives = ensure_columns(creatives, {"image_permalink_url": "string", "image_url_128": "string"})
        if inputs.creative_utms is not None:
            creatives = creatives.join(inputs.creative_utms.select("id", "utm_campaign"), "id", "left")
        creatives = ensure_columns(creatives, {"utm_campaign": "string"})
        cr = creatives.select(
            F.col("id").alias("_cr"),
            F.col("effective_object_story_id").alias("post_id"),
            F.col("body").alias("post_body"),
            post_url("effective_object_story_id").alias("post_url"),
            "image_permalink_url",
            "image_url_128",
            "utm_campaign",
        )
        rows = rows.join(cr, rows["creative_id"] == cr["_cr"], "left").drop("_cr")
    if references(config, ("last_synced_at", "last_data_date")):
        rows = rows.withColumns(freshness(inputs.fact, config.timezone))
    return rows


def freshness(fact: DataFrame, tz: str) -> dict[str, Column]:
    """Latest load time in zone ``tz`` and latest data date, over the whole fact.

    Both come from one scalar subquery, a single small aggregate attached
    as constants rather than joined.
    """
    loaded = F.col("_loaded_at") if "_loaded_at" in fact.columns else F.lit(None).cast("timestamp")
    latest = fact.agg(F.struct(F.max(loaded).alias("synced"), F.max("date").alias("date"))).scalar()
    return {
        "last_synced_at": local_datetime(latest["synced"], tz),
        "last_data_date": latest["date"],
    }


def build_ad_report(inputs: AdReportInputs, config: ReportConfig = AD_REPORT_CONFIG) -> DataFrame:
    """Filter the enriched rows by the allow-list and rules, then group as configured."""
    rows = ad_report_rows(inputs, config)
    rows = filter_regex(filter_accounts(rows, config.account_ids), config.regexp_filters)
    return configured_rollup(rows, config)


def ad_report_inputs(spark: SparkSession, base: str, with_creatives: bool = False, with_dates: bool = False) -> AdReportInputs:
    creatives = images = utms = None
    if with_creatives:
        landing = read_landing(spark, base, ENTITIES["creative_history"].landing)
        if landing is not None:
            creatives = entities.load_entity(landing, ENTITIES["creative_history"]).where("is_current")
            utms = creative_utm(landing)
        images = entities.ad_image_history(spark, base)
    specs = [FACTS[n] for n in ("ad_report", "ad_report_actions", "ad_report_action_values")]
    landing_ad = read_landing(spark, base, specs[0].landing)
    if landing_ad is None:
        loaded = [facts.fact_query(spark, base, s.name) for s in specs]
        rows = None
    else:
        rows = facts.replayed_rows(landing_ad, specs)
        loaded = [facts.shape(rows, s) for s in specs]
    return AdReportInputs(
        fact=loaded[0],
        actions=loaded[1],
        action_values=loaded[2],
        ads=entities.ad_history(spark, base),
        ad_sets=entities.ad_set_history(spark, base),
        campaigns=timed_campaigns(spark, base) if with_dates else entities.campaign_history(spark, base),
        accounts=entities.account_history(spark, base),
        creatives=creatives,
        images=images,
        creative_utms=utms,
        rows=rows,
    )


def report_ad(spark: SparkSession, base: str, config: ReportConfig = AD_REPORT_CONFIG) -> DataFrame:
    """The configurable ad report over the loads of the landing tables under ``base``."""
    dates = references(config, ("campaign_start_date", "campaign_end_date"))
    inputs = ad_report_inputs(spark, base, with_creatives=references(config, CREATIVE_FIELDS), with_dates=dates)
    return build_ad_report(inputs, config)


def report_ad_creative(spark: SparkSession, base: str) -> DataFrame:
    """The ad report per ad and day with creative, image, tracking campaign and campaign dates, written as a table and read back."""
    report, path = report_ad(spark, base, CREATIVE_REPORT_CONFIG), scratch_dir(spark, "creative-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


# The monthly campaign report.

MONTHLY_CAMPAIGN_CONFIG = ReportConfig(
    dimensions=(
        _f("date", "date"),
        _f("campaign_id", "string"),
        _f("campaign_name", "string"),
        _f("account_id", "string"),
        _f("account_name", "string"),
    ),
    metrics=(
        _f("cost", "double", "sum(cost)"),
        _f("clicks", "bigint", "sum(clicks)"),
        _f("impressions", "bigint", "sum(impressions)"),
        _f("reach", "bigint", "sum(reach)"),
        _f("frequency", "double", "sum(frequency)"),
        _f("actions_link_click", "double", "sum(actions_link_click)"),
        _f("action_values_purchase", "double", "sum(action_values_purchase)"),
        _f("last_data_date", "date", "max(last_data_date)"),
        _f("last_synced_at", "timestamp", "max(last_synced_at)"),
    ),
    conversions=(Conversion("link_click", "link_click"), Conversion("purchase", "purchase")),
)


def campaign_stats(fact: DataFrame) -> DataFrame:
    """Sums by date, campaign and account. Reach and frequency are summed as sent,
    although neither is additive across rows; conversions is 0."""
    return fact.groupBy("date", "campaign_id", "account_id").agg(
        F.sum("spend").alias("cost"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("reach").alias("reach"),
        F.sum("frequency").alias("frequency"),
        F.lit(0.0).alias("conversions"),
    )



def campaign_stats_with_pivots(rows: DataFrame, config: ReportConfig) -> DataFrame:
    """:func:`campaign_stats` with the configured pivots, from one aggregation of replayed rows.

    Pivots belong to the (campaign, date), as when the pivoted facts are
    joined on those keys, so each (date, campaign, account) group takes the
    sum over its campaign-date by a window over the aggregated groups.
    """
    spec = FACTS["monthly_campaign_report"]
    names = ["date", "campaign_id", "account_id", "spend", "clicks", "impressions", "reach", "frequency"]
    base = rows.select(*facts.typed(spec, names), "actions", "action_values")
    events = _configured_event_sums(config)
    stats = base.groupBy("date", "campaign_id", "account_id").agg(
        F.sum("spend").alias("cost"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("reach").alias("reach"),
        F.sum("frequency").alias("frequency"),
        F.lit(0.0).alias("conversions"),
        *[F.sum(e).alias(n) for n, e in events.items()],
    )
    campaign_day = Window.partitionBy("campaign_id", "date")
    return stats.withColumns({n: F.sum(n).over(campaign_day) for n in events})

def build_monthly_campaign_report(
    fact: DataFrame,
    actions: DataFrame | None,
    action_values: DataFrame | None,
    campaigns: DataFrame,
    accounts: DataFrame,
    config: ReportConfig = MONTHLY_CAMPAIGN_CONFIG,
    now: Column | None = None,
    landing_rows: DataFrame | None = None,
) -> DataFrame:
    """Campaign-month stats with names and pivots; ``last_synced_at`` is the run time.

    With ``landing_rows`` (the replayed landing rows the facts are shaped
    from), stats and pivots come from one aggregation of them.
    """
    keys = ["campaign_id", "date"]
    if landing_rows is not None:
        rows = campaign_stats_with_pivots(landing_rows, config)
    else:
        pivots = []
        if config.actions and actions is not None and config.conversions:
            pivots.append(pivot_actions(actions, keys, config.conversions, "actions"))
        if config.action_values and action_values is not None and config.conversions:
            pivots.append(pivot_actions(action_values, keys, config.conversions, "action_values"))
        rows = join_pivots(campaign_stats(fact), pivots, keys)
    rows = join_campaign_account(rows, campaigns, accounts)
    rows = rows.withColumns(
        {
            "last_synced_at": F.current_timestamp() if now is None else now,
            "last_data_date": fact.agg(F.max("date")).scalar(),
        }
    )
    rows = filter_regex(filter_accounts(rows, config.account_ids), config.regexp_filters)
    return configured_rollup(rows, config)


def report_monthly_campaign(
    spark: SparkSession, base: str, config: ReportConfig = MONTHLY_CAMPAIGN_CONFIG
) -> DataFrame:
    """The configurable monthly campaign report over the loads under ``base``."""
    specs = [FACTS[n] for n in ("monthly_campaign_report", "monthly_campaign_report_actions", "monthly_campaign_report_action_values")]
    landing = read_landing(spark, base, specs[0].landing)
    if landing is None:
        loaded, rows = [facts.fact_query(spark, base, s.name) for s in specs], None
    else:
        rows = facts.replayed_rows(landing, specs)
        loaded = [facts.shape(rows, s) for s in specs]
    return build_monthly_campaign_report(
        *loaded,
        entities.campaign_history(spark, base),
        entities.account_history(spark, base),
        config,
        landing_rows=rows,
    )


# The incremental ad report.

INCREMENTAL_COLUMNS = (
    "date", "ad_id", "ad_name", "ad_set_id", "ad_set_name", "campaign_id", "campaign_name", "account_id",
    "account_name", "creative_id", "image_url", "campaign_start_date", "campaign_end_date", "cost", "clicks",
    "impressions", "conversions", "last_synced_at", "last_data_date", "_row_id",
)


def after_watermark(fact: DataFrame, target: DataFrame | None, lookback_days: int = 0) -> DataFrame:
    """Fact rows dated after the target's greatest ``last_data_date`` (1970-01-01 when empty)."""
    if target is None:
        return fact.where(F.col("date") > F.to_date(F.lit(EPOCH)))
    mark = F.coalesce(target.agg(F.max("last_data_date")).scalar(), F.to_date(F.lit(EPOCH)))
    return fact.where(F.col("date") > F.date_sub(mark, lookback_days))


def build_ad_report_incremental(
    fact: DataFrame,
    ads: DataFrame,
    ad_sets: DataFrame,
    campaigns: DataFrame,
    accounts: DataFrame,
    creatives: DataFrame,
    target: DataFrame | None = None,
    tz: str = "UTC",
    lookback_days: int = 0,
) -> DataFrame:
    """The fixed 20-column ad report for dates past the watermark, merged on (date, ad_id).

    ``campaigns`` carries the kept snapshot's ``start_time`` and
    ``stop_time``; ``creatives`` holds each creative's newest snapshot. Where
    ``fact`` has a column ``last_data_date`` (the last date of the load that
    reports a row), the report takes it from there, else from all new rows.
    """
    inc = after_watermark(fact, target, lookback_days)
    if "last_data_date" not in fact.columns:
        inc = inc.withColumn("last_data_date", inc.agg(F.max("date")).scalar())
    stats = inc.groupBy("ad_id", "date").agg(
        F.sum("spend").alias("cost"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        F.max("last_data_date").alias("last_data_date"),
    )
    rows = join_hierarchy(stats, ads, ad_sets, ensure_columns(campaigns, {"start_time": "string", "stop_time": "string"}), accounts)
    cr = creatives.select(F.col("id").cast("string").alias("_cr"), F.col("image_url"))
    rows = rows.join(cr, rows["creative_id"] == cr["_cr"], "left").drop("_cr")
    synced = inc.agg(F.max("_loaded_at")).scalar()
    out = rows.select(
        "date",
        "ad_id",
        "ad_name",
        "ad_set_id",
        "ad_set_name",
        "campaign_id",
        "campaign_name",
        F.col("account_id").cast("string").alias("account_id"),
        "account_name",
        "creative_id",
        "image_url",
        iso_date_part("start_time").alias("campaign_start_date"),
        iso_date_part("stop_time").alias("campaign_end_date"),
        "cost",
        "clicks",
        "impressions",
        F.lit(None).cast("double").alias("conversions"),
        local_datetime(synced, tz).alias("last_synced_at"),
        "last_data_date",
        concat_hash(F.col("date"), F.col("ad_id")).alias("_row_id"),
    )
    return out if target is None else merge_upsert(target, out, ["date", "ad_id"])


def newest_creatives(landing: DataFrame) -> DataFrame:
    """Each creative's newest snapshot by extraction time."""
    df = ensure_columns(landing, {"image_url": "string"})
    return latest_per_key(df, ["id"], [F.col("_time_extracted").desc(), F.col("image_url").desc_nulls_last()])


def timed_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Current campaigns with the start and stop times of the snapshot kept for each."""
    spec = ENTITIES["campaign_history"]
    landing = read_landing(spark, base, spec.landing)
    return entities.campaign_history(spark, base) if landing is None else entities.load_overwrite(landing, spec, carry=("start_time", "stop_time"))


def report_entities(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """Ads, ad sets, campaigns with their times, accounts and newest creatives, as the incremental report takes them."""
    creatives_landing = read_landing(spark, base, ENTITIES["creative_history"].landing)
    creatives = (
        newest_creatives(creatives_landing)
        if creatives_landing is not None
        else spark.createDataFrame([], "id string, image_url string")
    )
    return entities.ad_history(spark, base), entities.ad_set_history(spark, base), timed_campaigns(spark, base), entities.account_history(spark, base), creatives


def report_ad_incremental(spark: SparkSession, base: str, target: DataFrame | None = None, tz: str = "UTC") -> DataFrame:
    """One incremental run of the fixed ad report against ``target`` (empty by default)."""
    return build_ad_report_incremental(facts.ad_report(spark, base), *report_entities(spark, base), target, tz)


# The stored incremental report.

def first_reported(rows: DataFrame) -> DataFrame:
    """Of numbered batch rows, those dated after everything that earlier batches reached, with ``last_data_date``.

    A report that follows every batch writes a date when the first batch reaches
    past its watermark to it. No earlier batch has rows that late, so what the fact
    then holds for the date are this batch's own rows; later restatements come too
    late. The whole sequence of runs is thus one pass over the rows.
    """
    batches = rows.groupBy("run_id").agg(F.max("date").alias("last_data_date"))
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per batch
    reached = batches.withColumn("_reached", F.max("last_data_date").over(earlier))
    late = F.col("_reached").isNull() | (F.col("date") > F.col("_reached"))
    return rows.join(reached, "run_id").where(late).drop("_reached")


def refresh_ad_report(spark: SparkSession, base: str, path: str, tz: str = "UTC") -> bool:
    """Add to the stored report at ``path`` every date that landed batches have reached since the last run.

    Dates up to the stored watermark, the greatest ``last_data_date``, stay as they
    were reported. The stored table is created if absent and changes in one step.
    Returns False, changing nothing, when the landing table is missing.
    """
    spec = FACTS["ad_report"]
    landing = read_landing(spark, base, spec.landing)
    if landing is None:
        return False
    rows = first_reported(facts.batch_rows(landing, spec))
    fact = rows.select(*facts.typed(spec, ["ad_id", "date", "spend", "clicks", "impressions", "_loaded_at"]), "last_data_date")
    stored = read_published(spark, path, T.StructType.fromDDL(STORED_REPORT))
    new = build_ad_report_incremental(after_watermark(fact, stored), *report_entities(spark, base), tz=tz)
    # No stored row has a date after the watermark, so the merge on date and ad only inserts.
    publish(new.select(*INCREMENTAL_COLUMNS), path, "date", [])
    return True


def report_ad_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The stored ad report after following every landed batch from an empty start."""
    path, schema = scratch_dir(spark, "ad-report"), T.StructType.fromDDL(STORED_REPORT)
    return read_published(spark, path, schema) if refresh_ad_report(spark, base, path) else empty(spark, schema)
