"""Analyses over the loaded facts and entity histories.

Each analysis is a function of the tables it reads, an ``as_of`` date and a
look-back in months; the ``(spark, base)`` functions at the end load their
inputs from a landing folder and apply the documented defaults. Windows
have no upper bound: rows on or after ``as_of`` minus the look-back count.
All are one aggregation (map-side partial sums, then one shuffle on the
group key) plus at most one small join; orderings are applied last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adspark.functions.columns import month_label, safe_divide, to_double, to_long
from adspark.operators.explode import action_elements, element_total, pair_key_value
from adspark.plans import entities, facts
from adspark.plans.registry import FACTS
from adspark.plans.specs import FactSpec
from adspark.sources.tables import read_landing

AS_OF = "2026-07-15"
STATE_INSTANT = "2026-05-15 00:00:00Z"
SAMPLE_CONVERSION_ID = "238540000000000002"
SAMPLE_TENANT = "harbor-media"


def trailing_months(df: DataFrame, months: int, as_of: str = AS_OF, date: str = "date") -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``months`` months; no upper bound."""
    return df.where(F.col(date) >= F.add_months(F.to_date(F.lit(as_of)), -months))


def _sums(prefix_names: dict[str, str]) -> list[Column]:
    return [F.sum(src).alias(out) for out, src in prefix_names.items()]


def _pct(part: str, total: str) -> Column:
    return safe_divide(part, total) * 100


# Monthly campaign fact analyses.

def campaign_performance(fact: DataFrame, as_of: str = AS_OF, months: int = 12) -> DataFrame:
    """Campaign-month rows of the window, newest and costliest first."""
    rows = trailing_months(fact, months, as_of).select(
        "date", "campaign_name", F.col("spend").alias("cost"), "clicks", "impressions", "reach", "frequency"
    )
    return rows.orderBy(F.col("date").desc(), F.col("cost").desc())


def account_campaign_totals(fact: DataFrame, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Cost, clicks, impressions and mean frequency per account and campaign name."""
    out = (
        trailing_months(fact, months, as_of)
        .groupBy("account_name", "campaign_name")
        .agg(
            F.sum("spend").alias("total_cost"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("impressions").alias("total_impressions"),
            F.avg("frequency").alias("avg_frequency"),
        )
    )
    return out.orderBy(F.col("total_cost").desc())


def monthly_trends(fact: DataFrame, as_of: str = AS_OF, months: int = 24) -> DataFrame:
    """Monthly cost, clicks, impressions, reach and mean frequency."""
    out = (
        trailing_months(fact, months, as_of)
        .groupBy(month_label("date").alias("month"))
        .agg(
            F.sum("spend").alias("total_cost"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("impressions").alias("total_impressions"),
            F.sum("reach").alias("total_reach"),
            F.avg("frequency").alias("avg_frequency"),
        )
    )
    return out.orderBy("month")


def campaign_efficiency(fact: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Cost per click, cost per thousand impressions and click-through rate per campaign name."""
    sums = (
        trailing_months(fact, months, as_of)
        .groupBy("campaign_name")
        .agg(
            F.sum("spend").alias("total_cost"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("impressions").alias("total_impressions"),
        )
        .where(F.col("total_cost") > 0)
    )
    out = sums.select(
        "campaign_name",
        "total_cost",
        "total_clicks",
        "total_impressions",
        safe_divide("total_cost", "total_clicks").alias("cost_per_click"),
        (safe_divide("total_cost", "total_impressions") * 1000).alias("cpm"),
        (safe_divide("total_clicks", "total_impressions") * 100).alias("ctr"),
    )
    return out.orderBy(F.col("total_cost").desc())


# Action and value fact analyses.

WINDOW_SUMS = {"value": "value", "inline": "inline", "_7_d_click": "_7_d_click", "_1_d_view": "_1_d_view"}


def action_summary(actions: DataFrame, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Each attribution window of actions summed by campaign and action type."""
    out = trailing_months(actions, months, as_of).groupBy("campaign_id", "action_type").agg(
        *_sums({"total_actions": "value", "inline_actions": "inline", "click_attributed": "_7_d_click", "view_attributed": "_1_d_view"})
    )
    return out.orderBy(F.col("total_actions").desc())


def top_per_group(df: DataFrame, keys: list[str], measure: str, tie: str) -> DataFrame:
    """The row with the greatest ``measure`` in each group; NULL ranks last, ties on ``tie``."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last(), F.col(tie).asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def top_action_per_campaign(actions: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Each campaign's action type with the largest summed actions."""
    sums = trailing_months(actions, months, as_of).groupBy("campaign_id", "action_type").agg(
        F.sum("value").alias("total_actions")
    )
    return top_per_group(sums, ["campaign_id"], "total_actions", "action_type").orderBy(F.col("total_actions").desc())


def _attribution(df: DataFrame, as_of: str, months: int, names: tuple[str, str, str, str]) -> DataFrame:
    total, inline, click, view = names
    sums = trailing_months(df, months, as_of).groupBy("action_type").agg(
        *_sums({total: "value", inline: "inline", click: "_7_d_click", view: "_1_d_view"})
    )
    out = sums.where(F.col(total) > 0).select(
        "action_type",
        total,
        inline,
        click,
        view,
        _pct(inline, total).alias("inline_percentage"),
        _pct(click, total).alias("click_attribution_percentage"),
        _pct(view, total).alias("view_attribution_percentage"),
    )
    return out.orderBy(F.col(total).desc())


def action_attribution(actions: DataFrame, as_of: str = AS_OF, months: int = 12) -> DataFrame:
    """Share of actions credited inline, to 7-day clicks and to 1-day views, per action type."""
    return _attribution(actions, as_of, months, ("total_actions", "inline_actions", "click_attributed", "view_attributed"))


def action_trends(actions: DataFrame, as_of: str = AS_OF, months: int = 24) -> DataFrame:
    """Monthly action totals per action type."""
    out = trailing_months(actions, months, as_of).groupBy(month_label("date").alias("month"), "action_type").agg(
        F.sum("value").alias("total_actions")
    )
    return out.orderBy(F.col("month"), F.col("total_actions").desc())


def _typed_sum(type_name: str) -> Column:
    return F.sum(F.when(F.col("action_type") == type_name, F.col("value")).otherwise(F.lit(0.0)))


def campaign_action_mix(actions: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Link clicks, post and page engagements and video views per campaign; absent types count 0."""
    out = trailing_months(actions, months, as_of).groupBy("campaign_id").agg(
        _typed_sum("link_click").alias("link_clicks"),
        _typed_sum("post_engagement").alias("post_engagements"),
        _typed_sum("page_engagement").alias("page_engagements"),
        _typed_sum("video_view").alias("video_views"),
    )
    return out.orderBy(F.col("link_clicks").desc())


def value_summary(values: DataFrame, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Each attribution window of action values summed by campaign and action type."""
    out = trailing_months(values, months, as_of).groupBy("campaign_id", "action_type").agg(
        *_sums(
            {
                "total_value": "value",
                "inline_value": "inline",
                "click_attributed_value": "_7_d_click",
                "view_attributed_value": "_1_d_view",
            }
        )
    )
    return out.orderBy(F.col("total_value").desc())


def top_value_types(values: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Total value and number of distinct campaigns per action type, with no limit."""
    out = trailing_months(values, months, as_of).groupBy("action_type").agg(
        F.sum("value").alias("total_value"), F.count_distinct("campaign_id").alias("campaign_count")
    )
    return out.orderBy(F.col("total_value").desc())


def value_attribution(values: DataFrame, as_of: str = AS_OF, months: int = 12) -> DataFrame:
    """Share of action value credited inline, to 7-day clicks and to 1-day views."""
    return _attribution(
        values, as_of, months, ("total_value", "inline_value", "click_attributed_value", "view_attributed_value")
    )


def value_trends(values: DataFrame, as_of: str = AS_OF, months: int = 24) -> DataFrame:
    """Monthly action value per action type."""
    out = trailing_months(values, months, as_of).groupBy(month_label("date").alias("month"), "action_type").agg(
        F.sum("value").alias("total_value")
    )
    return out.orderBy(F.col("month"), F.col("total_value").desc())


def campaign_revenue(values: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Purchase, add-to-cart, lead and total action value per campaign."""
    out = trailing_months(values, months, as_of).groupBy("campaign_id").agg(
        _typed_sum("purchase").alias("purchase_value"),
        _typed_sum("add_to_cart").alias("cart_value"),
        _typed_sum("lead").alias("lead_value"),
        F.sum("value").alias("total_value"),
    )
    return out.orderBy(F.col("total_value").desc())


def roas_by_window(values: DataFrame, fact: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Return on ad spend per campaign, overall and per attribution window, over all action types.

    Both sides are reduced to one row per campaign before the inner join,
    so the join never multiplies spend by the number of action rows.
    """
    spend = trailing_months(fact, months, as_of).groupBy("campaign_id").agg(F.sum("spend").alias("total_spend"))
    value = trailing_months(values, months, as_of).groupBy("campaign_id").agg(
        *_sums(
            {
                "total_value": "value",
                "inline_value": "inline",
                "click_attributed_value": "_7_d_click",
                "view_attributed_value": "_1_d_view",
            }
        )
    )
    joined = spend.join(value, "campaign_id").where(F.col("total_spend") > 0)
    return _roas_columns(joined)


def _roas_columns(joined: DataFrame) -> DataFrame:
    out = joined.select(
        "campaign_id",
        "total_spend",
        "total_value",
        "inline_value",
        "click_attributed_value",
        "view_attributed_value",
        safe_divide("total_value", "total_spend").alias("overall_roas"),
        safe_divide("inline_value", "total_spend").alias("inline_roas"),
        safe_divide("click_attributed_value", "total_spend").alias("click_roas"),
        safe_divide("view_attributed_value", "total_spend").alias("view_roas"),
    )
    return out.orderBy(F.col("overall_roas").desc())



ROAS_MEASURES = {
    "total_value": "value",
    "inline_value": "inline",
    "click_attributed_value": "7d_click",
    "view_attributed_value": "1d_view",
}


def roas_by_window_from_rows(rows: DataFrame, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """:func:`roas_by_window` from the replayed campaign-month landing rows, in one aggregation.

    Each row contributes its spend and the totals of its action_values
    elements per measure; a campaign needs spend and at least one value
    element, as in the inner join of the two facts.
    """
    spec = FACTS["monthly_campaign_report"]
    base = rows.select(*facts.typed(spec, ["campaign_id", "date", "spend"]), "action_values")
    window = trailing_months(base, months, as_of)
    per_campaign = window.groupBy("campaign_id").agg(
        F.sum("spend").alias("total_spend"),
        F.sum(F.size(action_elements("action_values"))).alias("_elements"),
        *[F.sum(element_total("action_values", field)).alias(out) for out, field in ROAS_MEASURES.items()],
    )
    joined = per_campaign.where((F.col("_elements") > 0) & (F.col("total_spend") > 0))
    return _roas_columns(joined)

# Entity history analyses.

def current_rows(history: DataFrame) -> DataFrame:
    """Current version of each entity; an overwrite table has only current rows."""
    return history.where("is_current") if "is_current" in history.columns else history


def entity_change_history(history: DataFrame, entity_id: str) -> DataFrame:
    """All versions of one entity, newest first."""
    return history.where(F.col("id") == entity_id).orderBy(F.col("effective_from").desc())


def state_as_of(history: DataFrame, instant: str) -> DataFrame:
    """Versions valid at ``instant``: effective_from <= instant < effective_to (open when NULL)."""
    ts = F.lit(instant).cast("timestamp")
    valid = (F.col("effective_from") <= ts) & (F.col("effective_to").isNull() | (ts < F.col("effective_to")))
    return history.where(valid)


def version_changes(history: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per attribute that differs between consecutive versions of an entity.

    NULL against a value is a change, two NULLs are not; a first version
    yields nothing.
    """
    w = Window.partitionBy(key).orderBy("effective_from")
    has_prev = F.lag("effective_from").over(w).isNotNull()
    prev = {a: F.lag(a).over(w) for a in attributes}
    changes = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("attribute"),
                    prev[a].cast("string").alias("old_value"),
                    F.col(a).cast("string").alias("new_value"),
                    (~prev[a].eqNullSafe(F.col(a))).alias("_changed"),
                )
                for a in attributes
            ]
        ),
        lambda s: s["_changed"],
    )
    rows = history.select(key, F.col("effective_from").alias("changed_at"), F.when(has_prev, changes).alias("_c"))
    return rows.select(key, "changed_at", F.inline("_c")).drop("_changed")


def image_creative_links(images: DataFrame) -> DataFrame:
    """One row per creative id listed in each image version's ``creatives`` JSON array."""
    ids = F.from_json("creatives", "array<string>")
    return images.select(
        F.col("id").alias("image_id"), "hash", "effective_from", "is_current", F.explode(ids).alias("creative_id")
    )


# Breakdown fact analyses.

def filter_tenant(df: DataFrame, tenant: str) -> DataFrame:
    """Rows of one tenant, compared exactly; NULL tenants never match."""
    return df.where(F.col("tenant") == tenant)


def breakdown_kpis(fact: DataFrame, by: list[str]) -> DataFrame:
    """Spend, clicks, impressions, CTR, CPC and CPM per breakdown group."""
    sums = fact.groupBy(*by).agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    return sums.select(
        *by,
        "spend",
        "clicks",
        "impressions",
        _pct("clicks", "impressions").alias("ctr"),
        safe_divide("spend", "clicks").alias("cpc"),
        (safe_divide("spend", "impressions") * 1000).alias("cpm"),
    )


def breakdown_attribution(actions: DataFrame, by: list[str]) -> DataFrame:
    """Totals of each action measure, the mean value and the row count per group."""
    return actions.groupBy(*by).agg(
        F.sum("value").alias("total_value"),
        F.sum("inline").alias("total_inline"),
        F.sum("_7_d_click").alias("total_7_d_click"),
        F.sum("_1_d_view").alias("total_1_d_view"),
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).alias("row_count"),
    )


def join_breakdown_actions(fact: DataFrame, actions: DataFrame, keys: list[str], types: dict[str, str]) -> DataFrame:
    """Breakdown groups with pivoted action sums, without repeating spend.

    Both sides are reduced to one row per key before the left join. A NULL
    key never matches.
    """
    groups = fact.groupBy(*keys).agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    wanted = actions.where(F.col("action_type").isin(list(types.values())))
    pivot = wanted.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("action_type") == t, F.col("value"))).alias(out) for out, t in types.items()]
    )
    return groups.join(pivot, keys, "left")


def breakdown_actions_from_rows(rows: DataFrame, spec: FactSpec, keys: list[str], types: dict[str, str]) -> DataFrame:
    """:func:`join_breakdown_actions` from replayed landing rows, in one aggregation.

    Each row adds its metrics and its action totals per wanted type; a group
    with a NULL key gets NULL action totals, as the left join never matches it.
    """
    base = rows.select(*facts.typed(spec, [*keys, "spend", "clicks", "impressions"]), "actions")
    matched = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return base.groupBy(*keys).agg(
        F.sum("spend").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        *[F.when(matched, F.sum(element_total("actions", "value", t))).alias(out) for out, t in types.items()],
    )


def pair_summary(counts: DataFrame, values: DataFrame, by: list[str]) -> DataFrame:
    """Summed conversion counts and values per group, from the two pair facts.

    The facts are stacked and reduced in one aggregation instead of joined,
    so a group present in only one of them keeps its other total NULL and no
    group repeats rows of the other fact.
    """
    stacked = counts.select(
        *by, F.col("conversion_count").alias("_n"), F.lit(None).cast("double").alias("_v")
    ).unionByName(values.select(*by, F.lit(None).cast("bigint").alias("_n"), F.col("conversion_value").alias("_v")))
    sums = stacked.groupBy(*by).agg(F.sum("_n").alias("conversions"), F.sum("_v").alias("conversion_value"))
    return sums.withColumn("value_per_conversion", safe_divide("conversion_value", "conversions"))


def pair_summary_from_rows(
    rows: DataFrame, by: list[str], counts: str = "conversions", values: str = "conversion_values"
) -> DataFrame:
    """:func:`pair_summary` from replayed landing rows: both pair columns in one explode.

    The pieces of both columns are tagged and exploded together, so the
    landing rows are read and replayed once for both totals.
    """
    piece_type = "array<struct<_p:string,_k:string>>"

    def tagged(column: str, kind: str) -> Column:
        pieces = F.transform(F.split(F.col(column), ",", -1), lambda p: F.struct(p.alias("_p"), F.lit(kind).alias("_k")))
        return F.coalesce(pieces, F.array().cast(piece_type))

    exploded = rows.select(*by, F.explode(F.concat(tagged(counts, "n"), tagged(values, "v"))).alias("_e"))
    key, raw = pair_key_value(F.col("_e._p"), f"{counts} or {values}")
    is_count = F.col("_e._k") == "n"
    typed = exploded.select(
        *by,
        key.alias("conversion_type"),
        F.when(is_count, to_long(raw)).alias("_n"),
        F.when(~is_count, to_double(raw)).alias("_v"),
    )
    sums = typed.groupBy(*by, "conversion_type").agg(F.sum("_n").alias("conversions"), F.sum("_v").alias("conversion_value"))
    return sums.withColumn("value_per_conversion", safe_divide("conversion_value", "conversions"))

# Query functions over a landing folder, with the documented defaults.

def _mcr(spark: SparkSession, base: str) -> DataFrame:
    return facts.monthly_campaign_report(spark, base)


def campaign_performance_query(spark: SparkSession, base: str) -> DataFrame:
    return campaign_performance(_mcr(spark, base))


def account_campaign_totals_query(spark: SparkSession, base: str) -> DataFrame:
    return account_campaign_totals(_mcr(spark, base))


def monthly_trends_query(spark: SparkSession, base: str) -> DataFrame:
    return monthly_trends(_mcr(spark, base))


def campaign_efficiency_query(spark: SparkSession, base: str) -> DataFrame:
    return campaign_efficiency(_mcr(spark, base))


def action_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return action_summary(facts.monthly_campaign_report_actions(spark, base))


def top_action_per_campaign_query(spark: SparkSession, base: str) -> DataFrame:
    return top_action_per_campaign(facts.monthly_campaign_report_actions(spark, base))


def action_attribution_query(spark: SparkSession, base: str) -> DataFrame:
    return action_attribution(facts.monthly_campaign_report_actions(spark, base))


def action_trends_query(spark: SparkSession, base: str) -> DataFrame:
    return action_trends(facts.monthly_campaign_report_actions(spark, base))


def campaign_action_mix_query(spark: SparkSession, base: str) -> DataFrame:
    return campaign_action_mix(facts.monthly_campaign_report_actions(spark, base))


def value_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return value_summary(facts.monthly_campaign_report_action_values(spark, base))


def top_value_types_query(spark: SparkSession, base: str) -> DataFrame:
    return top_value_types(facts.monthly_campaign_report_action_values(spark, base))


def value_attribution_query(spark: SparkSession, base: str) -> DataFrame:
    return value_attribution(facts.monthly_campaign_report_action_values(spark, base))


def value_trends_query(spark: SparkSession, base: str) -> DataFrame:
    return value_trends(facts.monthly_campaign_report_action_values(spark, base))


def campaign_revenue_query(spark: SparkSession, base: str) -> DataFrame:
    return campaign_revenue(facts.monthly_campaign_report_action_values(spark, base))


def _replayed(spark: SparkSession, base: str, names: list[str]) -> DataFrame | None:
    specs = [FACTS[n] for n in names]
    landing = read_landing(spark, base, specs[0].landing)
    return None if landing is None else facts.replayed_rows(landing, specs)


def roas_by_window_query(spark: SparkSession, base: str) -> DataFrame:
    rows = _replayed(spark, base, ["monthly_campaign_report", "monthly_campaign_report_action_values"])
    if rows is None:
        return roas_by_window(facts.monthly_campaign_report_action_values(spark, base), _mcr(spark, base))
    return roas_by_window_from_rows(rows)


def current_custom_conversions_query(spark: SparkSession, base: str) -> DataFrame:
    return current_rows(entities.custom_conversions_history(spark, base))


def entity_change_history_query(spark: SparkSession, base: str) -> DataFrame:
    return entity_change_history(entities.custom_conversions_history(spark, base), SAMPLE_CONVERSION_ID)


def state_as_of_query(spark: SparkSession, base: str) -> DataFrame:
    return state_as_of(entities.custom_conversions_history(spark, base), STATE_INSTANT)


def version_changes_query(spark: SparkSession, base: str) -> DataFrame:
    history = entities.custom_conversions_history(spark, base)
    return version_changes(history, "id", ["account_id", "name", "creation_time", "last_fired_time"])


def image_creative_links_query(spark: SparkSession, base: str) -> DataFrame:
    return image_creative_links(entities.ad_image_history(spark, base))


def filter_tenant_query(spark: SparkSession, base: str) -> DataFrame:
    return filter_tenant(facts.device_report(spark, base), SAMPLE_TENANT)


def breakdown_kpis_query(spark: SparkSession, base: str) -> DataFrame:
    return breakdown_kpis(facts.device_report(spark, base), ["date", "device_platform"])


def breakdown_attribution_query(spark: SparkSession, base: str) -> DataFrame:
    return breakdown_attribution(facts.device_report_actions(spark, base), ["device_platform", "action_type"])


BREAKDOWN_KEYS = ["ad_id", "date", "device_platform"]
BREAKDOWN_TYPES = {"actions_link_click": "link_click", "actions_purchase": "purchase"}


def join_breakdown_actions_query(spark: SparkSession, base: str) -> DataFrame:
    rows = _replayed(spark, base, ["device_report", "device_report_actions"])
    if rows is None:
        return join_breakdown_actions(
            facts.device_report(spark, base), facts.device_report_actions(spark, base), BREAKDOWN_KEYS, BREAKDOWN_TYPES
        )
    return breakdown_actions_from_rows(rows, FACTS["device_report"], BREAKDOWN_KEYS, BREAKDOWN_TYPES)


def device_report_kpis_by_account_query(spark: SparkSession, base: str) -> DataFrame:
    return breakdown_kpis(facts.device_report(spark, base), ["account_id", "date", "device_platform"])


def region_conversion_summary_query(spark: SparkSession, base: str) -> DataFrame:
    rows = _replayed(spark, base, ["region_report_conversions", "region_report_conversion_values"])
    if rows is None:
        return pair_summary(
            facts.region_report_conversions(spark, base),
            facts.region_report_conversion_values(spark, base),
            ["region", "conversion_type"],
        )
    return pair_summary_from_rows(rows, ["region"])
