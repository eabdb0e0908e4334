"""Analyses that relate facts to entity versions, to each other and to what is missing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import safe_divide
from adspark.operators.explode import element_total
from adspark.plans import entities, facts
from adspark.plans.registry import FACTS
from adspark.sources.tables import empty, ensure_columns, read_landing

CUSTOM_CONVERSION = "offsite_conversion.custom."
#: Daily breakdown facts that the ad fact is compared with.
BREAKDOWNS = ("device", "region", "age", "gender", "dma", "platform")
AUDIENCE = (
    "date date, account_id long, breakdown string, segment string, spend double, clicks long, impressions long, "
    "purchases double, ctr double, cost_per_purchase double, spend_share double"
)
#: From an ad up to its account: snapshot table, its key, and what it adds; ``_link`` is the key of the next.
LINKS = (
    ("ad_snapshots", "id", {"ad_name": "name", "effective_status": "effective_status", "_link": "adset_id"}),
    ("adset_snapshots", "id", {"ad_set_id": "id", "ad_set_name": "name", "_link": "campaign_id"}),
    ("campaign_snapshots", "id", {"campaign_id": "id", "campaign_name": "name", "_link": "account_id"}),
    ("account_snapshots", "account_id", {"account_id": "account_id", "account_name": "name"}),
)


def as_of_days(versions: DataFrame, days: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The version of each ``key`` that is valid when each of its dates ends.

    ``versions`` hold effective_from and ``values``; ``days`` are distinct (key,
    date) pairs. Both are stacked in time order and the last version seen fills each
    date, so there is no join on a range. A key's group holds its versions and
    dates only. Dates before the first version, and NULL keys, get NULLs.
    """
    fields = ["effective_from", *values]
    valid = F.struct(*fields)
    end = F.timestamp_seconds((F.unix_date("date") + 1) * 86_400)  # the next midnight in UTC
    kind = versions.select(valid.alias("v")).schema["v"].dataType
    stacked = versions.select(key, F.lit(None).cast("date").alias("date"), F.col("effective_from").alias("_at"), F.lit(1).alias("_then"), valid.alias("_version")).unionByName(
        days.where(F.col(key).isNotNull()).select(key, "date", end.alias("_at"), F.lit(0).alias("_then"), F.lit(None).cast(kind).alias("_version"))
    )
    so_far = Window.partitionBy(key).orderBy("_at", "_then").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = stacked.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("date IS NOT NULL")
    return filled.select(key, "date", *[F.col("_version")[f].alias(f) for f in fields])


def creative_version_performance(spark: SparkSession, base: str) -> DataFrame:
    """Ad results per creative version that was live when the day ended, to compare versions of a creative.

    Days before a creative's first version keep its id without a version; ads
    without a creative share one row. Purchases are totalled per landed row from its
    JSON, so nothing is joined twice and total spend equals the ad fact's.
    """
    specs = [FACTS[n] for n in ("ad_report", "ad_report_actions", "ad_report_action_values")]
    landing = read_landing(spark, base, specs[0].landing)
    purchase = lambda column: element_total(column, "value", "purchase")
    if landing is None:
        fact = facts.fact_query(spark, base, "ad_report").withColumns({"purchases": F.lit(None).cast("double"), "purchase_value": F.lit(None).cast("double")})
    else:
        names = ["ad_id", "date", "spend", "clicks", "impressions"]
        fact = facts.replayed_rows(landing, specs).select(
            *facts.typed(specs[0], names), purchase("actions").alias("purchases"), purchase("action_values").alias("purchase_value")
        )
    ads = entities.ad_history(spark, base).select(F.col("id").cast("string").alias("_ad"), "creative_id")
    fact = fact.join(ads, fact["ad_id"] == ads["_ad"], "left").drop("_ad")
    history = entities.creative_history(spark, base).withColumnRenamed("id", "creative_id")
    live = as_of_days(history, fact.select("creative_id", "date").distinct(), "creative_id", ["call_to_action_type", "title"])
    total = fact.join(live, ["creative_id", "date"], "left").groupBy("creative_id", "effective_from").agg(
        F.max("call_to_action_type").alias("call_to_action_type"),
        F.max("title").alias("title"),
        F.countDistinct("date").alias("days"),
        F.countDistinct("ad_id").alias("ads"),
        *[F.sum(c).alias(c) for c in ("spend", "clicks", "impressions", "purchases", "purchase_value")],
    )
    return total.withColumn("roas", safe_divide(F.col("purchase_value"), F.col("spend")))


def hierarchy_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Ads whose spend reaches no account, with the first missing record on the way and the id looked for."""
    text = lambda c: F.col(c).cast("string")
    ads = entities.ad_history(spark, base).select(text("id").alias("_ad"), text("ad_set_id").alias("_to_set"))
    sets = entities.ad_set_history(spark, base).select(text("id").alias("_set"), text("campaign_id").alias("_to_campaign"))
    campaigns = entities.campaign_history(spark, base).select(text("id").alias("_campaign"), text("account_id").alias("_to_account"))
    accounts = entities.account_history(spark, base).select(text("account_id").alias("_account")).distinct()
    chain = ads.join(sets, F.col("_to_set") == F.col("_set"), "left").join(campaigns, F.col("_to_campaign") == F.col("_campaign"), "left")
    chain = chain.join(accounts, F.col("_to_account") == F.col("_account"), "left")
    fact = facts.ad_report(spark, base).groupBy("ad_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), *[F.sum(c).alias(c) for c in ("spend", "clicks", "impressions")]
    )
    steps = (("ad", "_ad", "ad_id"), ("ad_set", "_set", "_to_set"), ("campaign", "_campaign", "_to_campaign"), ("account", "_account", "_to_account"))
    gap = F.coalesce(*[F.when(F.col(found).isNull(), F.struct(F.lit(name).alias("link"), F.col(wanted).alias("id"))) for name, found, wanted in steps])
    placed = fact.join(chain, fact["ad_id"] == chain["_ad"], "left").withColumn("_gap", gap).where("_gap IS NOT NULL")
    return placed.select("ad_id", F.col("_gap.link").alias("missing_link"), F.col("_gap.id").alias("missing_id"), "first_date", "last_date", "spend", "clicks", "impressions")


def breakdown_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """How much of each account's daily spend, clicks and impressions every breakdown fact explains.

    All facts are reduced to one row per account and date and stacked, and one
    aggregation sets them side by side. NULL accounts match each other that way,
    and a side without rows stays NULL.
    """
    measures = ("spend", "clicks", "impressions")

    def daily(name: str) -> DataFrame:
        rows = facts.fact_query(spark, base, name)
        return rows.groupBy("date", F.col("account_id").cast("string").alias("account_id")).agg(*[F.sum(m).alias(m) for m in measures])

    nothing = {m: F.lit(None) for m in measures}
    whole = daily("ad_report").select("date", "account_id", *[F.col(m).alias(f"ad_{m}") for m in measures], F.explode(F.array(*map(F.lit, BREAKDOWNS))).alias("breakdown"))
    stacked = whole.withColumns(nothing)
    for name in BREAKDOWNS:
        part = daily(f"{name}_report").withColumns({f"ad_{m}": F.lit(None) for m in measures}).withColumn("breakdown", F.lit(name))
        stacked = stacked.unionByName(part)
    columns = [c for m in measures for c in (f"ad_{m}", m)]
    out = stacked.groupBy("breakdown", "date", "account_id").agg(*[F.sum(c).alias(c) for c in columns])
    return out.withColumn("spend_coverage", safe_divide(F.col("spend"), F.col("ad_spend")))


def account_reach_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and monthly reach per account and platform beside its summed daily reach.

    A day is matched by key: it names the seven dates on which a week that holds it
    may start, and the first day of its month. Exactly repeated rows count once.
    """
    who = ["account_id", "publisher_platform"]

    def rows(name: str) -> DataFrame:
        # The daily fact keeps account ids as text, so the others do here, too.
        spec = replace(FACTS[f"{name}_publisher_platform_account_report"], account_type="string")
        landing = facts.read_feed(spark, base, spec)
        return empty(spark, spec.schema()) if landing is None else facts.load_fact(landing, spec).distinct()

    days = rows("daily").groupBy("date", *who).agg(F.sum("reach").alias("reach"), F.sum("impressions").alias("impressions"))
    starts = F.array(*[F.struct(F.lit("week").alias("period"), F.date_sub("date", back).alias("start")) for back in range(7)],
                     F.struct(F.lit("month").alias("period"), F.trunc("date", "month").alias("start")))
    held = days.withColumn("_of", F.explode(starts)).groupBy(F.col("_of.period").alias("period"), F.col("_of.start").alias("_start"), *who).agg(
        F.sum("reach").alias("daily_reach"), F.sum("impressions").alias("daily_impressions"), F.count("*").alias("_days")
    )
    periods = rows("weekly").select(F.lit("week").alias("period"), "date", *who, "reach", "impressions", "spend").unionByName(
        rows("monthly").select(F.lit("month").alias("period"), "date", *who, "reach", "impressions", "spend")
    )
    periods = periods.groupBy("period", "date", *who).agg(*[F.sum(c).alias(c) for c in ("reach", "impressions", "spend")])
    start = F.when(F.col("period") == "week", F.col("date")).otherwise(F.trunc("date", "month"))
    out = periods.withColumn("_start", start).join(held, ["period", "_start", *who], "left")
    return out.select(
        "period", "date", *who, "reach", "impressions", "spend", "daily_reach", "daily_impressions", F.coalesce("_days", F.lit(0)).alias("days"),
        safe_divide(F.col("daily_reach").cast("double"), F.col("reach")).alias("reach_overlap"),
    )


def custom_conversion_performance(spark: SparkSession, base: str) -> DataFrame:
    """What every custom conversion recorded in ads: also those that never fired, and those without a definition."""
    fired = facts.ad_report_actions(spark, base).where(F.col("action_type").startswith(CUSTOM_CONVERSION))
    fired = fired.withColumn("conversion_id", F.substring("action_type", len(CUSTOM_CONVERSION) + 1, 1_000_000)).where("conversion_id <> ''")
    fired = fired.groupBy("conversion_id").agg(
        F.sum("value").alias("total_value"), F.countDistinct("ad_id").alias("ad_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    known = entities.custom_conversions_history(spark, base).where("is_current").select(
        F.col("id").alias("conversion_id"), "name", "account_id", F.lit(True).alias("is_defined")
    )
    return known.join(fired, "conversion_id", "full").select(
        "conversion_id", "name", "account_id", F.coalesce("is_defined", F.lit(False)).alias("is_defined"),
        "total_value", F.coalesce("ad_count", F.lit(0)).alias("ad_count"), "first_date", "last_date",
    )


def monthly_audience_report(spark: SparkSession, base: str) -> DataFrame:
    """How each account's monthly spend, clicks and purchases divide over the segments of every breakdown.

    One replay serves all the feeds that share the landing table, and purchases are
    totalled per landed row from its JSON. Rows without a segment form one of their own.
    """
    specs = [s for s in FACTS.values() if s.landing == "insights_breakdown_month"]
    landing = read_landing(spark, base, specs[0].landing)
    if landing is None:
        return empty(spark, T.StructType.fromDDL(AUDIENCE))
    measures, feeds = ["spend", "clicks", "impressions"], sorted({s.feed for s in specs})
    rows = facts.replayed_feeds(landing.where(F.col("breakdown").isin(feeds)), specs).select(
        *facts.typed(specs[0], ["date", "account_id", *measures]), "breakdown", F.col("breakdown_value").alias("segment"),
        element_total("actions", "value", "purchase").alias("purchases"),
    )
    key = ["date", "account_id", "breakdown"]
    out = rows.groupBy(*key, "segment").agg(*[F.sum(c).alias(c) for c in (*measures, "purchases")])
    return out.withColumns({
        "ctr": safe_divide("clicks", "impressions") * 100,
        "cost_per_purchase": safe_divide("spend", "purchases"),
        "spend_share": safe_divide("spend", F.sum("spend").over(Window.partitionBy(*key))) * 100,
    })


def dated_versions(snapshots: DataFrame, key: str, at: Column, day: Column, values: dict[str, str]) -> DataFrame:
    """One row per ``key`` with its snapshots by day (``_days``) and its earliest one (``_first``).

    ``at`` orders an entity's snapshots, NULL first, and ``day`` is its date as text.
    Only a day's last snapshot is kept, so an entity's list is no longer than the days
    on which it was sent. Ties go to the snapshot extracted last.
    """
    version = F.struct(*[F.col(c).alias(out) for out, c in values.items()]).alias("version")
    extracted = F.unix_micros("_time_extracted")
    sent = snapshots.select(
        F.col(key).cast("string").alias("_key"), day.alias("day"),
        F.struct(at.alias("at"), extracted.alias("sent"), version).alias("_late"), F.struct(at.alias("at"), (-extracted).alias("sent"), version).alias("_early"),
    )
    days = sent.where("_key IS NOT NULL").groupBy("_key", "day").agg(F.max("_late").alias("_late"), F.min("_early").alias("_early"))
    newest = F.struct("day", F.col("_late.version").alias("version"))
    return days.groupBy("_key").agg(F.sort_array(F.collect_list(newest)).alias("_days"), F.min("_early")["version"].alias("_first"))


def join_valid(rows: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_valid``, the version of the entity ``key`` names that held on the row's date, by an equi-join.

    Before the entity's first day its earliest version counts; an unknown entity gives NULL.
    """
    until = F.filter("_days", lambda v: v["day"].isNull() | (v["day"] <= F.col("date").cast("string")))
    valid = F.coalesce(F.try_element_at(until, F.lit(-1))["version"], F.col("_first"))
    return rows.join(versions, rows[key] == versions["_key"], "left").withColumn("_valid", valid).drop("_key", "_days", "_first")


def report_ad_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each ad's daily results under the status, names and parents that were valid on the day.

    Renaming, moving or pausing something leaves earlier days as they were. A link
    that leads nowhere gives NULLs from there on up, so total cost stays the ad fact's.
    """
    measures = {"cost": "spend", "clicks": "clicks", "impressions": "impressions"}
    out = facts.ad_report(spark, base).groupBy("date", "ad_id").agg(*[F.sum(c).alias(name) for name, c in measures.items()])
    out = out.withColumn("_link", F.col("ad_id"))
    for table, key, values in LINKS:
        landing = read_landing(spark, base, table)
        needed = {**dict.fromkeys((key, "updated_time", *values.values()), "string"), "_time_extracted": "timestamp"}
        snapshots = ensure_columns(empty(spark, T.StructType([])) if landing is None else landing, needed)
        at, day = F.col("updated_time"), F.substring("updated_time", 1, 10)
        if table == "account_snapshots":  # accounts carry no time of change
            at, day = F.unix_micros("_time_extracted"), F.date_from_unix_date(F.floor(F.unix_seconds("_time_extracted") / 86_400).cast("int")).cast("string")
        out = join_valid(out, dated_versions(snapshots, key, at, day, values), "_link").drop("_link")
        out = out.withColumns({name: F.col("_valid")[name] for name in values}).drop("_valid")
    named = [name for _, _, values in LINKS for name in values if name != "_link"]
    return out.select("date", "ad_id", *named, *measures)
