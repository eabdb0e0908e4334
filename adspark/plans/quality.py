"""How far loaded figures can be trusted: landed values that the loads lose, and days that are still being restated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import safe_divide, to_double, to_long
from adspark.operators.explode import action_elements, element_total
from adspark.plans import facts
from adspark.plans.registry import FACTS
from adspark.sources.tables import empty, read_landing

LISTS = ("actions", "action_values", "conversions", "conversion_values")
CHECKED = (*facts.LONG_METRICS, *facts.DOUBLE_METRICS, *LISTS)
QUALITY = (
    "table_name string, breakdown string, column_name string, row_count long, null_count long, "
    "rejected_count long, item_count long, lost_count long, last_loss timestamp"
)
LAG = (
    "date date, account_id long, run_id long, age_days long, spend double, clicks long, impressions long, "
    "purchases double, spend_share double, purchase_share double"
)


def losses(column: str, pairs: bool = False) -> tuple[Column, Column | None, Column | None]:
    """Whether a landed value is rejected as a whole, its number of items, and how many of them give no fact row or no number."""
    value = F.col(column)
    if column in LISTS and not pairs:
        items = F.from_json(value, "array<string>")
        size = F.when(items.isNotNull(), F.size(items)).otherwise(0)
        return value.isNotNull() & items.isNull(), size, size - F.when(items.isNotNull(), F.size(action_elements(column))).otherwise(0)
    if column in LISTS:
        number = to_long if column == "conversions" else to_double
        items = F.coalesce(F.split(value, ",", -1), F.array().cast("array<string>"))
        lost = F.filter(items, lambda p: number(F.get(F.split(p, ":", -1), 1)).isNull())
        return F.lit(False), F.size(items), F.size(lost)
    number = to_long if column in facts.LONG_METRICS else to_double
    return value.isNotNull() & number(column).isNull(), None, None


def column_quality(landing: DataFrame, name: str, pair_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per feed and checked column of a landing table: its rows, NULLs, rejected values and lost list items.

    Each value is parsed once, all columns are counted in one aggregation over the
    landed rows, and the counts are laid out as rows afterwards. ``pair_columns`` hold ``key:value`` pairs instead of JSON.
    An empty table gives no rows.
    """
    feed = F.col("breakdown") if "breakdown" in landing.columns else F.lit(None).cast("string")
    columns, parsed, counts = [c for c in CHECKED if c in landing.columns], [], []
    for c in columns:
        rejected, items, lost = losses(c, c in pair_columns)
        none = F.lit(None).cast("int")
        parsed += [F.col(c).isNull().alias(f"{c}_null"), rejected.alias(f"{c}_rejected")]
        parsed += [(none if items is None else items).alias(f"{c}_items"), (none if lost is None else lost).alias(f"{c}_lost")]
        hit = F.col(f"{c}_rejected") | (F.coalesce(f"{c}_lost", F.lit(0)) > 0)
        counts.append(F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(f"{c}_null").alias("null_count"),
            F.count_if(f"{c}_rejected").alias("rejected_count"), F.sum(f"{c}_items").alias("item_count"), F.sum(f"{c}_lost").alias("lost_count"),
            F.max(F.when(hit, F.col("_time_extracted"))).alias("last_loss"),
        ))
    found = landing.select(feed.alias("breakdown"), "_time_extracted", *parsed).groupBy("breakdown").agg(F.array(*counts).alias("_columns"))
    return found.select(F.lit(name).alias("table_name"), "breakdown", F.inline("_columns"))


def landing_quality(spark: SparkSession, base: str) -> DataFrame:
    """What the fact loads lose without an error, per feed and column of every insights landing table.

    Metrics that don't parse become NULL in the facts, and list items without a type
    (or pairs without a number) leave nothing behind. ``last_loss`` tells whether a
    fault is still going on.
    """
    pairs: dict[str, set[str]] = {spec.landing: set() for spec in FACTS.values()}
    for spec in FACTS.values():
        if spec.shape == "pairs":
            pairs[spec.landing].add(spec.source_column)
    tables = [(name, read_landing(spark, base, name)) for name in sorted(pairs)]
    parts = [column_quality(rows, name, tuple(pairs[name])) for name, rows in tables if rows is not None]
    return reduce(DataFrame.unionByName, parts) if parts else empty(spark, T.StructType.fromDDL(QUALITY))


def restatements(days: DataFrame, account: str, values: list[str]) -> DataFrame:
    """The totals of each account's date after every load that changed them.

    ``days`` has one row per run_id, ``account`` and date of a batch, with the
    batch's totals in ``values`` and its first stamp in ``started``. A load replaces
    an account's dates within the range of its batch, so a date's totals after it are
    the batch's own, or NULL where the batch has none. Rows without an account are
    never replaced and add up.
    """
    totals = F.map_from_entries(F.collect_list(F.struct("date", F.struct(*values).alias("total"))))
    loads = days.groupBy("run_id", account).agg(
        totals.alias("_own"), F.min("date").alias("_lo"), F.max("date").alias("_hi"), F.min("started").alias("started")
    )
    run = Window.partitionBy("run_id")
    loads = loads.withColumns({"_lo": F.min("_lo").over(run), "_hi": F.max("_hi").over(run), "started": F.min("started").over(run)})
    ever = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_own")).over(Window.partitionBy(account))))
    within = F.filter("_ever", lambda d: d.between(F.col("_lo"), F.col("_hi")))
    dated = loads.withColumn("_ever", ever).withColumn("date", F.explode(F.when(F.col(account).isNull(), F.map_keys("_own")).otherwise(within)))
    each = dated.select("run_id", account, "date", "started", F.try_element_at("_own", F.col("date")).alias("_total"))
    order = Window.partitionBy(account, "date").orderBy("run_id")
    piled = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = F.col("_total").isNotNull() | F.lag("_total").over(order).isNotNull()
    standing = [F.when(F.col(account).isNull(), F.sum(F.col("_total")[v]).over(piled)).otherwise(F.col("_total")[v]).alias(v) for v in values]
    return each.select("run_id", account, "date", "started", changed.alias("_changed"), *standing).where("_changed").drop("_changed")


def restatement_lag(spark: SparkSession, base: str) -> DataFrame:
    """Each account's daily spend and purchases after every load that touched them, as shares of their final figures.

    Read by age in days, the shares tell from when on a day can be trusted. The landed
    rows are aggregated once, to a row per batch, account and date.
    """
    specs = [FACTS["ad_report"], FACTS["ad_report_actions"]]
    landing = read_landing(spark, base, specs[0].landing)
    if landing is None:
        return empty(spark, T.StructType.fromDDL(LAG))
    values = ["spend", "clicks", "impressions", "purchases"]
    rows = facts.batch_rows(landing, specs[0], checked=specs).select(
        "run_id", facts.SCOPE_ACCOUNT, "_time_extracted", *facts.typed(specs[0], ["date", *values[:3]]), element_total("actions", "value", "purchase").alias("purchases")
    )
    days = rows.groupBy("run_id", F.col(facts.SCOPE_ACCOUNT).alias("account_id"), "date").agg(
        F.min("_time_extracted").alias("started"), *[F.sum(v).alias(v) for v in values]
    )
    after = restatements(days, "account_id", values)
    whole = Window.partitionBy("account_id", "date").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    final = lambda c: F.last(c).over(whole)
    age = F.floor(F.unix_seconds("started") / 86_400) - F.unix_date("date")
    return after.select(
        "date", "account_id", "run_id", age.cast("long").alias("age_days"), *values,
        safe_divide("spend", final("spend")).alias("spend_share"), safe_divide("purchases", final("purchases")).alias("purchase_share"),
    )
