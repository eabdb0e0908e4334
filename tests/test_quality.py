"""Losses of the fact loads and the way figures settle, on rows small enough to check by hand."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from adspark.plans import performance, quality
from adspark.sources.tables import table_path


def test_losses_are_counted_per_column(spark):
    # Made-up landed values: unparseable numbers, a broken array, items without a type, pairs without a number.
    at = [datetime(2026, 4, d, 6) for d in (1, 2, 3)]
    rows = [("1", "x", '[{"action_type": "lead"}, 5, {"value": "1"}]', "a:1,b:1.5", at[0]), ("", "1e2", "{}", None, at[1]), (None, "2", "[]", "c:2", at[2])]
    landing = spark.createDataFrame(rows, "clicks string, spend string, actions string, conversions string, _time_extracted timestamp")
    got = {r["column_name"]: tuple(r)[3:] for r in quality.column_quality(landing, "t", ("conversions",)).collect()}
    assert got == {
        "clicks": (3, 1, 1, None, None, at[1]),
        "spend": (3, 0, 1, None, None, at[0]),
        "actions": (3, 0, 1, 3, 2, at[1]),
        "conversions": (3, 1, 0, 3, 1, at[0]),
    }


def insights(spark, folder, rows):
    """A made-up landing table: (day of extraction, account, day, spend)."""
    out = [("9", a, f"2026-04-{d:02}", s, datetime(2026, 4, 1) + timedelta(days=e - 1)) for e, a, d, s in rows]
    spark.createDataFrame(out, "ad_id string, account_id string, date_start string, spend string, _time_extracted timestamp").write.parquet(table_path(folder, "insights_ad"))


def test_lag_follows_restated_and_emptied_days(spark, scratch):
    """Account 1's first day is restated, then emptied by a batch that spans it; rows without an account add up."""
    insights(spark, scratch, [
        (2, "1", 1, "5"), (3, "1", 1, "8"), (3, "1", 2, "4"), (4, "2", 1, "1"), (4, "1", 3, "2"), (5, "1", 1, None), (5, "1", 3, "1"),
        (2, None, 1, "3"), (3, None, 1, "3"),
    ])
    got = {(r["account_id"], r["date"].day, r["run_id"]): (r["age_days"], r["spend"], r["spend_share"]) for r in quality.restatement_lag(spark, scratch).collect()}
    assert got == {
        (1, 1, 1): (1, 5.0, None), (1, 1, 2): (2, 8.0, None), (1, 1, 3): (3, None, None), (1, 1, 4): (4, None, None),
        (1, 2, 2): (1, 4.0, None), (1, 2, 3): (2, None, None),
        (1, 3, 3): (1, 2.0, 2.0), (1, 3, 4): (2, 1.0, 1.0),
        (2, 1, 3): (3, 1.0, 1.0),
        (None, 1, 1): (1, 3.0, 0.5), (None, 1, 2): (2, 6.0, 1.0),
    }


def test_ad_keeps_the_name_and_parent_of_the_day(spark, scratch):
    """The ad is renamed and moved on the 3rd; its new ad set is unknown, so everything above is missing from then on."""
    insights(spark, scratch, [(9, "1", d, "1") for d in (1, 3, 5)])
    sent = datetime(2026, 4, 8)
    ads = [("9", "old", "70", "2026-04-02T10:00:00+0000", sent), ("9", "new", "71", "2026-04-03T23:00:00+0000", sent)]
    spark.createDataFrame(ads, "id string, name string, adset_id string, updated_time string, _time_extracted timestamp").write.parquet(table_path(scratch, "ad_snapshots"))
    spark.createDataFrame([("70", "set", None, sent)], "id string, name string, updated_time string, _time_extracted timestamp").write.parquet(table_path(scratch, "adset_snapshots"))
    got = sorted((r["date"], r["ad_name"], r["ad_set_id"], r["ad_set_name"], r["campaign_id"], r["cost"]) for r in performance.report_ad_as_of(spark, scratch).collect())
    assert got == [
        (date(2026, 4, 1), "old", "70", "set", None, 1.0), (date(2026, 4, 3), "new", None, None, None, 1.0), (date(2026, 4, 5), "new", None, None, None, 1.0),
    ]


def test_missing_landing_tables_give_empty_results(spark, scratch):
    base = os.path.join(scratch, "none")
    for query in (quality.landing_quality, quality.restatement_lag, performance.monthly_audience_report, performance.report_ad_as_of):
        assert query(spark, base).count() == 0
