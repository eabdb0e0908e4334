"""Faulty landed values: what fails a load, what becomes NULL, and what must not slow it down."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adspark.functions.columns import json_scalar, to_double, to_long
from adspark.operators.replace import replay_cover
from adspark.plans.facts import batch_rows, load_fact
from adspark.plans.registry import FACTS

LANDED = "ad_id string, account_id string, date_start string, region string, clicks string, conversions string, tenant string, _time_extracted timestamp"


def test_numbers_end_where_their_text_ends(spark):
    # Made-up metric texts: a trailing newline, and a value beyond any double.
    row = spark.createDataFrame([("12\n", "1e999", "7")], "a string, b string, c string").select(to_long("a"), to_double("a"), to_double("b"), to_long("c")).first()
    assert tuple(row) == (None, None, None, 7)


@pytest.mark.parametrize(("url", "want"), [("{{product.url}}?utm_campaign=spring", "{{product.url}}?utm_campaign=spring"), ("[sale] now", "[sale] now")])
def test_text_that_starts_like_json_stays(spark, url, want):
    frame = spark.createDataFrame([(url,)], "u string").select(F.to_json(F.array(F.struct("u"))).alias("j"))
    assert frame.select(json_scalar("j", "$[0].u"), json_scalar("j", "$[0]")).first()[:] == (want, None)


@pytest.mark.parametrize("fault", [{"ad_id": None}, {"conversions": "lead"}])
def test_a_bad_row_fails_the_load_even_if_it_is_replaced_later(spark, fault):
    good = {"ad_id": "1", "account_id": "5", "date_start": "2026-04-01", "region": "x", "clicks": "1", "conversions": "lead:1", "tenant": None}
    rows = [{**good, **fault, "_time_extracted": datetime(2026, 4, 2)}, {**good, "_time_extracted": datetime(2026, 4, 3)}]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], LANDED)
    spec = FACTS["ad_report" if "ad_id" in fault else "region_report_conversions"]
    with pytest.raises(Exception, match="required value is NULL or a pair has no"):
        load_fact(frame, spec).collect()


def test_a_far_date_adds_one_cover_row(spark):
    days = ["2026-04-01", "2026-04-02", "9999-12-31"]
    frame = spark.createDataFrame([("1", "5", d, "x", "1", None, None, datetime(2026, 4, 3)) for d in days], LANDED)
    assert replay_cover(batch_rows(frame, FACTS["ad_report"]), "_scope_account").count() == 3


@pytest.mark.parametrize("name", sorted(FACTS))
def test_every_fact_has_its_declared_schema(spark, name):
    spec = FACTS[name]
    columns = {c: "string" for c in ("ad_id", "campaign_id", "account_id", "account_name", "campaign_name", "publisher_platform", "date_start", "tenant", spec.feed_column or "region")}
    frame = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()) + ", _time_extracted timestamp")
    found = load_fact(frame, spec)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in spec.schema()]
