"""Edge cases of the operators and loads on small frames built here."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adspark.functions.columns import name_piece, row_hash
from adspark.operators.batches import assign_batches
from adspark.operators.replace import replace_range
from adspark.plans.creatives import creative_utm
from adspark.plans.entities import load_close_only, load_entity
from adspark.plans.facts import load_fact
from adspark.plans.registry import ENTITIES, FACTS
from adspark.operators.explode import element_total, explode_actions
from adspark.plans.reports import join_creative_images

T0 = datetime(2026, 4, 2, 2, 0, 0, tzinfo=timezone.utc)
AD_LANDING = (
    "ad_id string, account_id string, date_start string, clicks string, impressions string, spend string, "
    "actions string, action_values string, conversions string, conversion_values string, _time_extracted timestamp"
)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def utc(seconds: float) -> datetime:
    """The instant as Spark returns it to Python in a UTC session: naive UTC."""
    return at(seconds).replace(tzinfo=None)


def ad_rows(spark, rows):
    """Ad insights landing rows: (ad, account, day, clicks, actions, stamp seconds)."""
    data = [
        (ad, acct, day, clicks, "100", "1.50", actions, None, None, None, at(s))
        for ad, acct, day, clicks, actions, s in rows
    ]
    return spark.createDataFrame(data, AD_LANDING)


def runs_of(spark, seconds):
    df = spark.createDataFrame([(i, at(s)) for i, s in enumerate(seconds)], "i int, _time_extracted timestamp")
    return [r.run_id for r in assign_batches(df).orderBy("i").collect()]


def test_only_gaps_over_120_whole_seconds_split(spark):
    assert runs_of(spark, [0, 120, 240.999999, 361.999999]) == [1, 1, 1, 2]


def test_long_dense_extraction_and_ties_form_one_batch(spark):
    assert set(runs_of(spark, [100 * i for i in range(37)] + [0, 0, 3600])) == {1}


def test_replace_keeps_other_accounts_and_dates_outside_the_range(spark):
    target = spark.createDataFrame(
        [(a, date(2026, 4, d), f"{a}{d}") for a in ("A", "B") for d in (1, 2, 3, 4)], "acct string, date date, v string"
    )
    batch = spark.createDataFrame([("A", date(2026, 4, 1), "new1"), ("A", date(2026, 4, 3), "new3")], target.schema)
    out = {(r.acct, r.date.day, r.v) for r in replace_range(target, batch, "acct").collect()}
    assert out == {("A", 1, "new1"), ("A", 3, "new3"), ("A", 4, "A4")} | {("B", d, f"B{d}") for d in (1, 2, 3, 4)}


def test_restated_empty_actions_clear_older_action_rows(spark):
    landing = ad_rows(
        spark,
        [
            ("1", "10", "2026-04-01", "5", '[{"action_type":"link_click","value":"3"}]', 0),
            ("1", "10", "2026-04-01", "6", "[]", 86400),
        ],
    )
    assert load_fact(landing, FACTS["ad_report_actions"]).count() == 0
    metrics = load_fact(landing, FACTS["ad_report"]).collect()
    assert [(r.clicks, r.run_id) for r in metrics] == [(6, 2)]


def test_duplicates_in_a_batch_are_all_kept_and_null_accounts_survive(spark):
    landing = ad_rows(
        spark,
        [
            ("1", "10", "2026-04-01", "5", None, 0),
            ("1", "10", "2026-04-01", "5", None, 1),
            ("2", None, "2026-04-01", "7", None, 2),
            ("1", "10", "2026-04-01", "9", None, 86400),
        ],
    )
    rows = sorted((r.ad_id, r.clicks, r.run_id) for r in load_fact(landing, FACTS["ad_report"]).collect())
    assert rows == [("1", 9, 2), ("2", 7, 1)]
    dup = ad_rows(spark, [("1", "10", "2026-04-01", "5", None, 0), ("1", "10", "2026-04-01", "5", None, 1)])
    assert load_fact(dup, FACTS["ad_report"]).count() == 2


def test_dirty_metrics_become_null(spark):
    landing = ad_rows(
        spark,
        [("1", "10", "2026-04-01", c, None, i) for i, c in enumerate(["n/a", "", "1.5e2", " 12", "12"])],
    )
    clicks = sorted(load_fact(landing, FACTS["ad_report"]).select("clicks").collect(), key=lambda r: (r[0] is None, r[0]))
    assert [r.clicks for r in clicks] == [12, None, None, None, None]


def test_bad_date_and_null_ad_fail_the_load(spark):
    with pytest.raises(PySparkException):
        load_fact(ad_rows(spark, [("1", "10", "2026-13-45", "1", None, 0)]), FACTS["ad_report"]).collect()
    with pytest.raises(PySparkException):
        load_fact(ad_rows(spark, [(None, "10", "2026-04-01", "1", None, 0)]), FACTS["ad_report"]).collect()


@pytest.mark.parametrize(
    "actions, expected",
    [
        (None, []),
        ("[]", []),
        ("junk", []),
        ('{"action_type":"a","value":"1"}', []),
        ('[{"value":"1"}]', []),
        ('[{"action_type":"a"},5]', [("a", None, None, None, None)]),
        ('[{"action_type":"b","value":"2.5","inline":"x","7d_click":"1e1","1d_view":"12,5"}]', [("b", 2.5, None, 10.0, None)]),
    ],
)
def test_action_elements(spark, actions, expected):
    landing = ad_rows(spark, [("1", "10", "2026-04-01", "1", actions, 0)])
    out = load_fact(landing, FACTS["ad_report_actions"]).collect()
    assert [(r.action_type, r.value, r.inline, r._7_d_click, r._1_d_view) for r in out] == expected


REGION_LANDING = (
    "ad_id string, account_id string, date_start string, region string, clicks string, impressions string, "
    "spend string, actions string, action_values string, conversions string, conversion_values string, "
    "tenant string, _time_extracted timestamp"
)


def region_rows(spark, conversions):
    return spark.createDataFrame(
        [("1", "10", "2026-04-01", "Île", "1", "2", "3", None, None, conversions, None, None, T0)], REGION_LANDING
    )


def test_pairs_repeat_keys_and_reject_fractional_counts(spark):
    out = load_fact(region_rows(spark, "a:1,a:2,b:1.5, c:3"), FACTS["region_report_conversions"]).collect()
    assert [(r.conversion_type, r.conversion_count) for r in out] == [("a", 1), ("a", 2), ("b", None), (" c", 3)]
    assert load_fact(region_rows(spark, None), FACTS["region_report_conversions"]).count() == 0


def test_pair_without_colon_fails_the_load(spark):
    with pytest.raises(PySparkException):
        load_fact(region_rows(spark, "a:1,b"), FACTS["region_report_conversions"]).collect()


def test_row_hash_digest(spark):
    df = spark.createDataFrame([("1", "2024-01-01", None)], "a string, b string, c string")
    assert df.select(row_hash("a", "b", "c")).first()[0] == "f11d843bf94a2b2f100fff4ecedc574f"


def test_name_pieces_with_a_regex_delimiter(spark):
    # The names are made up for the test.
    df = spark.createDataFrame([(" Brand .* Promo\t",)], "n string")
    pieces = df.select(*[name_piece("n", ".*", i).alias(f"p{i}") for i in range(1, 6)]).first()
    assert tuple(pieces) == ("Brand", "Promo", None, None, None)


CAMPAIGN_LANDING = (
    "id string, name string, account_id string, updated_time string, created_time string, tenant string, "
    "_time_extracted timestamp"
)


def test_overwrite_entity_keeps_the_latest_update_time_even_if_extracted_earlier(spark):
    landing = spark.createDataFrame(
        [
            ("c1", "new", "10", "2026-04-02T00:00:00+0000", "x", None, at(0)),
            ("c1", "stale", "10", "2026-04-01T00:00:00+0000", "x", None, at(86400)),
        ],
        CAMPAIGN_LANDING,
    )
    assert [r.name for r in load_entity(landing, ENTITIES["campaign_history"]).collect()] == ["new"]


CC_LANDING = (
    "account_id string, id string, name string, creation_time string, last_fired_time string, tenant string, "
    "_time_extracted timestamp"
)


def test_versioned_history_ignores_tenant_only_changes_of_custom_conversions(spark):
    day = 86400
    landing = spark.createDataFrame(
        [
            ("10", "k1", "Buy", "t0", "f1", "tenant-a", at(0)),
            ("10", "k1", "Buy", "t0", "f1", "tenant-b", at(day)),
            ("10", "k1", "Buy now", "t0", "f1", "tenant-b", at(2 * day)),
            ("10", "k1", "Buy now", "t0", "f1", "tenant-b", at(3 * day)),
            ("10", "k2", "Lead", "t0", None, None, at(2 * day + 5)),
        ],
        CC_LANDING,
    )
    rows = load_entity(landing, ENTITIES["custom_conversions_history"]).orderBy("id", "effective_from").collect()
    got = [(r.id, r.name, r.tenant, r.effective_from, r.effective_to, r.is_current) for r in rows]
    assert got == [
        ("k1", "Buy", "tenant-a", utc(0), utc(2 * day), False),
        ("k1", "Buy now", "tenant-b", utc(2 * day), None, True),
        ("k2", "Lead", None, utc(2 * day + 5), None, True),
    ]


def creative_landing(spark, rows):
    cols = ", ".join(f"{c} string" for c in ("id", "name", "tenant")) + ", _time_extracted timestamp"
    return spark.createDataFrame(rows, cols)


def test_creative_tenant_change_opens_a_version(spark):
    landing = creative_landing(spark, [("cr1", "A", "t1", at(0)), ("cr1", "A", "t2", at(86400))])
    rows = load_entity(landing, ENTITIES["creative_history"]).orderBy("effective_from").collect()
    assert [(r.tenant, r.is_current) for r in rows] == [("t1", False), ("t2", True)]


def test_close_only_merge_alternates_between_current_and_closed(spark):
    day = 86400
    landing = creative_landing(spark, [("cr1", "A", None, at(0)), ("cr2", "B", None, at(day)), ("cr2", "B", None, at(2 * day))])
    rows = load_close_only(landing, ENTITIES["creative_history"]).orderBy("id", "effective_from").collect()
    got = [(r.id, r.effective_from, r.effective_to, r.is_current) for r in rows]
    assert got == [
        ("cr1", utc(0), utc(0), False),
        ("cr1", utc(0), None, True),
        ("cr2", utc(day), utc(2 * day), False),
    ]


def test_creative_utm_parsing(spark):
    # The URLs are made up for the test.
    urls = {
        "a": '[{"website_url":"https://x.example/p?utm_campaign=spring%20sale&utm_campaign=later&a+b=c+d&flag&&x=1#frag"}]',
        "b": '[{"website_url":"https://x.example/p"}]',
        "c": '[{"website_url":"https://x.example/p?utm_source={{site}}&bad=%zz"}]',
        "d": None,
        "e": "[]",
    }
    landing = spark.createDataFrame(
        [(k, v, T0) for k, v in urls.items()], "id string, asset_feed_spec_link_urls string, _time_extracted timestamp"
    )
    out = {r.id: (r.parsed_utms, r.utm_campaign) for r in creative_utm(landing).collect()}
    assert out["a"] == ({"utm_campaign": "spring sale", "a+b": "c+d", "flag": "", "x": "1"}, "spring sale")
    assert out["b"] == (None, None)
    assert out["c"] == ({"utm_source": "{{site}}", "bad": "%zz"}, None)
    assert out["d"] == (None, None) and out["e"] == (None, None)


def test_timestamps_are_instants(spark):
    df = spark.createDataFrame([(T0,)], "t timestamp")
    assert df.select(F.unix_micros("t")).first()[0] == int(T0.timestamp()) * 1_000_000


def test_image_without_hash_part_matches_no_creative(spark):
    stamp = datetime(2026, 4, 2, tzinfo=timezone.utc)
    images = spark.createDataFrame(
        [("acct:abc", stamp, "r1", "https://img/abc", "https://img/abc/128"),
         ("nohash", stamp, "r2", "https://img/x", "https://img/x/128")],
        "id string, effective_from timestamp, _row_id string, permalink_url string, url_128 string",
    )
    creatives = spark.createDataFrame([("c1", "abc"), ("c2", None), ("c3", "")], "id string, image_hash string")
    got = {r.id: r.image_permalink_url for r in join_creative_images(creatives, images).collect()}
    assert got == {"c1": "https://img/abc", "c2": None, "c3": None}


def test_element_totals_equal_summing_the_exploded_rows(spark):
    # Made-up action arrays: bare numbers, untyped objects, unparseable and missing values.
    texts = [
        '[{"action_type":"purchase","value":"2.5"},{"action_type":"purchase","value":"1"},7]',
        '[{"action_type":"purchase","value":"x"},{"action_type":"link_click","value":"3","7d_click":"1e1"}]',
        '[{"value":"9"},{"action_type":"purchase"}]',
        "[]",
        "not json",
        None,
        '{"action_type":"purchase","value":"4"}',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, actions string")
    exploded = explode_actions(df, "actions", keep=["i"])
    for field, measure, event in [("value", "value", "purchase"), ("7d_click", "_7_d_click", None), ("value", "value", None)]:
        rows = exploded if event is None else exploded.where(F.col("action_type") == event)
        want = {r.i: r.total for r in rows.groupBy("i").agg(F.sum(measure).alias("total")).collect()}
        got = {r.i: r.total for r in df.select("i", element_total("actions", field, event).alias("total")).collect()}
        assert {i: t for i, t in got.items() if t is not None} == {i: t for i, t in want.items() if t is not None}
