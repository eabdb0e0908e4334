"""Properties checked against brute-force definitions on generated inputs, and plan checks."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from catalog import QUERIES
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adspark.operators.batches import assign_batches, extraction_gaps, latest_batch
from adspark.operators.replace import replace_range
from adspark.plans.facts import batch_rows, load_fact
from adspark.plans.registry import FACTS

T0 = datetime(2026, 4, 2, tzinfo=timezone.utc)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

gaps = st.lists(
    st.one_of(
        st.integers(0, 5_000_000),
        st.sampled_from([119_999_999, 120_000_000, 120_500_000, 120_999_999, 121_000_000, 121_000_001]),
        st.integers(121_000_000, 900_000_000),
    ),
    min_size=1,
    max_size=40,
)


def plain_runs(stamps_us):
    """Runs by the definition: a new run wherever the gap, in whole seconds, exceeds 120."""
    order = sorted(range(len(stamps_us)), key=lambda i: stamps_us[i])
    runs, run, prev = [0] * len(stamps_us), 0, None
    for i in order:
        if prev is None or (stamps_us[i] - prev) // 1_000_000 > 120:
            run += 1
        runs[i], prev = run, stamps_us[i]
    return runs


@SLOW
@given(gaps=gaps, shuffle=st.randoms())
def test_bucketed_batches_equal_the_plain_definition(spark, gaps, shuffle):
    base = int(T0.timestamp() * 1_000_000)
    stamps, t = [], base
    for g in gaps:
        t += g
        stamps.append(t)
    shuffle.shuffle(stamps)
    rows = [(i, T0 + timedelta(microseconds=s - base)) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "i int, _time_extracted timestamp")
    got = [r.run_id for r in assign_batches(df).orderBy("i").collect()]
    assert got == plain_runs(stamps)




@SLOW
@given(gaps=gaps, shuffle=st.randoms())
def test_latest_batch_is_the_highest_plain_run(spark, gaps, shuffle):
    base = int(T0.timestamp() * 1_000_000)
    stamps, t = [], base
    for g in gaps:
        t += g
        stamps.append(t)
    shuffle.shuffle(stamps)
    rows = [(i, T0 + timedelta(microseconds=s - base)) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "i int, _time_extracted timestamp")
    runs = plain_runs(stamps)
    want = sorted(i for i, r in enumerate(runs) if r == max(runs))
    assert sorted(r.i for r in latest_batch(df).collect()) == want

stamp_steps = st.lists(
    st.one_of(
        st.just(0),
        st.integers(1, 999_999),
        st.sampled_from([1_000_000, 3_599_999_999, 3_600_000_000, 120_999_999, 121_000_000]),
        st.integers(1_000_000, 20_000_000_000),
    ),
    min_size=1,
    max_size=40,
)


@SLOW
@given(steps=stamp_steps, shuffle=st.randoms())
def test_gaps_equal_the_plain_definition(spark, steps, shuffle):
    base = int(T0.timestamp() * 1_000_000)
    stamps, t = [], base
    for step in steps:
        t += step
        stamps.append(t)
    shuffle.shuffle(stamps)
    rows = [(T0 + timedelta(microseconds=s - base),) for s in stamps] + [(None,)]
    df = spark.createDataFrame(rows, "_time_extracted timestamp")
    out = extraction_gaps(df).select(F.unix_micros("_time_extracted").alias("us"), "gap_seconds", "starts_batch")
    got = sorted((r.us, r.gap_seconds, r.starts_batch) for r in out.collect())
    distinct = sorted(set(stamps))
    want = []
    for i, s in enumerate(distinct):
        gap = None if i == 0 else (s - distinct[i - 1]) // 1_000_000
        want.append((s, gap, gap is None or gap > 120))
    assert got == want

batches = st.lists(
    st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]), st.integers(1, 6)), min_size=1, max_size=6),
    min_size=1,
    max_size=5,
)
LANDING = (
    "ad_id string, account_id string, date_start string, clicks string, impressions string, spend string, "
    "_time_extracted timestamp"
)


def sequential_replay(batch_list):
    """Apply each batch in turn: drop rows in its accounts and date range, then add its rows."""
    target = []
    for b, rows in enumerate(batch_list, start=1):
        days = [d for _, d in rows]
        lo, hi = min(days), max(days)
        accounts = {a for a, _ in rows if a is not None}
        target = [r for r in target if not (r[1] in accounts and lo <= r[2] <= hi)]
        target += [(f"{b}-{i}", a, d, b) for i, (a, d) in enumerate(rows)]
    return sorted(target, key=lambda r: r[0])


@SLOW
@given(batch_list=batches)
def test_replay_closed_form_equals_sequential_replacement(spark, batch_list):
    data = []
    for b, rows in enumerate(batch_list, start=1):
        for i, (acct, day) in enumerate(rows):
            stamp = T0 + timedelta(days=b, seconds=i)
            data.append((f"{b}-{i}", acct, f"2026-04-0{day}", "1", "1", "1.0", stamp))
    landing = spark.createDataFrame(data, LANDING)
    out = load_fact(landing, FACTS["ad_report"]).collect()
    got = sorted(((r.ad_id, None if r.account_id is None else str(r.account_id), r.date.day, r.run_id) for r in out))
    assert got == sequential_replay(batch_list)


@SLOW
@given(batch_list=batches)
def test_replace_range_per_batch_equals_the_replay(spark, batch_list):
    data = []
    for b, rows in enumerate(batch_list, start=1):
        for i, (acct, day) in enumerate(rows):
            data.append((f"{b}-{i}", acct, f"2026-04-0{day}", "1", "1", "1.0", T0 + timedelta(days=b, seconds=i)))
    rows = batch_rows(spark.createDataFrame(data, LANDING), FACTS["ad_report"]).select("ad_id", "_scope_account", "date", "run_id")
    target = rows.limit(0)
    for b in range(1, len(batch_list) + 1):
        target = replace_range(target, rows.where(f"run_id = {b}"), "_scope_account")
    got = sorted((r.ad_id, r.run_id) for r in target.collect())
    assert got == sorted((r[0], r[3]) for r in sequential_replay(batch_list))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_plans_stay_on_the_jvm_and_emit_no_pairs(spark, data_dir, capsys):
    base = os.path.join(data_dir, "sf0.001")
    for name, fn in QUERIES.items():
        plan = physical_plan(fn(spark, base), capsys)
        assert not any(n in plan for n in PYTHON_NODES), name
        assert not any(n in plan for n in PAIR_NODES), name


def test_fact_scans_read_only_the_columns_they_use(spark, data_dir, capsys):
    base = os.path.join(data_dir, "sf0.001")
    plan = physical_plan(QUERIES["ad_report"](spark, base), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("actions" not in s and "conversion_values" not in s for s in schemas)


def test_ad_report_shares_one_replay_of_the_landing_table(spark, data_dir, capsys):
    base = os.path.join(data_dir, "sf0.001")
    plan = physical_plan(QUERIES["report_ad"](spark, base), capsys)
    scans = [line for line in plan.splitlines() if "Location" in line and "insights_ad" in line]
    # One replay: the rows, their batch numbers, the batch scopes and the scopes' batch numbers.
    assert len(scans) == 4
