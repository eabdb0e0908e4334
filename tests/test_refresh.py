"""The full refresh, the stored ad report, and the values of the facts that share landing tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T
from adspark.plans import refresh
from adspark.plans.registry import FACTS

SHARED = sorted(n for n, s in FACTS.items() if s.feed or s.landing in ("insights_account_platform_week", "insights_account_platform_month"))


def test_refresh_without_landing_tables_leaves_all_targets_empty(spark, scratch):
    got = refresh.refresh_all(spark, os.path.join(scratch, "none"), os.path.join(scratch, "out")).collect()
    assert len(got) == 65 and all(r["row_count"] == 0 and r["total"] is None for r in got)
