"""Every query against its DuckDB reference SQL on the shipped tables and the odd copy."""

from __future__ import annotations

import os

import pytest
from catalog import SINKS
from oracle import compare, duck

from adspark.plans.sql import reference_sql

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(SINKS))
def test_sink_reads_back_what_it_wrote(spark, dataset, name):
    base, con = dataset
    fn, sql = SINKS[name]
    missing, extra = compare(fn(spark, base), con, reference_sql(sql))
    assert not missing and not extra, (missing[:3], extra[:3])
