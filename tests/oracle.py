"""Comparison of a Spark result with DuckDB reference SQL over the same landing tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb

# Columns whose values are the load's own clock and so differ between engines.
CLOCK_COLUMNS = {"_loaded_at", "last_synced_at"}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(base).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


class Approx(float):
    """A double compared with a relative tolerance, since sums depend on addition order."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple("~" if isinstance(v, float) else repr(v) for v in row)


def compare(df, con, sql, skip=CLOCK_COLUMNS):
    """Return (missing, extra) rows; both empty when the results agree as multisets.

    Rows are matched exactly on their non-double values and with a relative
    tolerance on doubles.
    """
    columns = [c for c in df.columns if c not in skip]
    duck_names = con.sql(sql).columns
    assert [c for c in duck_names if c not in skip] == columns, (duck_names, df.columns)
    got = sorted(spark_rows(df, columns), key=_key)
    want = sorted(duck_rows(con, sql, columns), key=_key)
    missing, extra = [], list(got)
    for row in want:
        for i, cand in enumerate(extra):
            if cand == row:
                del extra[i]
                break
        else:
            missing.append(row)
    return missing, extra
