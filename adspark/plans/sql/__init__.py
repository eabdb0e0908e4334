"""Reference SQL, in DuckDB's dialect, stating what each query returns.

Each ``<query>.sql`` file reads the landing tables as views named after the
tables and computes the query's result by the plain definitions (ordered
windows over all rows, correlated ``NOT EXISTS`` for replacement), written
independently of the Spark plans. Tests run both and compare the rows.
``@<query>`` in a file stands for the result of another one.
"""

from __future__ import annotations

import re
from pathlib import Path

from adspark.plans.registry import FACTS
from adspark.plans.specs import FactSpec

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    file = _HERE / f"{name}.sql"
    text = file.read_text() if file.exists() else _derived(FACTS[name])
    return re.sub(r"@(\w+)", lambda other: f"({reference_sql(other[1])})", text)


def _derived(spec: FactSpec) -> str:
    """A breakdown fact is the device fact over its own feed; a weekly or monthly account fact is the daily one over its own table."""
    like = re.sub("^(weekly|monthly)_publisher", "daily_publisher", spec.name)
    if spec.feed is None:
        text = (_HERE / f"{like}.sql").read_text().replace("FROM insights_account_platform", f"FROM {spec.landing}")
        same = spec.account_type == FACTS[like].account_type
        return text if same else f"SELECT * REPLACE (CAST(account_id AS BIGINT) AS account_id) FROM ({text})"
    text = (_HERE / f"device_report{spec.name.partition('_report')[2]}.sql").read_text()
    feed = f"FROM (SELECT * RENAME (breakdown_value AS {spec.feed_column}) FROM {spec.landing} WHERE breakdown = '{spec.feed}')"
    text = text.replace("FROM insights_device", feed).replace("device_platform", spec.feed_column)
    if spec.account_type == "string":  # kept, and compared between batches, as landed
        text = text.replace("CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END", "account_id")
    return text if "_synced" in spec.columns else re.sub(r"\n *_time_extracted AS _synced,", "", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
