"""Keyed merges of entity records: upsert, versioned (SCD2) and close-only.

Every versioned operator first reduces the snapshots to one per (id, run)
with a map-side combined aggregate, then runs ordered windows inside each
id's rows. After the reduction an id has at most one row per extraction
run, so no window group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Overwrite matched rows with the source's, insert new ones, delete nothing."""
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def newest_per_run(rows: DataFrame, key: str, run: str, ts: str, tie: str) -> DataFrame:
    """Each key's newest row within each run (ties broken on ``tie``).

    An aggregate, not a window: ``max`` of a struct led by (stamp, tie) is
    combined map-side, so a key with very many snapshots in one run is
    reduced in every task before the shuffle.
    """
    others = [c for c in rows.columns if c not in (key, run)]
    best = F.max(F.struct(F.col(ts).alias("_ts"), F.col(tie).alias("_tie"), *[F.col(c) for c in others]))
    newest = rows.groupBy(key, run).agg(best.alias("_best"))
    return newest.select(key, run, *[F.col("_best")[c].alias(c) for c in others])


def scd2_versions(rows: DataFrame, key: str, run: str, ts: str, change: str, tie: str | None = None) -> DataFrame:
    """Validity intervals from snapshots grouped into extraction runs.

    In run order, each key takes its newest snapshot of the run. A version
    opens when the key has none yet or when ``change`` (a digest of the
    tracked values) differs from the current version's; the previous version
    closes at the new one's ``effective_from``. Adds effective_from,
    effective_to and is_current.
    """
    newest = newest_per_run(rows, key, run, ts, tie or change)
    by_run = Window.partitionBy(key).orderBy(run)
    prev = F.lag(change).over(by_run)
    opens = prev.isNull() | (prev != F.col(change))
    opened = newest.withColumn("_opens", opens).where("_opens").drop("_opens")
    nxt = F.lead(ts).over(by_run)
    return (
        opened.withColumn("effective_from", F.col(ts))
        .withColumn("effective_to", nxt)
        .withColumn("is_current", nxt.isNull())
    )


def scd2_merge(target: DataFrame, rows: DataFrame, key: str, run: str, ts: str, change: str) -> DataFrame:
    """Merge the snapshots of later runs into a versioned target, as run after run would.

    ``target`` has the columns of ``rows`` but ``run`` and ``ts``, and
    effective_from, effective_to and is_current. A key's current version counts as
    the snapshot of an earlier run: where ``change`` differs from it, it closes and
    a new version opens; a new key opens one; an unchanged key stays as it is.
    Closed versions and keys without new snapshots are not looked at.
    """
    seen = rows.select(key).distinct()
    current = target.where("is_current")
    opened = current.join(seen, key, "left_semi").withColumns({run: F.lit(0).cast("bigint"), ts: F.col("effective_from")})
    merged = scd2_versions(opened.select(*rows.columns).unionByName(rows), key, run, ts, change)
    kept = target.where("NOT is_current").unionByName(current.join(seen, key, "left_anti"))
    return kept.unionByName(merged.select(*target.columns))


def close_only_versions(
    rows: DataFrame, key: str, run: str, ts: str, tie: str, last_run: Column
) -> DataFrame:
    """Rows of a merge that closes every matched current row and opens no successor.

    One load runs per extraction run, and the landing table is kept, so the
    load of run ``k`` sees each key's newest snapshot among runs ``<= k``.
    From its first run a key alternates: opened by one load, closed by the
    next. Each opening load is a probe joined, as of its run, to the newest
    snapshot: probes and snapshots are unioned and a running ``last`` fills
    every probe with the newest snapshot so far. Output rows are the opened
    ones, closed at the next load's newest stamp when there is a next load.
    """
    newest = newest_per_run(rows, key, run, ts, tie)
    values = [c for c in newest.columns if c not in (key, run)]
    snap_type = newest.select(F.struct(*values).alias("s")).schema["s"].dataType
    snaps = newest.select(
        key,
        F.col(run).alias("_pos"),
        F.lit(0).alias("_probe"),
        F.lit(None).cast("bigint").alias("_first"),
        F.struct(*values).alias("_snap"),
    )
    first = newest.groupBy(key).agg(F.min(run).alias("_first"))
    probes = first.select(
        key,
        F.explode(F.sequence(F.col("_first"), F.greatest(F.col("_first"), last_run))).alias("_pos"),
        F.lit(1).alias("_probe"),
        "_first",
        F.lit(None).cast(snap_type).alias("_snap"),
    )
    order = Window.partitionBy(key).orderBy("_pos", "_probe")
    so_far = F.last("_snap", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = snaps.unionByName(probes).withColumn("_seen", so_far).where("_probe = 1")
    by_load = Window.partitionBy(key).orderBy("_pos")
    next_stamp = F.lead(F.col("_seen")[ts]).over(by_load)
    opening_load = ((F.col("_pos") - F.col("_first")) % 2) == 0
    opened = filled.withColumn("effective_to", next_stamp).where(opening_load)
    return opened.select(
        key,
        *[F.col("_seen")[c].alias(c) for c in values],
        F.col("_seen")[ts].alias("effective_from"),
        "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
    )
