"""Recurring loads that read landing tables and write target tables.

Each job is what one scheduled run does: a missing landing table makes it a
no-op, and a target that does not exist yet is created. Every load notes with
the target which extraction batches it has applied, and the notes take effect
together with the rows, so a run that fails halfway changes nothing and is
simply repeated.

* ``run_fact_load`` applies every batch not applied yet, whatever its place in
  stamp order, and rewrites only the dates that these batches restate.
* ``run_entity_load`` upserts the newest snapshot per id (overwrite entities),
  or merges the new connector runs into the histories (versioned entities).
* ``run_report`` replaces a report table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.operators.batches import bucket_runs
from adspark.operators.merge import merge_upsert, scd2_merge
from adspark.operators.replace import account_dates, cover_of, replay_survivors
from adspark.plans import entities
from adspark.plans.facts import SCOPE_ACCOUNT, batch_rows, feed_rows, landing_columns, shape
from adspark.plans.registry import ENTITIES, FACTS
from adspark.plans.specs import OPTIONAL_SOURCE_COLUMNS, EntitySpec
from adspark.sources.sinks import overwrite_table, read_target, staged
from adspark.sources.tables import ensure_columns, read_landing
from adspark.sources.versions import publish, read_notes

BUCKET = ("bucket", "lo_us", "hi_us", "rows")


def unapplied(runs: DataFrame, notes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The stamp buckets of ``runs`` that are new, or differ from ``notes``: an extraction that has grown counts again."""
    old = notes.select(*[F.col(c).alias(f"_{c}") for c in (*BUCKET, *also)])
    return runs.join(old, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*BUCKET, *also)]), "left_anti")


def apply_batches(landing: DataFrame, targets: dict[str, str]) -> None:
    """Bring the facts of one feed, given as name and path, up to date with everything landed.

    A date's content follows from the rows landed for it and from which accounts
    and dates each batch restates, so the dates touched by unapplied batches are
    replayed from the landing rows. The result is the same for any order in which
    batches land and for any division among loads. Where a fact stores batch
    numbers, a late batch renumbers those after it, and their dates count as touched.
    """
    spark, specs = landing.sparkSession, [FACTS[name] for name in targets]
    optional = {c: "string" for s in specs for c in (*OPTIONAL_SOURCE_COLUMNS, *landing_columns(s))}
    landing = ensure_columns(feed_rows(landing, specs[0]), optional)
    runs = staged(bucket_runs(landing))
    rows = batch_rows(landing, specs[0], runs, checked=specs)
    dates = None
    for spec in specs:
        path = targets[spec.name]
        notes, touched = read_notes(spark, path), None
        if notes is not None:
            changed = unapplied(runs, notes, ("run_id",) if "run_id" in spec.columns else ()).select("run_id").distinct()
            if changed.isEmpty():
                continue
        dates = staged(account_dates(rows, SCOPE_ACCOUNT)) if dates is None else dates
        if notes is not None:
            # At most one row per batch, and one per date of the calendar.
            spans = dates.join(changed, "run_id", "left_semi").select("run_id", "lo", "hi").distinct().collect()
            every = dates.select(F.explode("dates").alias("date")).distinct().collect()
            touched = [r["date"] for r in every if any(s["lo"] <= r["date"] <= s["hi"] for s in spans)]
        some = rows if touched is None else rows.where(F.col("date").isin(touched))
        content = shape(replay_survivors(some, SCOPE_ACCOUNT, cover=cover_of(dates, SCOPE_ACCOUNT)), spec)
        publish(content, path, "date", touched, runs)


def run_fact_load(spark: SparkSession, landing_base: str, target_path: str, name: str) -> bool:
    """Apply to the target table every batch of fact ``name`` that is not applied yet.

    Returns False, changing nothing, when the landing table is missing.
    """
    landing = read_landing(spark, landing_base, FACTS[name].landing)
    if landing is not None:
        apply_batches(landing, {name: target_path})
    return landing is not None


def merge_runs(landing: DataFrame, spec: EntitySpec, path: str) -> None:
    """Merge into a stored history every connector run that is not merged yet.

    Runs later than all merged ones are merged onto the current versions. Ids with
    snapshots in an earlier run that is new or has grown get their history rebuilt
    from everything landed for them; other ids are left alone.
    """
    spark, schema = landing.sparkSession, entities.entity_schema(spec)
    runs, notes = staged(bucket_runs(landing)), read_notes(spark, path)
    target = None if notes is None else read_target(spark, path, schema)
    if target is None:
        publish(entities.load_versioned(landing, spec, runs).select(*schema.fieldNames()), path, notes=runs)
        return
    fresh = unapplied(runs, notes).select("run_id").distinct()
    if fresh.isEmpty():
        return
    known = runs.join(notes.select(F.col("bucket").alias("_b")), F.col("bucket").eqNullSafe(F.col("_b")), "left_semi")
    merged = known.agg(F.max("run_id")).first()[0] or 0
    rows = entities.versioned_rows(landing, spec, runs).join(F.broadcast(fresh.withColumnRenamed("run_id", entities.RUN)), entities.RUN, "left_semi")
    rows = staged(rows)
    late = rows.where(F.col(entities.RUN) <= merged).select(F.col("_key").alias(spec.key)).distinct()
    rebuilt = entities.load_versioned(landing.join(late, spec.key, "left_semi"), spec, runs)
    current = entities.packed_history(target.join(late, spec.key, "left_anti"), spec)
    rows = rows.join(late, rows["_key"] == late[spec.key], "left_anti")
    state = entities.unpacked_history(scd2_merge(current, rows, "_key", entities.RUN, "_time_extracted", "_row_id"), spec)
    publish(state.unionByName(rebuilt).select(*schema.fieldNames()), path, notes=runs)


def apply_snapshots(landing: DataFrame, name: str, path: str) -> None:
    """Bring the stored table of entity ``name`` up to date with everything landed."""
    spec = ENTITIES[name]
    if spec.mode == "versioned":
        merge_runs(landing, spec, path)
        return
    schema = entities.entity_schema(spec)
    source, target = entities.load_overwrite(landing, spec), read_target(landing.sparkSession, path, schema)
    state = source if target is None else merge_upsert(target, source, [spec.key])
    publish(state.select(*schema.fieldNames()), path)


def run_entity_load(spark: SparkSession, landing_base: str, target_path: str, name: str) -> bool:
    """Merge the landing snapshots of entity ``name`` into its target table; False when nothing has ever landed."""
    landing = read_landing(spark, landing_base, ENTITIES[name].landing)
    if landing is not None:
        apply_snapshots(landing, name, target_path)
    return landing is not None


def run_report(df: DataFrame, path: str) -> None:
    """Replace a report table with ``df``; column descriptions travel in its schema."""
    overwrite_table(df, path)
