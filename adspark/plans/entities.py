"""Entity loads: snapshot landing tables to current or versioned records.

Overwrite entities (accounts, campaigns, ad sets, ads) keep one row per id,
the newest snapshot by the spec's order; that is the state every recurring
upsert of the newest snapshot reaches. Versioned entities (creatives,
images, custom conversions) group snapshots into extraction runs by the
same gap rule as the fact loads and open a version whenever the tracked
values change from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.functions.columns import json_scalar, required, row_hash, strict_long
from adspark.operators.batches import assign_batches
from adspark.operators.latest import latest_per_key
from adspark.operators.merge import close_only_versions, scd2_versions
from adspark.plans.registry import ENTITIES
from adspark.plans.specs import SPARK_TYPES, EntitySpec
from adspark.sources.tables import empty, ensure_columns, read_landing
from pyspark.sql import types as T

RUN = "_run"
VERSION_COLUMNS = ("effective_from", "effective_to", "is_current", "_row_id")


def prepare(landing: DataFrame, spec: EntitySpec) -> DataFrame:
    """Landing rows with absent columns added as NULL, JSON fields extracted and ``_row_id``."""
    types = dict(spec.landing_types)
    needed = {src: types.get(src, "string") for _, src in spec.columns if src not in {f[0] for f in spec.json_fields}}
    needed.update({c: types.get(c, "string") for c in spec.hash_fields if c not in {f[0] for f in spec.json_fields}})
    needed.update({src: types.get(src, "string") for _, src, _ in spec.json_fields})
    df = ensure_columns(landing, needed)
    for name, src, path in spec.json_fields:
        df = df.withColumn(name, json_scalar(src, path))
    return df.withColumn("_row_id", row_hash(*spec.hash_fields))


def _typed(spec: EntitySpec) -> list:
    cols = []
    for out, src in spec.columns:
        c = strict_long(src, f"{spec.name}.{out}") if out in spec.casts else F.col(src)
        if out in spec.required:
            c = required(c, f"{spec.name}.{out}")
        cols.append(c.alias(out))
    return cols


def load_overwrite(landing: DataFrame, spec: EntitySpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: the newest snapshot by ``spec.order``, ties broken on the row hash.

    ``carry`` names further landing columns kept from the chosen snapshot
    (NULL when the landing table lacks them), after ``_row_id``.
    """
    df = ensure_columns(prepare(landing, spec), {c: "string" for c in carry})
    typed = df.select(*_typed(spec), F.col(spec.order).alias("_order"), "_row_id", *carry)
    newest = latest_per_key(typed, [spec.key], [F.col("_order").desc(), F.col("_row_id").desc()])
    return newest.select(*spec.output_names(), "_row_id", *carry)


def versioned_rows(landing: DataFrame, spec: EntitySpec, runs: DataFrame | None = None) -> DataFrame:
    """Snapshot rows with their run, the key, the stamp, ``_row_id`` and the typed values.

    The values travel as one struct column ``_values`` so that the windows
    over each key handle a handful of columns rather than dozens.
    """
    rows = assign_batches(prepare(landing, spec), runs=runs, name=RUN)
    return rows.select(
        F.col(spec.key).alias("_key"), "_time_extracted", RUN, "_row_id", F.struct(*_typed(spec)).alias("_values")
    )


def load_versioned(landing: DataFrame, spec: EntitySpec, runs: DataFrame | None = None) -> DataFrame:
    """Versions opened whenever the tracked values change between runs.

    ``runs`` maps stamp buckets to runs when the runs come from a larger
    table than ``landing`` (such as every snapshot landed so far).
    """
    versions = scd2_versions(versioned_rows(landing, spec, runs), "_key", RUN, "_time_extracted", "_row_id")
    return unpacked_history(versions, spec)


def packed_history(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """A stored history in the form of :func:`versioned_rows`, with its intervals."""
    return history.select(F.col(spec.key).alias("_key"), F.struct(*spec.output_names()).alias("_values"), *VERSION_COLUMNS)


def unpacked_history(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    return versions.select(*[F.col("_values")[c].alias(c) for c in spec.output_names()], *VERSION_COLUMNS)


def load_close_only(landing: DataFrame, spec: EntitySpec) -> DataFrame:
    """The versioned merge as a close-only merge: matched rows close, only new ids open."""
    rows = versioned_rows(landing, spec)
    last_run = rows.agg(F.max(RUN)).scalar()
    out = close_only_versions(rows, "_key", RUN, "_time_extracted", "_row_id", last_run)
    return unpacked_history(out, spec)


def load_entity(landing: DataFrame, spec: EntitySpec) -> DataFrame:
    return load_overwrite(landing, spec) if spec.mode == "overwrite" else load_versioned(landing, spec)


def entity_schema(spec: EntitySpec) -> T.StructType:
    types = dict(spec.landing_types)
    fields = [
        T.StructField(out, T.LongType() if out in spec.casts else SPARK_TYPES[types.get(src, "string")])
        for out, src in spec.columns
    ]
    if spec.mode == "versioned":
        fields += [
            T.StructField("effective_from", T.TimestampType()),
            T.StructField("effective_to", T.TimestampType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    return T.StructType(fields + [T.StructField("_row_id", T.StringType())])


def entity_query(spark: SparkSession, base: str, name: str, close_only: bool = False) -> DataFrame:
    spec = ENTITIES[name]
    landing = read_landing(spark, base, spec.landing)
    if landing is None:
        return empty(spark, entity_schema(spec))
    return load_close_only(landing, spec) if close_only else load_entity(landing, spec)


def account_history(spark: SparkSession, base: str) -> DataFrame:
    """Current record of each ad account, newest snapshot by extraction time."""
    return entity_query(spark, base, "account_history")


def campaign_history(spark: SparkSession, base: str) -> DataFrame:
    """Current record of each campaign, newest by update time compared as text."""
    return entity_query(spark, base, "campaign_history")


def ad_set_history(spark: SparkSession, base: str) -> DataFrame:
    """Current record of each ad set with integer ids."""
    return entity_query(spark, base, "ad_set_history")


def ad_history(spark: SparkSession, base: str) -> DataFrame:
    """Current record of each ad with integer ids and its creative id."""
    return entity_query(spark, base, "ad_history")


def creative_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of creatives; any attribute or tenant change opens a version."""
    return entity_query(spark, base, "creative_history")


def ad_image_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of ad images."""
    return entity_query(spark, base, "ad_image_history")


def custom_conversions_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of custom conversions; tenant-only changes open none."""
    return entity_query(spark, base, "custom_conversions_history")


def scd2_close_only(spark: SparkSession, base: str) -> DataFrame:
    """Creative history as a close-only merge run once per extraction run."""
    return entity_query(spark, base, "creative_history", close_only=True)
