"""Structured Streaming loads of newly landed extraction files.

A job reads the landing files of one table as a file stream and applies each
trigger with ``foreachBatch``. Spark's checkpoint records which files were taken,
so a stopped query resumes with the next ones.

A trigger is not an extraction: one may be split over several triggers, a trigger
may hold only some ads, and files may arrive late. Each trigger therefore first
lands in the job's own copy of the landing table, as the content of its epoch, so
a repeated trigger lands nothing twice. Then the recurring loads of
:mod:`adspark.plans.jobs` bring the targets up to date with the copy: they find
the batches that are new or have grown and redo only what these touch. Any split,
order and restart ends in the tables that one load of everything gives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.plans import entities, jobs
from adspark.plans.registry import ENTITIES, FACTS
from adspark.session import scratch_dir
from adspark.sources.sinks import read_target
from adspark.sources.tables import empty, guarded_scan, table_path
from adspark.sources.versions import publish, read_published

EPOCH = "_epoch"
DEVICE_FACTS = ("device_report", "device_report_actions", "device_report_action_values", "device_report_conversions", "device_report_conversion_values")


def land(batch: DataFrame, epoch_id: int, landed: str) -> DataFrame:
    """Keep the trigger's rows as those of its epoch, and return every landed row."""
    rows = batch.withColumn(EPOCH, F.lit(epoch_id))
    publish(rows, landed, EPOCH, [epoch_id], gather=False)
    return read_published(batch.sparkSession, landed, rows.schema).drop(EPOCH)


def apply_fact_trigger(batch: DataFrame, epoch_id: int, targets: dict[str, str], state: str) -> None:
    """Apply one trigger of landing rows to the facts of their feed, given as name and path."""
    if not batch.isEmpty():
        jobs.apply_batches(land(batch, epoch_id, f"{state}/landed"), targets)


def apply_entity_trigger(batch: DataFrame, epoch_id: int, name: str, target: str, state: str) -> None:
    """Merge one trigger of snapshots into entity ``name``."""
    if not batch.isEmpty():
        jobs.apply_snapshots(land(batch, epoch_id, f"{state}/landed"), name, target)


def take_new_files(spark: SparkSession, files: str, checkpoint: str, apply: Callable[[DataFrame, int], None], files_per_trigger: int | None = None) -> bool:
    """Give every file not taken yet to ``apply``, then stop; False when there is no such file or folder.

    ``files`` is a glob, and calling again later takes only the files landed since.
    One trigger takes all files that wait, unless ``files_per_trigger`` limits it: every
    trigger costs a look at the whole landed copy, so a backlog taken in pieces of a fixed
    size would cost the square of its length. Spark deals a trigger out as any other table,
    so its size needs no limit.
    """
    sample = guarded_scan(spark, files)
    if sample is None:
        return False
    reader = spark.readStream.schema(sample.schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return True


def table_files(base: str, name: str) -> str:
    """A glob for a landing table, be it one file or a folder; a stream takes a single file only by a glob."""
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_feed_load(spark: SparkSession, files: str, targets: dict[str, str], checkpoint: str, files_per_trigger: int | None = None) -> bool:
    """Load the landing files of one feed into several of its facts, given as name and path."""
    state = f"{checkpoint.rstrip('/')}/state"
    return take_new_files(spark, files, checkpoint, lambda df, epoch: apply_fact_trigger(df, epoch, targets, state), files_per_trigger)


def stream_fact_load(
    spark: SparkSession, landing_dir: str, glob: str, target: str, checkpoint: str, name: str = "ad_report", files_per_trigger: int | None = None
) -> bool:
    """Load every landing file matching ``glob`` under ``landing_dir`` into fact ``name``."""
    return stream_feed_load(spark, f"{landing_dir.rstrip('/')}/{glob}", {name: target}, checkpoint, files_per_trigger)


def stream_entity_load(
    spark: SparkSession,
    landing_dir: str,
    glob: str,
    target: str,
    checkpoint: str,
    name: str = "custom_conversions_history",
    files_per_trigger: int | None = None,
) -> bool:
    """Merge every snapshot file matching ``glob`` under ``landing_dir`` into entity ``name``."""
    state = f"{checkpoint.rstrip('/')}/state"
    apply = lambda df, epoch: apply_entity_trigger(df, epoch, name, target, state)
    return take_new_files(spark, f"{landing_dir.rstrip('/')}/{glob}", checkpoint, apply, files_per_trigger)


def _read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    out = read_target(spark, path, schema)
    return empty(spark, schema) if out is None else out


def stream_fact_load_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream the ad insights landing table into the ad_report fact and read the result back."""
    spec, work = FACTS["ad_report"], scratch_dir(spark, "stream-ad-report")
    stream_feed_load(spark, table_files(base, spec.landing), {spec.name: f"{work}/ad_report"}, f"{work}/checkpoint")
    return _read_back(spark, f"{work}/ad_report", spec.schema())


def stream_device_load_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream the device insights landing table into all five device facts and read the metric fact back."""
    spec, work = FACTS["device_report"], scratch_dir(spark, "stream-device")
    targets = {name: f"{work}/{name}" for name in DEVICE_FACTS}
    stream_feed_load(spark, table_files(base, spec.landing), targets, f"{work}/checkpoint")
    return _read_back(spark, targets[spec.name], spec.schema())


def stream_entity_load_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream custom conversion snapshots into their versioned history and read it back."""
    spec, work = ENTITIES["custom_conversions_history"], scratch_dir(spark, "stream-custom-conversions")
    folder, _, file = table_files(base, spec.landing).rpartition("/")
    stream_entity_load(spark, folder, file, f"{work}/history", f"{work}/checkpoint")
    return _read_back(spark, f"{work}/history", entities.entity_schema(spec))
