"""Tables that change by whole loads, which readers see either wholly or not at all.

A load writes the new content of the parts it replaces (dates, say) to a folder of
its own, and last appends one small file that names these parts. Readers take
every part from the newest load that names it, so a load that stops halfway
leaves the table as it was, and nothing is ever overwritten. Under the table's path:

* ``rows/load=<id>/<column>=<part>``: the rows, as plain Parquet;
* ``notes/load=<id>``: what the loading job wants to remember, such as applied batches;
* ``loads``: per load, the folder names of the parts it replaced. A load counts once its file is here.

One job at a time may load a table. Replaced rows stay until they are removed from outside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.sources.tables import empty, guarded_scan

#: ``whole`` loads replace the table; ``held`` says that the part has rows.
LOADS = "number long, load string, part string, held boolean, whole boolean"


def _loads(spark: SparkSession, path: str) -> DataFrame | None:
    return guarded_scan(spark, f"{path.rstrip('/')}/loads", T.StructType.fromDDL(LOADS))


def publish(df: DataFrame, path: str, column: str | None = None, replaced: list | None = None, notes: DataFrame | None = None, gather: bool = True) -> None:
    """Replace parts of the table at ``path`` by the rows of ``df``, in one step.

    ``column`` holds the part of each row; ``replaced`` lists the parts that ``df``
    has the whole content of, including those left without rows. Without it ``df``
    replaces the whole table. ``df`` may read the table itself. Each part's rows are
    gathered into few files; where ``df`` is all one part, ``gather=False`` saves that shuffle.
    """
    spark, path, load = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    before = _loads(spark, path)
    number = 1 + ((before.agg(F.max("number")).first()[0] or 0) if before is not None else 0)
    folder = f"{path}/rows/load={load}"
    if column:
        (df.hint("rebalance", column) if gather else df).write.partitionBy(column).parquet(folder)
        held = {f"{column}={r[0]}" for r in spark.read.schema(df.schema).parquet(folder).select(column).distinct().collect()}
    else:
        df.write.parquet(folder)
        held = {""}
    if notes is not None:
        notes.write.parquet(f"{path}/notes/load={load}")
    parts = sorted(held | {f"{column}={value}" for value in replaced or []}) or [""]
    rows = [(number, load, part, part in held, replaced is None) for part in parts]
    spark.createDataFrame(rows, LOADS).coalesce(1).write.mode("append").parquet(f"{path}/loads")


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table's current rows, or None where no load has been completed."""
    path, loads = path.rstrip("/"), _loads(spark, path)
    if loads is None:
        return None
    first = F.coalesce(loads.where("whole").agg(F.max("number")).scalar(), F.lit(0))
    newest = loads.where(F.col("number") >= first).groupBy("part").agg(F.max_by(F.struct("load", "held"), "number").alias("of"))
    # One row per part, such as one per date.
    current = newest.where("of.held").select("part", "of.load").collect()
    if not current:
        return empty(spark, schema)
    folders = [f"{path}/rows/load={r['load']}/{r['part']}" for r in current]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.fieldNames())


def read_notes(spark: SparkSession, path: str) -> DataFrame | None:
    """What the newest complete load noted, or None."""
    loads = _loads(spark, path)
    last = None if loads is None else loads.agg(F.max_by("load", "number")).first()[0]
    return None if last is None else guarded_scan(spark, f"{path.rstrip('/')}/notes/load={last}")
