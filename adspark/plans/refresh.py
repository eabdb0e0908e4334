"""The full refresh: every entity and fact table loaded anew from its whole landing table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adspark.plans import entities, facts
from adspark.plans.registry import ENTITIES, FACTS
from adspark.plans.specs import FactSpec
from adspark.session import scratch_dir
from adspark.sources.sinks import staged
from adspark.sources.tables import empty, read_landing

#: The column that sums up a fact, by what the fact holds.
MEASURES = ("spend", "conversion_count", "conversion_value", "value")
#: Independent tables written at the same time, so that small ones don't leave the cluster idle.
WRITERS = 6
REPORT = "table_name string, row_count long, min_date date, max_date date, total double"


def fact_tables(spark: SparkSession, base: str) -> Iterator[tuple[str, DataFrame]]:
    """Every fact by name. Facts of one landing table are shaped from one replay of it, kept in the checkpoint folder."""
    by_landing: dict[str, list[FactSpec]] = defaultdict(list)
    for spec in FACTS.values():
        by_landing[spec.landing].append(spec)
    for name, specs in by_landing.items():
        landing = read_landing(spark, base, name)
        rows = None
        if landing is not None:
            rows = staged(facts.replayed_feeds(landing, specs) if specs[0].feed else facts.replayed_rows(landing, specs))
        for spec in specs:
            yield spec.name, empty(spark, spec.schema()) if rows is None else facts.shape(facts.feed_rows(rows, spec), spec)


def held(columns: list[str], fact: bool) -> list[Column]:
    """What the report says of a table with these columns."""
    date = F.col("date") if fact else F.lit(None).cast("date")
    total = next((F.col(c) for c in MEASURES if fact and c in columns), F.lit(None)).cast("double")
    return [F.count(F.lit(1)).alias("row_count"), F.min(date).alias("min_date"), F.max(date).alias("max_date"), F.sum(total).alias("total")]


def refresh_all(spark: SparkSession, base: str, target_base: str) -> DataFrame:
    """Write all tables as ``<target_base>/<name>`` and report what each holds.

    Columns: table_name, row_count, min_date, max_date and total (the sum of the
    fact's measure), the last three NULL for entities and empty tables. A missing
    landing table leaves its targets empty. The figures are taken while a table is
    written, so none is read again.
    """

    def write(item: tuple[str, DataFrame]) -> tuple:
        name, rows = item
        seen = Observation(name)
        rows.observe(seen, *held(rows.columns, name in FACTS)).write.parquet(f"{target_base.rstrip('/')}/{name}")
        return name, *(seen.get[c] for c in ("row_count", "min_date", "max_date", "total"))

    tables = [(name, entities.entity_query(spark, base, name)) for name in ENTITIES]
    with ThreadPoolExecutor(WRITERS) as pool:
        done = [*pool.map(write, tables), *pool.map(write, fact_tables(spark, base))]
    return spark.createDataFrame(done, REPORT)


def refresh_all_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run a full refresh into a new folder and report what every table holds."""
    return refresh_all(spark, base, scratch_dir(spark, "refresh"))
