"""Tracking parameters of creative landing URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.functions.columns import json_scalar, row_hash
from adspark.functions.urls import parse_query
from adspark.operators.latest import latest_per_key
from adspark.sources.tables import empty, ensure_columns, read_landing

UTM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("website_url", T.StringType()),
        T.StructField("parsed_utms", T.MapType(T.StringType(), T.StringType())),
        T.StructField("utm_campaign", T.StringType()),
    ]
)


def creative_utm(creatives: DataFrame) -> DataFrame:
    """Per creative, from its newest snapshot: first landing URL, its parameters and utm_campaign."""
    df = ensure_columns(creatives, {"asset_feed_spec_link_urls": "string"})
    newest = latest_per_key(
        df.select("id", "_time_extracted", "asset_feed_spec_link_urls"),
        ["id"],
        [F.col("_time_extracted").desc(), row_hash("asset_feed_spec_link_urls").desc()],
    )
    url = json_scalar("asset_feed_spec_link_urls", "$[0].website_url")
    with_url = newest.select("id", url.alias("website_url"))
    parsed = with_url.withColumn("parsed_utms", parse_query("website_url"))
    return parsed.withColumn("utm_campaign", F.try_element_at("parsed_utms", F.lit("utm_campaign")))


def creative_utm_query(spark: SparkSession, base: str) -> DataFrame:
    """Tracking parameters of every creative's first landing URL."""
    landing = read_landing(spark, base, "creative_snapshots")
    return empty(spark, UTM_SCHEMA) if landing is None else creative_utm(landing)
