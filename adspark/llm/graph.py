"""Connected components of a link table, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that has a link; component is the smallest node it can reach.

    ``links`` has two columns of one type. Each pass gives every node, and the
    node it points at, the smallest pointer among its neighbours and then
    follows pointers one step further, so long chains shorten by half. Only
    minima are aggregated, so a node with very many links stays cheap. Null
    ends and links from a node to itself are ignored.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).filter("node <> other")
    pairs = saved(pairs.union(pairs.select("other", "node")).distinct())
    state = saved(pairs.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("up"), F.lit(True).alias("moved")))
    while not state.filter("moved").isEmpty():
        now = state.select("node", "up")
        near = pairs.join(now.select(F.col("node").alias("other"), F.col("up").alias("seen")), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        offers = now.join(near, "node").select("node", "up", F.least("up", "seen").alias("seen"))
        offers = offers.select("node", "seen").union(offers.select("up", "seen")).groupBy("node").agg(F.min("seen").alias("up"))
        further = offers.select(F.col("node").alias("up"), F.col("up").alias("top"))
        new = offers.join(further, "up").select("node", F.col("top").alias("up"))
        state = saved(new.join(now.withColumnRenamed("up", "before"), "node").select("node", "up", (F.col("up") != F.col("before")).alias("moved")))
    return state.select("node", F.col("up").alias("component"))
