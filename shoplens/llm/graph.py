"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved


def _pairs(rows: DataFrame, high: str, low: str) -> DataFrame:
    return rows.select(F.col(high).alias("high"), F.col(low).alias("low")).where("high > low").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` joins the numbers in columns ``a`` and ``b``. The smallest node of a
    component has no row of its own.

    Large-star and small-star steps by turns hang each node under smaller ones until every
    component is a star around its smallest node. The number of links never grows, and the
    rounds needed grow with the logarithm of the graph.
    """
    edges = saved(_pairs(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), "high", "low"))
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = _pairs(both.where("other > node").join(least.select("node", F.least("node", "least").alias("least")), "node"),
                       "other", "least")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = saved(_pairs(small.select("low", "least").union(small.select("high", "least")), "low", "least"))
