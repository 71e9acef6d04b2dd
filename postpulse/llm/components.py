"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each step points the neighbours of a node at the smallest id around it,
    first the larger neighbours, then the smaller ones, until all nodes of a
    component point at its smallest. Minima are aggregated before the shuffle,
    and joins on a node with very many links can be split, so no component
    has to fit into one task.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = saved(links.select(high, low).where("high > low"))
    while True:
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.least("least", "node").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
        stars = saved(smaller.union(least).toDF("high", "low").distinct())
        roles = stars.select("high", F.lit(1).alias("points")).union(stars.select("low", F.lit(0)).distinct())
        unsettled = roles.groupBy("high").agg(F.sum("points").alias("points"), F.count("*").alias("n"))
        if unsettled.where("points > 0 AND n > 1").isEmpty():
            return stars.union(stars.select("low", "low").distinct()).toDF("id", "component")
