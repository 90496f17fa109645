"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node other than the smallest of its component.

    ``links`` has two id columns. Each round hangs the neighbours of a node under the
    smallest node nearby, first the larger neighbours and then the smaller ones, until
    every component is a star around its smallest node; the number of rounds grows with
    the logarithm of the size. Nothing is gathered per component: minima are aggregated
    before the shuffle, and joins on busy nodes can be split.
    """
    a, b = links.columns
    edges = cut_lineage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("component", "id"))
        low = both.groupBy("id").agg(F.least("id", F.min("component")).alias("low"))
        large = both.where("component > id").join(low, "id").select(
            F.col("component").alias("id"), F.col("low").alias("component")).distinct()
        low = large.groupBy("id").agg(F.min("component").alias("low"))
        joined = large.join(low, "id")
        small = joined.select("id", "low").union(joined.where("component <> low").select("component", "low"))
        edges = cut_lineage(small.toDF("id", "component").distinct())
