"""Decide by their dominant plants which vegetation plots are wetlands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A taxon that covers so many percent is dominant whatever else grows in its stratum.
DOMINANT_COVER = 20


def dominant_taxa(records: DataFrame) -> DataFrame:
    """(plot, CD_REF): the taxa that dominate any stratum of their plot.

    ``records`` has plot, stratum, CD_REF and cover in whole percent; covers of one taxon in
    a stratum add up. Dominant are the taxa of highest cover, lower ids first among equals,
    as few as reach half of the stratum's total cover, and all with a cover of 20 or more.
    """
    covers = records.groupBy("plot", "stratum", "CD_REF").agg(F.sum("cover").alias("cover"))
    stratum = Window.partitionBy("plot", "stratum")
    ranked = stratum.orderBy(F.desc("cover"), "CD_REF").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("cover").over(ranked) - F.col("cover")
    placed = covers.select("plot", "CD_REF", "cover", before.alias("before"), F.sum("cover").over(stratum).alias("total"))
    return placed.where((2 * F.col("before") < F.col("total")) | (F.col("cover") >= DOMINANT_COVER)).select("plot", "CD_REF").distinct()


def wetland_plots(records: DataFrame, indicators: DataFrame) -> DataFrame:
    """(plot, n_dominant, n_indicator, wetland): one row per plot with records.

    A plot is a wetland if at least half of its dominant taxa are wetland indicators.
    ``indicators`` has CD_REF, as the wetland indicator table does.
    """
    listed = indicators.select(F.col("CD_REF").alias("indicator")).distinct()
    counts = dominant_taxa(records).join(listed, F.col("CD_REF") == F.col("indicator"), "left").groupBy("plot").agg(
        F.count("*").alias("n_dominant"), F.count("indicator").alias("n_indicator"))
    return counts.withColumn("wetland", 2 * F.col("n_indicator") >= F.col("n_dominant"))
