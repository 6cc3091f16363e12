"""Development and quality of life of regions over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.reports import country_regions, region_quality
from strata.plans.warehouse import Warehouse


def region_quality_trend(wh: Warehouse) -> DataFrame:
    """Per region and year: GDP per capita weighted by population, beside the region's mean
    quality-of-life index, which has no year and repeats.

    Rows without a population carry no weight; a group of such rows only has no mean.
    """
    regions = country_regions(wh).select("country_key", "region")
    figures = (
        wh.stored_fact.join(regions, "country_key")
        .groupBy("region", F.col("time_key").alias("year_value"))
        .agg(
            F.sum(F.col("gdp_per_capita") * F.col("population")).cast("double").alias("weighted"),
            F.sum("population").cast("double").alias("people"),
        )
    )
    return (
        figures.join(region_quality(wh), "region", "left")
        .select(
            "region",
            "year_value",
            F.try_divide("weighted", "people").alias("weighted_gdp_per_capita"),
            F.col("avg_quality_of_life_index").cast("double").alias("avg_quality_of_life_index"),
        )
        .orderBy("region", "year_value")
    )
