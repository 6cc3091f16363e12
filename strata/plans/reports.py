"""The warehouse's OLAP reports.

Every report reads the stored warehouse values (money and indices rounded
half-up to 2 places, as the ``DECIMAL`` columns hold them), aggregates exact
decimal sums, and returns doubles and longs.  Joins follow the star: the fact is
the large side, dimensions are joined on their keys and Spark decides per join
whether a dimension is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.labels import category_rank
from strata.operators.olap import exact_mean, half_up_quotient, lookup_with_default
from strata.plans.warehouse import Warehouse

DEFAULT_REGION = "Antarctica"
SLICE_YEARS = (2020, 2025)
COMPLETE = "gdp_usd > 0 AND population > 0"


def country_regions(wh: Warehouse, default_region: str = DEFAULT_REGION) -> DataFrame:
    """Each dimension country with its region; names match ignoring letter case."""
    return lookup_with_default(
        wh.dim_country,
        F.lower("country_name"),
        wh.region_members,
        F.lower("country_name"),
        "region",
        default_region,
    ).select("country_key", "country_name", "country_code", "region")


def _star(wh: Warehouse) -> DataFrame:
    """Fact rows joined to country, time and quality rows of the same keys."""
    fact = wh.stored_fact
    country = wh.dim_country.select("country_key", "country_name")
    time = wh.dim_time.select("time_key", "year_value")
    quality = wh.stored_quality.select(
        "country_key", "cost_of_living_value", "purchasing_power_value", "climate_value"
    )
    return fact.join(country, "country_key").join(time, "time_key").join(quality, "country_key")


def latest_year(wh: Warehouse) -> DataFrame:
    """All fact rows of the latest year that has a row with positive GDP and population.

    Zero rows of that year stay.  The year is a one-row aggregate of the fact,
    joined back by broadcast (one row is a fixed bound); without a qualifying row
    the report is empty.
    """
    fact = wh.stored_fact
    latest = fact.where(COMPLETE).agg(F.max("time_key").alias("latest_key"))
    return year_figures(wh, fact.join(F.broadcast(latest), fact["time_key"] == latest["latest_key"]))


def year_figures(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """GDP and population of each country in ``facts``, by name."""
    return (
        facts.join(wh.dim_country.select("country_key", "country_name"), "country_key")
        .select(
            "country_name",
            "population",
            F.col("gdp_usd").cast("double").alias("gdp_usd"),
            "time_key",
        )
        .orderBy(F.asc_nulls_first("country_name"))
    )


def cost_rollup(wh: Warehouse) -> DataFrame:
    """Mean cost of living and purchasing power with their ratio, rolled up by
    year then country, with year subtotals and a grand total."""
    star = _star(wh)
    return (
        star.rollup("year_value", "country_name")
        .agg(
            F.sum("cost_of_living_value").alias("sc"),
            F.count("cost_of_living_value").alias("nc"),
            F.sum("purchasing_power_value").alias("sp"),
            F.count("purchasing_power_value").alias("np"),
        )
        .select(
            "year_value",
            "country_name",
            (F.col("sc").cast("double") / F.col("nc")).alias("avg_cost_of_living"),
            (F.col("sp").cast("double") / F.col("np")).alias("avg_purchasing_power"),
            half_up_quotient("sc * np", "sp * nc").alias("avg_inflation_pressure_ratio"),
        )
        .orderBy(F.asc_nulls_first("year_value"), F.asc_nulls_first("country_name"))
    )


def climate_slice(wh: Warehouse, years: tuple[int, int] = SLICE_YEARS) -> DataFrame:
    """Per country and year in the slice: mean climate index, total GDP and GDP
    over the mean climate."""
    star = _star(wh).where(F.col("year_value").between(years[0], years[1]))
    return (
        star.groupBy("country_name", "year_value")
        .agg(
            F.sum("climate_value").alias("s_climate"),
            F.count("climate_value").alias("n_climate"),
            F.sum("gdp_usd").alias("s_gdp"),
        )
        .select(
            "country_name",
            "year_value",
            (F.col("s_climate").cast("double") / F.col("n_climate")).alias("climate_quality_2025"),
            F.col("s_gdp").cast("double").alias("total_gdp_usd"),
            half_up_quotient("s_gdp * n_climate", "s_climate").alias("development_efficiency_ratio"),
        )
        .orderBy(F.asc_nulls_first("year_value"), F.asc_nulls_first("country_name"))
    )


def commute_category(wh: Warehouse) -> DataFrame:
    """Per commute-time label: mean GDP per capita and population summed over
    every year (person-years), in label rank order."""
    joined = wh.stored_fact.join(
        wh.stored_quality.select("country_key", "traffic_commute_category"), "country_key"
    )
    return (
        joined.groupBy("traffic_commute_category")
        .agg(
            exact_mean("gdp_per_capita").alias("avg_gdp_per_capita"),
            F.sum("population").alias("total_population"),
        )
        .withColumn("sort_order", category_rank("traffic_commute_category"))
        .orderBy("sort_order", "traffic_commute_category")
    )


def region_quality(wh: Warehouse, default_region: str = DEFAULT_REGION) -> DataFrame:
    """Mean stored quality-of-life index per region, highest first.

    Reads only the quality and country dimensions, so seeded members without
    facts count.
    """
    regions = country_regions(wh, default_region).select("country_key", "region")
    joined = wh.stored_quality.select("country_key", "quality_of_life_value").join(regions, "country_key")
    return (
        joined.groupBy("region")
        .agg(F.sum("quality_of_life_value").alias("s"), F.count("quality_of_life_value").alias("n"))
        .select("region", half_up_quotient("s", "n").alias("avg_quality_of_life_index"))
        .orderBy(F.desc("avg_quality_of_life_index"), F.asc("region"))
    )


def year_totals(wh: Warehouse) -> DataFrame:
    """Per fact year: countries with rows, fact rows, total GDP and population."""
    return (
        wh.stored_fact.groupBy("time_key")
        .agg(
            F.count_distinct("country_key").alias("countries"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("gdp_usd").cast("double").alias("total_gdp_usd"),
            F.sum("population").alias("total_population"),
        )
        .orderBy("time_key")
    )


def region_year_rollup(wh: Warehouse, default_region: str = DEFAULT_REGION) -> DataFrame:
    """GDP and population totals rolled up by region then year."""
    regions = country_regions(wh, default_region).select("country_key", "region")
    joined = wh.stored_fact.join(regions, "country_key")
    return (
        joined.rollup("region", F.col("time_key").alias("year_value"))
        .agg(
            F.sum("gdp_usd").cast("double").alias("total_gdp_usd"),
            F.sum("population").alias("total_population"),
            F.count_distinct("country_key").alias("countries"),
        )
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("year_value"))
    )


def country_scorecard(wh: Warehouse, default_region: str = DEFAULT_REGION) -> DataFrame:
    """One wide row per dimension country: code, region, mean stored quality
    index, and GDP and population in its latest year with both positive."""
    regions = country_regions(wh, default_region)
    quality = (
        wh.stored_quality.groupBy("country_key")
        .agg(exact_mean("quality_of_life_value").alias("quality_of_life_value"))
    )
    fact = wh.stored_fact
    latest = (
        fact.where((F.col("gdp_usd") > 0) & (F.col("population") > 0))
        .groupBy("country_key")
        .agg(F.max("time_key").alias("latest_year"))
    )
    in_latest = (
        fact.join(latest, "country_key")
        .where(F.col("time_key") == F.col("latest_year"))
        .groupBy("country_key", "latest_year")
        .agg(F.sum("gdp_usd").alias("gdp_sum"), F.sum("population").alias("population"))
    )
    return (
        regions.join(quality, "country_key", "left")
        .join(in_latest, "country_key", "left")
        .select(
            "country_key",
            "country_name",
            "country_code",
            "region",
            "quality_of_life_value",
            "latest_year",
            F.col("gdp_sum").cast("double").alias("gdp_usd"),
            "population",
            F.try_divide(F.col("gdp_sum").cast("double") * F.lit(1_000_000), F.col("population")).alias(
                "gdp_per_capita"
            ),
        )
    )
