"""How unequal income is between countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.olap import lookup_with_default
from strata.operators.running import running_total
from strata.plans.reports import DEFAULT_REGION


def income_inequality(fact: DataFrame, country: DataFrame, region_members: DataFrame) -> DataFrame:
    """Gini coefficient of GDP per capita, per year and region and per year worldwide (region null).

    Every inhabitant counts with the country's figure.  A stored 0 is a missing value, so rows
    without income or population are left out.  Countries of one income can be counted as one.
    With incomes in ascending order, the sum of all differences needs no pairs: each income counts
    once for every person below it and once less for every person above it.
    """
    name = F.lower("country_name")
    regions = lookup_with_default(country, name, region_members, name, "region", DEFAULT_REGION)
    incomes = (
        fact.where((F.col("gdp_per_capita") > 0) & (F.col("population") > 0))
        .join(regions.select("country_key", "region"), "country_key")
        .withColumn("region", F.explode(F.array("region", F.lit(None))))
        .groupBy("time_key", "region", F.col("gdp_per_capita").alias("income"))
        .agg(F.count(F.lit(1)).alias("observations"), F.sum("population").alias("people"))
    )
    poorer = running_total(incomes, ["time_key", "region"], "income", "people", "up_to")
    earned = F.col("income") * F.col("people")
    # Of the whole group's people, those not above are ``up_to``; the group's size is known only after
    # the sum, so both parts of it are added up apart.
    return (
        poorer.groupBy("time_key", "region")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("people").alias("population"),
            F.count(F.lit(1)).alias("incomes"),
            F.sum(earned).alias("earned"),
            F.sum(earned * (2 * F.col("up_to") - F.col("people"))).alias("above"),
        )
        .select(
            "time_key",
            "region",
            "observations",
            "population",
            F.when(F.col("incomes") == 1, 0.0)
            .otherwise(F.col("above") / (F.col("earned") * F.col("population")) - 1)
            .alias("gini"),
        )
    )
