"""Complete GDP and population series of countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.published import yearly_figures
from strata.plans.warehouse import CURRENT_YEAR


def completed_series(fact: DataFrame, country: DataFrame, time: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """A value for every country, measure and year, with the ``basis`` it rests on.

    A stored figure stays.  Between two known years, a value grows at one rate.  From
    ``current_year`` on, it follows the exponential trend of all earlier figures, if there are two.
    Other values are missing.  Years start with the first one of the facts.  What is gathered of a
    country is one figure a year.
    """
    measures = F.array(
        F.struct(F.lit("gdp_usd").alias("measure"), F.col("gdp_usd").alias("figure")),
        F.struct(F.lit("population").alias("measure"), F.col("population").cast("double").alias("figure")),
    )
    figures = (
        yearly_figures(fact, country)
        .select("country_name", "time_key", F.inline(measures))
        .withColumn("figure", F.when(F.col("figure") > 0, F.col("figure")))
    )
    # Years are counted from the current one, which keeps the line's numbers small and exact.
    age = F.when(F.col("time_key") < current_year, F.col("time_key") - current_year).cast("double")
    log = F.ln("figure")
    known = F.when(F.col("figure").isNotNull(), F.struct("time_key", "figure"))
    countries = figures.groupBy("country_name", "measure").agg(
        F.collect_list(known).alias("known"),
        F.regr_slope(log, age).alias("slope"),
        F.regr_intercept(log, age).alias("intercept"),
    )
    first = fact.agg(F.min("time_key").alias("first"))
    years = (
        time.select("time_key").distinct().join(F.broadcast(first), F.col("time_key") >= F.col("first"))
        .agg(F.collect_list("time_key").alias("years"))
    )  # one row
    t = F.col("time_key")
    rows = (
        countries.crossJoin(F.broadcast(years))
        .withColumn("time_key", F.explode("years"))
        .withColumn("here", F.get(F.filter("known", lambda k: k["time_key"] == t), F.lit(0))["figure"])
        .withColumn("last", F.array_max(F.filter("known", lambda k: k["time_key"] < t)))
        .withColumn("next", F.array_min(F.filter("known", lambda k: k["time_key"] > t)))
    )
    last, following = F.col("last"), F.col("next")
    way = (t - last["time_key"]) / (following["time_key"] - last["time_key"])
    between = last["figure"] * F.pow(following["figure"] / last["figure"], way)
    trend = F.when(t >= current_year, F.exp(F.col("intercept") + F.col("slope") * (t - current_year)))
    basis = (
        F.when(F.col("here").isNotNull(), "stored")
        .when(last.isNotNull() & following.isNotNull(), "interpolated")
        .when(trend.isNotNull(), "projected")
        .otherwise("missing")
    )
    return rows.select(
        "country_name", "measure", "time_key", basis.alias("basis"), F.coalesce("here", between, trend).alias("value")
    )
