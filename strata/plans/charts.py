"""Chart-ready tables behind the dashboard: each takes a report and shapes it
for one chart.  Selections are parameters; ``None`` selects every country and an
empty selection gives no rows.  A large selection can be passed as a DataFrame
with a ``country_name`` column and is applied as a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.numbering import sequence_numbers
from strata.plans import reports
from strata.plans.warehouse import Warehouse

Selection = "list[str] | DataFrame | None"

HIERARCHY_ROOT = "Traffic Commute Categories"
DEFAULT_SEED = 42
DEFAULT_PICKS = 10
HEATMAP_DEFAULT_FIRST = 15


def _select(df: DataFrame, selection) -> DataFrame:
    if selection is None:
        return df
    if isinstance(selection, DataFrame):
        return df.join(selection.select("country_name").distinct(), "country_name", "left_semi")
    names = list(selection)
    if not names:
        return df.limit(0)
    return df.where(F.col("country_name").isin(names))


def log_scatter(wh: Warehouse) -> DataFrame:
    """GDP against population on log scales for the latest-year report."""
    r1 = reports.latest_year(wh)
    return r1.select(
        "country_name",
        "population",
        "gdp_usd",
        F.when(F.col("population") > 0, F.log10(F.col("population").cast("double"))).alias("log_population"),
        F.when(F.col("gdp_usd") > 0, F.log10("gdp_usd")).alias("log_gdp"),
    )


def _cost_rows(wh: Warehouse) -> DataFrame:
    return reports.cost_rollup(wh).where(
        F.col("country_name").isNotNull()
        & F.col("avg_cost_of_living").isNotNull()
        & F.col("avg_purchasing_power").isNotNull()
    )


def _heatmap_rows(wh: Warehouse) -> DataFrame:
    return reports.climate_slice(wh).where(
        F.col("country_name").isNotNull()
        & F.col("total_gdp_usd").isNotNull()
        & F.col("climate_quality_2025").isNotNull()
    )


def metric_comparison(wh: Warehouse, selection=None) -> DataFrame:
    """Cost of living and purchasing power of each selected country-year, as two
    metric rows (subtotals are dropped)."""
    rows = _select(_cost_rows(wh), selection)
    return rows.select("year_value", "country_name", "avg_cost_of_living", "avg_purchasing_power").unpivot(
        ["year_value", "country_name"], ["avg_cost_of_living", "avg_purchasing_power"], "metric", "value"
    )


def efficiency_matrix(wh: Warehouse, selection=None) -> DataFrame:
    """Country-by-year matrix of the efficiency ratio, gaps filled with 0.

    Rows with a null ratio are dropped first, so a country or year with only
    null ratios vanishes.  The slice spans a fixed, short range of years, so the
    year list is one small row, broadcast and exploded for each country.
    """
    kept = _select(_heatmap_rows(wh), selection).where(F.col("development_efficiency_ratio").isNotNull())
    cells = kept.groupBy("country_name", "year_value").agg(F.avg("development_efficiency_ratio").alias("r"))
    years = kept.agg(F.sort_array(F.collect_set("year_value")).alias("years"), F.lit(0).alias("one"))
    grid = (
        kept.select("country_name", F.lit(0).alias("one")).distinct()
        .join(F.broadcast(years), "one")
        .select("country_name", F.explode("years").alias("year_value"))
    )
    return grid.join(cells, ["country_name", "year_value"], "left").select(
        "country_name", "year_value", F.bround(F.coalesce("r", F.lit(0.0)), 2).alias("ratio")
    )


def category_hierarchy(wh: Warehouse, root: str = HIERARCHY_ROOT) -> DataFrame:
    """A root over the commute categories: leaves copy the report, the root sums
    population and weights GDP per capita by population."""
    r4 = reports.commute_category(wh)
    leaves = r4.select(
        F.col("traffic_commute_category").alias("node"),
        F.lit(root).alias("parent"),
        "total_population",
        "avg_gdp_per_capita",
        "sort_order",
    )
    total = F.sum("total_population")
    top = r4.agg(
        F.count(F.lit(1)).alias("n"),
        total.alias("total_population"),
        F.try_divide(F.sum(F.col("avg_gdp_per_capita") * F.col("total_population")), F.when(total != 0, total)).alias(
            "avg_gdp_per_capita"
        ),
    ).where(F.col("n") > 0).select(
        F.lit(root).alias("node"),
        F.lit(None).cast("string").alias("parent"),
        "total_population",
        "avg_gdp_per_capita",
        F.lit(0).alias("sort_order"),
    )
    return top.unionByName(leaves)


def default_selections(wh: Warehouse, seed: int = DEFAULT_SEED, picks: int = DEFAULT_PICKS,
                       heatmap_first: int = HEATMAP_DEFAULT_FIRST) -> DataFrame:
    """The names offered by the two selectors, their positions and defaults.

    Positions number each list by code point order; the cost-of-living default is
    the ``picks`` names with the smallest MD5 of ``'<seed>:<name>'`` (a repeatable
    hash sample), and the heatmap default is its first names.  Positions come from
    a distributed dense numbering; the hash sample is a per-list top-k, which
    Spark evaluates as a partial limit before the shuffle.
    """
    cost = _cost_rows(wh).select(F.lit("cost_of_living").alias("list_name"), "country_name").distinct()
    heat = _heatmap_rows(wh).select(F.lit("heatmap").alias("list_name"), "country_name").distinct()
    names = cost.unionByName(heat)
    numbered = sequence_numbers(names, [F.col("list_name"), F.col("country_name")], "seq").withColumn(
        "seq", F.col("seq").cast("int")
    )
    bounds = numbered.groupBy("list_name").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("available"))
    positioned = numbered.join(F.broadcast(bounds), "list_name").withColumn(
        "position", (F.col("seq") - F.col("first") + 1).cast("int")
    )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("country_name")))
    pick_rank = F.row_number().over(Window.partitionBy("list_name").orderBy(digest, F.col("country_name")))
    picked = (
        positioned.where(F.col("list_name") == "cost_of_living")
        .select("list_name", "country_name", pick_rank.alias("pick"))
        .where(F.col("pick") <= picks)
        .select("list_name", "country_name", F.lit(True).alias("picked"))
    )
    return positioned.join(picked, ["list_name", "country_name"], "left").select(
        "list_name",
        "country_name",
        "position",
        "available",
        F.when(F.col("list_name") == "heatmap", F.col("position") <= heatmap_first)
        .otherwise(F.coalesce(F.col("picked"), F.lit(False)))
        .alias("is_default"),
    )
