"""Work on published warehouses: reports, growth, correlations, revisions and comparisons.

A published table holds the rows of several refreshes, told apart by ``version``.  Nothing here
rereads the raw sources, except for the population records that revise stored facts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numbers import read_number, stored_decimal
from strata.operators.olap import half_up_quotient
from strata.plans import ingest, reports
from strata.plans.warehouse import GDP_UNIT, Warehouse
from strata.session import written_copy
from strata.sources.schemas import QUALITY_STEMS, warehouse_stem
from strata.sources.store import TableStore

#: Columns that place a row in its publication and say nothing about the world.
PUBLICATION_COLUMNS = ("row_id", "version", "country_key")
MEASURES = ("gdp_usd", "population", "gdp_per_capita", *(f"{warehouse_stem(s)}_value" for s in QUALITY_STEMS))


@dataclass(frozen=True)
class StoredWarehouse:
    """A built warehouse as the reports read it."""

    dim_country: DataFrame
    dim_time: DataFrame
    stored_quality: DataFrame
    stored_fact: DataFrame
    region_members: DataFrame

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, region_members: DataFrame) -> "StoredWarehouse":
        """The warehouse tables of a catalog database."""
        names = ("dim_country", "dim_time", "dim_quality_of_life", "fact_country_metrics")
        return cls(*[spark.table(f"{database}.{name}") for name in names], region_members)

    @classmethod
    def written(cls, wh: Warehouse) -> "StoredWarehouse":
        """The tables of a lazily built warehouse, each built and written once, for jobs that read them
        several times."""
        fact = written_copy(wh.stored_fact)
        tables = (wh.dim_country, wh.dim_time, wh.stored_quality)
        return cls(*[written_copy(t) for t in tables], fact, wh.region_members)


def latest_year(wh: StoredWarehouse) -> DataFrame:
    """``reports.latest_year`` from a fact stored by year, of which it reads that year alone.

    Years are tried from the newest on until one has a row with positive GDP and population; only
    the list of years and one row of each reach the driver.
    """
    fact = wh.stored_fact
    years = sorted((r[0] for r in fact.select("time_key").distinct().collect() if r[0] is not None), reverse=True)
    for year in years:
        facts = fact.where(F.col("time_key") == year)
        if not facts.where(reports.COMPLETE).isEmpty():
            return reports.year_figures(wh, facts)
    return reports.year_figures(wh, fact.limit(0))


def _long_form(report: DataFrame, name: str, member: str | None, year: str | None) -> DataFrame:
    """A row per report row and measure, with the measure's name and number."""
    measures = [
        f.name
        for f in report.schema
        if isinstance(f.dataType, T.NumericType) and f.name not in (year, "sort_order")
    ]
    cells = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return report.select(
        F.lit(name).alias("report"),
        F.col(member).alias("member"),
        (F.col(year) if year else F.lit(None)).cast("int").alias("year_value"),
        F.inline(F.array(*cells)),
    )


def all_reports(wh: StoredWarehouse) -> DataFrame:
    """The five reports in one long table: report, member, year, measure and value."""
    parts = [
        _long_form(latest_year(wh), "report_latest_year", "country_name", "time_key"),
        _long_form(reports.cost_rollup(wh), "report_cost_rollup", "country_name", "year_value"),
        _long_form(reports.climate_slice(wh), "report_climate_slice", "country_name", "year_value"),
        _long_form(reports.commute_category(wh), "report_commute_category", "traffic_commute_category", None),
        _long_form(reports.region_quality(wh), "report_region_quality", "region", None),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def yearly_figures(fact: DataFrame, country: DataFrame) -> DataFrame:
    """Each country's GDP and population per year, added up over all pairs of a fact and a country of its key."""
    return (
        fact.join(country.select("country_key", "country_name"), "country_key")
        .groupBy("country_name", "time_key")
        .agg(F.sum(stored_decimal("gdp_usd")).cast("double").alias("gdp_usd"), F.sum("population").alias("population"))
    )


def country_growth(fact: DataFrame, country: DataFrame) -> DataFrame:
    """Percentage growth of each country's figures from the calendar year before.

    Facts and countries pair up by key, every combination counts.  A stored 0 is a missing
    value, so growth from or to 0 is null, as it is without a row for the year before.
    """
    years = yearly_figures(fact, country).withColumn(
        "per_capita", F.try_divide(F.col("gdp_usd") * GDP_UNIT, F.col("population"))
    )
    before = Window.partitionBy("country_name").orderBy("time_key")  # a row a year

    def growth(figure: str) -> F.Column:
        last = F.when(F.lag("time_key").over(before) == F.col("time_key") - 1, F.lag(figure).over(before))
        return F.when((last != 0) & (F.col(figure) != 0), 100 * (F.col(figure) / last - 1))

    return years.select(
        "country_name",
        "time_key",
        "gdp_usd",
        "population",
        growth("gdp_usd").alias("gdp_growth"),
        growth("population").alias("population_growth"),
        growth("per_capita").alias("gdp_per_capita_growth"),
    )


def indicator_correlations(fact: DataFrame, quality: DataFrame) -> DataFrame:
    """Pearson's correlation of every two measures over the countries of each year.

    A stored 0 is a missing value: a row counts for two measures if both are above 0.  The
    correlation is null with fewer than two such rows or if one measure is the same in all.
    """
    pairs = []
    for a, b in combinations(sorted(MEASURES), 2):
        both = (F.col(a) > 0) & (F.col(b) > 0)
        pairs.append(
            F.struct(
                F.lit(a).alias("measure_a"),
                F.lit(b).alias("measure_b"),
                F.when(both, F.col(a).cast("double")).alias("x"),
                F.when(both, F.col(b).cast("double")).alias("y"),
            )
        )
    spread = (F.max("x") > F.min("x")) & (F.max("y") > F.min("y"))
    return (
        fact.drop("row_id", "version")
        .join(quality.drop("row_id", "version"), "country_key")
        .select("time_key", F.inline(F.array(*pairs)))
        .groupBy("time_key", "measure_a", "measure_b")
        .agg(
            F.count("x").alias("observations"),
            F.when(spread, F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias(
                "correlation"
            ),
        )
    )


def country_names(country: DataFrame, *keys: str) -> DataFrame:
    """One name for each key: the smallest, if a key has several."""
    return country.groupBy(*keys).agg(F.min("country_name").alias("country_name"))


def revised_facts(fact: DataFrame, country: DataFrame, population: DataFrame) -> DataFrame:
    """Stored facts with the newest population figure of their country and year.

    ``population`` holds flattened records.  Of a country and year, the record of the latest file
    counts, then the highest record id; records without a readable figure don't.  GDP per capita
    follows where the figure differs from the stored one.  Applying the same records again
    changes nothing.
    """
    updates = (
        ingest.population_years(population)
        .withColumn("figure", F.round(read_number("population"), 0).try_cast("bigint"))
        .groupBy("country_norm", F.col("year_int").cast("bigint").alias("year"))
        # Records with a null order don't count.
        .agg(F.max_by("figure", F.when(F.col("figure").isNotNull(), F.struct("file_time", "record_id"))).alias("figure"))
    )
    rows = fact.join(country_names(country, "country_key"), "country_key", "left")
    same = (F.lower(rows["country_name"]) == updates["country_norm"]) & (rows["time_key"] == updates["year"])
    revised = F.col("figure").isNotNull() & ~F.col("figure").eqNullSafe(F.col("population"))
    per_capita = F.when(
        F.col("figure") > 0, half_up_quotient(f"cast(gdp_usd as decimal(20, 2)) * {GDP_UNIT}", "figure").cast("double")
    ).otherwise(0.0)
    return rows.join(updates, same, "left").select(
        "row_id",
        "country_name",
        "time_key",
        "gdp_usd",
        F.coalesce("figure", "population").alias("population"),
        F.when(revised, per_capita).otherwise(F.col("gdp_per_capita")).alias("gdp_per_capita"),
        revised.alias("is_revised"),
    )


def merge_population(facts: TableStore, fact: DataFrame, country: DataFrame, population: DataFrame) -> DataFrame:
    """Publish the revised facts as the store's new version, and return them.

    Readers see the version before until the new one is complete; if this job fails, they
    go on seeing it.
    """
    version, _ = facts.write({"fact_country_metrics": revised_facts(fact, country, population)})
    return facts.read("fact_country_metrics", version)


def _changes(rows: DataFrame, name: str, old: int, new: int) -> DataFrame:
    """The identities (country name, year) of one table whose rows differ between versions."""
    identity = ["country_name", "time_key"]
    columns = sorted(c for c in rows.columns if c not in (*identity, *PUBLICATION_COLUMNS))
    # A null column name stands for the row as a whole.
    cells = [F.struct(F.lit(None).cast("string").alias("name"), F.to_json(F.struct(*columns)).alias("value"))]
    cells += [F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]
    whole, differs = F.col("name").isNull(), F.col("old") != F.col("new")
    found = (
        rows.where(F.col("version").isin(old, new))
        .select(*identity, "version", F.inline(F.array(*cells)))
        .groupBy(*identity, "name", "value")
        .agg(F.count_if(F.col("version") == old).alias("old"), F.count_if(F.col("version") == new).alias("new"))
        .groupBy(*identity)
        .agg(
            F.sum(F.when(whole, F.col("old"))).alias("old_rows"),
            F.sum(F.when(whole, F.col("new"))).alias("new_rows"),
            F.max(differs).alias("differs"),
            F.array_sort(F.collect_set(F.when(differs, F.col("name")))).alias("columns"),
        )
        .where("differs")
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    return found.select(
        F.lit(name).alias("table_name"),
        *identity,
        change.alias("change"),
        "old_rows",
        "new_rows",
        F.when(change == "changed", F.col("columns")).otherwise(none).alias("changed_columns"),
    )


def snapshot_diff(
    country: DataFrame, time: DataFrame, quality: DataFrame, fact: DataFrame, old: int = 1, new: int = 2
) -> DataFrame:
    """What was added, removed and changed between two published versions.

    Countries are compared by name, since every refresh numbers them anew; years by their key.
    Rows of one identity are compared without regard to order, but repeats count.
    """
    names = country_names(country, "version", "country_key")
    no_name, no_year = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    tables = {
        "published_country": country.withColumn("time_key", no_year),
        "published_time": time.withColumn("country_name", no_name),
        "published_quality": quality.join(names, ["version", "country_key"], "left").withColumn("time_key", no_year),
        "published_fact": fact.join(names, ["version", "country_key"], "left"),
    }
    out = None
    for name, rows in tables.items():
        changes = _changes(rows, name, old, new)
        out = changes if out is None else out.unionByName(changes)
    return out
