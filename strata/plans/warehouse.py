"""Building the star schema: country, time and quality dimensions and the
country-year fact.

``Warehouse`` holds one load's sources and exposes every intermediate table as a
lazily built DataFrame, so a report that needs several of them shares one plan
and Spark can reuse common exchanges.  Nothing is deduplicated silently:
repeated inputs give repeated keys, which the validation jobs report.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import clean_colon_value, clean_number, read_number, read_whole_number
from strata.functions.text import title_case
from strata.operators.numbering import sequence_numbers
from strata.plans import ingest
from strata.session import written_copy
from strata.sources.schemas import QUALITY_STEMS, warehouse_stem
from strata.sources.tables import Sources

# The last year that is still a forecast rather than history; it is always in
# the time dimension.
CURRENT_YEAR = 2025
PERIOD_TYPE = "Annual"
# GDP cells are in millions; per-capita figures are in units.
GDP_UNIT = 1_000_000


class Warehouse:
    """All tables of one warehouse build, derived lazily from ``sources``."""

    def __init__(self, sources: Sources, current_year: int = CURRENT_YEAR, materialize: bool = False):
        """``materialize`` writes the flattened population and the countries to the session's
        shared checkpoint folder the first time they are used, for jobs that read them several
        times."""
        self.sources = sources
        self.current_year = current_year
        self.materialize = materialize
        self._staged = False

    def _keep(self, df: DataFrame) -> DataFrame:
        return written_copy(df) if self.materialize else df

    @classmethod
    def from_staged(
        cls,
        sources: Sources,
        quality: DataFrame,
        gdp: DataFrame,
        population: DataFrame,
        current_year: int = CURRENT_YEAR,
    ) -> "Warehouse":
        """A build that starts from already staged (flattened, normalized) rows."""
        wh = cls(sources, current_year, materialize=True)
        wh._staged = True
        wh.__dict__["quality"] = quality.select(*ingest.QUALITY_COLUMNS)
        wh.__dict__["gdp"] = gdp.select(*ingest.GDP_COLUMNS)
        wh.__dict__["population"] = population.select(*ingest.POPULATION_COLUMNS)
        return wh

    # ------------------------------------------------------------ staging shapes

    @cached_property
    def quality(self) -> DataFrame:
        return ingest.quality_lines(self.sources.quality_survey, self.sources.country_aliases)

    @cached_property
    def gdp_rows(self) -> DataFrame:
        return ingest.gdp_rows(self.sources.gdp_sheet, self.sources.country_aliases)

    @cached_property
    def gdp(self) -> DataFrame:
        return ingest.cells_of_rows(self.gdp_rows)

    @cached_property
    def population(self) -> DataFrame:
        return self._keep(ingest.population_rows(self.sources.population_records, self.sources.country_aliases))

    @cached_property
    def named_records(self) -> DataFrame:
        """What the fact and the country codes need of population records with a name.

        The feed is the largest source and costly to flatten, so this copy is written once, and all
        joins read it instead.  Staged records are flat already.
        """
        records = self.population.where(F.col("country_norm").isNotNull()).select(
            "country_norm", "country_code", read_whole_number("year").alias("year"), "record_id", "file_time", "population"
        )
        return records if self._staged or self.materialize else written_copy(records)

    # ---------------------------------------------------------------- dimensions

    @cached_property
    def surrogate_keys(self) -> DataFrame:
        """Distinct GDP country names (null included), numbered from 1 by first line.

        Every sheet row yields its cells, so the names of the cells are those of the
        sheet rows; the rows are aggregated directly, before the unpivot.
        """
        source = self.gdp if "gdp_rows" not in self.__dict__ and self._staged else self.gdp_rows
        firsts = source.groupBy("country_norm").agg(F.min("line_id").alias("first_line_id"))
        keyed = sequence_numbers(firsts, [F.col("first_line_id")], "country_key").withColumn(
            "country_key", F.col("country_key").cast("int")
        )
        return keyed.select("country_key", "country_norm", "first_line_id")

    @cached_property
    def country_codes(self) -> DataFrame:
        """Each (name, code) pair of the population feed with its record count."""
        population = self.__dict__.get("named_records", self.population)
        return (
            population.where(F.col("country_norm").isNotNull() & F.col("country_code").isNotNull())
            .groupBy("country_norm", "country_code")
            .agg(F.count(F.lit(1)).alias("records"))
        )

    @cached_property
    def ensure_members(self) -> DataFrame:
        """Required members absent from the numbered names, keyed after the highest key.

        Required members are a short fixed list, so ranking them in one window
        partition is cheap; the highest existing key is a one-row aggregate
        joined by broadcast.
        """
        from pyspark.sql import Window

        numbered = self.surrogate_keys
        missing = self.sources.required_members.join(
            numbered.select(F.col("country_norm").alias("country_name")).where(F.col("country_name").isNotNull()),
            "country_name",
            "left_anti",
        )
        top = numbered.agg(F.coalesce(F.max("country_key"), F.lit(0)).alias("top_key"))
        rank = F.row_number().over(Window.orderBy("country_name"))
        return missing.select("country_name", "country_code", rank.alias("rank"), F.lit(0).alias("one")).join(
            F.broadcast(top.withColumn("one", F.lit(0))), "one"
        ).select(
            (F.col("top_key") + F.col("rank")).cast("int").alias("country_key"),
            F.col("country_name").alias("country_norm"),
            title_case("country_name").alias("country_name"),
            "country_code",
        )

    @cached_property
    def countries(self) -> DataFrame:
        """The country dimension with its pre-title-case name ``country_norm``.

        A numbered name yields one row per code it has in the population feed, no
        row when it has none (leaving a gap in the keys) and two rows with one key
        when it has two codes; the seeded required members follow.
        """
        named = self.surrogate_keys.where(F.col("country_norm").isNotNull())
        codes = self.country_codes.select("country_norm", "country_code")
        coded = named.join(codes, "country_norm").select(
            "country_key",
            "country_norm",
            title_case("country_norm").alias("country_name"),
            "country_code",
        )
        return self._keep(coded.unionByName(self.ensure_members))

    @cached_property
    def dim_country(self) -> DataFrame:
        return self.countries.select("country_key", "country_name", "country_code")

    @cached_property
    def dim_time(self) -> DataFrame:
        """Every year seen in either series, plus the current year."""
        spark = self.sources.spark
        gdp_years = self.gdp.select(F.col("year").alias("y"))
        # Years need no country names, so the records' year field is read directly.
        pop_years = ingest.record_years(self.sources.population_records).select(F.col("year_int").alias("y"))
        current = spark.range(1).select(F.lit(self.current_year).cast("int").alias("y"))
        years = gdp_years.unionByName(pop_years).unionByName(current).where(F.col("y").isNotNull()).distinct()
        return years.select(
            F.col("y").alias("time_key"),
            F.col("y").alias("year_value"),
            (F.col("y") < F.lit(self.current_year)).alias("is_historical"),
            F.lit(PERIOD_TYPE).alias("period_type"),
        )

    @cached_property
    def quality_values(self) -> DataFrame:
        """Survey lines with cleaned values and filled labels, under warehouse names."""
        cols = [F.col("line_id"), F.col("country_norm")]
        for stem in QUALITY_STEMS:
            raw = F.col(f"{stem}_value")
            value = clean_colon_value(raw) if stem == "quality_of_life" else clean_number(raw)
            cols.append(value.alias(f"{warehouse_stem(stem)}_value"))
        for stem in QUALITY_STEMS:
            label = F.coalesce(F.col(f"{stem}_category"), F.lit("None"))
            cols.append(label.alias(f"{warehouse_stem(stem)}_category"))
        return self.quality.select(*cols)

    @cached_property
    def quality_rows(self) -> DataFrame:
        """The quality dimension's rows with their line and country code."""
        keys = self.countries.select("country_key", "country_norm", "country_code")
        return self.quality_values.join(keys, "country_norm").drop("country_norm")

    @cached_property
    def dim_quality(self) -> DataFrame:
        """Quality lines whose country is in the country dimension, keyed."""
        joined = self.quality_rows
        value_cols = [f"{warehouse_stem(s)}_value" for s in QUALITY_STEMS]
        label_cols = [f"{warehouse_stem(s)}_category" for s in QUALITY_STEMS]
        return joined.select("country_key", *value_cols, *label_cols)

    # ---------------------------------------------------------------------- fact

    @cached_property
    def aligned_rows(self) -> DataFrame:
        """``align_series`` with the time of each record's file."""
        cells = self.gdp.select("line_id", "year", "country_norm", F.col("value").alias("gdp_value"))
        years = [int(c[1:]) for c in self.sources.gdp_sheet.columns if re.fullmatch(r"y\d{4}", c)]
        records = self.named_records.where(F.col("year").isin(years)).drop("country_code")
        # An inner join lets Spark split a territory with very many records; a left join would not.
        matched = cells.join(records, ["country_norm", "year"])
        known = records.select("country_norm", "year").distinct()
        alone = cells.join(known, ["country_norm", "year"], "left_anti")
        return matched.unionByName(alone, allowMissingColumns=True)

    @cached_property
    def align_series(self) -> DataFrame:
        """Every GDP cell paired with each population record of its country and year.

        A cell with no record appears once with a null record; records that match
        no cell are not kept.
        """
        return self.aligned_rows.select("line_id", "year", "country_norm", "gdp_value", "record_id", "population")

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact's rows with what they come from: cell, record, file time, country code, and the
        numbers read (null if unreadable)."""
        rows = self.aligned_rows  # before the countries, which then use the same copy of the records
        keys = self.countries.select("country_key", "country_norm", "country_code")
        gdp, pop = F.coalesce("gdp_read", F.lit(0.0)), F.coalesce("population_read", F.lit(0.0))
        return (
            rows.join(keys, "country_norm")
            .withColumn("gdp_read", read_number("gdp_value"))
            .withColumn("population_read", read_number("population"))
            .select(
                "country_key",
                F.col("year").alias("time_key"),
                gdp.alias("gdp_usd"),
                F.round(pop, 0).try_cast("bigint").alias("population"),
                F.when(pop > 0, gdp * F.lit(GDP_UNIT) / pop).otherwise(F.lit(0.0)).alias("gdp_per_capita"),
                *("gdp_read", "population_read", "file_time", "record_id", "line_id", "country_code"),
            )
        )

    @cached_property
    def fact_metrics(self) -> DataFrame:
        """The country-year fact, unrounded.

        GDP and population texts that do not read as finite numbers become 0;
        population is rounded half away from zero; GDP per capita is computed
        from the unrounded values and is 0 without a positive population.
        """
        return self.fact_rows.select("country_key", "time_key", "gdp_usd", "population", "gdp_per_capita")

    def unmatched_rows(self) -> DataFrame:
        """Aligned GDP rows that the fact drops, with the reason, audited before the drop."""
        names = self.countries.select("country_norm").where(F.col("country_norm").isNotNull()).distinct()
        lost = self.align_series.join(names, "country_norm", "left_anti")
        return lost.select(
            "line_id",
            "year",
            "record_id",
            "country_norm",
            F.when(F.col("country_norm").isNull(), F.lit("null_name")).otherwise(F.lit("no_code")).alias("reason"),
        )

    # ------------------------------------------------------------ stored values

    @property
    def region_members(self) -> DataFrame:
        return self.sources.region_members

    @cached_property
    def stored_fact(self) -> DataFrame:
        """The fact as the warehouse stores it: money rounded half-up to cents."""
        from strata.functions.numbers import stored_decimal

        return self.fact_metrics.select(
            "country_key",
            "time_key",
            stored_decimal("gdp_usd").alias("gdp_usd"),
            "population",
            stored_decimal("gdp_per_capita").alias("gdp_per_capita"),
        )

    @cached_property
    def stored_quality(self) -> DataFrame:
        """The quality dimension as stored: index values rounded half-up to 2 places."""
        from strata.functions.numbers import stored_decimal

        cols = []
        for c in self.dim_quality.columns:
            cols.append(stored_decimal(c).alias(c) if c.endswith("_value") else F.col(c))
        return self.dim_quality.select(*cols)


def metrics_from_totals(df: DataFrame, total_col: str, population_col: str, unit: int = GDP_UNIT) -> DataFrame:
    """Country-year rows from exact money totals (in units) and populations.

    Adds ``gdp_usd`` (the total in ``unit``s) and ``gdp_per_capita`` (total over
    population, 0 without a positive population), both rounded half-up to cents
    exactly from the unrounded total.
    """
    from strata.operators.olap import half_up_quotient

    per_capita = F.when(F.col(population_col) > 0, half_up_quotient(total_col, population_col)).otherwise(F.lit(0.0))
    return df.withColumn("gdp_per_capita", per_capita.cast("double")).withColumn(
        "gdp_usd", half_up_quotient(total_col, str(unit)).cast("double")
    )
