"""Audits of the raw sources and views of the cleaning rules.

These jobs explain what the loaders do to the data: which spellings collapse,
which cells are unreadable, which rows repeat.  Each is one pass of scans,
narrow transformations and partial aggregations; groups that may be hot (one
territory can hold a large share of the records) are only ever counted or
reduced to bounded sets, never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.labels import category_rank
from strata.functions.numbers import (
    clean_colon_value,
    clean_number,
    colon_candidate,
    comma_candidate,
    read_number,
    read_whole_number,
)
from strata.functions.text import normalize_key, title_case
from strata.operators.reshape import last_field
from strata.plans import ingest
from strata.plans.warehouse import Warehouse
from strata.sources.schemas import QUALITY_STEMS, warehouse_stem

QUALITY, GDP, POPULATION = "quality_survey", "gdp_sheet", "population_records"


def _gdp_rows(wh: Warehouse) -> DataFrame:
    """GDP sheet rows (not cells) with ``country_norm``."""
    return wh.gdp_rows


def normalize_names(wh: Warehouse) -> DataFrame:
    """Every source row's raw country name and its normalized form."""
    q = wh.quality.select(F.lit(QUALITY).alias("table_name"), F.col("line_id").alias("row_id"),
                          F.col("country").alias("raw_name"), "country_norm")
    g = _gdp_rows(wh).select(F.lit(GDP).alias("table_name"), F.col("line_id").alias("row_id"),
                             F.col("country").alias("raw_name"), "country_norm")
    p = wh.population.select(F.lit(POPULATION).alias("table_name"), F.col("record_id").alias("row_id"),
                             F.col("country_or_area").alias("raw_name"), "country_norm")
    return q.unionByName(g).unionByName(p)


def _source_names(wh: Warehouse) -> DataFrame:
    return normalize_names(wh).select("table_name", "country_norm").where(F.col("country_norm").isNotNull())


def title_case_names(wh: Warehouse) -> DataFrame:
    """Display spelling of every distinct normalized name over the three sources."""
    names = _source_names(wh).select("country_norm").distinct()
    return names.select("country_norm", title_case("country_norm").alias("country_name"))


def clean_colon_values(wh: Warehouse) -> DataFrame:
    """The quality-of-life index cell of each survey line and its parsed value."""
    return wh.quality.select(
        "line_id",
        F.col("quality_of_life_value").alias("raw_value"),
        clean_colon_value("quality_of_life_value").alias("quality_of_life_value"),
    )


def _cells(columns: list[tuple[str, Column, Column]]) -> Column:
    """An array of (column_name, raw_value, parsed) structs for ``inline``."""
    return F.array(*[
        F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"), parsed.alias("parsed"))
        for name, raw, parsed in columns
    ])


def clean_numbers(wh: Warehouse) -> DataFrame:
    """The eight other index cells of each survey line and their parsed values."""
    stems = [s for s in QUALITY_STEMS if s != "quality_of_life"]
    cells = _cells([(f"{s}_value", F.col(f"{s}_value"), clean_number(f"{s}_value")) for s in stems])
    return wh.quality.select("line_id", F.inline(cells)).select(
        "line_id", "column_name", "raw_value", F.col("parsed").alias("value")
    )


def fill_categories(wh: Warehouse) -> DataFrame:
    """The nine category labels of each line, null filled with the text None."""
    return wh.quality_values.select(
        "line_id", *[f"{warehouse_stem(s)}_category" for s in QUALITY_STEMS]
    )


def category_ranks(wh: Warehouse) -> DataFrame:
    """Each distinct commute-time label with its rank and its number of lines."""
    return (
        wh.quality_values.groupBy("traffic_commute_category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("traffic_commute_category", category_rank("traffic_commute_category").alias("sort_order"), "lines")
    )


def source_profile(wh: Warehouse) -> DataFrame:
    """Rows, distinct countries, years covered and positive quality values per source."""
    q = wh.quality.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct("country_norm").alias("countries"),
        F.count_if(clean_colon_value("quality_of_life_value") > 0).alias("positive_quality"),
    ).select(F.lit(QUALITY).alias("table_name"), "source_rows", "countries",
             F.lit(None).cast("array<int>").alias("years"), "positive_quality")
    # The years of the cells are the sheet's year columns, present once it has a row.
    sheet_years = sorted(int(c[1:]) for c in wh.sources.gdp_sheet.columns if c not in ingest.GDP_IDS)
    g = wh.gdp_rows.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct("country_norm").alias("countries"),
    ).select(
        F.lit(GDP).alias("table_name"),
        "source_rows",
        "countries",
        F.when(F.col("source_rows") > 0, F.array(*[F.lit(y) for y in sheet_years]).cast("array<int>"))
        .otherwise(F.array().cast("array<int>"))
        .alias("years"),
        F.lit(None).cast("bigint").alias("positive_quality"),
    )
    pop = wh.population.withColumn("year_int", read_whole_number("year"))
    p = pop.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct("country_norm").alias("countries"),
        F.sort_array(F.collect_set("year_int")).alias("years"),
    ).select(F.lit(POPULATION).alias("table_name"), "source_rows", "countries", "years",
             F.lit(None).cast("bigint").alias("positive_quality"))
    return q.unionByName(g).unionByName(p).select(
        "table_name",
        "source_rows",
        "countries",
        "years",
        F.array_min("years").alias("min_year"),
        F.array_max("years").alias("max_year"),
        "positive_quality",
    )


def approx_source_profile(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized countries per source (HyperLogLog++), exact rows."""
    q = wh.quality.agg(F.count(F.lit(1)).alias("source_rows"),
                       F.approx_count_distinct("country_norm", rsd).alias("n"))
    g = _gdp_rows(wh).agg(F.count(F.lit(1)).alias("source_rows"),
                          F.approx_count_distinct("country_norm", rsd).alias("n"))
    p = wh.population.agg(F.count(F.lit(1)).alias("source_rows"),
                          F.approx_count_distinct("country_norm", rsd).alias("n"))
    parts = [df.select(F.lit(t).alias("table_name"), "source_rows", F.col("n").cast("double").alias("countries_estimate"))
             for t, df in ((QUALITY, q), (GDP, g), (POPULATION, p))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_country_count_by_year(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Per population year: exact record count and estimated distinct countries."""
    rows = ingest.population_years(wh.population)
    return rows.groupBy(F.col("year_int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("country_norm", rsd).cast("double").alias("countries_estimate"),
    )


def unparseable_cells(wh: Warehouse) -> DataFrame:
    """Non-null numeric cells that their loader's rule cannot read (blank counts)."""
    # First the text each rule tries to read, as columns; then one reading of each.
    staged = wh.quality.select(
        "line_id",
        *[F.col(f"{st}_value") for st in QUALITY_STEMS],
        *[(colon_candidate if st == "quality_of_life" else comma_candidate)(f"{st}_value").alias(f"__{st}")
          for st in QUALITY_STEMS],
    )
    q_cells = [(f"{st}_value", F.col(f"{st}_value"), read_number(f"__{st}").isNotNull()) for st in QUALITY_STEMS]
    q = staged.select(F.lit(QUALITY).alias("table_name"), F.col("line_id").alias("row_id"), F.inline(_cells(q_cells)))
    year_cols = [c for c in wh.sources.gdp_sheet.columns if c not in ("line_id", "workbook", "sheet_row", "country")]
    g = wh.sources.gdp_sheet.select(
        F.lit(GDP).alias("table_name"), F.col("line_id").alias("row_id"),
        F.inline(_cells([(c, F.col(c), read_number(c).isNotNull()) for c in year_cols])),
    )
    # Value and Year need no country names: read them straight from the records.
    value = last_field("field", "Value")["_VALUE"]
    year = last_field("field", "Year")["_VALUE"]
    p = wh.sources.population_records.select(
        F.lit(POPULATION).alias("table_name"), F.col("record_id").alias("row_id"),
        F.inline(_cells([
            ("Value", value, read_number(value).isNotNull()),
            ("Year", year, read_whole_number(year).isNotNull()),
        ])),
    )
    cells = q.unionByName(g).unionByName(p)
    return cells.where(F.col("raw_value").isNotNull() & ~F.col("parsed")).select(
        "table_name", "row_id", "column_name", "raw_value"
    )


def duplicate_source_rows(wh: Warehouse) -> DataFrame:
    """Groups of rows with equal content within one source, also in different files."""
    src = wh.sources
    q_content = [c for c in src.quality_survey.columns if c not in ("line_id", "source_file")]
    g_content = [c for c in src.gdp_sheet.columns if c not in ("line_id", "workbook", "sheet_row")]

    def groups(df: DataFrame, table: str, id_col: str, content: list[str]) -> DataFrame:
        # Nearly all rows differ, so tasks hold a key for each: a digest takes far less memory than the content.
        digest = F.unhex(F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256))
        return (
            df.groupBy(digest.alias("digest"))
            .agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(table).alias("table_name"), "first_id", "copies")
        )

    return (
        groups(src.quality_survey, QUALITY, "line_id", q_content)
        .unionByName(groups(src.gdp_sheet, GDP, "line_id", g_content))
        .unionByName(groups(src.population_records, POPULATION, "record_id", ["field"]))
    )


def code_conflicts(wh: Warehouse) -> DataFrame:
    """Normalized names that carry two or more codes in the population feed."""
    return (
        wh.country_codes.groupBy("country_norm")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("country_code")).alias("codes"),
            F.sum("records").alias("records"),
        )
        .where(F.col("n") >= 2)
        .select("country_norm", "codes", "records")
    )


def alias_collisions(wh: Warehouse) -> DataFrame:
    """Per source, normalized names reached from two or more distinct spellings."""
    q = wh.quality.select(F.lit(QUALITY).alias("table_name"), normalize_key("country").alias("spelling"), "country_norm")
    g = _gdp_rows(wh).select(F.lit(GDP).alias("table_name"), normalize_key("country").alias("spelling"), "country_norm")
    p = wh.population.select(F.lit(POPULATION).alias("table_name"), normalize_key("country_or_area").alias("spelling"), "country_norm")
    rows = q.unionByName(g).unionByName(p).where(F.col("country_norm").isNotNull())
    return (
        rows.groupBy("table_name", "country_norm")
        .agg(F.sort_array(F.collect_set("spelling")).alias("spellings"), F.count(F.lit(1)).alias("source_rows"))
        .where(F.size("spellings") >= 2)
    )


def source_coverage(wh: Warehouse) -> DataFrame:
    """Which sources know each normalized name, whether it has a code, and whether
    it reaches the country dimension."""
    names = _source_names(wh).groupBy("country_norm").agg(
        F.bool_or(F.col("table_name") == QUALITY).alias("in_quality"),
        F.bool_or(F.col("table_name") == GDP).alias("in_gdp"),
        F.bool_or(F.col("table_name") == POPULATION).alias("in_population"),
    )
    coded = wh.country_codes.select("country_norm").distinct().withColumn("has_code", F.lit(True))
    dims = wh.countries.select("country_norm").distinct().withColumn("in_dimension", F.lit(True))
    return (
        names.join(coded, "country_norm", "left")
        .join(dims, "country_norm", "left")
        .select(
            "country_norm", "in_quality", "in_gdp", "in_population",
            F.coalesce("has_code", F.lit(False)).alias("has_code"),
            F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        )
    )


def population_repeats(wh: Warehouse) -> DataFrame:
    """Country-years delivered more than once by the population feed."""
    rows = ingest.population_years(wh.population)
    return (
        rows.groupBy("country_norm", F.col("year_int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("population").alias("distinct_values"),
            F.count_distinct("source_file").alias("files"),
            F.max("file_time").alias("last_file_time"),
        )
        .where(F.col("records") >= 2)
    )


def gdp_name_repeats(wh: Warehouse) -> DataFrame:
    """Normalized names that occupy two or more GDP sheet rows."""
    return (
        _gdp_rows(wh).where(F.col("country_norm").isNotNull())
        .groupBy("country_norm")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("line_id")).alias("line_ids"),
            F.sort_array(F.collect_set("workbook")).alias("workbooks"),
        )
        .where(F.col("n") >= 2)
        .select("country_norm", "line_ids", "workbooks")
    )
