"""Flattening the three raw sources into the staging shapes.

Each function takes raw source DataFrames and returns a lazy plan; none of them
shuffles except for the alias lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import read_whole_number
from strata.functions.text import missing_to_null
from strata.operators.conform import resolve_aliases
from strata.operators.reshape import last_field, unpivot_prefixed
from strata.sources.schemas import QUALITY_CATEGORY_COLUMNS, QUALITY_VALUE_COLUMNS

QUALITY_COLUMNS = ("line_id", "country", "country_norm", *QUALITY_VALUE_COLUMNS, *QUALITY_CATEGORY_COLUMNS)
GDP_COLUMNS = ("line_id", "workbook", "sheet_row", "country", "country_norm", "year", "value")
POPULATION_COLUMNS = (
    "record_id",
    "source_file",
    "file_time",
    "country_or_area",
    "country_code",
    "year",
    "population",
    "footnote",
    "country_norm",
)


def quality_lines(quality_survey: DataFrame, aliases: DataFrame) -> DataFrame:
    """Survey lines as text with missing-value tokens nulled and ``country_norm`` added.

    The country cell and the 18 value and category cells are nulled when they
    equal a missing-value token; everything else stays exactly as typed.
    """
    cleaned = quality_survey.select(
        "line_id",
        missing_to_null("country").alias("country"),
        *[missing_to_null(c).alias(c) for c in QUALITY_VALUE_COLUMNS + QUALITY_CATEGORY_COLUMNS],
    )
    return resolve_aliases(cleaned, "country", aliases).select(*QUALITY_COLUMNS)


GDP_IDS = ("line_id", "workbook", "sheet_row", "country")


def gdp_rows(gdp_sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """GDP sheet rows (wide) with ``country_norm`` added."""
    return resolve_aliases(gdp_sheet, "country", aliases)


def gdp_cells(gdp_sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per sheet row and year column, with the cell text unchanged.

    Year columns are every column besides the row identifiers, named ``y<year>``;
    empty cells are kept, so each sheet row gives one row per year column.  Names
    are resolved on the sheet rows first, once per row rather than once per cell.
    """
    return cells_of_rows(gdp_rows(gdp_sheet, aliases))


def cells_of_rows(rows: DataFrame) -> DataFrame:
    """Unpivot normalized sheet rows into year cells."""
    ids = [*GDP_IDS, "country_norm"]
    return unpivot_prefixed(rows, ids, "y", "year", "value").select(*GDP_COLUMNS)


def gdp_layouts(sheets: list[DataFrame], aliases: DataFrame) -> DataFrame:
    """Cells of workbooks in several layouts, with ``layout`` (``wide`` or ``long``).

    Each of ``sheets`` holds the workbooks of one header.  One with a column ``year`` is long: it
    has a line per year already and passes through.  The others are wide, and each gives
    rows for the years of its own header alone.
    """
    out = None
    for sheet in sheets:
        long = "year" in sheet.columns
        cells = gdp_rows(sheet, aliases).select(*GDP_COLUMNS) if long else gdp_cells(sheet, aliases)
        cells = cells.withColumn("layout", F.lit("long" if long else "wide"))
        out = cells if out is None else out.unionByName(cells)
    return out


def population_rows(population_records: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per population record with its named fields as columns.

    For each field name the last field element with that name wins; the code is
    the ``key`` attribute of the country field.  ``Item`` and unknown names are
    ignored, and nothing is parsed.
    """
    country = last_field("field", "Country or Area")
    flat = population_records.select(
        "record_id",
        "source_file",
        "file_time",
        country["_VALUE"].alias("country_or_area"),
        country["_key"].alias("country_code"),
        last_field("field", "Year")["_VALUE"].alias("year"),
        last_field("field", "Value")["_VALUE"].alias("population"),
        last_field("field", "Footnote")["_VALUE"].alias("footnote"),
    )
    return resolve_aliases(flat, "country_or_area", aliases).select(*POPULATION_COLUMNS)


def population_years(population: DataFrame) -> DataFrame:
    """Flattened population rows that have a name and whose year text reads as a whole number, with
    that number as ``year_int``.

    The year asks for the name, which is known only after the alias lookup.  So Spark can't move the
    reading in front of that join, where it would flatten and read every record a second time.
    """
    year = F.when(F.col("country_norm").isNotNull(), read_whole_number("year"))
    return population.withColumn("year_int", year).where(F.col("year_int").isNotNull())


def record_years(population_records: DataFrame) -> DataFrame:
    """The distinct whole-number years of raw population records, as ``year_int``.

    Each distinct text is read once.  The reading asks for the text's count, so that Spark can't move
    it in front of the grouping, where it would be done for every record.
    """
    texts = population_records.groupBy(last_field("field", "Year")["_VALUE"].alias("text")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return texts.select(F.when(F.col("records") > 0, read_whole_number("text")).alias("year_int")).where(
        F.col("year_int").isNotNull()
    )
