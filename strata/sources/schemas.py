"""Declared schemas of the raw sources and of the warehouse.

Raw cells are read as text with explicit schemas (no inference); parsing happens
in the cleaning rules, and values are cast to the warehouse types once, when the
warehouse is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine quality-of-life indices, by the stem of their source columns.
QUALITY_STEMS = (
    "purchasing_power",
    "safety",
    "health_care",
    "climate",
    "cost_of_living",
    "property_price_to_income",
    "traffic_commute_time",
    "pollution",
    "quality_of_life",
)

# Source stems whose warehouse column names differ from the source.
WAREHOUSE_STEM = {
    "property_price_to_income": "property_price_income",
    "traffic_commute_time": "traffic_commute",
}


def warehouse_stem(stem: str) -> str:
    return WAREHOUSE_STEM.get(stem, stem)


QUALITY_VALUE_COLUMNS = tuple(f"{s}_value" for s in QUALITY_STEMS)
QUALITY_CATEGORY_COLUMNS = tuple(f"{s}_category" for s in QUALITY_STEMS)

_FIELD = T.StructType(
    [
        T.StructField("_VALUE", T.StringType()),
        T.StructField("_name", T.StringType()),
        T.StructField("_key", T.StringType()),
    ]
)

POPULATION_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("field", T.ArrayType(_FIELD)),
    ]
)

GDP_YEARS = tuple(range(2019, 2026))

GDP_SHEET = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
    + [T.StructField(f"y{y}", T.StringType()) for y in GDP_YEARS]
)

QUALITY_SURVEY = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in QUALITY_VALUE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in QUALITY_CATEGORY_COLUMNS]
)

COUNTRY_ALIASES = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("canonical", T.StringType())]
)

REGION_MEMBERS = T.StructType(
    [T.StructField("country_name", T.StringType()), T.StructField("region", T.StringType())]
)

REQUIRED_MEMBERS = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "population_records": POPULATION_RECORDS,
    "gdp_sheet": GDP_SHEET,
    "quality_survey": QUALITY_SURVEY,
    "country_aliases": COUNTRY_ALIASES,
    "region_members": REGION_MEMBERS,
    "required_members": REQUIRED_MEMBERS,
}

# ---------------------------------------------------------------- warehouse


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


DIM_COUNTRY = T.StructType(
    [
        T.StructField("country_key", T.IntegerType(), False),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("time_key", T.IntegerType(), False),
        T.StructField("year_value", T.IntegerType()),
        T.StructField("is_historical", T.BooleanType()),
        T.StructField("period_type", T.StringType()),
    ]
)

DIM_QUALITY_OF_LIFE = T.StructType(
    [T.StructField("country_key", T.IntegerType(), False)]
    + [T.StructField(f"{warehouse_stem(s)}_value", _dec(5, 2)) for s in QUALITY_STEMS]
    + [T.StructField(f"{warehouse_stem(s)}_category", T.StringType()) for s in QUALITY_STEMS]
)

FACT_COUNTRY_METRICS = T.StructType(
    [
        T.StructField("country_key", T.IntegerType(), False),
        T.StructField("time_key", T.IntegerType(), False),
        T.StructField("gdp_usd", _dec(15, 2)),
        T.StructField("population", T.LongType()),
        T.StructField("gdp_per_capita", _dec(10, 2)),
    ]
)

WAREHOUSE_SCHEMAS = {
    "dim_country": DIM_COUNTRY,
    "dim_time": DIM_TIME,
    "dim_quality_of_life": DIM_QUALITY_OF_LIFE,
    "fact_country_metrics": FACT_COUNTRY_METRICS,
}

# Declared lengths of the text columns (VARCHAR(n)).
MAX_LENGTHS = {
    ("dim_country", "country_name"): 100,
    ("dim_country", "country_code"): 3,
    ("dim_time", "period_type"): 20,
    **{
        ("dim_quality_of_life", f"{warehouse_stem(s)}_category"): 20
        for s in QUALITY_STEMS
    },
}

PRIMARY_KEYS = {
    "dim_country": ("country_key",),
    "dim_time": ("time_key",),
    "dim_quality_of_life": ("country_key",),
    "fact_country_metrics": ("country_key", "time_key"),
}

# Stored tables that have a folder for each value of a column.
PARTITIONS = {"fact_country_metrics": "time_key"}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("dim_quality_of_life", "country_key", "dim_country", "country_key"),
    ("fact_country_metrics", "country_key", "dim_country", "country_key"),
    ("fact_country_metrics", "time_key", "dim_time", "time_key"),
)
