"""A small hand-made load whose warehouse and reports were worked out by hand.

All names, codes and figures are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.sources import schemas
from strata.sources.tables import Sources

QUALITY_HEADER = ("country", "purchasing_power_value", "cost_of_living_value", "climate_value",
                  "traffic_commute_time_category", "quality_of_life_value")
QUALITY_LINES = [
    (" Ivory Coast ", "10", "45", None, "Very High", "': 80.50'"),
    ("Turkey", "40", "30", "80", "Moderate", "': 120.25'"),
    ("Guinea-Bissau", "abc", "40", "50", None, "0.0"),
    ("Greenland", "80", "100", "20", "Very Low", "150"),
    ("Kosovo (Disputed Territory)", "50", "25", "60", "Low", "'130.00'"),
    ("Taiwan", "90", "55", "85", "High", "160"),
    ("Atlantis", "1", "1", "1", "Low", "1"),
]
GDP_ROWS = [
    ("Ivory Coast", "60000", "90000", "95000"),
    ("Taiwan", "600000", "780000", "800000"),
    ("Turkey", "800000", "1200000", "1400000"),
    ("Guinea-Bissau", "1500", None, "2200"),
    ("Greenland", "3000", "3300", None),
]
POPULATION = [
    ("Cote d'Ivoire", "CIV", "2019", "25000000"),
    ("Cote d'Ivoire", "CIV", "2024", "30000000"),
    ("Turkiye", "TUR", "2019", "80000000"),
    ("Turkiye", "TUR", "2024", "80000000"),
    ("Guinea-Bissau", "GNB", "2019", "2000000"),
    ("Guinea-Bissau", "GNB", "2024", "2200000"),
    ("Greenland", "GRL", "2019", "60000"),
    ("Greenland", "GRL", "2024", None),
    ("World", "WLD", "1960", "3000000000"),
]
ALIASES = [("ivory coast", "cote d'ivoire"), ("turkey", "turkiye"), ("kosovo (disputed territory)", "kosovo")]
REGIONS = [("Cote D'Ivoire", "Africa"), ("Guinea-Bissau", "Africa"), ("Turkiye", "Europe"), ("Kosovo", "Europe")]
REQUIRED = [("kosovo", "XKX")]


def quality_rows(lines=QUALITY_LINES):
    cols = [f.name for f in schemas.QUALITY_SURVEY.fields]
    out = []
    for i, line in enumerate(lines):
        row = dict.fromkeys(cols)
        row.update(line_id=i, source_file="quality.csv", **dict(zip(QUALITY_HEADER, line)))
        out.append(tuple(row[c] for c in cols))
    return out


def sources(spark: SparkSession, gdp_rows=GDP_ROWS, population=POPULATION, lines=QUALITY_LINES) -> Sources:
    import datetime as dt

    quality = spark.createDataFrame(quality_rows(lines), schemas.QUALITY_SURVEY)
    gdp = spark.createDataFrame(
        [(i, "gdp.xlsx", i + 2, *r) for i, r in enumerate(gdp_rows)],
        "line_id bigint, workbook string, sheet_row int, country string, y2019 string, y2024 string, y2025 string",
    )

    def fields(name, key, year, value):
        return [
            {"_VALUE": name, "_name": "Country or Area", "_key": key},
            {"_VALUE": "Population, total", "_name": "Item", "_key": "POP"},
            {"_VALUE": year, "_name": "Year", "_key": None},
            {"_VALUE": value, "_name": "Value", "_key": None},
        ]

    records = spark.createDataFrame(
        [(i, "pop.xml", dt.datetime(2024, 1, 1), fields(*r)) for i, r in enumerate(population)],
        schemas.POPULATION_RECORDS,
    )
    return Sources(
        population_records=records,
        gdp_sheet=gdp,
        quality_survey=quality,
        country_aliases=spark.createDataFrame(ALIASES, schemas.COUNTRY_ALIASES),
        region_members=spark.createDataFrame(REGIONS, schemas.REGION_MEMBERS),
        required_members=spark.createDataFrame(REQUIRED, schemas.REQUIRED_MEMBERS),
    )
