"""Published warehouses on small hand-worked rows, and name suggestions against all pairs.

All names and figures are made up for the tests."""

import datetime as dt

import pytest

from strata.plans import ingest, published
from strata.plans.suggestions import near_names
from strata.sources.schemas import QUALITY_STEMS, warehouse_stem
from strata.sources.store import TableStore

COUNTRY = "row_id long, version int, country_key long, country_name string, country_code string"
TIME = "row_id long, version int, time_key long, year_value int, is_historical boolean, period_type string"
FACT = "row_id long, version int, country_key long, time_key long, gdp_usd double, population long, gdp_per_capita double"
STEMS = [warehouse_stem(s) for s in QUALITY_STEMS]
QUALITY = "row_id long, version int, country_key long, " + ", ".join(
    [f"{s}_value double" for s in STEMS] + [f"{s}_category string" for s in STEMS]
)


def quality_row(row, version, key, value):
    return (row, version, key, *[value] * 9, *["Low"] * 9)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_growth_needs_the_year_before_and_no_missing_value(spark):
    country = spark.createDataFrame([(0, 2, 1, "Aland", "ALN")], COUNTRY)
    figures = [(2019, 100.0, 10), (2020, 110.0, 10), (2022, 50.0, 10), (2023, 0.0, 20), (2024, 10.0, 20)]
    fact = spark.createDataFrame([(i, 2, 1, y, g, p, 0.0) for i, (y, g, p) in enumerate(figures)], FACT)
    found = {r.time_key: r for r in published.country_growth(fact, country).collect()}
    assert found[2020].gdp_growth == pytest.approx(10) and found[2020].population_growth == 0
    assert found[2020].gdp_per_capita_growth == pytest.approx(10)
    assert found[2019].gdp_growth is None and found[2022].gdp_growth is None
    assert found[2023].gdp_growth is None and found[2023].population_growth == 100
    assert found[2024].gdp_growth is None and found[2024].gdp_per_capita_growth is None


def test_correlations_leave_missing_values_out(spark):
    fact = spark.createDataFrame(
        [(i, 2, i, 2020, g, p, 5.0) for i, (g, p) in enumerate([(1.0, 30), (2.0, 20), (3.0, 10), (0.0, 99)])], FACT
    )
    quality = spark.createDataFrame([quality_row(i, 2, i, 1.0 + i) for i in range(4)], QUALITY)
    found = {(r.measure_a, r.measure_b): r for r in published.indicator_correlations(fact, quality).collect()}
    assert len(found) == 66
    assert found["gdp_usd", "population"].correlation == pytest.approx(-1)
    assert found["gdp_usd", "population"].observations == 3
    assert found["climate_value", "gdp_usd"].correlation == pytest.approx(1)
    assert found["gdp_per_capita", "gdp_usd"].correlation is None  # the same in all rows


def test_the_newest_revision_is_published(spark, tmp_path):
    country = spark.createDataFrame([(0, 2, 1, "Aland", "ALN")], COUNTRY)
    fact = spark.createDataFrame(
        [(0, 2, 1, 2020, 3.0, 7, 428571.43), (1, 2, 1, 2021, 3.0, 7, 428571.43), (2, 2, 9, 2020, 3.0, 7, 1.0)], FACT
    )
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    records = [
        (1, late, "2020", "8.5"), (2, late, "2020.0", "16"), (3, early, "2020", "99"),
        (4, late, "2020", "none"), (5, late, "2021", "7"), (6, late, "1999", "5"),
    ]
    population = spark.createDataFrame(
        [(i, t, "aland", y, p) for i, t, y, p in records],
        "record_id long, file_time timestamp_ntz, country_norm string, year string, population string",
    )
    store = TableStore(spark, str(tmp_path / "facts"))
    merged = published.merge_population(store, fact, country, population)
    assert rows(merged) == {
        (0, "Aland", 2020, 3.0, 16, 187500.0, True),
        (1, "Aland", 2021, 3.0, 7, 428571.43, False),
        (2, None, 2020, 3.0, 7, 1.0, False),
    }
    assert rows(store.read("fact_country_metrics")) == rows(merged)


def test_versions_are_compared_by_country_name(spark):
    country = spark.createDataFrame(
        [(0, 1, 1, "Aland", "ALN"), (1, 1, 2, "Bland", "BLN"), (2, 2, 1, "Bland", "BLX"), (3, 2, 2, "Cland", None)],
        COUNTRY,
    )
    time = spark.createDataFrame([(v, v, 2020, 2020, True, "Annual") for v in (1, 2, 3)], TIME)
    quality = spark.createDataFrame(
        [quality_row(0, 1, 2, 5.0), quality_row(1, 2, 1, 5.0), quality_row(2, 2, 1, 5.0)], QUALITY
    )
    fact = spark.createDataFrame([(0, 1, 2, 2020, 1.0, 4, 2.0), (1, 2, 1, 2020, 1.0, 5, 2.0)], FACT)
    found = {
        (r.table_name, r.country_name, r.time_key): (r.change, r.old_rows, r.new_rows, r.changed_columns)
        for r in published.snapshot_diff(country, time, quality, fact).collect()
    }
    repeated = found.pop(("published_quality", "Bland", None))
    assert repeated[:3] == ("changed", 1, 2) and len(repeated[3]) == 18
    assert found == {
        ("published_country", "Aland", None): ("removed", 1, 0, []),
        ("published_country", "Bland", None): ("changed", 1, 1, ["country_code"]),
        ("published_country", "Cland", None): ("added", 0, 1, []),
        ("published_fact", "Bland", 2020): ("changed", 1, 1, ["population"]),
    }


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    names = ["", "a", "ab", "abc", "abcd", "bcd", "xabcd", "abxcd", "côte d'or", "cote d'or", "cote dor", "côte  d'or", "𝒜land", "aland"]
    frame = spark.createDataFrame([(n,) for n in names], "known_name string")
    found = rows(near_names(frame.withColumnRenamed("known_name", "spelling"), frame))
    assert found == {(a, b, edits(a, b)) for a in names for b in names if 1 <= edits(a, b) <= 2}


def test_workbooks_keep_their_own_years(spark):
    ids = "line_id long, workbook string, sheet_row int, country string"
    wide = spark.createDataFrame([(1, "a", 2, " Aland ", "5")], f"{ids}, y2018 string")
    later = spark.createDataFrame([(2, "b", 2, "Aland", None, "7")], f"{ids}, y2026 string, y2027 string")
    long = spark.createDataFrame([(3, "c", 2, "Al", 1999, "1,0")], f"{ids}, year int, value string")
    aliases = spark.createDataFrame([("al", "aland")], "alias string, canonical string")
    loaded = ingest.gdp_layouts([wide, later, long], aliases).select("line_id", "layout", "country_norm", "year", "value")
    assert rows(loaded) == {
        (1, "wide", "aland", 2018, "5"), (2, "wide", "aland", 2026, None),
        (2, "wide", "aland", 2027, "7"), (3, "long", "aland", 1999, "1,0"),
    }
