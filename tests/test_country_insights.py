"""Series, inequality, lasting keys and groups of countries on small hand-worked rows.

All names and figures are made up for the tests."""

import itertools
import math
import random

import pytest

from strata.plans import inequality, lasting_keys, peers, series
from strata.sources.store import TableStore

COUNTRY = "row_id long, version int, country_key long, country_name string, country_code string"
FACT = "row_id long, version int, country_key long, time_key long, gdp_usd double, population long, gdp_per_capita double"
QUALITY = "row_id long, country_key long, " + ", ".join(f"{c} double" for c in peers.INDICES)


def countries(spark, *names):
    return spark.createDataFrame([(i, 2, i, n, "XXX") for i, n in names], COUNTRY)


def test_series_are_filled_between_and_after_known_years(spark):
    figures = [(2019, 100.0, 5), (2021, 400.0, 0), (2022, 800.0, 0)]
    fact = spark.createDataFrame([(i, 2, 1, y, g, p, 0.0) for i, (y, g, p) in enumerate(figures)], FACT)
    time = spark.createDataFrame([(y,) for y in (2018, 2019, 2020, 2022, 2024, 2025, 2026)], "time_key long")
    found = {
        (r.measure, r.time_key): (r.basis, r.value)
        for r in series.completed_series(fact, countries(spark, (1, "Aland")), time).collect()
    }
    assert len(found) == 12  # two measures, without 2018
    assert found["gdp_usd", 2019] == ("stored", 100)
    assert found["gdp_usd", 2020] == ("interpolated", pytest.approx(200))
    assert found["gdp_usd", 2024] == ("missing", None)
    assert found["gdp_usd", 2025] == ("projected", pytest.approx(6400))  # it doubles every year
    assert found["gdp_usd", 2026] == ("projected", pytest.approx(12800))
    assert found["population", 2025] == ("missing", None)  # one figure makes no trend


def test_inequality_equals_the_sum_over_all_pairs(spark):
    draw = random.Random(3)
    rows = [(i, 2, i, 2020, 1.0, draw.randint(0, 50), float(draw.randint(0, 20))) for i in range(200)]
    fact = spark.createDataFrame(rows, FACT)
    named = countries(spark, *[(i, f"C{i}") for i in range(200)])
    regions = spark.createDataFrame([(f"c{i}", "Asia") for i in range(0, 200, 2)], "country_name string, region string")
    found = {r.region: r for r in inequality.income_inequality(fact, named, regions).collect()}
    for region, part in ((None, rows), ("Asia", rows[::2]), ("Antarctica", rows[1::2])):
        group = [(r[5], r[6]) for r in part if r[5] > 0 and r[6] > 0]
        apart = sum(p * q * abs(x - y) for (p, x), (q, y) in itertools.product(group, group))
        people, earned = sum(p for p, _ in group), sum(p * x for p, x in group)
        assert (found[region].observations, found[region].population) == (len(group), people)
        assert found[region].gini == pytest.approx(apart / (2 * people * earned))


def test_equal_incomes_are_not_unequal(spark):
    fact = spark.createDataFrame([(i, 2, i, 2020, 1.0, 7 + i, 0.1) for i in range(3)], FACT)
    named = countries(spark, *[(i, f"C{i}") for i in range(3)])
    regions = spark.createDataFrame([], "country_name string, region string")
    assert [r.gini for r in inequality.income_inequality(fact, named, regions).collect()] == [0, 0]
    assert inequality.income_inequality(fact.limit(0), named, regions).count() == 0


def test_countries_keep_their_keys(spark, tmp_path):
    previous = countries(spark, (4, "Kept"), (9, "Removed"), (2, "Twice"), (3, "Twice"))
    current = countries(spark, (1, "New B"), (2, "Kept"), (3, "New A"), (4, "Twice"), (5, "New A"))
    fact = spark.createDataFrame([(k, 2, k, 2020, 1.0, 1, 1.0) for k in (1, 2, 3, 5, 8)], FACT)
    store = TableStore(spark, str(tmp_path))
    found = lasting_keys.publish_lasting_keys(store, previous, {"country": current, "fact": fact}, "country")
    keys = {(r.table_name, r.row_id): r.country_key for r in found.collect()}
    assert keys == {
        ("country", 1): 11, ("country", 2): 4, ("country", 3): 10, ("country", 4): 2, ("country", 5): 10,
        ("fact", 1): 11, ("fact", 2): 4, ("fact", 3): 10, ("fact", 5): 10, ("fact", 8): None,
    }
    assert {r.country_name: r.country_key for r in store.read("country").collect()}["Kept"] == 4
    first = lasting_keys.lasting_keys(previous.limit(0), current)
    assert {r.country_name: r.lasting_key for r in first.collect()} == {"Kept": 1, "New A": 2, "New B": 3, "Twice": 4}


def test_peers_are_found_and_numbered_by_quality_of_life(spark):
    draw = random.Random(5)
    level = [90, 70, 50, 30, 10]
    rows = [(i, i, *[level[i % 5] + draw.random() for _ in peers.INDICES]) for i in range(200)]
    rows += [(1000, 0, *rows[0][2:]), (1001, 0, 0.0, *rows[0][3:])]  # a copy, and a row with a missing index
    named = countries(spark, (0, "B"), (0, "A"))
    found = {r.row_id: r for r in peers.country_clusters(spark.createDataFrame(rows, QUALITY), named).collect()}
    assert len(found) == 201 and 1001 not in found
    assert all(found[i].cluster == i % 5 + 1 for i in range(200))
    assert found[1000].cluster == 1 and found[1000].distance == found[0].distance
    assert (found[0].country_name, found[1].country_name) == ("A", None)


def test_few_different_rows_are_groups_of_their_own(spark):
    rows = [(i, i, *[float(1 + i % 3)] * 8, 7.0) for i in range(9)]
    table = spark.createDataFrame(rows, QUALITY)
    found = peers.country_clusters(table, countries(spark, (0, "A"))).collect()
    assert len({r.cluster for r in found}) == 3 and all(math.isclose(r.distance, 0, abs_tol=1e-9) for r in found)
    assert peers.country_clusters(table.limit(0), countries(spark, (0, "A"))).count() == 0
