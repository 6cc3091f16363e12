"""End to end on the hand-made load: warehouse rows and all five reports."""

import pytest

import golden
from strata.plans import charts, reports
from strata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(golden.sources(spark))


def test_dim_country_keys_follow_first_appearance_and_leave_gaps(wh):
    rows = sorted(tuple(r) for r in wh.dim_country.collect())
    assert rows == [
        (1, "Cote D'Ivoire", "CIV"),
        (3, "Turkiye", "TUR"),
        (4, "Guinea-Bissau", "GNB"),
        (5, "Greenland", "GRL"),
        (6, "Kosovo", "XKX"),
    ]


def test_dim_time_holds_every_year_and_the_current_one(wh):
    rows = sorted(tuple(r) for r in wh.dim_time.collect())
    assert rows == [
        (1960, 1960, True, "Annual"),
        (2019, 2019, True, "Annual"),
        (2024, 2024, True, "Annual"),
        (2025, 2025, False, "Annual"),
    ]


def test_fact_zero_fills_and_drops_code_less_countries(wh):
    rows = {(r.country_key, r.time_key): (r.gdp_usd, r.population, r.gdp_per_capita) for r in wh.fact_metrics.collect()}
    assert len(rows) == 12
    assert rows[(1, 2019)] == (60000, 25000000, 2400)
    assert rows[(1, 2025)] == (95000, 0, 0)
    assert rows[(4, 2024)] == (0, 2200000, 0)
    assert rows[(5, 2019)] == (3000, 60000, 50000)
    assert rows[(5, 2024)] == (3300, 0, 0)
    assert all(k != 2 for k, _ in rows)


def test_dim_quality_cleaning(wh):
    rows = {r.country_key: r for r in wh.dim_quality.collect()}
    assert sorted(rows) == [1, 3, 4, 5, 6]
    assert rows[1].quality_of_life_value == 80.5
    assert rows[3].quality_of_life_value == 120.25
    assert rows[6].quality_of_life_value == 0  # quotes without a colon are not removed
    assert rows[4].purchasing_power_value == 0
    assert rows[4].traffic_commute_category == "None"


def test_latest_year_keeps_zero_rows_of_that_year(wh):
    rows = reports.latest_year(wh).collect()
    assert {r.time_key for r in rows} == {2024}
    assert len(rows) == 4
    assert [r.country_name for r in rows] == sorted(r.country_name for r in rows)


def test_cost_rollup(wh):
    rows = reports.cost_rollup(wh).collect()
    assert len(rows) == 16
    ratios = {(r.year_value, r.country_name): r.avg_inflation_pressure_ratio for r in rows}
    for year in (2019, 2024, 2025):
        assert ratios[(year, "Cote D'Ivoire")] == 4.5
        assert ratios[(year, "Greenland")] == 1.25
        assert ratios[(year, "Guinea-Bissau")] is None
        assert ratios[(year, "Turkiye")] == 0.75
    totals = [r for r in rows if r.country_name is None]
    assert len(totals) == 4
    for r in totals:
        assert (r.avg_cost_of_living, r.avg_purchasing_power, r.avg_inflation_pressure_ratio) == (53.75, 32.5, 1.65)
    assert rows[0].year_value is None and rows[0].country_name is None


def test_climate_slice(wh):
    rows = {(r.country_name, r.year_value): r.development_efficiency_ratio for r in reports.climate_slice(wh).collect()}
    assert rows == {
        ("Cote D'Ivoire", 2024): None, ("Cote D'Ivoire", 2025): None,
        ("Greenland", 2024): 165.0, ("Greenland", 2025): 0.0,
        ("Guinea-Bissau", 2024): 0.0, ("Guinea-Bissau", 2025): 44.0,
        ("Turkiye", 2024): 15000.0, ("Turkiye", 2025): 17500.0,
    }


def test_efficiency_matrix_drops_countries_with_only_null_ratios(wh):
    rows = charts.efficiency_matrix(wh).collect()
    assert {r.country_name for r in rows} == {"Greenland", "Guinea-Bissau", "Turkiye"}
    assert len(rows) == 6
    assert charts.efficiency_matrix(wh, selection=[]).count() == 0


def test_commute_category(wh):
    rows = [tuple(r) for r in reports.commute_category(wh).collect()]
    assert [(c, pop, rank) for c, _, pop, rank in rows] == [
        ("Very High", 55000000, 1),
        ("Moderate", 160000000, 3),
        ("Very Low", 60000, 5),
        ("None", 4200000, 6),
    ]
    assert [round(g, 6) for _, g, _, _ in rows] == [1800.0, 8333.333333, 16666.666667, 250.0]


def test_region_quality_rounds_half_up(wh):
    rows = [tuple(r) for r in reports.region_quality(wh).collect()]
    assert rows == [("Antarctica", 150.0), ("Europe", 60.13), ("Africa", 40.25)]


def test_category_hierarchy_root_weights_by_population(wh):
    rows = {r.node: r for r in charts.category_hierarchy(wh).collect()}
    root = rows["Traffic Commute Categories"]
    assert root.parent is None and root.sort_order == 0
    assert root.total_population == 55000000 + 160000000 + 60000 + 4200000
    leaves = [r for r in rows.values() if r.parent is not None]
    expected = sum(r.avg_gdp_per_capita * r.total_population for r in leaves) / root.total_population
    assert root.avg_gdp_per_capita == pytest.approx(expected)


def test_unmatched_rows_are_the_dropped_ones(wh):
    rows = wh.unmatched_rows().collect()
    assert {r.country_norm for r in rows} == {"taiwan"}
    assert {r.reason for r in rows} == {"no_code"}
    assert wh.align_series.count() == wh.fact_metrics.count() + len(rows)
