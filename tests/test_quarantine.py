"""Refreshes that set faulty rows aside, on the hand-made load with faults added for the tests."""

import json

import pytest

import golden
from strata.plans import published
from strata.plans.quarantine import SET_ASIDE, TABLES, quarantine_refresh
from strata.sources.store import TableStore

#: A second line for Turkiye, whose 2024 cell can't be read.
GDP = [*golden.GDP_ROWS, ("Turkiye", "1", "x", "3")]
#: Greenland's code is too long for the warehouse.
POPULATION = [(n, "GRLX" if c == "GRL" else c, y, v) for n, c, y, v in golden.POPULATION]
LINES = [*golden.QUALITY_LINES, ("turkiye", "50", "20", "70", "High", "110"), ("Turkey", "1,234.5", "1", "1", "Low", "1")]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return TableStore(spark, str(tmp_path_factory.mktemp("named") / "warehouse"))


@pytest.fixture(scope="module")
def aside(spark, store):
    sources = golden.sources(spark, gdp_rows=GDP, population=POPULATION, lines=LINES)
    return {tuple(r) for r in quarantine_refresh(sources, store).collect()}


def test_faulty_rows_are_set_aside_with_their_reason(aside, store):
    assert aside == {
        ("dim_country", "5", "type", 1),
        ("dim_quality_of_life", "3", "type", 1),
        ("dim_quality_of_life", "3", "repeated", 1),
        ("dim_quality_of_life", "5", "orphan", 1),
        *[("fact_country_metrics", f"3|{year}", "repeated", 1) for year in (2019, 2024, 2025)],
        *[("fact_country_metrics", f"5|{year}", "orphan", 1) for year in (2019, 2024, 2025)],
    }
    stored = {r.key_value: json.loads(r.row) for r in store.read(SET_ASIDE).where("reason = 'orphan'").collect()}
    assert stored["5|2019"]["gdp_usd"] == 3000


def test_the_preferred_rows_are_published(aside, store):
    fact = {(r.country_key, r.time_key): float(r.gdp_usd) for r in store.read("fact_country_metrics").collect()}
    assert len(fact) == 9
    # The last line wins, unless only the other one can be read.
    assert [fact[3, year] for year in (2019, 2024, 2025)] == [1, 1200000, 3]
    quality = {r.country_key: float(r.quality_of_life_value) for r in store.read("dim_quality_of_life").collect()}
    assert quality == {1: 80.5, 3: 110, 4: 0, 6: 0}


def test_a_rejected_version_leaves_the_names_as_they_are(spark, tmp_path, monkeypatch):
    from strata.plans import checks

    store = TableStore(spark, str(tmp_path / "warehouse"))
    quarantine_refresh(golden.sources(spark), store)
    before = store.current_version()
    monkeypatch.setattr(checks, "keys_hold", lambda tables: False)
    with pytest.raises(ValueError, match="not published"):
        quarantine_refresh(golden.sources(spark), store)
    assert store.current_version() == before
