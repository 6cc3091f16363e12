"""Staging and the guarded warehouse refresh."""

import tempfile

import golden
from strata.plans import refresh
from strata.sources.store import TableStore


def _stores(spark):
    root = tempfile.mkdtemp(prefix="strata-refresh-")
    return TableStore(spark, f"{root}/staging"), TableStore(spark, f"{root}/warehouse")


def test_valid_load_is_written_with_declared_types(spark):
    staging, warehouse = _stores(spark)
    out = {r.table_name: (r.row_count, r.written) for r in refresh.warehouse_refresh(golden.sources(spark), staging, warehouse).collect()}
    assert out == {
        "dim_country": (5, True),
        "dim_time": (4, True),
        "dim_quality_of_life": (5, True),
        "fact_country_metrics": (12, True),
    }
    fact = warehouse.read("fact_country_metrics")
    assert dict(fact.dtypes)["gdp_usd"] == "decimal(15,2)"
    assert fact.count() == 12
    assert staging.read("population").count() == len(golden.POPULATION)


def test_rerun_gives_the_same_tables(spark):
    staging, warehouse = _stores(spark)
    src = golden.sources(spark)
    first = sorted(refresh.warehouse_refresh(src, staging, warehouse).collect())
    v1 = warehouse.current_version()
    rows1 = sorted(warehouse.read("dim_country").collect())
    second = sorted(refresh.warehouse_refresh(src, staging, warehouse).collect())
    assert first == second
    assert warehouse.current_version() != v1
    assert sorted(warehouse.read("dim_country").collect()) == rows1


def test_failed_validation_keeps_the_previous_warehouse(spark):
    staging, warehouse = _stores(spark)
    refresh.warehouse_refresh(golden.sources(spark), staging, warehouse)
    before = warehouse.current_version()
    facts = sorted(warehouse.read("fact_country_metrics").collect())
    # Both spellings of one country on the sheet repeat the fact keys.
    bad = golden.sources(spark, gdp_rows=golden.GDP_ROWS + [("Turkiye", "1", "2", "3")])
    out = refresh.warehouse_refresh(bad, staging, warehouse).collect()
    assert {r.written for r in out} == {False}
    assert warehouse.current_version() == before
    assert sorted(warehouse.read("fact_country_metrics").collect()) == facts


def test_stage_sources_replaces_previous_rows(spark):
    staging, _ = _stores(spark)
    refresh.stage_sources(golden.sources(spark), staging)
    fewer = golden.sources(spark, population=golden.POPULATION[:3])
    out = {r.table_name: r.row_count for r in refresh.stage_sources(fewer, staging).collect()}
    assert out["population"] == 3
    assert staging.read("population").count() == 3
