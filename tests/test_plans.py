"""Plan shape: no Python evaluation, pruned scans, and approximate counts in bounds."""

import pytest

from strata.functions.text import title_case
from strata.plans.ingest import gdp_cells, population_years
from strata.sources.tables import read_table
from strata import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["report_cost_rollup", "fact_metrics", "unparseable_cells", "default_selections"])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["default_selections", "efficiency_matrix", "report_checks"])
def test_repeated_reports_build_the_warehouse_once(spark, data_root, name):
    read = getattr(jobs, name)(spark, f"{data_root}/sf0.001").inputFiles()
    assert read and not [f for f in read if "population_records" in f or "gdp_sheet" in f]


def test_repeated_rows_are_grouped_by_digest(spark, data_root):
    plan = _plan(jobs.duplicate_source_rows(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in plan and "keys=[field" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.report_region_quality(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitLines() if hasattr(plan, "splitLines") else plan.split("\n"):
        if "quality_survey" in line and "ReadSchema" in line:
            assert "safety_value" not in line


@pytest.mark.parametrize("name,exact", [
    ("approx_source_profile", "source_profile"),
])
def test_approx_profile_within_five_percent(spark, data_root, name, exact):
    folder = f"{data_root}/sf0.01"
    est = {r.table_name: r for r in getattr(jobs, name)(spark, folder).collect()}
    real = {r.table_name: r for r in getattr(jobs, exact)(spark, folder).collect()}
    for t, r in real.items():
        assert est[t].source_rows == r.source_rows
        assert abs(est[t].countries_estimate - r.countries) <= 0.05 * r.countries


def test_approx_year_counts_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    from strata.plans import ingest
    from strata.plans.warehouse import Warehouse
    from strata.sources.tables import Sources

    folder = f"{data_root}/sf0.01"
    est = {r.year: r for r in jobs.approx_country_count_by_year(spark, folder).collect()}
    wh = Warehouse(Sources.from_folder(spark, folder))
    rows = ingest.population_years(wh.population).where(F.col("country_norm").isNotNull())
    real = rows.groupBy("year_int").agg(F.count_distinct("country_norm").alias("c"), F.count(F.lit(1)).alias("n")).collect()
    assert len(real) == len(est)
    for r in real:
        assert est[r.year_int].records == r.n
        assert abs(est[r.year_int].countries_estimate - r.c) <= 0.05 * r.c


def test_new_year_columns_reach_the_warehouse(spark, tmp_path):
    """A made-up sheet with years that the declared schema does not know."""
    sheet = spark.createDataFrame(
        [(1, "book", 2, "Kestria", "5", "7")],
        "line_id long, workbook string, sheet_row int, country string, y2018 string, y2026 string",
    )
    sheet.write.parquet(str(tmp_path / "gdp_sheet.parquet"))
    found = read_table(spark, str(tmp_path), "gdp_sheet")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    cells = gdp_cells(found, aliases).select("year", "value").collect()
    assert sorted(map(tuple, cells)) == [(2018, "5"), (2026, "7")]


def test_initial_sharp_s_keeps_one_capital(spark):
    df = spark.createDataFrame([("ßab",)], "s string")
    once = df.select(title_case("s").alias("s"))
    assert once.first()[0] == "Ssab"
    assert once.select(title_case("s")).first()[0] == "Ssab"


def test_years_are_read_after_names_are_known(spark, data_root):
    """A reading moved in front of the alias lookup would flatten each record twice."""
    wh = jobs.warehouse(spark, f"{data_root}/sf0.001")
    rows = population_years(wh.population)
    assert rows.where("country_norm IS NULL").isEmpty()
    scans = [p for p in rows._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in p and "field" in p]
    assert not [p for p in scans if "regexp_extract" in p]
