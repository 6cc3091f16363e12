"""Job entry points: each takes a session and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

These are the functions a scheduler or a notebook calls; all the logic lives in
``strata.plans`` and ``strata.operators``.  Jobs that write (staging, refresh,
streams) take an optional output root; by default they write under the shared
folder named by the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import audits, charts, checks, published, quarantine, refresh, reports, suggestions, trends
from strata.plans import inequality, lasting_keys, peers, series
from strata.plans.warehouse import Warehouse
from strata.session import folder_root
from strata.sources.catalog import create_warehouse, name_tables
from strata.sources.store import TableStore
from strata.sources.tables import Sources, read_table
from strata.streaming import history
from strata.streaming import staging as streams


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A lazily built warehouse over the source tables in ``folder``."""
    return Warehouse(Sources.from_folder(spark, folder))


def written_warehouse(spark: SparkSession, folder: str) -> published.StoredWarehouse:
    """The same warehouse, built and written once, for jobs that need several reports or one several times."""
    return published.StoredWarehouse.written(warehouse(spark, folder))


# ------------------------------------------------------------------ ingestion

def quality_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).quality


def gdp_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).gdp


def population_xml_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).population


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.normalize_names(warehouse(spark, folder))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.title_case_names(warehouse(spark, folder))


def clean_colon_values(spark: SparkSession, folder: str) -> DataFrame:
    return audits.clean_colon_values(warehouse(spark, folder))


def clean_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.clean_numbers(warehouse(spark, folder))


def fill_categories(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fill_categories(warehouse(spark, folder))


def category_rank(spark: SparkSession, folder: str) -> DataFrame:
    return audits.category_ranks(warehouse(spark, folder))


# ------------------------------------------------------------------ modelling

def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).surrogate_keys


def ensure_members(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).ensure_members.select("country_key", "country_name", "country_code")


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).country_codes


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_country


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_time


def dim_quality(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_quality


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).align_series


def fact_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_metrics


# -------------------------------------------------------------------- reports

def report_latest_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_year(warehouse(spark, folder))


def report_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_rollup(warehouse(spark, folder))


def report_climate_slice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.climate_slice(warehouse(spark, folder))


def report_commute_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commute_category(warehouse(spark, folder))


def report_region_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_quality(warehouse(spark, folder))


def country_regions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_regions(warehouse(spark, folder))


def year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_totals(warehouse(spark, folder))


def region_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_year_rollup(warehouse(spark, folder))


def country_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_scorecard(warehouse(spark, folder))


# -------------------------------------------------------------------- audits

def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.source_profile(warehouse(spark, folder))


def approx_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_source_profile(warehouse(spark, folder))


def approx_country_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_country_count_by_year(warehouse(spark, folder))


def unparseable_cells(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unparseable_cells(warehouse(spark, folder))


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_source_rows(warehouse(spark, folder))


def code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.code_conflicts(warehouse(spark, folder))


def alias_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.alias_collisions(warehouse(spark, folder))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.source_coverage(warehouse(spark, folder))


def population_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.population_repeats(warehouse(spark, folder))


def gdp_name_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.gdp_name_repeats(warehouse(spark, folder))


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).unmatched_rows()


# ---------------------------------------------------------------- validation

def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.primary_key_violations(warehouse(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.foreign_key_violations(warehouse(spark, folder))


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.type_violations(warehouse(spark, folder))


def warehouse_validation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.warehouse_validation(warehouse(spark, folder))


def report_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.report_checks(written_warehouse(spark, folder))


# --------------------------------------------------------------- chart data

def log_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return charts.log_scatter(warehouse(spark, folder))


def metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return charts.metric_comparison(warehouse(spark, folder))


def efficiency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return charts.efficiency_matrix(written_warehouse(spark, folder))


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return charts.category_hierarchy(warehouse(spark, folder))


def default_selections(spark: SparkSession, folder: str) -> DataFrame:
    return charts.default_selections(written_warehouse(spark, folder))


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.alias_suggestions(Sources.from_folder(spark, folder))


def region_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_quality_trend(warehouse(spark, folder))


# ------------------------------------------------------- published warehouses

# The published version that these jobs read; the comparison also reads the one before.
CURRENT_VERSION = 2


def _published(spark: SparkSession, folder: str, name: str, version: int = CURRENT_VERSION) -> DataFrame:
    return spark.read.parquet(f"{folder}/published_{name}.parquet").where(F.col("version") == version)


def country_growth(spark: SparkSession, folder: str) -> DataFrame:
    return published.country_growth(_published(spark, folder, "fact"), _published(spark, folder, "country"))


def indicator_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return published.indicator_correlations(_published(spark, folder, "fact"), _published(spark, folder, "quality"))


def completed_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.completed_series(*[_published(spark, folder, name) for name in ("fact", "country", "time")])


def income_inequality(spark: SparkSession, folder: str) -> DataFrame:
    return inequality.income_inequality(
        _published(spark, folder, "fact"), _published(spark, folder, "country"), read_table(spark, folder, "region_members")
    )


def country_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return peers.country_clusters(_published(spark, folder, "quality"), _published(spark, folder, "country"))


def stable_country_keys(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the current version's tables under ``root`` (default: the work root) with the country keys of
    the version before."""
    tables = {f"published_{name}": _published(spark, folder, name) for name in ("country", "quality", "fact")}
    return lasting_keys.publish_lasting_keys(
        TableStore(spark, root or folder_root(spark, "lasting-keys", folder)),
        _published(spark, folder, "country", CURRENT_VERSION - 1),
        tables,
        countries="published_country",
    )


def published_warehouse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Create the published warehouse's tables in the catalog and answer all reports from them."""
    names = {
        "dim_country": "country",
        "dim_time": "time",
        "dim_quality_of_life": "quality",
        "fact_country_metrics": "fact",
    }
    database = create_warehouse(spark, {table: _published(spark, folder, name) for table, name in names.items()})
    regions = read_table(spark, folder, "region_members")
    return published.all_reports(published.StoredWarehouse.from_catalog(spark, database, regions))


def population_revision_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the stored facts with revised populations under ``root`` (default: the work root)."""
    base = root or folder_root(spark, "revisions", folder)
    return published.merge_population(
        TableStore(spark, base),
        _published(spark, folder, "fact"),
        _published(spark, folder, "country"),
        warehouse(spark, folder).population,
    )


def warehouse_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    tables = [spark.read.parquet(f"{folder}/published_{t}.parquet") for t in ("country", "time", "quality", "fact")]
    return published.snapshot_diff(*tables, old=CURRENT_VERSION - 1, new=CURRENT_VERSION)


# ------------------------------------------------------------ writing jobs

def stage_sources(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the three staging tables under ``root`` (default: the work root)."""
    base = root or folder_root(spark, "warehouse", folder)
    return refresh.stage_sources(Sources.from_folder(spark, folder), TableStore(spark, f"{base}/staging"))


def warehouse_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full refresh of the warehouse under ``root`` (default: the work root)."""
    base = root or folder_root(spark, "warehouse", folder)
    return refresh.warehouse_refresh(
        Sources.from_folder(spark, folder),
        TableStore(spark, f"{base}/staging"),
        TableStore(spark, f"{base}/warehouse"),
    )


def _named(warehouse: TableStore) -> str:
    """The database in which the store's tables have their lasting names."""
    database = f"warehouse_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
    name_tables(warehouse, database, quarantine.TABLES)
    return database


def quarantine_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse under ``root`` (default: the work root) from sources with faults: rows that
    can't be loaded are set aside with a reason, and the rest is published under lasting names."""
    store = TableStore(spark, f"{root or folder_root(spark, 'tolerant', folder)}/warehouse")
    found = quarantine.quarantine_refresh(Sources.from_folder(spark, folder), store)
    _named(store)
    return found


def refreshed_warehouse_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse as ``quarantine_refresh`` does, then answer all reports from its named tables."""
    store = TableStore(spark, f"{root or folder_root(spark, 'tolerant', folder)}/warehouse")
    quarantine.quarantine_refresh(Sources.from_folder(spark, folder), store)
    regions = read_table(spark, folder, "region_members")
    return published.all_reports(published.StoredWarehouse.from_catalog(spark, _named(store), regions))


def _arrivals(folder: str, name: str) -> str:
    """Where a stream finds the files of a table, which is one file or a folder of files.

    Spark streams a single file only if the path is a pattern.
    """
    return f"{folder}/{name}.parque[t]"


def population_stream_stage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the population records table of ``folder`` into a staging table."""
    base = root or folder_root(spark, "population-stream", folder)
    aliases = read_table(spark, folder, "country_aliases")
    return streams.run_population_stage(
        spark, _arrivals(folder, "population_records"), aliases, f"{base}/population", f"{base}/_checkpoint"
    )


def population_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the stored history of population figures up to date with the records table of ``folder``."""
    base = root or folder_root(spark, "population-history", folder)
    aliases = read_table(spark, folder, "country_aliases")
    history.start_population_history(
        spark, _arrivals(folder, "population_records"), aliases, f"{base}/history", f"{base}/_checkpoint"
    ).awaitTermination()
    return history.read_history(spark, f"{base}/history")


def gdp_stream_stage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the GDP sheet table of ``folder`` into a staging table."""
    base = root or folder_root(spark, "gdp-cells-stream", folder)
    aliases = read_table(spark, folder, "country_aliases")
    return streams.run_gdp_stage(
        spark, _arrivals(folder, "gdp_sheet"), aliases, f"{base}/gdp", f"{base}/_checkpoint"
    )
