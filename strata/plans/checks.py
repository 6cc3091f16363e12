"""Validation of a built warehouse and smoke checks of the reports.

The refresh job runs these before it writes anything: a load that would break a
primary key, a foreign key or a declared type is reported, not written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.validate import (
    decimal_overflows,
    key_violations,
    reference_violations,
    too_long,
    type_violations as table_type_violations,
)
from strata.plans import reports
from strata.plans.warehouse import Warehouse
from pyspark.sql import types as T

from strata.sources.schemas import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, WAREHOUSE_SCHEMAS


def built_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The four warehouse tables under their warehouse names, as built (unrounded)."""
    return {
        "dim_country": wh.dim_country,
        "dim_time": wh.dim_time,
        "dim_quality_of_life": wh.dim_quality,
        "fact_country_metrics": wh.fact_metrics,
    }


def _tables(wh_or_tables) -> dict[str, DataFrame]:
    return wh_or_tables if isinstance(wh_or_tables, dict) else built_tables(wh_or_tables)


def primary_key_violations(wh) -> DataFrame:
    """Null or repeated primary keys of a warehouse (or a dict of its tables)."""
    tables = _tables(wh)
    parts = [key_violations(tables[t], t, list(cols)) for t, cols in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(wh) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    tables = _tables(wh)
    parts = [
        reference_violations(tables[child], child, ccol, tables[parent], pcol)
        for child, ccol, parent, pcol in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _type_checks(table: str) -> list:
    checks = []
    for field in WAREHOUSE_SCHEMAS[table].fields:
        if isinstance(field.dataType, T.DecimalType):
            checks.append((field.name, decimal_overflows(field.name, field.dataType.precision, field.dataType.scale)))
        elif (table, field.name) in MAX_LENGTHS:
            checks.append((field.name, too_long(field.name, MAX_LENGTHS[(table, field.name)])))
    return checks


def type_violations(wh) -> DataFrame:
    """Over-long text and decimal overflow against the declared warehouse types."""
    tables = _tables(wh)
    null_int = F.lit(None).cast("int")
    identity = {
        "dim_country": [F.col("country_key"), null_int.alias("time_key")],
        "dim_time": [null_int.alias("country_key"), F.col("time_key")],
        "dim_quality_of_life": [F.col("country_key"), null_int.alias("time_key")],
        "fact_country_metrics": [F.col("country_key"), F.col("time_key")],
    }
    parts = [type_violations_of(tables[t], t, identity[t]) for t in WAREHOUSE_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_violations_of(df: DataFrame, table: str, identity: list) -> DataFrame:
    return table_type_violations(df, table, _type_checks(table), identity)


def warehouse_validation(wh) -> DataFrame:
    """Violations per check and table; no rows means the warehouse may be written."""
    pk = primary_key_violations(wh).groupBy("table_name").agg(F.sum("row_count").alias("violations")) \
        .select(F.lit("primary_key").alias("check"), "table_name", "violations")
    fk = foreign_key_violations(wh).groupBy("table_name").agg(F.sum("row_count").alias("violations")) \
        .select(F.lit("foreign_key").alias("check"), "table_name", "violations")
    ty = type_violations(wh).groupBy("table_name").agg(F.sum("row_count").alias("violations")) \
        .select(F.lit("type").alias("check"), "table_name", "violations")
    return pk.unionByName(fk).unionByName(ty)


def type_violation_count(table: str) -> Column:
    """An aggregate that counts a built table's values that don't fit their declared types."""
    return sum((F.count_if(bad) for _, bad in _type_checks(table)), F.lit(0))


def misfit(table: str) -> Column:
    """Whether any value of a built row doesn't fit its declared type."""
    return reduce(Column.__or__, [bad for _, bad in _type_checks(table)])


def keys_hold(tables: dict[str, DataFrame]) -> bool:
    """Whether no key is null or repeated and no reference lacks its parent."""
    return primary_key_violations(tables).isEmpty() and foreign_key_violations(tables).isEmpty()


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``warehouse_validation`` over already built tables."""
    return warehouse_validation(tables)


REPORT_COLUMNS = {
    "r1_columns": ("latest_year", ("country_name", "population", "gdp_usd")),
    "r2_columns": ("cost_rollup", ("avg_cost_of_living", "avg_purchasing_power", "avg_inflation_pressure_ratio")),
    "r3_columns": ("climate_slice", ("climate_quality_2025", "total_gdp_usd", "development_efficiency_ratio")),
    "r4_columns": ("commute_category", ("traffic_commute_category", "avg_gdp_per_capita", "total_population")),
}


def report_checks(wh: Warehouse, slice_years: tuple[int, int] = reports.SLICE_YEARS) -> DataFrame:
    """Smoke checks of the four main reports; a failing check is a row, not an error."""
    r1, r2, r3, r4 = (reports.latest_year(wh), reports.cost_rollup(wh),
                      reports.climate_slice(wh), reports.commute_category(wh))
    built = {"latest_year": r1, "cost_rollup": r2, "climate_slice": r3, "commute_category": r4}
    schema_rows = [
        (name, all(c in built[report].columns for c in cols))
        for name, (report, cols) in REPORT_COLUMNS.items()
    ]
    a1 = r1.agg(
        (F.count(F.lit(1)) > 0).alias("r1_rows"),
        ((F.count(F.lit(1)) > 0) & F.coalesce((F.min("population") > 0) & (F.min("gdp_usd") > 0), F.lit(False))).alias("r1_positive"),
    )
    a2 = r2.agg((F.count(F.lit(1)) > 0).alias("r2_rows"))
    a3 = r3.agg(
        (F.count(F.lit(1)) > 0).alias("r3_rows"),
        ((F.count(F.lit(1)) > 0) & F.coalesce(F.bool_and(F.coalesce(
            F.col("year_value").between(slice_years[0], slice_years[1]), F.lit(False))), F.lit(False))).alias("r3_years"),
    )
    a4 = r4.agg((F.count(F.lit(1)) > 0).alias("r4_rows"))

    def rows_of(df: DataFrame) -> DataFrame:
        names = df.columns
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).alias("passed")) for n in names
        ])))

    static = r1.sparkSession.createDataFrame(schema_rows, "check_name string, passed boolean")
    out = static
    for part in (a1, a2, a3, a4):
        out = out.unionByName(rows_of(part))
    return out
