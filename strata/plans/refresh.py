"""Staging and the full warehouse refresh.

The refresh follows the load order of a star schema: stage the three flattened
sources, rebuild the dimensions and the fact from the staged rows, validate the
four built tables, and publish them together only if validation finds nothing.
Each table is written once, as part of a version that nobody sees yet.  Rows and
values that break a declared type are counted during that write; only the checks of
keys and references read the tables again, and of these the keys alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import checks
from strata.plans.warehouse import Warehouse
from strata.session import ensure_checkpoint_dir
from strata.sources.schemas import WAREHOUSE_SCHEMAS
from strata.sources.store import TableStore, measured
from strata.sources.tables import Sources

STAGING_TABLES = ("quality_of_life", "gdp", "population")


def staged_frames(wh: Warehouse) -> dict[str, DataFrame]:
    return {"quality_of_life": wh.quality, "gdp": wh.gdp, "population": wh.population}


def stage_sources(sources: Sources, staging: TableStore) -> DataFrame:
    """Flatten the three sources and replace the staging tables with them."""
    wh = Warehouse(sources)
    _, counts = staging.write(staged_frames(wh))
    spark = sources.spark
    return spark.createDataFrame(
        [(t, counts[t]) for t in STAGING_TABLES], "table_name string, row_count bigint"
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a built table to its declared warehouse types, by column name.

    Columns the warehouse does not declare are left out; declared columns the table
    lacks become typed nulls, and so do values that don't fit (validation counts them).
    """
    schema = WAREHOUSE_SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def warehouse_refresh(sources: Sources, staging: TableStore, warehouse: TableStore) -> DataFrame:
    """Stage, build, validate and, when valid, replace all four warehouse tables.

    Returns one row per warehouse table with its built row count and whether the
    set was written.  A rejected build leaves the previous warehouse untouched.
    """
    spark = sources.spark
    ensure_checkpoint_dir(spark)
    version, _ = staging.write(staged_frames(Warehouse(sources)))
    wh = Warehouse.from_staged(
        sources,
        quality=staging.read("quality_of_life", version),
        gdp=staging.read("gdp", version),
        population=staging.read("population", version),
    )
    built, misfits = {}, {}
    for name, df in checks.built_tables(wh).items():
        df, misfits[name] = measured(df, values=checks.type_violation_count(name))
        built[name] = conform(df, name)
    version = warehouse.new_version()
    counts = warehouse.write_candidate(version, built)
    written = not any(found()["values"] for found in misfits.values()) and checks.keys_hold(
        {name: warehouse.read(name, version) for name in built}
    )
    if written:
        warehouse.publish(version)
    return spark.createDataFrame(
        [(name, counts[name], written) for name in WAREHOUSE_SCHEMAS],
        "table_name string, row_count bigint, written boolean",
    )
