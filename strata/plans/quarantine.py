"""A full refresh that sets faulty rows aside instead of refusing the whole load.

Built rows go through three steps, each of which sees only the rows left so far:

* ``type``: a value does not fit its declared type.
* ``repeated``: another row of the same primary key is preferred.
* ``orphan``: no row of the country dimension is left for the row's country.

What is left keeps every key, reference and type of the warehouse.  It is published together with
the rows that were set aside, as one version.

A key may repeat in very many rows, so the preferred row is found by an aggregate, not by sorting a
key's rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans import checks
from strata.plans.refresh import conform
from strata.plans.warehouse import Warehouse
from strata.session import written_copy
from strata.sources.schemas import PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from strata.sources.store import TableStore
from strata.sources.tables import Sources

SET_ASIDE = "rows_set_aside"
TABLES = [*WAREHOUSE_SCHEMAS, SET_ASIDE]


def _judged(table: str, rows: DataFrame, order: Column) -> DataFrame:
    """A written copy of ``rows`` with ``reason``, null for rows to keep.  Of the rows with one key,
    the one with the greatest ``order`` stays; ``order`` must tell all of them apart."""
    keys = list(PRIMARY_KEYS[table])
    rows = written_copy(
        rows.select("*", checks.misfit(table).alias("misfit"), order.alias("order")).select(
            *WAREHOUSE_SCHEMAS[table].names, "misfit", "order"
        )
    )
    preferred = rows.where("NOT misfit").groupBy(*keys).agg(F.max("order").alias("preferred"))
    reason = F.when(F.col("misfit"), "type").when(F.col("order") != F.col("preferred"), "repeated")
    return rows.join(preferred, keys, "left").withColumn("reason", reason).drop("misfit", "order", "preferred")


def _without_orphans(rows: DataFrame, lost: DataFrame) -> DataFrame:
    """Rows whose country is among the ``lost`` ones are orphans, unless they have a reason already."""
    marked = rows.join(lost.withColumn("lost", F.lit(True)), "country_key", "left")
    return marked.withColumn("reason", F.coalesce("reason", F.when(F.col("lost"), "orphan"))).drop("lost")


def judged_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The four built tables with a ``reason`` for each row that must not be loaded."""
    fact = _judged(
        "fact_country_metrics",
        wh.fact_rows,
        F.struct(
            F.col("gdp_read").isNotNull(), F.col("population_read").isNotNull(), "file_time", "record_id", "line_id", "country_code"
        ),
    )
    quality = _judged("dim_quality_of_life", wh.quality_rows, F.struct("line_id", "country_code"))
    countries = wh.countries.join(wh.country_codes, ["country_norm", "country_code"], "left")
    # The greatest number of records wins, then the smallest code: its place counts from the end.
    place = F.dense_rank().over(Window.partitionBy("country_key").orderBy(F.desc("country_code")))
    country = _judged("dim_country", countries.withColumn("place", place), F.struct(F.coalesce("records", F.lit(0)), "place"))
    keys = country.groupBy("country_key").agg(F.count_if(F.col("reason").isNull()).alias("left"))
    lost = written_copy(keys.where(F.col("left") == 0).select("country_key"))
    return {
        "dim_country": country,
        "dim_time": wh.dim_time.withColumn("reason", F.lit(None).cast("string")),
        "dim_quality_of_life": _without_orphans(quality, lost),
        "fact_country_metrics": _without_orphans(fact, lost),
    }


def _set_aside(table: str, rows: DataFrame) -> DataFrame:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in PRIMARY_KEYS[table]]
    return rows.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *parts).alias("key_value"),
        "reason",
        F.to_json(F.struct(*WAREHOUSE_SCHEMAS[table].names)).alias("row"),
    )


def quarantine_refresh(sources: Sources, warehouse: TableStore) -> DataFrame:
    """Publish what can be loaded, and return what was set aside.

    The result has a row per ``table_name``, ``key_value`` (the key's parts joined by ``|``) and
    ``reason``, with ``row_count``.  The rows themselves are stored as JSON in ``rows_set_aside`` of the same
    version.  If the rows left still break a key or a reference, nothing is published and the job fails.
    """
    judged = judged_tables(Warehouse(sources))
    tables = {name: conform(rows.where(F.col("reason").isNull()), name) for name, rows in judged.items()}
    tables[SET_ASIDE] = reduce(DataFrame.unionByName, [_set_aside(name, rows) for name, rows in judged.items()])
    version = warehouse.new_version()
    warehouse.write_candidate(version, tables)
    if not checks.keys_hold({name: warehouse.read(name, version) for name in WAREHOUSE_SCHEMAS}):
        raise ValueError(f"version {version} breaks a key or a reference and is not published")
    warehouse.publish(version)
    aside = warehouse.read(SET_ASIDE, version)
    return aside.groupBy("table_name", "key_value", "reason").agg(F.count(F.lit(1)).alias("row_count"))
