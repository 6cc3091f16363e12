"""Country keys that stay the same from one refresh of the warehouse to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import sequence_numbers
from strata.sources.store import TableStore


def lasting_keys(previous: DataFrame, country: DataFrame) -> DataFrame:
    """The lasting key of each country name in ``country``.

    A name keeps the key it has in ``previous``, the smallest if it has several.  New names get the numbers
    after the highest key there, in the order of the names, so no removed country's key is used again.
    """
    old = previous.groupBy("country_name").agg(F.min("country_key").alias("lasting_key"))
    names = country.select("country_name").distinct()
    highest = previous.agg(F.max("country_key")).first()[0] or 0
    new = sequence_numbers(names.join(old, "country_name", "left_anti"), ["country_name"], "lasting_key", highest + 1)
    return names.join(old, "country_name").unionByName(new.select("country_name", "lasting_key"))


def rekeyed(previous: DataFrame, tables: dict[str, DataFrame], countries: str) -> dict[str, DataFrame]:
    """``tables`` of a refreshed warehouse with lasting country keys.

    ``countries`` names the country dimension among them.  Rows of the other tables find their country
    by the key they were stored with; without one, their key becomes null.
    """
    named = tables[countries].join(lasting_keys(previous, tables[countries]), "country_name", "left")
    by_key = named.groupBy("country_key").agg(F.min("lasting_key").alias("lasting_key"))
    out = {}
    for name, rows in tables.items():
        found = named if name == countries else rows.join(by_key, "country_key", "left")
        out[name] = found.withColumn("country_key", F.col("lasting_key")).select(*rows.columns)
    return out


def publish_lasting_keys(
    store: TableStore, previous: DataFrame, tables: dict[str, DataFrame], countries: str
) -> DataFrame:
    """Publish the re-keyed tables together as the store's new version, and return the key of every row.

    Readers see the version before until all tables are complete; if this job fails, they go on seeing it.
    """
    version, _ = store.write(rekeyed(previous, tables, countries))
    out = None
    for name in tables:
        keys = store.read(name, version).select(F.lit(name).alias("table_name"), "row_id", "country_key")
        out = keys if out is None else out.unionByName(keys)
    return out
