"""Name conformance: resolving spellings through a lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import normalize_key


def resolve_aliases(
    df: DataFrame,
    name: Column | str,
    aliases: DataFrame,
    out_col: str = "country_norm",
    alias_col: str = "alias",
    canonical_col: str = "canonical",
) -> DataFrame:
    """Add ``out_col``: the stripped, lower-cased name, replaced by its canonical
    spelling when it equals an alias exactly.

    The lookup is one exact-match step (an alias of an alias is not followed) and
    misses keep their own value; a null name stays null.  The lookup is a left
    equi-join, so Spark broadcasts it while it is small and switches to a
    shuffle join (with adaptive skew splitting) once it grows past the broadcast
    threshold.  Alias keys are unique, so no row is multiplied.
    """
    key = "__name_key"
    lookup = aliases.select(
        F.col(alias_col).alias(key), F.col(canonical_col).alias("__canonical")
    )
    return (
        df.withColumn(key, normalize_key(name))
        .join(lookup, on=key, how="left")
        .withColumn(out_col, F.coalesce(F.col("__canonical"), F.col(key)))
        .drop(key, "__canonical")
    )
