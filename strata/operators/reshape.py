"""Reshaping: wide year columns to rows, and name/value records to columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_prefixed(
    df: DataFrame,
    ids: list[str],
    prefix: str,
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Turn every non-id column ``<prefix><n>`` into ``(key_col = n, value_col)`` rows.

    The key columns are discovered from the schema (the header row of the sheet),
    so a workbook with more or fewer year columns needs no code change.  Empty
    cells are kept as null values.  Spark plans this as a single ``Expand`` with no
    shuffle.
    """
    value_columns = [c for c in df.columns if c not in ids]
    bad = [c for c in value_columns if not (c.startswith(prefix) and c[len(prefix):].isdigit())]
    if bad:
        raise ValueError(f"columns {bad} are neither ids nor {prefix}<number> columns")
    long = df.select(*ids, *[F.col(c).cast("string") for c in value_columns]).unpivot(
        ids, value_columns, "__column", value_col
    )
    return long.withColumn(
        key_col, F.substring(F.col("__column"), len(prefix) + 1, 1 << 20).cast("int")
    ).drop("__column")


def last_field(fields: Column | str, name: str) -> Column:
    """The last element of an array of ``(_VALUE, _name, _key)`` structs whose
    ``_name`` equals ``name``; null when there is none.

    The position is found on the reversed array of names.  Without such an element it is 0, which
    gives an index past the end of the array, and so null.  The names stand in the expression once,
    since Spark copies it into the filters that it pushes down.
    """
    arr = F.col(fields) if isinstance(fields, str) else fields
    from_end = F.array_position(F.reverse(arr["_name"]), F.lit(name))
    return F.get(arr, (F.size(arr) - from_end).cast("int"))
