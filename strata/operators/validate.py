"""Generic integrity checks that return tables of violations instead of failing.

Each check aggregates before it joins, so a hot key costs one partial-aggregate
row per task rather than a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, key_cols: list[str]) -> DataFrame:
    """Key values that have a null part or occur in more than one row.

    ``key_value`` joins the parts in decimal text with ``|``; a null part is
    written ``null``.
    """
    counted = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for c in key_cols:
        any_null = any_null | F.col(c).isNull()
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in key_cols]
    return counted.where(any_null | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *parts).alias("key_value"),
        "row_count",
    )


def reference_violations(
    child: DataFrame,
    child_table: str,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """Non-null child key values with no parent row, with their child row counts."""
    counted = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_col).alias("key_value")).distinct()
    return counted.join(parents, "key_value", "left_anti").select(
        F.lit(f"{child_table}.{child_col}").alias("constraint_name"),
        F.lit(child_table).alias("table_name"),
        "key_value",
        "row_count",
    )


def decimal_overflows(c: Column | str, precision: int, scale: int) -> Column:
    """True when a non-null value, rounded half-up to ``scale`` places, does not fit
    ``DECIMAL(precision, scale)``."""
    col = F.col(c) if isinstance(c, str) else c
    limit = 10 ** (precision - scale)
    return col.isNotNull() & (F.abs(F.round(col.cast("double"), scale)) >= F.lit(float(limit)))


def too_long(c: Column | str, max_length: int) -> Column:
    """True when a non-null string has more than ``max_length`` characters."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (F.length(col) > max_length)


def type_violations(
    df: DataFrame,
    table_name: str,
    checks: list[tuple[str, Column]],
    identity: list[Column],
) -> DataFrame:
    """Rows whose columns break a declared type, counted per column and row identity.

    ``checks`` pairs a column name with its violation predicate; ``identity`` are
    the ``country_key`` and ``time_key`` columns (typed nulls where a table has
    none).
    """
    flags = F.array(*[F.struct(F.lit(name).alias("column_name"), bad.alias("bad")) for name, bad in checks])
    exploded = df.select(*identity, F.inline(flags)).where("bad")
    return exploded.groupBy("column_name", "country_key", "time_key").agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.lit(table_name).alias("table_name"), "column_name", "country_key", "time_key", "row_count")
