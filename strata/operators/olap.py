"""OLAP helpers: exact means over stored decimals, exact half-up quotients and
lookups with a default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(c: Column | str) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum divided by the
    count, so no intermediate rounding to six places happens."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def half_up_quotient(num: str, den: str, scale: int = 2, input_scale: int = 2) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, exactly; null when ``den`` is 0.

    ``num`` and ``den`` are SQL expressions over exact decimals with at most
    ``input_scale`` places (sums and counts of stored values).  Both are scaled
    to integers and divided with integer division, so a tie such as 24.375 always
    rounds up; a plain decimal division would first round to six places and
    could round twice.
    """
    k = 10 ** input_scale
    m = 10 ** scale
    n = f"CAST(({num}) * {k} AS DECIMAL(38,0))"
    d = f"CAST(({den}) * {k} AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN {d} = 0 THEN NULL "
        f"ELSE sign({n}) * sign({d}) * ((abs({n}) * {2 * m} + abs({d})) div (2 * abs({d}))) / {m} END"
    )


def lookup_with_default(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    lookup_key: Column,
    value: str,
    default: str,
) -> DataFrame:
    """Attach ``value`` from ``lookup`` where ``key`` matches, else ``default``.

    The lookup is first reduced to one row per key (the smallest value wins), so a
    lookup with colliding keys can never multiply rows.
    """
    lk = lookup.select(lookup_key.alias("__lk"), F.col(value).alias("__lv")).groupBy("__lk").agg(
        F.min("__lv").alias("__lv")
    )
    return (
        df.withColumn("__k", key)
        .join(lk, F.col("__k") == F.col("__lk"), "left")
        .withColumn(value, F.coalesce(F.col("__lv"), F.lit(default)))
        .drop("__k", "__lk", "__lv")
    )
