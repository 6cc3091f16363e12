"""A join for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least this share of all rows is hot, so there can't be more hot keys than its inverse.
HOT_SHARE = 1e-3


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, an inner join on ``key``.

    ``groups`` has one row per key, with the group's number of rows in ``size`` (dropped from the
    result).  Hot groups are broadcast, at most 1,000 of them, so that their rows stay where they
    are; all others are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) >= HOT_SHARE * total
    few = F.broadcast(groups.where(hot).drop(size))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(~hot).drop(size), key)
    return rows.join(few, key).unionByName(rest)
