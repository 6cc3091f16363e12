"""Running totals in groups of any size.

A window over a group moves all its rows into one task.  Here the rows are range-partitioned over
all tasks, each task adds up its own stretch, and the totals of the stretches before are added.
There is a total per task and group at most, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import written_copy


def running_total(df: DataFrame, groups: list[str], order: str, value: str, out_col: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of the group up to and including each row.

    ``order`` must be unique within a group.  Null groups are groups like any other.  The rows are
    written once to the shared checkpoint folder, so that a repeated task sees the same stretches.
    """
    spread = written_copy(df.repartitionByRange(*groups, order).withColumn("__part", F.spark_partition_id()))
    stretches = spread.groupBy(*groups, "__part").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        *[F.col(g).alias(f"__{g}") for g in groups],
        F.col("__part").alias("__stretch"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"),
    )
    same = F.col("__part") == F.col("__stretch")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    within = Window.partitionBy(*groups, "__part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        spread.withColumn("__within", F.sum(value).over(within))
        .join(stretches, same)
        .withColumn(out_col, F.col("__before") + F.col("__within"))
        .select(*df.columns, out_col)
    )
