"""Dense sequence numbers over a distributed, totally ordered table.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned and sorted, each row is tagged with its
partition and its position inside the partition, and the partition sizes are
turned into starting offsets.  The offsets table has one row per partition, so it
is broadcast safely at any data size.  The tags are written once to the session's
shared checkpoint folder first: the counts and the numbering must see the very
same tags, even if an executor is lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import written_copy


def sequence_numbers(
    df: DataFrame,
    order_by: list[Column | str],
    out_col: str,
    start: int = 1,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in the order of ``order_by``.

    ``order_by`` must be a total order (for example a unique column); ties would
    be numbered in an arbitrary but fixed order.  The numbers are dense.
    """
    tagged = written_copy(
        df.orderBy(*order_by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row_id", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits and
    # the row's position inside the partition in the lower 33 bits.
    local = F.col("__row_id") - F.shiftleft(F.col("__part").cast("long"), 33)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out_col, F.col("__offset") + local + F.lit(start).cast("long"))
        .drop("__part", "__row_id", "__offset")
    )


def number_in_files(df: DataFrame, parts: list[str], position: str, out_col: str, start: int = 0) -> DataFrame:
    """Number rows part by part, in the order of ``parts``, without sorting or moving them.

    ``parts`` name what was read in one piece, such as a file and the start of a block in it, and
    ``position`` counts up within a piece, from any number.  A row's number is the length of all
    earlier pieces plus its place in its own, so it stays the same however Spark groups the pieces.
    """
    pieces = df.groupBy(*parts).agg(F.min(position).alias("__low"), F.max(position).alias("__high"))
    before = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)  # a row a piece
    offset = F.coalesce(F.sum(F.col("__high") - F.col("__low") + 1).over(before), F.lit(0)) - F.col("__low")
    return (
        df.join(pieces.select(*parts, offset.alias("__offset")), parts)
        .withColumn(out_col, (F.col("__offset") + F.col(position) + start).cast("bigint"))
        .drop("__offset")
    )
