"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import written_copy


def _nearest(links: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its first end.  The minimum is taken by an
    aggregate and joined back, so a node with very many links can be split over tasks."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another one; the component is the
    smallest node that can be reached.  Links count both ways; null ends, loops and repeated
    links are allowed and change nothing.

    Every node is hung below ever smaller neighbours (alternating over its larger and its
    smaller ones) until each component is a star.  The links are written to the shared
    checkpoint folder after each pass, and only their count and a checksum reach the driver.
    """
    u, v = F.col(a).cast("long"), F.col(b).cast("long")
    links = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where(
        u.isNotNull() & v.isNotNull() & (u != v)
    )
    links = written_copy(links.distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            _nearest(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        near = _nearest(larger)
        smaller = near.select("u", F.col("m").alias("v")).union(
            near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        links = written_copy(smaller.distinct())
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
