"""Groups of countries with similar living conditions."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.published import country_names
from strata.session import written_copy
from strata.sources.schemas import QUALITY_STEMS, warehouse_stem

INDICES = [f"{warehouse_stem(s)}_value" for s in QUALITY_STEMS]
#: As many groups as the survey has labels, from Very Low to Very High.
GROUPS = 5
#: K-means ends in a local optimum, so it starts from several random states and the best end counts.
STARTS = 6


def _standardised(rows: DataFrame) -> DataFrame:
    """Each index minus its mean, in units of its standard deviation; 0 if it is the same in all rows."""
    figures = rows.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in INDICES],
        *[F.when(F.max(c) > F.min(c), F.stddev_pop(c)).alias(f"{c}_spread") for c in INDICES],
    )  # one row
    scaled = [F.coalesce((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_spread"), F.lit(0.0)) for c in INDICES]
    return rows.crossJoin(F.broadcast(figures)).select(
        "row_id", "country_key", "quality_of_life_value", F.array(*scaled).alias("point")
    )


def _centres(points: DataFrame, groups: int, starts: int) -> list[list[float]]:
    """Centres of at most ``groups`` groups: the different points themselves if there are no more."""
    different = [r.point for r in points.select("point").distinct().limit(groups + 1).collect()]
    if len(different) <= groups:
        return sorted(different)
    weighted = points.groupBy("point").count().select(array_to_vector("point").alias("features"), "count")
    weighted = weighted.persist()
    models = [
        KMeans(k=groups, seed=seed, maxIter=100, tol=1e-4, weightCol="count").fit(weighted) for seed in range(starts)
    ]
    weighted.unpersist()
    best = min(models, key=lambda m: m.summary.trainingCost)
    return [[float(x) for x in centre] for centre in best.clusterCenters()]


def _distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two points."""
    return reduce(Column.__add__, [(a[i] - b[i]) * (a[i] - b[i]) for i in range(len(INDICES))])


def country_clusters(quality: DataFrame, country: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """Each surveyed row's group of peers, and its distance to the group's mean.

    Rows are compared by their nine standardised indices; a row with a missing one (0) has no group.
    Groups are numbered from 1 by falling quality of life.  Equal rows share a group.
    """
    complete = reduce(Column.__and__, [F.col(c) > 0 for c in INDICES])
    points = written_copy(_standardised(quality.where(complete)))
    centres = _centres(points, groups, starts)
    if not centres:
        return points.select(
            "row_id", F.lit(None).cast("string").alias("country_name"), F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("distance"),
        )
    near = [
        F.struct(_distance(F.col("point"), F.array(*map(F.lit, centre))).alias("far"), F.lit(i).alias("centre"))
        for i, centre in enumerate(centres)
    ]
    placed = points.withColumn("centre", F.array_min(F.array(*near))["centre"])
    means = placed.groupBy("centre").agg(
        F.avg("quality_of_life_value").alias("quality"),
        F.array(*[F.avg(F.col("point")[i]) for i in range(len(INDICES))]).alias("mean"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("quality"), "mean"))  # a row a group
    means = means.select("centre", "mean", rank.alias("cluster"))
    return (
        placed.join(F.broadcast(means), "centre")
        .join(country_names(country, "country_key"), "country_key", "left")
        .select("row_id", "country_name", "cluster", F.sqrt(_distance(F.col("point"), F.col("mean"))).alias("distance"))
    )
