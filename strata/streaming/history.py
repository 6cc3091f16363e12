"""The history of population figures: which one was the newest, and from when until when.

A stream reads arriving record files and keeps a stored table up to date.  The table holds every
figure, also those that change nothing, since a file that arrives late can turn them into
changes.  It is stored by the year that figures are about; a batch rewrites the years that its files speak of
and no others.  A log beside the rows names each year's newest copy.  It gains all years of a batch
at once, so a batch is stored whole or not at all, and one that runs again is not stored twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.numbers import read_number
from strata.plans import ingest
from strata.session import written_copy
from strata.sources import schemas

FIGURES = "country_norm string, year int, file_time timestamp_ntz, record_id long, population long"
SPANS = f"{FIGURES}, is_change boolean, valid_to timestamp_ntz"
COMMITS = "batch long, year int, part string"


def _figures(population: DataFrame) -> DataFrame:
    """The readable figures of flattened population rows."""
    return (
        ingest.population_years(population)
        .withColumn("figure", F.round(read_number("population"), 0).try_cast("bigint"))
        .where(F.col("country_norm").isNotNull() & F.col("figure").isNotNull())
        .select("country_norm", F.col("year_int").alias("year"), "file_time", "record_id", F.col("figure").alias("population"))
    )


def spans(figures: DataFrame) -> DataFrame:
    """Figures with ``is_change``, and for changes the time of the next one (null if there is none).

    Of a country, year and file time, the highest record id counts.  After that, a country and year
    has a row per file time at most, which is all that one task orders.
    """
    newest = figures.groupBy("country_norm", "year", "file_time").agg(
        F.max(F.struct("record_id", "population")).alias("newest")
    )
    series = Window.partitionBy("country_norm", "year")
    earlier = series.orderBy("file_time")
    # Going back in time, the least time of a change so far is that of the next change.
    later = series.orderBy(F.desc("file_time")).rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.min(F.when(F.col("is_change"), F.col("file_time"))).over(later)
    return (
        newest.select("country_norm", "year", "file_time", "newest.*")
        .withColumn("is_change", ~F.col("population").eqNullSafe(F.lag("population").over(earlier)))
        .withColumn("valid_to", F.when(F.col("is_change"), next_change))
    )


def _commits(spark: SparkSession, table: str) -> list[Row]:
    """The newest commit of each year: a row per year."""
    try:
        log = spark.read.schema(COMMITS).parquet(f"{table}/commits")
        return log.groupBy("year").agg(F.max(F.struct("batch", "part")).alias("c")).select("year", "c.*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _stored(spark: SparkSession, table: str, commits: list[Row]) -> DataFrame:
    paths = [f"{table}/rows/{c.part}/about={c.year}" for c in commits]
    return spark.read.schema(SPANS).parquet(*paths) if paths else spark.createDataFrame([], SPANS)


def _merge(records: DataFrame, batch: int, aliases: DataFrame, table: str) -> None:
    """Bring the stored years that ``records`` speak of up to date."""
    spark = records.sparkSession
    commits = _commits(spark, table)
    if any(c.batch >= batch for c in commits):
        return
    arrived = written_copy(_figures(ingest.population_rows(records, aliases)))
    years = {r.year for r in arrived.select("year").distinct().collect()}
    if not years:
        return
    before = _stored(spark, table, [c for c in commits if c.year in years]).select(*arrived.columns)
    part = uuid.uuid4().hex
    merged = spans(before.unionByName(arrived)).withColumn("about", F.col("year"))
    merged.hint("rebalance", "about").write.partitionBy("about").parquet(f"{table}/rows/{part}")
    done = spark.createDataFrame([(batch, year, part) for year in sorted(years)], COMMITS)
    done.coalesce(1).write.mode("append").parquet(f"{table}/commits")


def start_population_history(
    spark: SparkSession,
    folder: str,
    aliases: DataFrame,
    table: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start bringing the history in ``table`` up to date with the record files arriving in ``folder``.

    A table belongs to one checkpoint: its batches are known by their numbers there.
    """
    reader = spark.readStream.schema(schemas.POPULATION_RECORDS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.parquet(folder)
        .select(*schemas.POPULATION_RECORDS.fieldNames())
        .writeStream.foreachBatch(lambda records, batch: _merge(records, batch, aliases, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every change of a figure with the time span in which it was the newest."""
    return _stored(spark, table, _commits(spark, table)).where("is_change").select(
        "country_norm", "year", F.col("file_time").alias("valid_from"), "valid_to", "population", "record_id"
    )
