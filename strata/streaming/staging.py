"""Incremental staging of the population feed and the GDP sheet rows.

Each stage is a Structured Streaming query from a folder of arriving Parquet
files into a Parquet staging table.  A stopped query resumes from its
checkpoint without losing or repeating rows.

Population records always have the same columns, so Spark's file sink writes them, and its log
commits every batch once.  GDP sheets gain a column per year.  Their stream therefore carries the
names of arriving files, and each batch is read with the columns that its own files have.  A log
beside the staged rows says which batches are complete, so a batch that is run again is not staged
twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans import ingest
from strata.sources import schemas
from strata.sources.tables import sheet_rows


#: What Spark tells of a file; the content is not read unless it is asked for.
FILES = "path string, modificationTime timestamp, length long, content binary"


def _stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # Partition folders of the arriving files would add columns; keep the declared ones.
    return reader.parquet(folder).select(*schema.fieldNames())


def _start(df: DataFrame, stage_path: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", stage_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_population_stage(
    spark: SparkSession,
    folder: str,
    aliases: DataFrame,
    stage_path: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start staging population record files arriving in ``folder``."""
    records = _stream(spark, folder, pattern, schemas.POPULATION_RECORDS, max_files_per_trigger)
    return _start(ingest.population_rows(records, aliases), stage_path, checkpoint)


def start_gdp_stage(
    spark: SparkSession,
    folder: str,
    aliases: DataFrame,
    stage_path: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start staging GDP sheet-row files arriving in ``folder`` as year cells, whatever their years."""

    def stage(names: DataFrame, batch: int) -> None:
        if any(r.batch == batch for r in _staged_batches(spark, stage_path)):
            return
        files = [r.path for r in names.collect()]
        if files:
            part = uuid.uuid4().hex
            rows = sheet_rows(spark.read.option("mergeSchema", "true").parquet(*files))
            ingest.gdp_cells(rows, aliases).write.parquet(f"{stage_path}/rows/{part}")
            done = spark.createDataFrame([(batch, part)], BATCHES)
            done.coalesce(1).write.mode("append").parquet(f"{stage_path}/batches")

    reader = spark.readStream.format("binaryFile").schema(FILES)
    reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.load(folder)
        .select("path")
        .writeStream.foreachBatch(stage)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


BATCHES = "batch long, part string"


def _staged_batches(spark: SparkSession, stage_path: str) -> list[Row]:
    """The complete batches of a GDP stage, and the folder with the rows of each."""
    try:
        return spark.read.schema(BATCHES).parquet(f"{stage_path}/batches").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_gdp_stage(spark: SparkSession, stage_path: str) -> DataFrame:
    """The rows of all complete batches."""
    parts = [f"{stage_path}/rows/{r.part}" for r in _staged_batches(spark, stage_path)]
    rows = spark.read.schema(GDP_CELLS)
    return (rows.parquet(*parts) if parts else spark.createDataFrame([], GDP_CELLS)).select(*ingest.GDP_COLUMNS)


GDP_CELLS = "line_id long, workbook string, sheet_row int, country string, country_norm string, year int, value string"


def read_stage(spark: SparkSession, stage_path: str, columns: tuple[str, ...]) -> DataFrame:
    """The committed rows of a staging table (the sink's log hides partial files)."""
    return spark.read.parquet(stage_path).select(*columns)


def run_population_stage(spark, folder, aliases, stage_path, checkpoint, pattern="*.parquet",
                         max_files_per_trigger=None) -> DataFrame:
    """Consume everything that has arrived, then return the staged rows."""
    start_population_stage(spark, folder, aliases, stage_path, checkpoint, pattern,
                           max_files_per_trigger).awaitTermination()
    return read_stage(spark, stage_path, ingest.POPULATION_COLUMNS)


def run_gdp_stage(spark, folder, aliases, stage_path, checkpoint, pattern="*.parquet",
                  max_files_per_trigger=None) -> DataFrame:
    """Consume everything that has arrived, then return the staged rows."""
    start_gdp_stage(spark, folder, aliases, stage_path, checkpoint, pattern,
                    max_files_per_trigger).awaitTermination()
    return read_gdp_stage(spark, stage_path)
