"""Reading the raw source tables with their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    The GDP sheet has a column per year; all that the table holds are read, whether or not
    the schema knows them.
    """
    path, schema = f"{folder}/{name}.parquet", schemas.RAW_SCHEMAS[name]
    if name != "gdp_sheet":
        return spark.read.schema(schema).parquet(path)
    return sheet_rows(spark.read.parquet(path))


def sheet_rows(found: DataFrame) -> DataFrame:
    """GDP sheet rows with their declared columns and all years that ``found`` has."""
    years = sorted(c for c in found.columns if re.fullmatch(r"y\d{4}", c))
    fixed = [f for f in schemas.GDP_SHEET if not re.fullmatch(r"y\d{4}", f.name)]
    return found.select(*[F.col(f.name).cast(f.dataType) for f in fixed], *years)


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one warehouse load, as DataFrames."""

    population_records: DataFrame
    gdp_sheet: DataFrame
    quality_survey: DataFrame
    country_aliases: DataFrame
    region_members: DataFrame
    required_members: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read the six source tables stored as Parquet in ``folder``."""
        return cls(**{name: read_table(spark, folder, name) for name in schemas.RAW_SCHEMAS})

    @property
    def spark(self) -> SparkSession:
        return self.gdp_sheet.sparkSession
