"""A versioned Parquet table store for staging and warehouse tables.

Every publish writes a complete new set of tables, each into a folder of the new version,
and only then appends one row to the store's manifest.  Readers resolve the
newest published version through the manifest, so a set of tables is replaced
all together or not at all: a job that stops half-way leaves an unpublished
folder that no reader ever sees, and the previous version stays intact.
Nothing is deleted; old versions remain readable until an operator removes them.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import PARTITIONS

MANIFEST = "_manifest"


def measured(df: DataFrame, **counts: Column) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """``df`` and a function that returns ``counts`` over its rows, once an action has gone over them.

    Spark takes the counts on the way.  A table that it knows to be empty isn't gone over, and all
    its counts are 0.
    """
    seen = Observation()

    def found() -> dict[str, int]:
        taken = seen.get
        return {name: taken.get(name) or 0 for name in counts}

    return df.observe(seen, *[column.alias(name) for name, column in counts.items()]), found


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, dict[str, str]] = {}

    def _path(self, version: str, name: str) -> str:
        return f"{self.root}/{name}/version={version}"

    @staticmethod
    def new_version() -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{stamp}-{uuid.uuid4().hex[:12]}"

    def write_candidate(self, version: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write the tables of an unpublished version; returns their row counts.

        Rows are counted while Spark writes them, so no table is read again.  A table in
        ``PARTITIONS`` gets a folder for each value of that column.
        """
        counts = {}
        for name, df in tables.items():
            df, seen = measured(df, rows=F.count(F.lit(1)))
            by = [PARTITIONS[name]] if name in PARTITIONS else []
            if by:
                df = df.hint("rebalance", *by)
            df.write.mode("errorifexists").partitionBy(*by).parquet(self._path(version, name))
            counts[name] = seen()["rows"]
            self._schemas.setdefault(version, {})[name] = df.schema.json()
        return counts

    def publish(self, version: str) -> None:
        """Make ``version`` the current one by appending it, with its tables' schemas, to the manifest."""
        row = self.spark.createDataFrame(
            [(version, self._schemas[version])], "version string, tables map<string, string>"
        ).withColumn("published_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}")

    def write(self, tables: dict[str, DataFrame]) -> tuple[str, dict[str, int]]:
        """Write and publish a complete set of tables; returns the version and their row counts."""
        version = self.new_version()
        counts = self.write_candidate(version, tables)
        self.publish(version)
        return version, counts

    def current_version(self) -> str | None:
        try:
            manifest = self.spark.read.parquet(f"{self.root}/{MANIFEST}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = manifest.agg(F.max("version")).first()
        return row[0] if row else None

    def schema(self, name: str, version: str) -> T.StructType:
        """The schema that a table was written with."""
        if version not in self._schemas:
            manifest = self.spark.read.parquet(f"{self.root}/{MANIFEST}")
            self._schemas[version] = manifest.where(F.col("version") == version).first()["tables"]
        return T.StructType.fromJson(json.loads(self._schemas[version][name]))

    def read(self, name: str, version: str | None = None) -> DataFrame:
        v = version or self.current_version()
        if v is None:
            raise FileNotFoundError(f"no published version in {self.root}")
        schema = self.schema(name, v)
        return self.spark.read.schema(schema).parquet(self._path(v, name)).select(*schema.names)
