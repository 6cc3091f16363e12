"""Session settings the jobs rely on, read from the running session."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory.

    It is the one already set on the context, else the folder named by
    ``spark.checkpoint.dir``.  Only a local session without either takes a fresh temporary
    folder; on a cluster, executors and driver would see different disks, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """A shared folder for tables the jobs write (staging, warehouse, streams).

    It lies in the folder named by ``spark.checkpoint.dir``, which stays the same from session to
    session; without that setting, in the session's checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/strata-work"


def folder_root(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under ``work_root`` of one job over one source folder: the same on each run,
    so that a stream resumes and a refresh finds the version before."""
    return f"{work_root(spark)}/{purpose}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def local_session(
    app_name: str = "strata", cores: str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """A local session for tests and single-machine runs (one JVM, so the driver
    memory is all the memory the tasks get)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def written_copy(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows only once
    (a reliable RDD checkpoint runs its input a second time to write it) and
    stores them columnar, so later readers prune columns and push filters.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/strata-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
