"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "ledgerlens", driver_memory: str = "8g"
) -> SparkSession:
    """A local session tuned for the analysis jobs.

    On a cluster the session comes from the platform; these settings are what the
    jobs rely on there too: AQE for runtime re-planning (coalescing small shuffle
    partitions, splitting skewed ones, switching joins to broadcast when a side
    turns out small) and UTC as the session time zone, since the input
    timestamps carry no zone.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names it. Only a local session (one machine, so every task sees
    the same disk) gets a fresh temporary folder when the setting is missing; on
    a cluster that would scatter tables over machines, so it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where a result feeds several later stages: it is computed once (one
    job), survives the loss of the executors that computed it, and the plans
    built on it start from a small scan instead of repeating its lineage.
    Reading Parquet back also keeps column pruning for the later stages.
    """
    return cut_lineage_counted(df)[0]


def cut_lineage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``cut_lineage`` that also returns the row count, observed during the same write job."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    observation = Observation("rows")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(path)
    return spark.read.parquet(path), int(observation.get["rows"])


_STAGES: dict[tuple, str] = {}


def input_state(spark: SparkSession, paths: list[str]) -> tuple:
    """Path, length and modification time of every file under ``paths``, without reading contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    listed = files.select("path", "length", F.unix_micros("modificationTime").alias("modified")).collect()
    return tuple(sorted(tuple(row) for row in listed))


def shared_stage(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """A stage written once for a given state of its input files, then read by every report that needs it.

    ``build`` returns the stage's DataFrame; the first call writes it under the
    shared checkpoint folder. Later calls in the same Spark application read the
    written table, the way a pipeline writes a cleaned table once and runs all
    its reports on it. The stage belongs to the exact files it was built from
    (path, length, modification time): when an input is replaced, the next call
    builds it again.
    """
    key = (spark.sparkContext.applicationId, name, input_state(spark, inputs))
    if key not in _STAGES:
        path = scratch_path(spark, name)
        build().write.mode("error").parquet(path)
        _STAGES[key] = path
    return spark.read.parquet(_STAGES[key])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for intermediate tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
