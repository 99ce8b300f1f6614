"""Writing result tables so that a rerun replaces, never appends, and nothing is deleted.

Every run of a load job writes a fresh version folder under the table's path,
``PATH/version=<id>``, where ids sort by write time. Only after Spark has
committed that write does the job append one row naming the version to the
table's log, ``PATH/committed``. Readers take the newest committed version
(``read_latest``), so:

* a run stopped half way leaves a folder that no reader sees;
* a rerun's output replaces the previous one for every reader, and two runs
  never mix;
* the writer never removes a file, so it cannot destroy data at a path it was
  handed by mistake. Old versions stay until whoever owns the folder removes
  them.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

LOG_FOLDER = "committed"
VERSION_PREFIX = "version="


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version's folder.

    ``partition_by`` lays the version out in one folder per value of those
    columns, so readers filtering on them prune whole folders.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(path, f"{VERSION_PREFIX}{version}")
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    # the log row is written only after the data job has committed
    entry = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(path, LOG_FOLDER))
    return folder


def warehouse_path(spark: SparkSession, name: str) -> str:
    """Where the load jobs keep the table ``name``: a folder of that name in ``spark.sql.warehouse.dir``.

    Left unset, that is a local folder ``spark-warehouse`` where the driver was started, which
    executors on other disks don't see. Unless driver and executors are one process, the shared
    folder in ``spark.checkpoint.dir`` takes its place.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir")
    one_process = re.match(r"local(\[|$)", spark.sparkContext.master)  # "local-cluster[...]" has executors of its own
    if not one_process and re.fullmatch(r"file:.*/spark-warehouse/?", folder):
        folder = checkpoint_root(spark)
    return os.path.join(folder, "ledgerlens", name)


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of the warehouse table ``name`` and return what readers now see."""
    path = warehouse_path(df.sparkSession, name)
    write_table(df, path, partition_by)
    return read_latest(df.sparkSession, path).select(df.columns)


def latest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed version of the table at ``path``."""
    log = spark.read.parquet(os.path.join(path, LOG_FOLDER))
    newest = log.agg(F.max("version").alias("version")).collect()[0]["version"]
    if newest is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return os.path.join(path, f"{VERSION_PREFIX}{newest}")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table written by ``write_table``."""
    return spark.read.parquet(latest_version(spark, path))
