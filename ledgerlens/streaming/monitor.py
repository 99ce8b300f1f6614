"""Watching a running experiment: arm sizes per day from session files as they arrive.

The stream keeps three columns of every test session in a Parquet table and no other
state, so a session may arrive any number of days late. The report counts distinct users
of that table: neither the order of arrival nor a session delivered twice changes it. The
checkpoint location records the files that were read, so a restart goes on where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.feed import arm_users_by_day
from ..session import scratch_path
from ..sources.schemas import FEED_SESSIONS
from ..sources.tables import table_path


def watch_feed_test(
    spark: SparkSession, landing: str, seen_path: str, checkpoint_location: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """Take in every session file that has landed since the last call; return the report over all of them.

    ``landing`` is a folder, or a glob of files or folders. The sessions seen so far stay in ``seen_path``.
    """
    stream = spark.readStream.schema(FEED_SESSIONS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    seen = stream.where(F.col("test_group").isNotNull()).select("session_date", "user_id", "test_group")
    writer = seen.writeStream.format("parquet").option("path", seen_path).option("checkpointLocation", checkpoint_location)
    writer.trigger(availableNow=True).start().awaitTermination()
    return arm_users_by_day(spark.read.schema(seen.schema).parquet(seen_path))


def feed_test_monitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report after all sessions of ``feed_sessions`` have arrived as a stream."""
    folder = scratch_path(spark, "feed-monitor")
    # a file stream takes a single file only by a pattern
    landing = table_path(base_dir, "feed_sessions") + "*"
    return watch_feed_test(spark, landing, os.path.join(folder, "seen"), os.path.join(folder, "checkpoint"))
