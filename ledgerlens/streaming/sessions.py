"""Incremental session loading: new session files are flagged and appended exactly once.

Sessions arrive as Parquet files in a landing folder (one or more per day,
some loaded days late). A file-source stream with the explicit session
schema applies the same flags as the batch load (start date, days late,
test membership) and writes to a Parquet table partitioned by
``session_date``. The checkpoint location records which files were
processed, so a restart after a failure neither skips nor repeats a file;
``availableNow`` processes everything present and stops, which suits a
scheduled job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.feed import load_sessions
from ..sources.schemas import FEED_SESSIONS


def session_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Streaming DataFrame of flagged sessions from the Parquet files in ``landing_dir``."""
    raw = (
        spark.readStream.schema(FEED_SESSIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    return load_sessions(raw)


def start_session_load(
    spark: SparkSession, landing_dir: str, out_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending newly landed sessions to ``out_path`` (partitioned by ``session_date``)."""
    writer = (
        session_stream(spark, landing_dir)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_location)
        .partitionBy("session_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_new_sessions(spark: SparkSession, landing_dir: str, out_path: str, checkpoint_location: str) -> None:
    """Process every file landed since the last run, then return."""
    start_session_load(spark, landing_dir, out_path, checkpoint_location, available_now=True).awaitTermination()
