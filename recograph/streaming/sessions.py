"""Visits of users, cut from an event stream wherever a user paused.

Open sessions and the events already counted are streaming state, kept in the
checkpoint, so a stopped job resumes without losing or repeating an event.  A
late event can still lengthen a session or join two.  How late is up to the
caller: with no limit every session stays open to change and each micro-batch
writes the whole result anew; with one, sessions are final once the limit has
passed, are written once, and leave the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recograph.streaming.feed_stream import _run

SESSION_COLUMNS = "user_id bigint, session_start timestamp, session_end timestamp, events bigint, purchases bigint"


def user_sessions(events: DataFrame, pause: str = "30 minutes", lateness: str | None = None) -> DataFrame:
    """One row per session of ``events`` (user_id, ts, event_type, ...), streaming or not.

    An event belongs to the session of the one before it if it follows by at
    most ``pause``.  Rows equal in all columns count once; rows without a
    user or time are left out.
    """
    kept = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    if lateness:
        kept = kept.withWatermark("ts", lateness)
    sessions = kept.dropDuplicates().groupBy("user_id", F.session_window("ts", pause).alias("w")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    return sessions.select("user_id", "session_start", "session_end", "events", "purchases")


def stream_sessions(
    stream: DataFrame, out_path: str, checkpoint_path: str, pause: str = "30 minutes", lateness: str | None = None, available_now: bool = True
):
    """Keep the sessions under ``out_path`` current from an event stream; read them with ``read_sessions``.

    Every micro-batch writes a folder named by its number, so a batch that is
    repeated after a failure replaces its own result.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    writer = user_sessions(stream, pause, lateness).writeStream.outputMode("append" if lateness else "complete")
    return _run(writer.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path), available_now)


def read_sessions(spark: SparkSession, out_path: str, lateness: str | None = None) -> DataFrame:
    """The sessions a stream has written: of all batches if it had a limit of lateness, else those of the last one."""
    found = spark.read.schema(f"{SESSION_COLUMNS}, batch bigint").option("basePath", out_path).parquet(f"{out_path.rstrip('/')}/batch=*")
    if not lateness:
        found = found.where(F.col("batch") == found.agg(F.max("batch")).first()[0])
    return found.drop("batch")
