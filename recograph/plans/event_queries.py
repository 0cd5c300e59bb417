"""Named queries over user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recograph.session import work_path
from recograph.sources.catalog import read_table
from recograph.streaming import sessions


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, from the events read as a stream; a pause of over 30 minutes ends a visit."""
    base, out = data_dir.rstrip("/"), work_path(spark, "sessions")
    # A glob naming exactly the events file, so the stream's base path is the folder.
    stream = spark.readStream.schema(read_table(spark, data_dir, "events").schema).option("basePath", base).parquet(f"{base}/{{events.parquet}}")
    sessions.stream_sessions(stream, out, work_path(spark, "sessions-ckpt"))
    return sessions.read_sessions(spark, out)


# DuckDB statement that states what the query returns (see catalog_queries).
USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cut AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM cut)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""
