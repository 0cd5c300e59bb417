"""Sessions from an event stream: exact pauses, late and repeated events, and a stop in between."""

from datetime import datetime, timedelta

import duckdb

from recograph.plans.event_queries import USER_SESSIONS_SQL, user_sessions
from recograph.streaming.sessions import read_sessions, stream_sessions

SCHEMA = "event_id long, ts timestamp, user_id long, event_type string"


def test_late_events_join_sessions_after_a_restart(spark, scratch_dir):
    start = datetime(2026, 1, 1, 12)
    at = lambda minutes, micros=0: start + timedelta(minutes=minutes, microseconds=micros)
    batches = [
        [(1, at(0), 7, "view"), (2, at(30), 7, "purchase"), (2, at(30), 7, "purchase"), (3, at(60, 1), 7, "view"), (4, at(100), 7, "view"), (5, None, 7, "view")],
        # The second batch repeats an event, and its late one joins the sessions at 60 and 100 minutes.
        [(1, at(0), 7, "view"), (6, at(80), 7, "Purchase"), (1, at(0), 8, "purchase"), (9, at(3), None, "view")],
    ]
    found = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/events")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/events")
        stream_sessions(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        found.append(sorted(map(tuple, read_sessions(spark, f"{scratch_dir}/out").collect())))
    assert found[0] == [(7, at(0), at(30), 2, 1), (7, at(60, 1), at(60, 1), 1, 0), (7, at(100), at(100), 1, 0)]
    assert found[1] == [(7, at(0), at(30), 2, 1), (7, at(60, 1), at(100), 3, 0), (8, at(0), at(0), 1, 1)]


def test_sessions_are_final_after_the_allowed_lateness(spark, scratch_dir):
    start = datetime(2026, 1, 1, 12)
    for i, hours in enumerate((0, 5, 10)):
        spark.createDataFrame([(i, start + timedelta(hours=hours), 7, "view")], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/events")
        stream_sessions(spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/events"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", lateness="1 hour")
    rows = read_sessions(spark, f"{scratch_dir}/out", lateness="1 hour").collect()
    assert sorted(r["session_start"] for r in rows) == [start, start + timedelta(hours=5)]


def test_query_equals_its_statement(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{folder}/events.parquet')")
    assert sorted(map(tuple, user_sessions(spark, folder).collect())) == sorted(con.sql(USER_SESSIONS_SQL).fetchall())
