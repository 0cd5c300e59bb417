from __future__ import annotations

import pytest

from recograph.session import loop_partitions, loop_settings, with_position


def test_loop_settings_restore_session(spark):
    before_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    before_width = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(ValueError):
        with loop_settings(spark, 3):
            assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
            assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
            raise ValueError("stop inside the loop")
    assert spark.conf.get("spark.sql.adaptive.enabled") == before_aqe
    assert spark.conf.get("spark.sql.shuffle.partitions") == before_width


def test_loop_partitions_bounds(spark):
    edges = spark.range(10).selectExpr("id AS src", "id AS dst")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = loop_partitions(spark, edges)
    assert 1 <= n <= width
    assert loop_partitions(spark, edges, rows_per_partition=1) == min(width, max(spark.sparkContext.defaultParallelism, 10))


def test_position_is_global_and_dense(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 500).select((F.col("id") % 37).alias("score"), F.col("id").alias("key")).repartition(7)
    rows = with_position(df, [F.col("score").desc(), F.col("key").asc()]).collect()
    assert [r["position"] for r in rows] == list(range(1, 501))
    keys = [(r["score"], r["key"]) for r in rows]
    assert keys == sorted(keys, key=lambda x: (-x[0], x[1]))
