"""Small frame helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recograph.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Cuts lineage: later steps neither repeat the work nor depend on shuffle
    files of executors that may be lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, most: int = 10_000) -> DataFrame:
    """A small table of work items, such as files, dealt out with one item a task (several beyond ``most``)."""
    return df.repartition(max(1, min(most, df.count())))


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slots(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in the order ``order``.

    Rows are range-partitioned over all keys together, so a key with most of
    the rows still spreads over many tasks.  Each partition numbers its own
    rows; what earlier partitions hold of the same key is added from a table
    with one row per partition and key that it holds.
    """
    spark = df.sparkSession
    ranged = saved(df.orderBy(key, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    held = ranged.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_held"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(key, "_part", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)) - F.lit(1)
    return (
        ranged.withColumn("_local", local.cast("long"))
        .join(held, [key, "_part"])
        .withColumn(name, F.col("_local") + F.col("_before"))
        .drop("_part", "_local", "_before")
    )
