"""Catalogue record sources.

A catalogue record is the nested shape a crawler delivers: scalar fields,
a ``rating`` struct, a ``recommendations`` struct holding the "fans also
liked" id list, and a ``types`` struct of category and mechanic tags.
It arrives either as Parquet with typed leaves or as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

# The typed record schema.
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("minplayers", T.IntegerType()),
    T.StructField("maxplayers", T.IntegerType()),
    T.StructField("minplaytime", T.IntegerType()),
    T.StructField("maxplaytime", T.IntegerType()),
    T.StructField("minage", T.IntegerType()),
    T.StructField("rating", T.StructType([
        T.StructField("rating", T.DoubleType()),
        T.StructField("num_of_reviews", T.LongType()),
    ])),
    T.StructField("recommendations", T.StructType([
        T.StructField("fans_liked", T.ArrayType(T.LongType())),
    ])),
    T.StructField("types", T.StructType([
        T.StructField("categories", T.ArrayType(TAG)),
        T.StructField("mechanics", T.ArrayType(TAG)),
    ])),
])


def _as_text(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_as_text(dt.elementType))
    return T.StringType()


# The same shape with every leaf read as text.  JSON producers send numbers as
# strings ("2016", "12.7"); a typed JSON schema would turn those into NULL, so
# JSON is read with text leaves and converted by ``flatten_catalog``.
RECORD_TEXT_SCHEMA = _as_text(RECORD_SCHEMA)


def read_game_records(spark: SparkSession, path: str) -> DataFrame:
    """Nested catalogue records stored as Parquet."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_catalog_json(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Catalogue records from JSON.

    ``multiline=True`` reads files that each hold one JSON array (one row per
    element) and fails on a file that is none.  Each such file is read by one task
    and can't exceed 2 GB.  ``multiline=False`` reads files with one record on
    each line, JSON Lines or an array written that way; many tasks share a
    large file, so this is the form for large catalogues.  By default the explicit text-leaf schema
    is used so that the result does not depend on which values a sample happens
    to contain; ``infer_schema`` lets Spark infer the types instead.

    Arrays are parsed from whole texts: Spark's multi-line JSON source reads a
    file again from its start for every number that it is to return as text.
    """
    if infer_schema:
        return spark.read.option("multiLine", multiline).json(path)
    if not multiline:
        # What an array adds around the record of a line: a bracket or comma before it or after it.
        line = F.regexp_replace("value", r"^[\s,\[]+(?=\{)|(?<=\})[\s,\]]+$", "")
        lines = spark.read.text(path).select(line.alias("line")).where(~F.col("line").rlike(r"^[\s\[\],]*$"))
        broken = F.raise_error(F.lit("a line of a catalogue file is not a JSON record"))
        record = F.from_json("line", RECORD_TEXT_SCHEMA)
        return lines.select(F.when(F.col("line").startswith("{"), record).otherwise(broken).alias("r")).select("r.*")
    records = F.from_json("value", T.ArrayType(RECORD_TEXT_SCHEMA))
    broken = F.raise_error(F.lit("a catalogue file is not a JSON array of records"))
    return spark.read.text(path, wholetext=True).select(F.inline(F.coalesce(records, broken)))
