"""Reading the catalogue tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recograph.operators.catalog import flatten_catalog
from recograph.operators.graph import Graph, build_graph, persisted_graph
from recograph.sources.catalog import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested catalogue records (``game_records``)."""
    return read_table(spark, data_dir, "game_records")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat fourteen-column catalogue."""
    return flatten_catalog(records(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change messages (``game_feed``)."""
    return read_table(spark, data_dir, "game_feed")


def taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical tag names (``type_catalog``)."""
    return read_table(spark, data_dir, "type_catalog")


def graph(spark: SparkSession, data_dir: str) -> Graph:
    """The recommendation graph of the catalogue, placeholders included."""
    return build_graph(catalog(spark, data_dir))


def stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The same graph, built once and checkpointed, for queries that read it several times."""
    return persisted_graph(catalog(spark, data_dir))
