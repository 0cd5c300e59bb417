"""The corpus pipeline: from raw documents to sharded training data, stage by stage.

Each stage reads what the one before it kept, and is written to the shared
work folder before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recograph.llm import decontaminate, mixing, quality, queries, sharding, simhash
from recograph.llm.frames import saved, table
from recograph.llm.samples import unused, with_ids


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels that aren't held out."""
    labels = quality.training_labels(table(spark, folder, "labels"), "quality", ~queries.held_out(5, 0))
    model, name = quality.fit_quality(docs, labels), unused(docs, "score")
    return quality.with_quality(docs, model, name).where(F.col(name) >= queries.ACCEPTED).drop(name)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.first_of_each_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_passages(docs, table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mixture: nine tenths of all words, each document once at most."""
    chosen = mixing.mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS, share=0.9, epochs=1)
    return with_ids(docs, "doc_id", docs.select("doc_id"), chosen.select("id"))


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the shard they belong to."""
    return sharding.with_shards(docs, shards=8, name=unused(docs, "shard"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("target mixture", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
