"""Splitting a corpus into shards of equal size, keeping equal texts together.

Longest-processing-time scheduling: the largest item goes first, and each item
goes to the shard with the least load so far, which a heap yields.  Scheduling
every group of equal texts one by one would need all of them in one place.
Only groups that hold a noticeable part of the corpus are items of their own;
there can be no more of them than their share allows.  All other groups are
hashed into a fixed number of bundles, and each bundle is one item.  The
schedule is thus as short for a large corpus as for a small one, and shards
differ by about one bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved, slots, utf8
from recograph.llm.samples import unused


def schedule(items: list[tuple[tuple[str, int], int]], shards: int) -> dict[tuple[str, int], int]:
    """Assign (item, size) pairs to shards: largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _placed(rows: DataFrame, shards: int, bundles: int) -> DataFrame:
    """The schedule for ``rows`` (``group`` and ``size``): shard by group, or by bundle where the group is null."""
    spark = rows.sparkSession
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles >= F.lit(total)  # so at most `bundles` groups are large
    own = groups.where(large).select("group", "size").collect()
    shared = groups.where(~large).groupBy(F.pmod("group", F.lit(bundles)).alias("bundle")).agg(F.sum("size").alias("size")).collect()
    items = [(("group", r["group"]), r["size"]) for r in own] + [(("bundle", r["bundle"]), r["size"]) for r in shared]
    rows = [(key if kind == "group" else None, key if kind == "bundle" else None, shard) for (kind, key), shard in schedule(items, shards).items()]
    return spark.createDataFrame(rows, "_own long, _bundle long, _shard int")


def _with_shard(docs: DataFrame, group: Column, placed: DataFrame, bundles: int, name: str) -> DataFrame:
    """Look up each row's shard; the schedule has two entries per bundle at most, so it can be broadcast."""
    key, own, own_shard, bundle, bundle_shard = (unused(docs, c) for c in ("_group", "_own", "_own_shard", "_bundle", "_bundle_shard"))
    owns = placed.where("_own is not null").select(F.col("_own").alias(own), F.col("_shard").alias(own_shard))
    shared = placed.where("_bundle is not null").select(F.col("_bundle").alias(bundle), F.col("_shard").alias(bundle_shard))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return (
        docs.withColumn(key, group)
        .join(F.broadcast(owns), F.col(key) == F.col(own), "left")
        .join(F.broadcast(shared), F.pmod(key, F.lit(bundles)) == F.col(bundle), "left")
        .select(*columns, F.coalesce(own_shard, bundle_shard).alias(name))
    )


def _sizes(docs: DataFrame, text_column: str) -> tuple[Column, Column]:
    """A document's group of equal texts, and its size."""
    text = utf8(F.col(text_column))
    return F.xxhash64(text), (F.octet_length(text) + F.lit(1)).cast("long")  # a collision only keeps two groups together


def with_shards(docs: DataFrame, shards: int = 8, name: str = "shard", text_column: str = "text", bundles: int = 16384) -> DataFrame:
    """``docs`` with the shard of each, so that shards have near equal bytes and equal texts stay together."""
    group, size = _sizes(docs, text_column)
    placed = _placed(docs.select(group.alias("group"), size.alias("size")), shards, bundles)
    return _with_shard(docs, group, placed, bundles, name)


def assign_shards(
    docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text", bundles: int = 16384
) -> DataFrame:
    """One row per document: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 1, and shards get near equal
    sums of it.  ``slot`` numbers the documents of a shard from 0 in id order.
    Null texts count as empty and as equal to each other and to empty texts;
    repeated rows and null ids get slots of their own.  If one group of equal
    texts exceeds a fair shard, it has a shard to itself, as far as that goes.
    """
    group, size = _sizes(docs, text_column)
    rows = saved(docs.select(
        F.col(id_column).alias("id"), size.alias("size"), F.crc32(utf8(F.col(text_column))).alias("text_crc32"), group.alias("group")
    ), "sizes")
    rows = _with_shard(rows, F.col("group"), _placed(rows, shards, bundles), bundles, "shard").drop("group")
    return slots(rows, "shard", ["id", "size", "text_crc32"], "slot")
