"""Scoring texts batch by batch, and drawing the bounded samples that models are fitted on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved

SEED = 42


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_ids(docs: DataFrame, id_column: str, ids: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``wanted``; null matches null.

    ``ids`` holds all ids of ``docs`` and ``wanted`` some of them, each in its
    only column, whose type counts.  A filter that keeps most documents looks for the few that go
    instead: their ids are often small enough to broadcast, and then no text
    is shuffled.
    """
    own = unused(docs, "_own_id")
    ids, wanted = ids.toDF("_id").distinct(), saved(wanted.toDF(own).distinct(), "wanted-ids")
    others = saved(ids.join(wanted, F.col("_id").eqNullSafe(F.col(own)), "left_anti").toDF(own), "other-ids")
    same = F.col(id_column).cast(ids.schema[0].dataType).eqNullSafe(F.col(own))
    if others.count() < wanted.count():
        return docs.join(others, same, "left_anti")
    return docs.join(wanted, same, "left_semi")


def with_text_result(docs: DataFrame, text_column: str, name: str, kind: str, compute: Callable[[list[str]], pa.Array]) -> DataFrame:
    """``docs`` with a column ``name`` of the type ``kind`` that ``compute`` makes from a list of texts.

    Null texts are passed as empty strings.  All other columns stay as they are.
    """
    at, names = docs.columns.index(text_column), [*docs.columns, name]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Parts of up to 1000 texts or about 4 MB, whatever the batch holds.
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                end = min(start + 1000, max(start + 1, int(np.searchsorted(ends, done + (1 << 22), "right"))))
                part = batch.slice(start, end - start)
                texts = [t or "" for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, compute(texts)], names)
                start = end

    fields = docs.limit(0).withColumn(name, F.lit(None).cast(kind)).schema
    return docs.mapInArrow(added, fields)


def sampled_texts(
    docs: DataFrame, labels: DataFrame | None, most: int, id_column: str, text_column: str, label: Column | None = None
) -> DataFrame:
    """Texts of at most ``most`` documents: those whose hashed ids are least, so the choice is random but fixed.

    With ``labels``, only documents whose label rows (columns ``id`` and
    ``label``) all fulfil ``label``.  Ids are chosen first, so that texts are
    read for the chosen ones only; the chosen ids are at most ``most``.
    """
    turn = F.xxhash64(F.lit(SEED), F.col("id"))
    ids = docs.select(F.col(id_column).alias("id")).where("id is not null")
    if labels is not None:
        ids = ids.join(labels.groupBy("id").agg(F.min(label.cast("int")).alias("_fits")).where("_fits = 1").select("id"), "id")
    ids = ids.distinct().orderBy(turn, "id").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(ids), "id").select("id", "text")
