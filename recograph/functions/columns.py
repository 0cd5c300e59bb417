"""Scalar column functions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation, and all of them give the same answer whether
ANSI mode is on or off.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rating buckets (inclusive lower bounds) and their labels, best first.
RATING_BUCKETS = [(8.0, "Excelente"), (7.0, "Muito Bom"), (6.0, "Bom")]
RATING_DEFAULT = "Aceitável"

# Text that counts as a number.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Influence buckets (strict lower bounds on the PageRank score) and labels.
INFLUENCE_BUCKETS = [(1.5, "Muito Alta"), (1.0, "Alta"), (0.5, "Média")]
INFLUENCE_DEFAULT = "Baixa"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: str | Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``c`` from ``source`` to ``target`` without ever failing.

    Values that do not convert or overflow become NULL, and so does text that
    is no decimal number, such as ``"12d"`` or ``"NaN"``.  Decimal text going to
    an integer type is truncated toward zero (``"12.7"`` gives 12), which a
    plain string-to-int ``try_cast`` would reject.
    """
    c = _col(c)
    if source == target:
        return c
    if isinstance(target, T.ArrayType):
        src_elem = source.elementType if isinstance(source, T.ArrayType) else T.StringType()
        return F.transform(c, lambda x: safe_cast(x, src_elem, target.elementType))
    if isinstance(target, T.StructType):
        src_fields = {f.name: f.dataType for f in source.fields} if isinstance(source, T.StructType) else {}
        return F.when(
            c.isNotNull(),
            F.struct(*[
                safe_cast(c.getField(f.name), src_fields.get(f.name, T.StringType()), f.dataType).alias(f.name)
                for f in target.fields
            ]),
        )
    if isinstance(target, T.NumericType) and isinstance(source, T.StringType):
        c = F.when(c.rlike(DECIMAL_NUMBER), c)
    if isinstance(target, (T.IntegerType, T.LongType, T.ShortType)) and isinstance(source, T.StringType):
        name = target.simpleString()
        return F.coalesce(c.try_cast(name), c.try_cast("double").try_cast(name))
    return c.try_cast(target.simpleString())


def avg_play_time(lo: str | Column = "minplaytime", hi: str | Column = "maxplaytime") -> Column:
    """Midpoint of the play-time range as a double; NULL if either end is NULL."""
    return (_col(lo).cast("double") + _col(hi).cast("double")) / F.lit(2.0)


def player_range(lo: str | Column = "minplayers", hi: str | Column = "maxplayers") -> Column:
    """``"2-4"``; NULL ends are skipped (``"4"``, or ``""`` when both are NULL)."""
    return F.concat_ws("-", _col(lo).cast("string"), _col(hi).cast("string"))


def recommendation_count(lst: str | Column = "fans_liked") -> Column:
    """Length of the list counting repeats and NULL elements; -1 for a NULL list."""
    lst = _col(lst)
    return F.when(lst.isNull(), F.lit(-1)).otherwise(F.size(lst)).cast("int")


def rating_category(rating: str | Column = "rating_value") -> Column:
    """Inclusive rating buckets; NULL falls into the lowest bucket."""
    rating = _col(rating)
    expr = None
    for bound, label in RATING_BUCKETS:
        cond = rating >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RATING_DEFAULT))


def influence_label(score: str | Column = "pageRankScore") -> Column:
    """Strict buckets on the unrounded PageRank score."""
    score = _col(score)
    expr = None
    for bound, label in INFLUENCE_BUCKETS:
        cond = score > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(INFLUENCE_DEFAULT))


def truncate_title(title: str | Column, length: int = 55) -> Column:
    """First ``length`` code points of a title, white space kept; NULL stays NULL."""
    return F.substring(_col(title), 1, length)


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, white-space runs collapsed to one space and trimmed, case folded.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    pandas UDF.  Callers apply it to distinct names after aggregation, where the
    input is small.
    """

    def norm(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).split()).casefold()

    return names.map(norm)
