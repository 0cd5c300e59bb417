"""A quality classifier learned from trusted good texts and unlabelled web text.

Bad text comes in more forms than anyone can label, so the model sees only
positives and an unlabelled mixture.  If a share p of the mixture is good, the
risk on bad texts equals the risk of calling the mixture bad less p times the
risk of calling good texts bad.  On a finite sample that difference can fall
below zero, which a true risk can't; where it does, training steps back (the
non-negative estimator of Kiryo et al., 2017).  The model is a logistic
regression on measures of style, such as shares of symbols, capitals and
repeated words, so it works in any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved
from recograph.llm.samples import sampled_texts, with_text_result

#: Bytes by kind: each group's share of a text is a measure.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"\"'()-", b"|", b"#$%&*@^~+=_", b"<>[]{}\\/`", bytes(range(128, 256))]
_KIND_OF = np.zeros((256, len(_KINDS)))
for _i, _kind in enumerate(_KINDS):
    _KIND_OF[list(_kind), _i] = 1


def measures(text: str) -> list[float]:
    """Style of a whole text: shares of kinds of characters and words; all 0 for a text without words."""
    data = text.encode()
    words = data.lower().split()
    if not words:
        return [0.0] * (len(_KINDS) + 8)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF / len(data)
    n, lines = len(words), text.split("\n")
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(1 for w in words if not w[-1:].isalnum() and w[-1] < 128 and w[-1:] not in b".,;:?)'\"")
    return [
        *shares.tolist(), repeats / n, marked / n, len(set(words)) / n, len(set(lines)) / len(lines),
        (len(data) - n) / n / 20, min(n, 20) / 20, np.log1p(n) / 10, sum(len(w) == 1 for w in words) / n,
    ]


def inputs(texts: list[str]) -> np.ndarray:
    """The model's inputs: each measure as it is, and stretched so that small shares count too."""
    x = np.array([measures(t) for t in texts]).reshape(len(texts), len(_KINDS) + 8)
    return np.hstack([x, np.sqrt(x), np.minimum(1, 20 * x)])


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the inputs' standard scores."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        x = np.clip((inputs(texts) - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def _standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(x), 1)), np.clip((x - mean) / scale, -8, 8)])


def fit_positive_unlabelled(
    good: np.ndarray, over_mixed: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray], prior: float, rounds: int = 20, decay: float = 0.1
) -> QualityModel:
    """Minimise the non-negative risk of ``good`` inputs and of an unlabelled mixture; ``prior`` is the share of good texts in it.

    ``over_mixed`` gives the sum, over all inputs of the mixture, of what a
    function makes from a block of them.  With the logistic loss the risk is
    convex, so a few Newton steps find its minimum.  A step after which the
    estimated risk on bad texts is negative is halved until it isn't.
    """
    n, *moments = np.split(over_mixed(lambda x: np.r_[len(x), x.sum(axis=0), (x**2).sum(axis=0)]), [1, 1 + good.shape[1]])
    mean = moments[0] / n
    scale = np.sqrt(np.maximum(0, moments[1] / n - mean**2)) + 1e-3
    good, size = _standard(good, mean, scale), good.shape[1] + 1

    def mixed_terms(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss of calling the mixture bad, with its slope and curvature."""

        def terms(x: np.ndarray) -> np.ndarray:
            x = _standard(x, mean, scale)
            z = x @ weights
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            return np.r_[np.logaddexp(0, z).sum(), p @ x, ((x * (p * (1 - p))[:, None]).T @ x).ravel()]

        total = over_mixed(terms) / n
        return total[0], total[1 : 1 + size], total[1 + size :].reshape(size, size)

    weights, step = np.zeros(size), np.zeros(size)
    for _ in range(rounds):
        loss, slope, curve = mixed_terms(weights + step)
        if loss < prior * np.logaddexp(0, good @ (weights + step)).mean():
            step /= 2
            continue
        weights = weights + step
        slope = slope - prior * good.mean(axis=0) + decay * weights
        step = -np.linalg.solve(curve + decay * np.eye(size), slope)
        step *= min(1, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(mean, scale, weights)


def summed(measured: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows' ``inputs`` of what ``of`` makes from blocks of them, added up in Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float))
        if not np.isscalar(total):
            yield pa.record_batch([pa.array([total])], ["sums"])

    sums = measured.select("inputs").mapInArrow(partial, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    return np.array([r["value"] for r in sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_good: int = 10_000, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Learn from documents that ``labels`` (``id``, ``label`` 0 or 1) marks 1, and from all documents as unlabelled ones.

    At most ``most_good`` trusted texts are used, drawn evenly.  The class
    prior is the share of label 1.  Without a trusted text the model gives
    every text 0.5.
    """
    prior = labels.agg(F.avg(F.col("label").cast("double"))).first()[0]
    trusted = with_text_result(sampled_texts(docs, labels, most_good, id_column, text_column, F.col("label") == 1), "text", "inputs", "array<float>", _arrays)
    good = np.array([r[0] for r in trusted.select("inputs").collect()])
    if not len(good):
        n = inputs([""]).shape[1]
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(n + 1))
    texts = docs.select(F.col(text_column).alias("text"))
    measured = saved(with_text_result(texts, "text", "inputs", "array<float>", _arrays).select("inputs"), "style-measures")
    return fit_positive_unlabelled(good, lambda of: summed(measured, of), prior)


def _arrays(texts: list[str]) -> pa.Array:
    return pa.array(list(inputs(texts).astype(np.float32)), pa.list_(pa.float32()))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score", text_column: str = "text") -> DataFrame:
    """``docs`` with the probability that each text is good, from 0 to 1; null texts count as empty."""
    return with_text_result(docs, text_column, name, "double", lambda texts: pa.array(model.score(texts), pa.float64()))


def training_labels(labels: DataFrame, label_column: str, usable: Column, id_column: str = "doc_id") -> DataFrame:
    """The rows of a label table that may be learned from, as ``id`` and ``label``; nulls are left out."""
    rows = labels.where(usable).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull())
