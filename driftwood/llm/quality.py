"""Quality scores from naive Bayes support vectors.

A text is a set of word and word-pair indicators, hashed to a fixed number of features, and of
a few indicators of its form. Every indicator is scaled by the logarithm of the ratio of its
smoothed counts in good and bad documents; a linear model with hinge loss is fitted on them by
dual coordinate descent, and a logistic curve turns its margin into a score.

Texts without words, null and empty ones included, have only indicators of form. Labels that
are null, or belong to no document, are ignored; if only one class is labelled, every text gets
the share of good labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import doc_texts, map_slices, release_memory, text_bytes
from driftwood.session import ship_package

FEATURE_BITS = 18
SAMPLE_DOCUMENTS = 8_000
SMOOTHING = 1.0
COST = 0.1
EPOCHS = 20


def indicators(text: bytes) -> np.ndarray:
    """The text's features: hashed words, neighbouring pairs, and steps of its form."""
    words = text.lower().split()
    mask = (1 << FEATURE_BITS) - 1
    hashes = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words))
    pairs = (hashes[:-1] * 0x9E3779B1 ^ hashes[1:] * 0x85EBCA77) >> 7
    found = np.unique(np.concatenate([hashes & mask, pairs & mask]))
    n = len(words)
    letters = len(text) - sum(map(text.count, (b" ", b"\n")))
    signs = letters - sum(map(len, text.translate(None, _SIGNS).split()))
    lower = text.translate(None, _CAPITALS)
    form = (
        10 * len(set(words)) // max(n, 1),
        min(letters // max(n, 1), 20),
        min(20 * signs // max(letters, 1), 19),
        10 * (len(text) - len(lower)) // max(letters, 1),
        min(n.bit_length(), 15),
    )
    return np.concatenate([found, (1 << FEATURE_BITS) + 32 * np.arange(len(form)) + np.minimum(form, 31)])


_SIGNS = bytes(set(range(33, 127)) - set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = (1 << FEATURE_BITS) + 32 * 5


@dataclass
class Model:
    """Weights by feature, and the logistic curve from margin to score."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        """Divided by the root of the number of features, so that long texts don't outweigh."""
        return float(self.weights[features].sum() / np.sqrt(max(len(features), 1)))

    def score(self, text: bytes) -> float:
        """Between 0 and 1; higher is likelier good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))


def descend(rows: list[np.ndarray], scaled: list[np.ndarray], signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of the linear model with hinge loss, by dual coordinate descent."""
    weights, duals = np.zeros(FEATURES), np.zeros(len(rows))
    squares = np.array([values @ values for values in scaled])
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        largest = 0.0
        for i in random.permutation(len(rows)):
            if not squares[i]:
                continue
            gradient = signs[i] * (weights[rows[i]] @ scaled[i]) - 1
            dual = min(max(duals[i] - gradient / squares[i], 0.0), costs[i])
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * scaled[i]
                largest = max(largest, abs(dual - duals[i]))
                duals[i] = dual
        if largest < 1e-3 * costs.max():
            break
    return weights


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on the features of labelled texts."""
    share = good.mean() if len(good) else 0.5
    if share in (0.0, 1.0) or not len(good):
        return Model(np.zeros(FEATURES), 0.0, float(np.log((share + 0.01) / (1.01 - share))))

    def train(chosen: np.ndarray) -> np.ndarray:
        counts = [np.full(FEATURES, SMOOTHING) for _ in range(2)]
        for i in chosen:
            counts[int(good[i])][rows[i]] += 1
        ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        signs = np.where(good[chosen], 1.0, -1.0)
        # Both classes weigh the same, however rare one is.
        costs = COST / (2 * np.where(good[chosen], good[chosen].mean(), 1 - good[chosen].mean()))
        scaled = [ratios[rows[i]] / np.sqrt(len(rows[i])) for i in chosen]
        return ratios * descend([rows[i] for i in chosen], scaled, signs, costs)

    # The curve is fitted on margins of documents that the weights haven't seen.
    halves = np.arange(len(rows)) % 2
    margins = np.zeros(len(rows))
    for half in (0, 1):
        part = Model(train(np.flatnonzero(halves == half)), 1.0, 0.0)
        margins[halves != half] = [part.margin(rows[i]) for i in np.flatnonzero(halves != half)]
    slope, offset = curve(margins, good.astype(float))
    return Model(train(np.arange(len(rows))), slope, offset)


def curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light penalty."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (good - p) - 1e-2 * w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from at most `sample` documents labelled 0 or 1, chosen by a hash of their id.

    Tasks turn the sampled texts into features; the driver gets those and fits the model.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col(label) == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def task():
        def step(batch):
            rows = [indicators(text).astype("<i4").tobytes() for text in batch["text"].to_pylist()]
            columns = [batch["doc_id"], pa.array(rows, pa.binary()), batch["good"]]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "features", "good"])

        return step

    labelled = doc_texts(docs).join(F.broadcast(chosen), "doc_id")
    found = map_slices(labelled, "text", "doc_id long, features binary, good boolean", task).toPandas()
    found = found.sort_values(["doc_id", "good"], kind="stable")
    rows = [np.frombuffer(features, dtype="<i4") for features in found["features"]]
    return fit(rows, found["good"].to_numpy(dtype=bool))


def score(model: Broadcast, text: str = "text") -> Column:
    """A column of scores, usable in any projection or filter of a frame with that text column."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        found = texts.map(model.value.score).astype(float)
        release_memory()
        return found

    return scores(text_bytes(text))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id` and `score` of every document."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), score(shared).alias("score"))
