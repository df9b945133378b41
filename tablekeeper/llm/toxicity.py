"""Toxicity: a linear classifier over character n-grams, each scaled by its naive Bayes log-count ratio.

A text's features are the distinct n-grams of its bytes, hashed to a fixed number of places. A feature's value is
the logarithm of how much likelier it is in toxic than in other labelled texts; logistic regression weighs those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper.llm.sampling import held_out, per_group
from tablekeeper.llm.text import LOWER, Texts, map_texts, slices

#: Lengths of the n-grams in bytes, and the number of places they are hashed to (a power of two).
ORDERS = (3, 5, 7)
PLACES_LOG2 = 20
#: Labelled texts of each label that the classifier is fitted on.
SAMPLE_TEXTS = 1500
#: Standard errors by which an n-gram's log-count ratio must differ from 0. With a million places, fewer let chance in.
CERTAIN = 3.5
#: Letters keep their byte; digits, punctuation and white space all read as one space.
READ_AS = np.array([LOWER[b] if b >= 128 or 97 <= LOWER[b] <= 122 else 32 for b in range(256)], dtype=np.uint8)


class Features:
    """Distinct n-gram places of each text, or those of them that ``known`` marks."""

    def __init__(self, known: np.ndarray | None = None):
        self.seen, self.known = np.zeros(1 << PLACES_LOG2, np.int32), known

    def __call__(self, texts: Texts) -> Iterator[np.ndarray]:
        data = READ_AS[texts.data].astype(np.uint64)
        places = []
        for order in ORDERS:
            packed = data[: max(0, len(data) - order + 1)].copy()
            for k in range(1, order):
                packed = (packed << np.uint64(8)) | data[k : k + len(packed)]
            places.append(((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACES_LOG2)).astype(np.int32))
        for low, high in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
            found = np.concatenate([p[low : max(low, high - order + 1)] for p, order in zip(places, ORDERS, strict=True)])
            if self.known is not None:
                found = found[self.known[found]]
            nth = np.arange(len(found), dtype=np.int32)
            self.seen[found] = nth
            yield found[self.seen[found] == nth]


def train(rows: list[np.ndarray], labels: np.ndarray, steps: int = 40, penalty: float = 1e-3) -> np.ndarray:
    """Fit on texts of both labels, which weigh the same.

    Returns three values a place: the log-count ratio times its weight, the ratio's square, and (once) the intercept.
    """
    size = 1 << PLACES_LOG2
    if len(set(labels)) < 2:
        # One label only, or no text: nothing tells texts apart, so every text gets that label's score.
        return np.array([np.zeros(size), np.zeros(size), np.full(size, 4.0 * (2 * labels[0] - 1) if len(labels) else -4.0)], np.float32)
    index, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    toxic = labels[owner] == 1
    with_place = [np.bincount(index[side], minlength=size) for side in (toxic, ~toxic)]
    ratio = np.log((with_place[0] + 0.5) / (labels == 1).sum()) - np.log((with_place[1] + 0.5) / (labels == 0).sum())
    # Other n-grams differ by chance, and there are so many that together they would outweigh those that tell.
    ratio[np.abs(ratio) < CERTAIN * np.sqrt(1 / (with_place[0] + 0.5) + 1 / (with_place[1] + 0.5))] = 0
    known = ratio[index] != 0
    index, owner = index[known], owner[known]
    value = ratio[index]
    value /= np.sqrt(np.bincount(owner, value**2, len(rows)))[owner]
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    w, bias, speed, square = np.ones(size), 0.0, np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(owner, value * w[index], len(rows)) + bias
        error = share * (1 / (1 + np.exp(-score)) - labels)
        slope = np.append(np.bincount(index, value * error[owner], size) + penalty / size * w, error.sum())
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * speed / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return np.array([ratio * w, ratio**2, np.full(size, bias)], np.float32)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> np.ndarray:
    """Fit on a bounded sample of rows whose ``label_col`` is 0 or 1; other labels are left out."""
    rows = labelled.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))

    def one_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, found = Features(), []
        for batch, texts in slices(batches):
            found += zip(batch.column("label").to_pylist(), batch.column("nth").to_pylist(), features(texts), strict=True)
        found.sort(key=lambda x: x[:2])
        model = train([x[2] for x in found], np.array([x[0] for x in found], dtype=int))
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["model"])

    sample = per_group(rows.where(F.col("label").isin(0, 1)), "label", "id", sample_texts)
    model = sample.select("label", "nth", "text").repartition(1).mapInArrow(one_fit, "model binary").first()
    return np.frombuffer(bytes(model["model"]), np.float32).reshape(3, -1) if model else train([], np.zeros(0, int))


def score(docs: DataFrame, model: np.ndarray, text_col: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """Score each text: the columns ``keep``, then ``score`` from 0 to 1, higher for likelier toxic.

    A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weight, square, bias = shared.value
        features = Features(square > 0)

        def predict(_: pa.RecordBatch, texts: Texts) -> list:
            sums = np.array([(weight[x].sum(), square[x].sum()) for x in features(texts)], dtype=float)
            margin = sums[:, 0] / np.sqrt(np.maximum(sums[:, 1], 1e-9)) + bias[0]
            return [1 / (1 + np.exp(-margin.clip(-50, 50)))]

        return predict

    return map_texts(docs, text_col, make, "score double", keep)


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier fitted on labelled documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out() & F.col("toxic").isin(0, 1))
    # The sample is picked among the labels, so that only its texts meet them.
    sample = per_group(labels.select("doc_id", "toxic"), "toxic", "doc_id", SAMPLE_TEXTS).drop("nth")
    model = fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
