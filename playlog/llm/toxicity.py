"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic examples are taken as labelled; everything else is unlabelled and
may be toxic too. The classifier minimises the non-negative positive-unlabelled
risk: the share of toxic text (the class prior) corrects what the unlabelled
texts say about the clean class, and the corrected part is kept from falling
below zero, which would be overfitting.

Features are whole words and beginnings of words, so that inflected forms of an
insult count as well. They are looked up by their full 64-bit fingerprint: a
long clean text meets no insult by collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.words import slices, word_fingerprints

BEGINNINGS = (4, 5, 6)
# Bounds of the training sample (documents) and of the model (features).
POSITIVES, UNLABELLED, FEATURES = 6_000, 12_000, 8_192
# A feature of fewer positive documents than this says nothing.
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.4
STEPS, RATE, DECAY = 400, 0.1, 1e-4
_SIEVE_BITS = 20


@dataclass
class ToxicityModel:
    """Sorted feature fingerprints, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and feature numbers of all distinct features met."""
        prints, bounds, _, _ = word_fingerprints(texts, BEGINNINGS)
        sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
        sieve[(self.features >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)] = True
        word, column = np.nonzero(sieve[(prints >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)])
        value = prints[word, column]
        at = np.minimum(np.searchsorted(self.features, value), max(len(self.features) - 1, 0))
        known = self.features[at] == value if len(self.features) else np.zeros(0, dtype=bool)
        text = np.searchsorted(bounds, word[known], side="right") - 1
        pairs = np.unique(text * len(self.features) + at[known])
        return pairs // max(len(self.features), 1), pairs % max(len(self.features), 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = self.found(texts)
        logits = self.bias + np.bincount(text, weights=self.weights[feature], minlength=len(texts))
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -50.0, 50.0)))


def fit_weights(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, n_features: int, prior: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk of a linear model with logistic loss.

    ``rows`` and ``columns`` place the ones of the binary feature matrix;
    ``positive`` tells confirmed toxic rows from unlabelled ones. The bias is
    set last, so that the unlabelled rows' mean score is the class prior."""
    weights = np.zeros(n_features + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    n_positive, n_unlabelled = max(int(positive.sum()), 1), max(int((~positive).sum()), 1)
    for step in range(1, STEPS + 1):
        logits = weights[-1] + np.bincount(rows, weights=weights[columns], minlength=len(positive))
        p = 1.0 / (1.0 + np.exp(-np.clip(logits, -50.0, 50.0)))
        as_clean = np.logaddexp(0.0, logits)
        clean_risk = as_clean[~positive].sum() / n_unlabelled - prior * as_clean[positive].sum() / n_positive
        # Slopes of the loss as toxic (p - 1) and as clean (p).
        clean_slope = np.where(positive, -prior / n_positive, 1.0 / n_unlabelled) * p
        if clean_risk >= 0:
            slope = np.where(positive, prior / n_positive * (p - 1.0), 0.0) + clean_slope
        else:
            slope = -clean_slope
        gradient = np.append(np.bincount(columns, weights=slope[rows], minlength=n_features), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    linear = np.bincount(rows, weights=weights[columns], minlength=len(positive))[~positive]
    low, high = -60.0, 60.0
    for _ in range(60):
        bias = (low + high) / 2
        above = np.mean(1.0 / (1.0 + np.exp(-np.clip(linear + bias, -50.0, 50.0)))) > prior
        low, high = (low, bias) if above else (bias, high)
    return weights[:-1], low


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            prints, bounds, _, _ = word_fingerprints(part.column("text"), BEGINNINGS)
            sets = [np.unique(prints[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            flags = np.repeat(part.column("positive").to_numpy(zero_copy_only=False), [len(s) for s in sets])
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(flags.astype(np.int64))], names=["feature", "positive"])


def train_toxicity(documents: DataFrame, toxic_ids: DataFrame, prior: float, seed: int = 7) -> ToxicityModel:
    """Fit a model on a sample of confirmed toxic and of unlabelled documents.

    ``documents``: ``doc_id, text``, the texts to learn from; ``toxic_ids``:
    ``doc_id`` of the confirmed ones. At most POSITIVES and UNLABELLED
    documents are drawn, in the order of a seeded hash. Without any confirmed
    example every text scores ``prior``.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    confirmed = toxic_ids.select("doc_id").distinct()
    ids = (
        documents.select("doc_id").join(confirmed, "doc_id", "left_semi").orderBy(order, "doc_id").limit(POSITIVES).withColumn("positive", F.lit(True))
    ).unionByName(documents.select("doc_id").orderBy(order, "doc_id").limit(UNLABELLED).withColumn("positive", F.lit(False)))
    sizes = dict(ids.groupBy("positive").count().collect())
    sample = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "positive")

    seen = sample.mapInArrow(_distinct_features, "feature long, positive long").groupBy("feature").agg(
        F.sum("positive").alias("toxic"), F.count("*").alias("n")
    )
    # Keep features whose presence alone makes a text about as likely toxic as
    # not, those that most examples speak for first.
    share = prior * F.col("toxic") * (sizes.get(False, 0) / sizes.get(True, 1)) / (F.col("n") - F.col("toxic") + 1)
    chosen = (
        seen.where((F.col("toxic") >= LEAST_DOCUMENTS) & (share >= LEAST_SHARE))
        .select("feature", (F.least(share, F.lit(1.0)) * F.sqrt("toxic")).alias("lift"))
        .orderBy(F.desc("lift"), "feature")
        .limit(FEATURES)
        .select("feature")
        .toPandas()["feature"]
        .to_numpy(dtype=np.int64)
    )
    model = ToxicityModel(np.sort(chosen.view(np.uint64)), np.zeros(len(chosen)), float(np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))))
    if not len(chosen):
        return model

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, feature = model.found(part.column("text"))
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([lists, part.column("positive")], names=["features", "positive"])

    table = sample.mapInArrow(matrix, "features array<int>, positive boolean").toArrow()
    lists = table.column("features").combine_chunks()
    positive = table.column("positive").to_numpy().astype(bool)
    rows = np.repeat(np.arange(len(positive)), np.diff(lists.offsets.to_numpy()))
    columns = lists.flatten().to_numpy()
    # The order in which rows arrive must not change the model.
    order_of = np.lexsort((columns, rows))
    model.weights, model.bias = fit_weights(rows[order_of], columns[order_of], positive, len(chosen), prior)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    A null or empty text scores what a text without any feature does. Rows are
    scored one by one: repeated rows stay, other columns are dropped."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = pa.array(model.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")
