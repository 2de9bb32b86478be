"""Bounded samples of labelled documents for fitting classifiers, and the held-out rule."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: crc32 of its id modulo 3 is 1. A null id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` documents of each class (1 and 0) that are not held out, with ``label``.

    The sample is the same in every run: ids are taken in the order of their hashes. Of repeated
    labels the largest counts; rows without an id or label are passed over.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy(
        "doc_id").agg(F.max(label).cast("int").alias(label))
    chosen = [known.filter(F.col(label) == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    ids = chosen[0].unionByName(chosen[1])  # 2 * most rows at most
    return documents.drop(label).join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None, penalty: float = 1e-3,
                 steps: int = 30) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.ones(len(x)) if weights is None else weights
    ridge = np.full(x.shape[1], penalty * max(w.sum(), 1))
    ridge[-1] = 1e-6
    out = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ out)
        slope = x.T @ (w * (targets - p)) - ridge * out
        curve = (x * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(curve, slope)
        out += change * min(1.0, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return out
