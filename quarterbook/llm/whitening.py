"""Whitening of embeddings, fitted on distinct vectors.

Vectors are rounded down to integers and identical ones grouped with their number of copies. The
covariance is a weighted matrix product of centred vectors, made in blocks where they lie and summed
by Spark; each distinct vector is then projected once and its results joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.storage import stored

#: Steps that a component of one is divided into.
SCALE = 256
#: Vectors with more than this share of all rows (so fewer than 1,000 vectors) are joined by broadcast.
FREQUENT = 1e-3
#: Directions with less than this share of the variance are rounding noise and cannot be whitened.
FLAT = 1e-12


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


@dataclass
class Whitening:
    """A fitted transform: vectors (as integers) minus ``mean``, times ``projection``."""

    count: int
    sums: np.ndarray
    projection: np.ndarray  # dimensions x components
    explained: np.ndarray   # each component's share of the variance

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.count


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the vectors ``x``, each counted ``weight`` times; ``count`` is the sum of the weights."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column("x")) - mean
                total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "product"])

    cells = vectors.select("x", "weight").mapInArrow(products, "cell long, product double").groupBy("cell").agg(
        F.sum("product").alias("product")).toPandas()  # dimensions squared
    return cells.sort_values("cell")["product"].to_numpy().reshape(len(mean), len(mean)) / count


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit on distinct vectors: ``x`` (long arrays of one length) and how often each counts, ``weight``."""
    totals = vectors.select(F.posexplode("x").alias("at", "value"), "weight").groupBy("at").agg(
        F.sum(F.col("value") * F.col("weight")).alias("total"), F.sum("weight").alias("count")).toPandas().sort_values("at")
    if totals.empty:
        return Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    count, sums = int(totals["count"].iloc[0]), totals["total"].to_numpy(np.int64)
    spread = covariance(vectors, count, sums / count)
    values, directions = np.linalg.eigh(spread)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > FLAT * np.trace(spread)]
    return Whitening(count, sums, directions[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(spread), 1e-300))


def whitened_vectors(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Each distinct vector's whitened components and its exact squared distance from the mean, times count squared."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                whitened = (x - fitted.mean) @ fitted.projection
                bounds = np.arange(len(x) + 1) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(whitened.ravel())),
                     pa.array((x * x).sum(1)), pa.array(x @ fitted.sums)], names=[*batch.schema.names, "whitened", "square", "product"])

    def exact(number: int) -> Column:
        return F.lit(Decimal(number)).cast("decimal(38,0)")

    projected = vectors.select("x", "copies", "weight").mapInArrow(
        project, "x array<long>, copies long, weight long, whitened array<double>, square long, product long")
    deviation = (exact(fitted.count ** 2) * F.col("square") - exact(2 * fitted.count) * F.col("product")
                 + exact(sum(int(total) ** 2 for total in fitted.sums)))
    return projected.select("x", "copies", "weight", "whitened", deviation.cast("decimal(38,0)").alias("deviation"))


def join_back(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Give every row its vector's results; vectors with many copies are joined where their rows lie."""
    many = rows.count() * FREQUENT
    frequent = F.broadcast(results.filter(F.col("copies") > many))  # fewer than 1 / FREQUENT vectors
    others = rows.join(frequent, "x", "left_anti").join(results.filter(F.col("copies") <= many), "x")
    return rows.join(frequent, "x").unionByName(others)


def whiten_embeddings(embeddings: DataFrame, components: int = 4, by_copies: bool = False) -> DataFrame:
    """Whitened components of every embedding; one row per usable row of ``embeddings`` and component.

    ``embeddings`` has ``embedding`` (an array of numbers). Rows where it is null or empty, or holds
    null, NaN or infinity, are left out; all others must have the same length. Columns: row (the other
    columns, as a struct), component from 1 by falling variance, fitted (the number of vectors fitted
    on), deviation (sum of (fitted * x - sums)^2), whitened, explained and identity_error. Each
    distinct vector counts once in the fit, or as often as it occurs with ``by_copies``. Repeated rows
    and null ids stay. Directions without variance have no rows, so copies of one vector alone give none.
    """
    rows = stored(embeddings.filter(usable(F.col("embedding"))).select(
        F.struct(*(c for c in embeddings.columns if c != "embedding")).alias("row"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x")), "embedding-steps")
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    vectors = stored(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight), "distinct-embeddings")
    fitted = fit_whitening(vectors, components)
    whitened = stored(whitened_vectors(vectors, fitted), "whitened-embeddings")
    kept = len(fitted.explained)
    identity_error = np.abs(covariance(whitened.select(F.col("whitened").alias("x"), "weight"), fitted.count,
                                       np.zeros(kept)) - np.eye(kept)).max() if kept else 0.0
    return join_back(rows, whitened).select("row", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("fitted"), "deviation", "whitened",
        F.get(F.lit(fitted.explained.tolist()).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(float(identity_error)).alias("identity_error"))
