"""Whitening and code compression of embeddings, against plain versions on small made-up vectors."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.llm import vector_codes, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, x string, row int"


def odd_embeddings(spark, size, seed=5, dimensions=8):
    """Random vectors in clusters, with copies, nulls and values that are no numbers."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions)) * 0.3
    vectors = (centres[rng.integers(0, 5, size)] + rng.normal(size=(size, dimensions)) * 0.1).astype(np.float32).tolist()
    vectors[size // 3:2 * size // 3] = [vectors[0]] * (2 * size // 3 - size // 3)
    rows = [(k, None if k % 7 == 0 else k % 3, vector, "clash", k) for k, vector in enumerate(vectors)]
    bad = [None, [], [None] * dimensions, [math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1)]
    rows += [(size + k, 1, vector, None, None) for k, vector in enumerate(bad)] + rows[:2]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), vectors + vectors[:2]


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_matches_a_direct_decomposition(spark, by_copies):
    table, vectors = odd_embeddings(spark, 300)
    got = whitening.whiten_embeddings(table, by_copies=by_copies).collect()
    steps = [tuple(math.floor(256 * c) for c in vector) for vector in vectors]
    counted = np.array(steps if by_copies else list(set(steps)))
    n, sums = len(counted), counted.sum(0)
    values, directions = np.linalg.eigh(np.cov(counted.T, bias=True))
    assert len(got) == 4 * len(vectors)
    assert Counter(row.row.vec_id for row in got) == Counter({k: 4 for k in range(300)}) + Counter({0: 4, 1: 4})
    signs = {}
    for row in got:
        x = np.array(steps[row.row.vec_id])
        expected = (x - sums / n) @ directions[:, -row.component] / math.sqrt(values[-row.component])
        sign = signs.setdefault(row.component, np.sign(expected * row.whitened))
        assert row.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert row.fitted == n and int(row.deviation) == ((n * x - sums) ** 2).sum()
        assert row.explained == pytest.approx(values[-row.component] / values.sum())
        assert row.identity_error < 1e-9


def test_whitening_without_variance_or_rows_is_empty(spark):
    one = spark.createDataFrame([(1, 0, [0.5, 0.25], "a", 1)] * 3, SCHEMA)
    assert whitening.whiten_embeddings(one).count() == 0
    assert whitening.whiten_embeddings(one.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry, in order of the ids."""
    x = np.array([[math.floor(1024 * c) for c in vector] for _, vector in rows]).reshape(len(rows), parts, -1)
    books = x[sorted(range(len(rows)), key=lambda k: (rows[k][0], x[k].ravel().tolist()))[:entries]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((x[:, :, None] - books[None]) ** 2).sum(3)
        best = distances.argmin(2)
        if turn < rounds:
            for part in range(parts):
                for entry in set(best[:, part]):
                    books[part, entry] = x[best[:, part] == entry, part].sum(0) // (best[:, part] == entry).sum()
    return best, distances.min(2).sum(1), books


@pytest.mark.parametrize("size, entries, scale", [(700, 256, 1), (5, 256, 1), (400, 16, 90_000)])
def test_codes_match_a_full_comparison(spark, size, entries, scale):
    table, vectors = odd_embeddings(spark, size)
    vectors = [(np.float32(scale) * np.array(vector, np.float32)).tolist() for vector in vectors]
    table = table.withColumn("embedding", F.transform("embedding", lambda c: c * F.lit(scale).cast("float")))
    coded, books = vector_codes.compress_embeddings(table, entries=entries)
    best, errors, expected = plain_codes(list(zip([*range(size), 0, 1], vectors)), 4, entries, 4)
    assert (books == expected).all()
    got = coded.collect()
    assert sorted(row.row.vec_id for row in got) == sorted([*range(size), 0, 1])
    for row in got:
        assert bytes.fromhex(row.code) == bytes(best[row.row.vec_id].tolist())
        assert row.error == errors[row.row.vec_id] and row.row.x in ("clash", None)


def test_codes_of_no_rows(spark):
    coded, books = vector_codes.compress_embeddings(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_nearby_points_follow_each_other_on_the_curve():
    square = np.array([(x, y) for x in range(16) for y in range(16)])
    walk = square[vector_codes.hilbert_order(square * 4369)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
