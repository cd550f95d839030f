"""Whitened vectors against a covariance from exact fractions, on made-up rows."""

from fractions import Fraction

import numpy as np
import pytest

from skyledger.llm.whitening import whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string"


def exact_covariance(rows):
    n, means = len(rows), [Fraction(sum(column), len(rows)) for column in zip(*rows)]
    centred = [[x - mean for x, mean in zip(row, means)] for row in rows]
    size = range(len(means))
    return np.array([[float(sum(row[i] * row[j] for row in centred) / n) for j in size] for i in size]), means


def test_whitened_vectors_have_unit_covariance(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((90, 5)) @ rng.standard_normal((5, 5)) * 40 + 3e4).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:3]])
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    rows = [(i, row, "kept apart") for i, row in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[5].tolist(), None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    used = {i: row for i, row, _ in rows if i is None or i < len(vectors)}
    numbers = {i: [int(np.floor(64 * float(x))) + 1_000_000 for x in row] for i, row in used.items()}
    covariance, means = exact_covariance(list(numbers.values()))
    values = np.linalg.eigvalsh(covariance)[::-1]
    got = whitened_components(spark, str(tmp_path)).collect()
    assert len(got) == len(used) * 5
    n = len(used)
    found = {i: np.zeros(5) for i in used}
    for row in got:
        found[row.vec_id][row.component - 1] = row.whitened
        assert row.n == n and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.deviation == sum((n * x - n * mean) ** 2 for x, mean in zip(numbers[row.vec_id], means))
    white = np.array([found[i] for i in used])
    assert np.allclose(white.T @ white / n, np.eye(5), atol=1e-9)
    centred = np.array([[float(x - mean) for x, mean in zip(numbers[i], means)] for i in used])
    directions = np.linalg.lstsq(centred, white, rcond=None)[0] * np.sqrt(values)
    assert np.allclose(directions.T @ directions, np.eye(5), atol=1e-9)
    assert np.allclose(covariance @ directions, directions * values, rtol=1e-7, atol=1e-7 * values[0])


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), float(2 * i), 7.0], None) for i in range(9)] + [(50, [1.0, 2.0], None), (51, [5e11, 2.0], None)]
    found = {row.vec_id: row for row in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [len(found[i].whitened) for i in (0, 8, 50, 51)] == [1, 1, 1, 1] and found[0].n == 9 and found[50].n == 2
    assert abs(found[50].whitened[0]) == pytest.approx(1)
    same = whiten(spark.createDataFrame([(1, [2.0, 3.0], None)] * 4, SCHEMA)).collect()
    assert [(row.whitened, row.deviation) for row in same] == [([], 0)] * 4
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
