"""Whitened components against a dense eigensolver, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bracketry.llm.spectrum import count_above, largest, three_diagonals
from bracketry.llm.whitening import SHIFT, whiten

SCHEMA = "vec_id long, embedding array<float>, vector string, n string"


def spectra() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(4)
    wide = rng.standard_normal((90, 200))
    flat = rng.standard_normal((40, 6))
    return {"one": np.array([[2.0]]), "wide": wide @ wide.T, "flat": flat @ flat.T,
            "falling": np.diag(2.0 ** -np.arange(50.0)), "equal": np.eye(40),
            "cluster": np.diag([*[1.0] * 25, *np.arange(1, 30) / 100]), "zero": np.zeros((5, 5))}


@pytest.mark.parametrize("name", spectra())
def test_largest_eigenvalues(name):
    matrix = spectra()[name]
    want = np.linalg.eigvalsh(matrix)[::-1][:32]
    want = want[want > 1e-11 * max(want[0], 1e-9)]
    values, vectors = largest(matrix, 32)
    assert len(values) == len(want)
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13 * max([*want, 1]))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max([*want, 1]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-6)


def test_counts_follow_the_pivots():
    matrix = spectra()["wide"]
    values = np.linalg.eigvalsh(matrix)
    diagonals = three_diagonals(matrix)
    for shift in (values[:-1] + values[1:]) / 2:
        assert count_above(diagonals, shift) == (values > shift).sum()


def test_whitened_vectors_match_a_dense_version(spark):
    rng = np.random.default_rng(9)
    good = [list(map(float, v)) for v in (rng.standard_normal((300, 40)) * rng.uniform(.1, 1, 40)
                                          + rng.standard_normal(40)).astype(np.float32)]
    good += [good[0]] * 150  # one vector holds a third of all rows
    odd = [None, [], [1.0] * 39, [None, *good[0][1:]], [math.nan, *good[0][1:]],
           [*good[0][1:], -math.inf], [1e30, *good[0][1:]]]
    rows = [(k, v, "x", "x") for k, v in enumerate(good + odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("vec_id").toPandas()
    assert found["vec_id"].tolist() == list(range(len(good)))

    x = np.floor(64 * np.array(good)).astype(np.int64) + SHIFT
    n, total = len(x), x.sum(axis=0)
    assert found["deviation"].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    white, want = np.vstack(found["whitened"]), centred @ vectors / np.sqrt(values)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found["explained"][0], values / np.var(x, axis=0).sum(), rtol=1e-10)
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {n}


@pytest.mark.parametrize("vectors, width", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0),
                                            ([[1.0, 2.0], [2.0, 2.0], [4.0, 2.0]], 1)])
def test_components_without_variance_are_left_out(spark, vectors, width):
    rows = [(k, v, "x", "x") for k, v in enumerate(vectors)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == sum(v is not None for v in vectors)
    assert all(len(r.whitened) == len(r.explained) == width for r in found)
