import numpy as np
import pytest

from jobmart.llm.whitening import largest_eigenpairs, whiten
from jobmart.storage import TableStore

SCHEMA = "vec_id long, embedding array<double>, component string"


def made_up(n, d, seed=3):
    random = np.random.default_rng(seed)
    return np.rint(random.standard_normal((n, d)) @ random.standard_normal((d, d)) * 100).astype(int) + 100_000


def whitened(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    return whiten(df, TableStore.for_job(spark, "test_whitening"), **options).toPandas()


def test_equals_a_dense_decomposition(spark):
    x = made_up(400, 20)
    rows = [(i, [float(v) for v in r], "other") for i, r in enumerate(x)]
    rows += [(900, None, ""), (901, [], ""), (902, [float("nan")] * 20, ""), (903, [None] * 20, ""), (904, [1.0, 2.0], "")]
    got = whitened(spark, rows, components=5).sort_values(["vec_id", "component"])
    assert len(got) == 400 * 5
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    expected = centred @ vectors / np.sqrt(values)
    actual = got.whitened.to_numpy().reshape(-1, 5)
    sign = np.sign(np.sum(expected * actual, axis=0))
    assert abs(actual - expected * sign).max() < 1e-10
    exact = np.sum((len(x) * x - x.sum(axis=0)).astype(object) ** 2, axis=1)
    assert [int(v) for v in got.deviation[::5]] == list(exact)
    assert got.explained[:5].to_numpy() == pytest.approx(values / np.var(x, axis=0).sum(), rel=1e-12)
    assert got.identity_error.max() < 1e-12


def test_repeated_rows_count_and_flat_directions_are_left_out(spark):
    rows = [(1, [0.0, 5.0, 1.0], ""), (1, [0.0, 5.0, 1.0], ""), (None, [4.0, 5.0, 1.0], ""), (3, [8.0, 5.0, 1.0], "")]
    got = whitened(spark, rows)
    assert len(got) == 4 and set(got.component) == {1} and set(got.n) == {4}
    assert sorted(abs(got.whitened)) == pytest.approx([1 / 11**0.5, 3 / 11**0.5, 3 / 11**0.5, 5 / 11**0.5])


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [3.0, 4.0], "")], [(1, [3.0, 4.0], ""), (2, [3.0, 4.0], "")]])
def test_without_variance_there_is_no_row(spark, rows):
    assert len(whitened(spark, rows)) == 0


@pytest.mark.parametrize("spectrum", [np.ones(30), np.r_[np.full(10, 5.0), np.ones(20)], np.r_[3.0, np.zeros(29)], 0.5 ** np.arange(30)])
def test_equal_and_vanishing_eigenvalues(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((30, 30)))
    m = (q * spectrum) @ q.T
    values, vectors = largest_eigenpairs(lambda x: m @ x, 30, 8)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:8], abs=1e-13)
    assert abs(m @ vectors - vectors * values).max() < 1e-13 * 5
    assert abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12


def test_a_search_space_smaller_than_the_matrix():
    q, _ = np.linalg.qr(np.random.default_rng(6).standard_normal((600, 600)))
    spectrum = 1 / np.arange(1, 601)
    m = (q * spectrum) @ q.T
    products = []
    values, _ = largest_eigenpairs(lambda x: products.append(1) or m @ x, 600, 4)
    assert values == pytest.approx(spectrum[:4], rel=1e-12) and len(products) < 80
