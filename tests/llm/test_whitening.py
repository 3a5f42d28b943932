import numpy as np
import pytest

from tickerlake.llm.queries import whitened_embeddings
from tickerlake.llm.whitening import principal_components, refine_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def frame(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40)[::-1],
        np.repeat([5, 5 - 1e-9, 1, 0], 10),
        5 - np.arange(30) * 1e-8,
        np.ones(6),
        np.zeros(4),
    ],
)
def test_refined_vectors_are_exact_for_close_eigenvalues(values):
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = refine_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.allclose(got, values, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-14
    assert (np.diff(got) <= 1e-14).all()


def test_components_without_variance_are_left_out():
    values, vectors = principal_components(np.diag([3.0, 0, 2, 0]), 3)
    assert np.allclose(values, [3, 2]) and np.allclose(vectors, np.eye(4)[:, [0, 2]])


def test_query_equals_plain_computation(spark, tmp_path):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 40)) * np.linspace(0.5, 3, 40)
    vectors = [(i, v.tolist()) for i, v in enumerate(data)] + [(7, data[7].tolist()), (None, data[3].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 39 + [None]), (903, [1.0] * 39 + [float("nan")])]
    odd += [(904, [float("-inf")] * 40), (905, [1.0] * 7)]
    frame(spark, vectors + odd).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    covariance = np.cov((x - 1_000_000).T, bias=True)
    values, axes = (a[..., ::-1][..., :32] for a in np.linalg.eigh(covariance))
    want = ((x - 1_000_000) - (sums / n - 1_000_000)) @ axes / np.sqrt(values)
    assert len(rows) == 32 * n
    signs = {}
    for at in (5, 7, n - 1):
        own = sorted((r for r in rows if r.vec_id == vectors[at][0]), key=lambda r: r.component)
        copies = len(own) // 32
        assert [r.component for r in own] == [c for c in range(1, 33) for _ in range(copies)]
        assert {r.deviation for r in own} == {int(((n * x[at] - sums) ** 2).sum())}
        got = np.array([r.whitened for r in own[::copies]])
        assert np.allclose(np.abs(got), np.abs(want[at]), atol=1e-8)
        signs[at] = np.sign(got * want[at])
        assert np.allclose([r.explained for r in own[::copies]], values / np.trace(covariance), rtol=1e-9)
    assert (signs[5] == signs[7]).all()
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


def test_equal_vectors_huge_entries_and_empty_tables(spark):
    same = whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in same] == [([], 0, [])] * 2
    huge = whiten(frame(spark, [(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.0, 0.0])])).collect()
    assert max(r.deviation for r in huge) == 9 * 2**80 + 128**2 and all(np.isfinite(r.whitened).all() for r in huge)
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [(1, None)])).collect() == []
