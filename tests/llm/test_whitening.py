import numpy as np
import pytest

from starmart.llm import whitening


def reference(vectors, components=8):
    """Exact deviations, and whitened values from one eigendecomposition of the whole table."""
    x = np.floor(1024 * np.asarray(vectors, dtype=np.float64)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return ((n * x - total) ** 2).sum(axis=1), centred @ axes / np.sqrt(values), values / (centred ** 2).sum() * n


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_embeddings_match_a_whole_decomposition(spark, request, which):
    table = spark.read.parquet(f"{request.getfixturevalue(which)}/embeddings.parquet").repartition(20)
    rows = sorted(table.select("vec_id", "embedding").collect())
    deviation, whitened, explained = reference([r.embedding for r in rows])
    got = whitening.whitened_vectors(table).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 8 * len(rows) and (got.n == len(rows)).all()
    assert (got.deviation.to_numpy().reshape(-1, 8) == deviation[:, None]).all()
    mine = got.whitened.to_numpy().reshape(-1, 8)
    sign = np.sign((mine * whitened).sum(axis=0))
    assert np.abs(mine - whitened * sign).max() < 1e-8
    assert np.allclose(got.explained.to_numpy()[:8], explained, rtol=1e-10)
    assert got.identity_error.max() < 1e-10


def test_rank_one_updates_with_equal_and_untouched_directions():
    r = np.random.default_rng(4)
    values, vectors, whole = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for k in range(60):
        v = r.normal(size=12) * 10.0 ** r.integers(-6, 6)
        v[r.integers(0, 12, 4 + k % 5)] = 0
        if k % 7 == 0:
            v = np.eye(12)[k % 12] * 3
        whole += np.outer(v, v)
        values, vectors = whitening.rank_one_update(values, vectors, v)
        assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12
        assert np.abs(vectors * values @ vectors.T - whole).max() <= 1e-12 * np.abs(whole).max()


def test_odd_vectors(spark):
    # Made-up vectors: null, empty, too short, with null, NaN and infinite entries, repeated, without an id.
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 0.5]), (1, [1.0, 2.0, 0.5]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None, 2.0]), (6, [nan, 1.0, 1.0]),
            (7, [1.0, -inf, 1.0]), (None, [0.0, 3.0, 0.5]), (8, [2.0, -1.0, 0.5])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows],
                                  "vec_id long, embedding array<float>, component string, vector int").repartition(3)
    got = whitening.whitened_vectors(table).collect()
    # Four vectors in a plane: two components.
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (8, 1), (8, 2)]
    assert {r.n for r in got} == {4}
    for few in (table.limit(0), table.where("vec_id = 1"), table.where("vec_id in (2, 3, 5)")):
        assert whitening.whitened_vectors(few).collect() == []


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[3, 4], [1 << 31, 1 << 31], [1 << 32, 0]])
    assert whitening._square_sums(x).to_pylist() == [25, None, None]
