import numpy as np
import pytest

from kerbside.llm.whitening import whitened_embeddings

COLUMNS = {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}


def run(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS x", "1 AS component", "'y' AS task")
    df.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path))
    assert dict(got.dtypes) == COLUMNS
    return got


def compare(got, rows):
    """With the eigenvectors of the covariance, worked out in one place."""
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64) for i, v in rows}
    points = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(points), points.sum(0)
    centred = points - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components.T[::-1]
    found = {(r.vec_id, r.component): r for r in got.collect()}
    known = min(4, int((values > 1e-9 * values[0]).sum()))
    assert set(found) == {(i, c + 1) for i in x for c in range(known)}
    for c in range(known):
        want = {i: (v - sums / n) @ components[c] / np.sqrt(values[c]) for i, v in x.items()}
        sign = np.sign(sum(want[i] * found[i, c + 1].whitened for i in x))
        for i, v in x.items():
            r = found[i, c + 1]
            assert r.whitened == pytest.approx(sign * want[i], abs=1e-7)
            assert r.n == n and r.deviation == ((n * v - sums) ** 2).sum()
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_same_as_eigenvectors(spark, tmp_path):
    random = np.random.default_rng(3)
    turn = random.standard_normal((12, 12))
    rows = [(i, (random.standard_normal(12) * 0.6 ** np.arange(12) @ turn + 5).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(90)]
    odd = [(2000, None), (2001, [None] * 12), (2002, [float("nan")] * 12), (2003, [float("inf")] + [0.0] * 11), (2004, []), (2005, [1.0] * 3)]
    compare(run(spark, tmp_path, rows + odd), rows)


def test_fewer_directions_than_dimensions(spark, tmp_path):
    rows = [(i, [0.5, i / 8, i / 4, (i % 3) / 2, 0.0, 0.0]) for i in range(30)]
    compare(run(spark, tmp_path, rows), rows)


def test_nothing_to_whiten(spark, tmp_path):
    assert run(spark, tmp_path / "none", [(1, None)]).count() == 0
    assert run(spark, tmp_path / "same", [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])]).count() == 0
