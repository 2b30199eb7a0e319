"""Vector links against all pairs, with copies, scaled copies and unusable vectors."""

from __future__ import annotations

import numpy as np

from anomspark.llm.vector_links import linked_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 16))
    x[100:160] = x[0] + 0.03 * rng.standard_normal((60, 16))
    x[200:220] = x[1]
    x[220] = 3 * x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    schema = "vec_id long, embedding array<double>, id int, weight int"
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], schema)
    got = {r["vec_id"]: r for r in linked_vectors(df, rows_per_cell=20).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(600)
    for _ in range(20):
        label = np.array([label[near[i]].min() for i in range(600)])
    assert [got[i]["n_links"] for i in range(600)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(600)] == label.tolist()
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))
    assert linked_vectors(df.where("false")).count() == 0


def test_tiny_and_crowded_vectors_are_linked(spark):
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.standard_normal((50, 8)) * 1e-200, rng.standard_normal((1, 8)) + 0.05 * rng.standard_normal((2600, 8))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in linked_vectors(df, rows_per_cell=400).collect()}
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(got.values()) >= 0.999 * want.sum() and all(got[i] <= n for i, n in enumerate(want.tolist()))


def test_links_are_found_where_vectors_vary_unevenly(spark):
    rng = np.random.default_rng(6)
    spread = 1 / np.arange(1, 129)
    rng.shuffle(spread)
    x, away = rng.standard_normal((2, 3000, 128)) * spread
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.concatenate([x, 0.951 * x + np.sqrt(1 - 0.951 ** 2) * away])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = sum(r["n_links"] for r in linked_vectors(df, rows_per_cell=10).collect())
    assert found >= 0.999 * ((x @ x.T >= 0.95).sum() - len(x))
