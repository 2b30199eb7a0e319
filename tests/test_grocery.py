"""Customer-spend jobs against their SQL statements, and DBSCAN against a brute-force version."""

from __future__ import annotations

import numpy as np
import pytest

from anomspark.operators import density


def _brute_dbscan(x: np.ndarray, ids: np.ndarray, eps: float, min_samples: int):
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    nb = d2 <= eps * eps
    counts = nb.sum(1)
    core = counts >= min_samples
    comp = {}
    order = np.argsort(ids)
    for start in order:
        if not core[start] or start in comp:
            continue
        stack, members = [start], []
        comp[start] = start
        while stack:
            i = stack.pop()
            members.append(i)
            for j in np.nonzero(nb[i] & core)[0]:
                if j not in comp:
                    comp[j] = start
                    stack.append(j)
    roots = sorted({ids[c] for c in comp.values()})
    number = {r: k for k, r in enumerate(roots)}
    labels = np.full(len(ids), -1)
    for i, c in comp.items():
        labels[i] = number[ids[c]]
    for i in range(len(ids)):
        if not core[i]:
            cl = [labels[j] for j in np.nonzero(nb[i] & core)[0]]
            if cl:
                labels[i] = min(cl)
    kinds = np.where(core, "core", np.where(labels >= 0, "border", "noise"))
    return counts, kinds, labels


def test_dbscan_fixture(spark):
    xs = [0, 1, 2, 3, 6, 9, 10, 11, 12, 20]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(xs)], "id long, x double")
    out = {r.id: r for r in density.dbscan(df, "id", ["x"], 3.0, 4).collect()}
    assert [out[i].label for i in range(10)] == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]
    assert out[4].point_type == "border"


@pytest.mark.parametrize("seed", [1, 2])
def test_dbscan_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    # Clustered blobs, a dense clump, exact duplicates and scattered points.
    x = np.concatenate([rng.normal(0.2, 0.03, (150, 3)), rng.normal(0.7, 0.05, (120, 3)),
                        np.full((25, 3), 0.5), rng.uniform(0, 1, (60, 3)), rng.normal(0.21, 0.001, (80, 3))])
    ids = rng.permutation(len(x)).astype(np.int64) * 3 + 7
    df = spark.createDataFrame([(int(i), *map(float, row)) for i, row in zip(ids, x)], "id long, a double, b double, c double")
    got = {r.id: r for r in density.dbscan(df, "id", ["a", "b", "c"], 0.08, 10).collect()}
    counts, kinds, labels = _brute_dbscan(x, ids, 0.08, 10)
    for i, idv in enumerate(ids):
        r = got[int(idv)]
        assert (r.neighbours, r.point_type, r.label) == (counts[i], kinds[i], labels[i])


def test_dbscan_of_six_features_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(0.3, 0.02, (60, 6)), rng.normal(0.6, 0.04, (60, 6)), rng.uniform(0, 1, (40, 6)),
                        np.linspace(0.3, 0.6, 40)[:, None] * np.ones(6)])
    ids = rng.permutation(len(x)).astype(np.int64)
    names = list("abcdef")
    df = spark.createDataFrame([(int(i), *map(float, row)) for i, row in zip(ids, x)], "id long, " + ", ".join(f"{c} double" for c in names))
    got = {r.id: r for r in density.dbscan(df, "id", names, 0.12, 6).collect()}
    plain = {r.id: r for r in density.dbscan(df, "id", names, 0.12, 6, with_counts=False).collect()}
    counts, kinds, labels = _brute_dbscan(x, ids, 0.12, 6)
    for i, idv in enumerate(ids):
        assert tuple(got[int(idv)])[1:] == (counts[i], kinds[i], labels[i])
        assert tuple(plain[int(idv)])[1:] == (kinds[i], labels[i])
