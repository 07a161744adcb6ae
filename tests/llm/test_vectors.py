"""Whitening and near duplicates of vectors against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from cohortflow.llm import near_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, node string, x string, component string"
ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 6, 1), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
       (904, [float("nan")] * 6, 1), (905, [float("inf")] + [0.0] * 5, 1)]


def _table(spark, folder, rows):
    spark.createDataFrame([(*r, "n", "x", "c") for r in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _plain_whitening(x: np.ndarray):
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    return n, ((x * n - sums) ** 2).sum(axis=1), (x * n - sums) / n @ vectors, values


def test_whitening_matches_an_eigensolver(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 5)) * [9, 5, 2, 1, 0.2]) @ np.linalg.qr(rng.standard_normal((5, 5)))[0]
    # The sixth entry is constant, so one component has no variance.
    vectors = np.column_stack([vectors, np.full(300, 3.0)]).astype(np.float32)
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    rows += [(i + 300, v, None) for i, (_, v, _) in enumerate(rows[:40])] + [(None, rows[0][1], 1), rows[5]] + ODD[:2] + ODD[3:]
    found = whitening.whitened_embeddings(spark, _table(spark, tmp_path, rows)).toPandas()
    used = [r for r in rows if r not in ODD]
    n, deviation, projected, variances = _plain_whitening(np.floor(64 * np.array([r[1] for r in used], float)).astype(int) + 10**6)
    assert len(found) == 5 * len(used) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(5):
        part = found[found["component"] == k + 1]
        assert np.allclose(part["explained"], variances[k] / variances.sum(), rtol=1e-9)
        want = {r[0]: (d, abs(p) / variances[k] ** 0.5) for r, d, p in zip(used, deviation, projected[:, k])}
        for row in part.itertuples():
            distance, size = want[None if np.isnan(row.vec_id) else row.vec_id]
            assert row.deviation == distance and abs(row.whitened) == pytest.approx(size, abs=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 1)] * 3, ODD], ids=["none", "equal", "odd"])
def test_nothing_to_whiten(spark, tmp_path, rows):
    found = whitening.whitened_embeddings(spark, _table(spark, tmp_path, rows))
    assert found.columns[:4] == ["vec_id", "component", "n", "deviation"] and found.count() == 0


def test_deviations_beyond_a_long_are_null():
    mean = whitening.Mean(2**31, (0, 0))
    found = mean.deviation(np.array([[1, 1], [3, 0], [2, -1]]))
    assert found.to_pylist() == [None] * 3
    assert whitening.Mean(2**30, (7, 0)).deviation(np.array([[1, 0], [-1, 1]])).to_pylist() == [
        (2**30 - 7) ** 2, (2**30 + 7) ** 2 + 2**60]


def _plain_links(rows):
    """Links and smallest reachable id of every row, from all pairs."""
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v
              and np.isfinite(v).all() and any(v)]
    links, group = {i: 0 for i in range(len(rows))}, list(range(len(rows)))
    for a in usable:
        for b in usable:
            if a < b and rows[a][2] == rows[b][2] and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    links[a] += 1
                    links[b] += 1
                    old, new = group[b], group[a]
                    group = [new if g == old else g for g in group]
    least = {}
    for i, (key, _, _) in enumerate(rows):
        known = least.get(group[i])
        least[group[i]] = key if known is None else known if key is None else min(key, known)
    return sorted(((key, links[i], least[group[i]], key == least[group[i]]) for i, (key, _, _) in enumerate(rows)), key=str)


def test_near_vectors_match_all_pairs(spark, tmp_path, monkeypatch):
    # Small windows and blocks, so that groups reach over several of each.
    monkeypatch.setattr(near_vectors, "WINDOW", 16)
    monkeypatch.setattr(near_vectors, "BLOCK", 32)
    rng = np.random.default_rng(2)
    rows = []
    for size in (1,) * 60 + (2,) * 20 + (5,) * 6 + (70,):
        middle, label = rng.standard_normal(6), int(rng.integers(3))
        rows += [(None, (middle + 0.16 * rng.standard_normal(6)).astype(np.float32).tolist(), label) for _ in range(size)]
    rows = [(int(i), v, label) for i, (_, v, label) in zip(rng.permutation(len(rows)), rows)]
    rows += [(500, rows[70][1], rows[70][2]), (501, rows[70][1], None), (502, [2 * c for c in rows[70][1]], rows[70][2]),
             (503, rows[70][1][:3], rows[70][2]), (None, rows[150][1], rows[150][2]), rows[3], *ODD]
    found = near_vectors.embedding_duplicates(spark, _table(spark, tmp_path, rows)).collect()
    assert sorted((tuple(r) for r in found), key=str) == _plain_links(rows)


def test_no_vectors_have_no_duplicates(spark, tmp_path):
    assert near_vectors.embedding_duplicates(spark, _table(spark, tmp_path, [])).count() == 0


def test_more_vectors_take_more_passes():
    found = [near_vectors.passes_for(n, 0.93) for n in (0, 10**4, 10**6, 10**9)]
    assert found == sorted(found) and found[0] < found[-1] < 100
