"""Nearest vectors against distances to all vectors, on vectors made up for the tests."""

import numpy as np
import pytest

from chairlift.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def vectors():
    """Clusters, more copies than neighbours sought, unusable vectors and some of another length."""
    rng = np.random.default_rng(4)
    made = rng.normal(size=(20, 24))[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 24)) * rng.uniform(0.1, 1, (1500, 1))
    made[100:160] = made[100]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(2000 + 50 * i, v) for i, v in enumerate(odd)]
    return rows + [(3000 + k, [float(k), 1.0]) for k in range(4)] + [rows[7], (None, rows[8][1])]


def usable(row):
    return row[0] is not None and row[1] and all(x is not None and np.isfinite(x) for x in row[1]) and any(row[1])


@pytest.mark.parametrize("root", [4, 1])
def test_most_true_neighbours_are_found(spark, root):
    rows = vectors()
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(root)
    found = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    good = {i: np.array(v) for i, v in filter(usable, rows)}
    hits = sought = 0
    assert set(found) == {i for i in good if i % 50 == 0}
    for query, own in found.items():
        gaps = {i: float(np.sqrt(((v - good[query]) ** 2).sum())) for i, v in good.items() if i != query and len(v) == len(good[query])}
        nearest = sorted(gaps, key=lambda i: (gaps[i], i))[:10]
        assert [r for r, *_ in own] == list(range(1, len(nearest) + 1))
        assert all(score == pytest.approx(gaps[i], abs=1e-12) for _, i, score in own)
        assert [(s, i) for _, i, s in own] == sorted((s, i) for _, i, s in own)
        hits, sought = hits + len({i for _, i, _ in own} & set(nearest)), sought + len(nearest)
    assert hits >= 0.95 * sought
    assert [i for _, i, _ in found[100]] == list(range(101, 111)) and len(found[3000]) == 3


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_vectors(none, none).count() == 0
