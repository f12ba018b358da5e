"""Groups of similar vectors against all pairs compared in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm import vector_duplicates as vd

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, similarity=vd.SIMILARITY):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    good = [(i, np.asarray(v, np.float64), label) for i, v, label in rows if label is not None and v and None not in v]
    good = [(i, v / np.linalg.norm(v), label) for i, v, label in good if np.isfinite(v).all() and v.any()]
    for x, (i, u, a) in enumerate(good):
        for j, v, b in good[:x]:
            if a == b and len(u) == len(v) and u @ v >= similarity:
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (links[i], find(i), find(i) == i) for i in links}


def made_up_vectors(seed: int, dims: int) -> list[tuple]:
    """Groups of copies at many distances, equal copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(30):
        base, spread = rng.normal(size=dims), rng.choice([0, 0.1, 0.28, 0.3])
        for _ in range(rng.choice([1, 3, 20])):
            rows.append(((base + spread * rng.normal(size=dims)) * rng.choice([1e-3, 1, 1e6]), int(rng.integers(3))))
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([0.0] * dims, 1), ([None] + [1.0] * (dims - 1), 1), ([float("nan")] * dims, 2)]
    rows += [([float("inf")] * dims, 2), (rows[0][0], None), (rows[0][0][:5], rows[0][1])]
    ids = rng.permutation(len(rows)).tolist()
    return [(i, v, label) for i, (v, label) in zip(ids, rows)]


@pytest.mark.parametrize(("tile", "dims"), [(vd.TILE, 64), (2000, 64)])
def test_equals_all_pairs(spark, tile, dims):
    rows = made_up_vectors(3, dims)
    got = vd.vector_groups(spark.createDataFrame(rows, SCHEMA), tile=tile).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows)


def test_rounding_errors_stay_within_their_bounds():
    units = vd.unit_rows(np.random.default_rng(1).normal(size=(300, 1500)) ** 5)
    whole, scale, error = vd.quantised(units)
    about = vd.whole_products(whole, whole).astype(float) * scale[:, None] * scale
    assert (np.abs(about - units @ units.T) <= error + error[:, None] * (1 + error) + 1e-5).all()
    exact = units @ units.T
    for similarity in (0.1, 0.3, 0.9):
        found = np.zeros(exact.shape, bool)
        for i, j in vd.linked(units, units, similarity):
            found[i, j] = True
        assert (found == (exact >= similarity)).all()


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 7), (1, [1.0, 0.0], 7), (2, [0.0, 1.0], 7)], SCHEMA)
    rows = rows.selectExpr("*", "1 AS id", "2 AS size", "3 AS links")
    got = sorted(map(tuple, vd.vector_groups(rows).collect()))
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
    assert vd.vector_groups(rows.limit(0)).count() == 0
