"""Links between vectors against all pairs; every vector is made up."""

from __future__ import annotations

import numpy as np
import pytest

from vintner.llm import near_vectors
from vintner.llm.near_vectors import least_collisions, link_near_vectors, plan_sweeps

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, cell int"


def made_up_vectors(seed: int, n: int, dims: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    while len(rows) < n:
        centre, label = rng.standard_normal(dims), int(rng.integers(0, 3))
        # Lone vectors, pairs near the threshold, and crowds of near copies.
        for _ in range(int(rng.choice([1, 2, 3, 40], p=[0.6, 0.25, 0.1, 0.05]))):
            vector = centre + rng.standard_normal(dims) * rng.choice([0, 0.05, 0.1, 0.14])
            rows.append((len(rows) * 3, (vector * rng.uniform(0.1, 9)).astype(np.float32).tolist(), label, "x", 1))
    return rows


def all_pairs(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    ids = [r[0] for r in rows]
    unit = np.array([r[1] for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in rows:
        new = np.array([min(root[i], root[linked[i]].min(initial=i)) for i in range(len(rows))])
        if (new == root).all():
            break
        root = new
    return {ids[i]: (int(linked[i].sum()), ids[root[i]]) for i in range(len(rows))}


@pytest.mark.parametrize("cell_rows", [1024, 64, 8])
def test_links_are_those_of_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rows = made_up_vectors(cell_rows, 600, 24)
    assert plan_sweeps(200, 0.98)[0] == (0 if cell_rows > 8 else 5)
    got = link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == all_pairs(rows, 0.98)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_unusable_and_repeated_vectors(spark):
    one = [1.0, 2.0, 3.0]
    rows = [
        (1, None, 0), (2, [], 0), (3, [0.0, 0.0, 0.0], 0), (4, [1.0, None, 3.0], 0), (5, [1.0, float("nan"), 3.0], 0),
        (6, [float("inf"), 2.0, 3.0], 0), (7, one, None), (None, one, 0), (8, [1.0, 2.0], 0), (9, one, 1),
        (10, one, 0), (11, one, 0), (12, [2.0, 4.0, 6.0], 0), (12, [2.0, 4.0, 6.0], 0),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in link_near_vectors(table).collect())
    alone = [(0, 0, None), *((i, 0, i) for i in range(1, 10))]
    assert got == [*alone, (10, 2, 10), (11, 2, 10), (12, 2, 10), (12, 2, 10)]
    assert link_near_vectors(table.limit(0)).count() == 0


def test_plans_keep_the_chance_of_a_miss():
    for n in (10, 10_000, 10**7, 10**10):
        cuts, sweeps = plan_sweeps(n, 0.98)
        assert n / 2**cuts < 20 * near_vectors.CELL_ROWS
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** cuts) ** sweeps <= near_vectors.MISS
    rng = np.random.default_rng(1)
    near = np.abs(rng.standard_normal((200_000, near_vectors.PROJECTIONS))) <= near_vectors.WINDOW
    assert (near.sum(axis=1) < least_collisions()).mean() < 1e-4
