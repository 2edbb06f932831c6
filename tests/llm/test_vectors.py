"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from locusdepth.llm import vectors


def brute_force(rows: list[tuple], cosine: float) -> list[tuple]:
    """(id, links, component, kept) by comparing every row with every other."""
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    near = [[] for _ in rows]
    for i, (_, v, lab) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows[:i]):
            if lab is not None and lab == other and usable(v) and usable(w) and len(v) == len(w):
                if np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= cosine:
                    near[i].append(j)
                    near[j].append(i)
    out = []
    for i, (name, *_) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((name, len(near[i]), least, name is not None and name == least))
    return sorted(out, key=str)


def made_up_vectors(size: int, seed: int) -> list[tuple]:
    """Invented vectors: noise, chains of near copies, one crowd, exact and scaled copies, and odd rows."""
    rng = np.random.default_rng(seed)
    made = [rng.normal(size=size) for _ in range(150)]
    for spread, many in ((0.08, 120), (0.14, 60), (0.2, 60)):
        start = rng.normal(size=size)
        made += [start + spread * rng.normal(size=size) for _ in range(many)]
    walk = rng.normal(size=size)
    for _ in range(30):
        walk = walk + 0.12 * rng.normal(size=size)
        made.append(walk)
    made += [made[200]] * 5 + [made[3] * 7, made[3] * 1e-30, -made[3]]
    rows = [(i, [float(x) for x in v], i % 2 if i < 300 else 1) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [math.nan] + [1.0] * (size - 1),
           [math.inf] * size, [1.0] * (size + 1), [1.0] * (size + 1)]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(2000, rows[0][1], None), (2001, rows[0][1], None), (None, rows[0][1], 0), (7, rows[9][1], 1), rows[160]]


@pytest.mark.parametrize("size,cell_rows,tile_rows", [(64, 2048, 16384), (64, 20, 30), (6, 20, 50), (3, 4, 25)])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, size, cell_rows, tile_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rows = made_up_vectors(size, seed=size)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, same string")
    got = sorted(map(tuple, vectors.near_vectors(table).collect()), key=str)
    assert got == brute_force(rows, 0.98)


def test_an_empty_table_and_text_ids(spark):
    schema = "name string, v array<float>, kind string"
    assert vectors.near_vectors(spark.createDataFrame([], schema), "name", "v", "kind").collect() == []
    table = spark.createDataFrame([("b", [1.0, 0.0], "k"), ("a", [1.0, 0.01], "k"), ("c", [0.0, 1.0], "k")], schema)
    assert sorted(map(tuple, vectors.near_vectors(table, "name", "v", "kind").collect())) == [
        ("a", 1, "a", True), ("b", 1, "a", False), ("c", 0, "c", True)]
