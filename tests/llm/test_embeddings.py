"""Groups of near-duplicate embeddings, compared with all pairs in NumPy."""

import numpy as np
import pytest

from tsfleet.llm import embeddings

COLUMNS = "vec_id long, embedding array<double>, n_links string, label int"


def all_pairs(rows, least):
    """Links and smallest reachable id of every row, from the whole matrix of cosines."""
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    linked = np.zeros((len(rows), len(rows)), bool)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if usable[i] and usable[j] and len(a) == len(b):
                linked[i, j] = np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= least
    ids = [i for i, _ in rows]
    group = list(ids)
    for _ in rows:
        group = [min([g, *(group[j] for j in np.flatnonzero(linked[i]))]) for i, g in enumerate(group)]
    return {i: (int(linked[k].sum() - linked[k, k]), group[k]) for k, i in enumerate(ids)}


@pytest.fixture(params=[(4, 7), (8192, 4096)], ids=["many cells", "one cell"])
def cells(request, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", request.param[0])
    monkeypatch.setattr(embeddings, "MAX_PIVOTS", request.param[1])


def test_links_equal_those_of_all_pairs(spark, cells):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(int(i), (centres[i % 6] + rng.normal(size=5) * 0.3).tolist()) for i in rng.permutation(90)]
    # Made-up odd vectors: copies, other lengths and sizes, and ones that link with nothing.
    odd = [rows[0][1], rows[0][1], [x * 1e200 for x in rows[0][1]], [1.0, 0.0], [2.0, 0.0], None, [], [0.0] * 5, [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [None, 1.0, 0.0, 0.0, 0.0]]
    exact = [[1.0, 0.0, 0.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0, 0.0, 0.0]]
    rows += [(100 + k, v) for k, v in enumerate(odd + exact)]
    made = spark.createDataFrame([(i, v, "x", 1) for i, v in rows] + [(None, rows[0][1], "x", 1)], COLUMNS)
    out = embeddings.near_vectors(made, 0.9)
    assert out.columns == ["vec_id", "embedding", "label", "n_links", "component_id"]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out.collect()}
    assert found.pop(None) == (0, None)
    scaled = [(i, None if v is None else [x / 1e200 for x in v] if i == 102 else v) for i, v in rows]
    assert found == all_pairs(scaled, 0.9)
    assert found[111] == (1, 111) and found[112] == (1, 111)


def test_no_vectors_give_no_rows(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
    unusable = spark.createDataFrame([(1, None, "x", 1)], COLUMNS)
    assert [(r["n_links"], r["component_id"]) for r in embeddings.near_vectors(unusable).collect()] == [(0, 1)]
