"""Links between vectors against a full comparison, on vectors made up here."""

from __future__ import annotations

import numpy as np
from gridledger.llm import near_vectors


def groups_of(linked: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a link table."""
    root = np.arange(len(linked))
    while True:
        low = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, low)
        if (new == root).all():
            return root
        root = new


def rows_of(spark, vectors, kind="float"):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)],
                                 f"vec_id long, embedding array<{kind}>, node string")


def check(spark, vectors, kind="float"):
    usable = [v is not None and len(v) > 0 and None not in list(v) and bool(np.isfinite(np.array(v, float)).all()) and any(v) for v in vectors]
    linked = np.zeros((len(vectors), len(vectors)), bool)
    exact = [np.array(v, np.float32 if kind == "float" else float).astype(float) if ok else None for v, ok in zip(vectors, usable, strict=True)]
    for i, a in enumerate(exact):
        for j, b in enumerate(exact):
            if i != j and a is not None and b is not None and len(a) == len(b):
                linked[i, j] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    root = groups_of(linked)
    found = sorted(near_vectors.link_vectors(rows_of(spark, vectors, kind)).collect())
    assert [tuple(r) for r in found] == [(i, int(linked[i].sum()), int(root[i]), root[i] == i) for i in range(len(vectors))]
    return linked


def test_links_equal_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    near = [centres[i % 12] + rng.standard_normal(16) * 0.22 for i in range(150)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [-0.0] * 15 + [1.0], [0.0] * 15 + [1.0], [1.0, 0.0], [2.0, 0.0], [3.0]]
    copies = [near[0]] * 5 + [3 * near[1]]
    assert check(spark, near + odd + copies).sum() > 100


def test_double_vectors_of_any_length(spark):
    vectors = [[1e300, 1e300], [1e-300, 1e-300], [1e300, -1e300], [0.1, 0.1]]
    found = sorted(near_vectors.link_vectors(rows_of(spark, vectors, "double")).collect())
    assert [(r.n_links, r.component_id) for r in found] == [(2, 0), (2, 0), (0, 2), (2, 0)]


def test_many_cells_and_split_cells_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    one = rng.standard_normal(24)
    vectors = [one + rng.standard_normal(24) * 0.15 for _ in range(120)] + list(rng.standard_normal((120, 24)))
    monkeypatch.setattr(near_vectors, "TILE", 16)
    monkeypatch.setattr(near_vectors, "MISSED", 1e-7)
    assert near_vectors.layout(240, 24, 0.95)[0] > 5
    assert check(spark, vectors).sum() > 1000


def test_rounding_errors_never_hide_a_link():
    rng = np.random.default_rng(3)
    rows = near_vectors.pd.DataFrame({"node": range(400), "copies": 1, "earlier": b"", "vector": [
        v.tobytes() for v in rng.standard_normal((8, 6)).repeat(50, 0) + rng.standard_normal((400, 6)) * 0.2]})
    tile = near_vectors.Tile(rows, "<f8")
    found = {(i, j) for one, other in near_vectors.similar(tile, tile, 0.95) for i, j in zip(one.tolist(), other.tolist(), strict=True)}
    cosine = tile.units @ tile.units.T
    assert found == {(i, j) for i in range(400) for j in range(i + 1, 400) if cosine[i, j] >= 0.95}


def test_empty_table_and_missing_keys(spark):
    assert near_vectors.link_vectors(rows_of(spark, []).limit(0)).collect() == []
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (7, [1.0, 0.01]), (None, None), (7, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = sorted(near_vectors.link_vectors(rows).collect(), key=str)
    assert [tuple(r) for r in found] == [(7, 0, 7, True), (7, 1, 7, True), (None, 0, None, True), (None, 1, 7, False)]
