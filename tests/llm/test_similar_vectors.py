"""Similar vectors against the comparison of all pairs."""

import numpy as np
import pytest

from slowlink.llm import similar_vectors


def brute_force(vectors):
    """{id: (links, component, kept)} of {id: vector}, by all pairs."""
    def usable(v):
        return (v is not None and None not in v and np.isfinite(v).all() and np.any(v))

    ids = [k for k, v in vectors.items() if usable(v)]
    unit = np.array([np.array(vectors[k]) / np.linalg.norm(vectors[k]) for k in ids])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    links = {k: {ids[j] for j in np.flatnonzero(row)} for k, row in zip(ids, linked, strict=True)}
    out = {}
    for k in vectors:
        seen, todo = {k}, [k]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[k] = len(links.get(k, ())), min(seen), min(seen) == k
    return out


def linked(spark, vectors):
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    rows = similar_vectors.link_similar(df).collect()
    assert len(rows) == len(vectors)
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows}


@pytest.mark.parametrize("dims", [3, 24])
def test_equals_all_pairs(spark, monkeypatch, dims):
    # small leaves and intervals, so that many of them are joined or skipped
    monkeypatch.setattr(similar_vectors, "LEAF_BYTES", 16 * 8 * dims)
    monkeypatch.setattr(similar_vectors, "INTERVAL_LEAVES", 4)
    monkeypatch.setattr(similar_vectors, "TILE_LEAVES", 1)
    chance = np.random.default_rng(dims)
    centres = chance.normal(size=(12, dims))
    data = np.concatenate([chance.normal(size=(300, dims)),
                           centres[chance.integers(0, 12, 300)]
                           + chance.normal(size=(300, dims)) * 0.25,
                           np.repeat(centres[:1], 60, axis=0)]).astype(np.float32)
    vectors = {int(k): v.tolist() for k, v in zip(chance.permutation(len(data)), data, strict=True)}
    vectors |= {1000: None, 1001: [0.0] * dims, 1002: [float("nan")] * dims, 1003: [],
                1004: [None] * dims, 1005: [float("inf")] * dims}
    assert linked(spark, vectors) == brute_force(vectors)


def test_rows_without_id_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (7, [2.0, 0.0, 0.0]), (9, [1.0, 0.0])]
    got = similar_vectors.link_similar(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == [
        (7, 1, 7, True), (9, 1, 7, False), (None, 0, None, None), (None, 0, None, None)]
    assert similar_vectors.link_similar(spark.createDataFrame([], schema)).collect() == []


def test_distant_boxes_are_skipped():
    low = np.arange(8.0)[:, None]
    parts = list(similar_vectors.close_parts((0, 8), (0, 8), low, low + 0.5, 0.6, 1))
    assert sorted((a[0], b[0]) for a, b in parts) == sorted(
        [(k, k) for k in range(8)] + [(k, k + 1) for k in range(7)])
