"""Links and groups of vectors against all pairs."""

import numpy as np
import pytest

from shoprisk.llm import embeddings, flatgraph
from shoprisk.llm.embeddings import embedding_groups, near_duplicate_vectors


def plain(rows, least=0.9):
    """(vec_id, n_links, component) by comparing all pairs."""
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or []], float)
        return v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v in rows]
    by_length = {}
    for i, u in enumerate(units):
        if u is not None:
            by_length.setdefault(len(u), []).append(i)
    linked = np.zeros((len(rows), len(rows)), bool)
    for own in by_length.values():
        x = np.stack([units[i] for i in own])
        linked[np.ix_(own, own)] = x @ x.T >= least
    np.fill_diagonal(linked, False)
    root = np.array([i for i, _ in rows])
    while True:
        new = np.minimum(root, np.where(linked, root, np.iinfo(int).max).min(axis=1))
        if (new == root).all():
            return sorted(zip([i for i, _ in rows], linked.sum(axis=1).tolist(), root.tolist()))
        root = new


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_stored_vectors_equal_all_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_groups(spark, root).collect())
    assert got == plain(rows)


def test_families_in_split_cells_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)
    rng = np.random.default_rng(5)
    family = rng.normal(size=(1, 16)) + rng.normal(size=(250, 16)) * 0.1
    rows = [(1000 - i, v.tolist()) for i, v in enumerate([*family, *family[:30] * 1e100, *rng.normal(size=(200, 16))])]
    rows += [(2000 + i, rows[3][1]) for i in range(40)]
    rows += [(1, None), (2, []), (3, [0.0] * 16), (4, [None] + [1.0] * 15), (5, [float("nan")] * 16), (6, [float("inf")] * 16),
             (7, [1.0, 0.0]), (8, [1.0, 0.1]), (9, [1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    got, want = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}, plain(rows)
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i, _, _ in want) >= 0.97 * sum(n for _, n, _ in want)
    assert all(got[i].n_links <= n and got[i].component_id == c and got[i].kept == (i == c) for i, n, c in want)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_a_large_family_does_not_hide_missed_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    rng = np.random.default_rng(8)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    family = np.repeat(unit(rng.normal(size=(1, 64)) + rng.normal(size=(20, 64)) * 0.1), 100, axis=0)
    ones, aside = unit(rng.normal(size=(400, 64))), rng.normal(size=(400, 64))
    aside = unit(aside - (aside * ones).sum(axis=1, keepdims=True) * ones)
    twins = 0.91 * ones + np.sqrt(1 - 0.91 ** 2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate([*family, *ones, *twins])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("vec_id >= 2000 and n_links = 1").count() >= 0.97 * 800


def test_walks_reach_families_without_edges_between_them():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(12, 64)), 100, axis=0) + rng.normal(size=(1200, 64)) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = flatgraph.build(vectors)
    starts = np.tile(flatgraph.entries(vectors, graph), (len(vectors), 1))
    want = vectors @ vectors.T >= 0.9
    assert flatgraph.within_range(vectors, graph, vectors, starts, 0.9)[want].mean() >= 0.99


def test_all_vectors_are_compared_if_cells_miss_too_much(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "measured_recall", lambda *_: {1: 0.5})
    monkeypatch.setattr(embeddings, "OVERLAPS", (1,))
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(150, 3)))]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == plain(rows)
