"""A flat neighbour graph over a few thousand unit vectors, built and searched in batches.

Each vector keeps edges to near neighbours that are not better reached through another
neighbour, so that a greedy walk from anywhere gets close to any vector in few steps.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
CANDIDATES = 48
SLACK = 1.2  # how much nearer the other neighbour must be to make an edge superfluous
BEAM = 16


def build(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, a row each, filled up with -1.

    Edges are robust-pruned, then added in the other direction as well, nearest first.
    """
    n = len(vectors)
    if n < 2:
        return np.full((n, 1), -1)
    likeness = (vectors @ vectors.T).astype(np.float32)
    np.fill_diagonal(likeness, -2)
    count = min(CANDIDATES, n - 1)
    near = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)
    apart = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(likeness, near, 1), 0))
    alive, chosen = np.ones((n, count), bool), np.zeros((n, count), bool)
    for k in range(count):
        chosen[:, k] = alive[:, k] & (chosen.sum(axis=1) < DEGREE)
        between = np.sqrt(np.maximum(2 - 2 * likeness[near[:, k, None], near], 0))
        alive &= ~(chosen[:, k, None] & (SLACK * between <= apart))
    source, place = np.nonzero(chosen)
    target = near[source, place]
    pairs = np.unique(np.concatenate((source * n + target, target * n + source)))
    source, target = pairs // n, pairs % n
    order = np.lexsort((-likeness[source, target], source))
    source, target = source[order], target[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    graph = np.full((n, 2 * DEGREE), -1)
    graph[source[rank < 2 * DEGREE], rank[rank < 2 * DEGREE]] = target[rank < 2 * DEGREE]
    return graph


def medoid(vectors: np.ndarray) -> int:
    """The vector nearest to the mean of all."""
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def entries(vectors: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Vectors from which all others can be reached: the medoid, then that of what is still left."""
    starts, reached = [], np.zeros(len(vectors) + 1, bool)
    reached[-1] = True  # for -1, no vector
    while not reached.all():
        left = np.flatnonzero(~reached)
        fresh = left[[medoid(vectors[left])]]
        starts.append(fresh[0])
        while len(fresh):
            reached[fresh] = True
            fresh = np.unique(graph[fresh])
            fresh = fresh[~reached[fresh]]
    return np.array(starts)


def within_range(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, least: float) -> np.ndarray:
    """For each query and vector, whether the search found them at least ``least`` alike.

    ``starts`` has the vectors from which each query's walk begins.  A walk keeps its ``BEAM``
    best vectors and follows their edges until all are used.  Where half of them are in
    range there may be more, and the query is searched again with a wider beam.
    """
    found, open_, beam = np.zeros((len(queries), len(vectors)), bool), np.arange(len(queries)), BEAM
    while len(open_):
        step = max(1, (1 << 20) // max(max(beam, 64) * graph.shape[1], starts.shape[1]))
        for rows in np.split(open_, range(step, len(open_), step)):
            found[rows] |= _walk(vectors, graph, queries[rows], starts[rows], least, beam)
        open_ = open_[(found[open_].sum(axis=1) >= beam / 2) & (beam < len(vectors))]
        beam *= 4
    return found


def _walk(vectors, graph, queries, starts, least, beam):
    n, size = len(queries), len(vectors) + 1  # the last column is for -1, no vector
    found, seen, mark = np.zeros((n, size), bool), np.zeros((n, size), bool), np.zeros((n, size), np.int32)
    kept, score, used = np.full((n, beam), -1), np.full((n, beam), -np.inf), np.zeros((n, beam), bool)
    active, fresh = np.arange(n), starts
    while len(active):
        # Keep each new vector once a row, compare it, and merge it into the row's beam.
        row = active[:, None]
        place = np.broadcast_to(np.arange(fresh.shape[1]), fresh.shape)
        mark[row, fresh] = place
        new = (fresh >= 0) & ~seen[row, fresh] & (mark[row, fresh] == place)
        at, column = np.nonzero(new)
        which = fresh[at, column]
        alike = np.einsum("ij,ij->i", queries[active[at]], vectors[which])
        seen[active[at], which] = True
        found[active[at], which] = alike >= least
        added = np.full(fresh.shape, -np.inf)
        added[at, column] = alike
        all_scores, all_kept = np.hstack((score[active], added)), np.hstack((kept[active], fresh))
        all_used = np.hstack((used[active], np.zeros(fresh.shape, bool)))
        best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        score[active], kept[active], used[active] = (np.take_along_axis(x, best, 1) for x in (all_scores, all_kept, all_used))
        # Follow the edges of the best vectors not used yet.
        waiting = np.where(used[active], -np.inf, score[active])
        go = waiting.max(axis=1) > -np.inf
        active, waiting = active[go], waiting[go]
        width = max(1, beam // 8)
        next_ = np.argpartition(-waiting, width - 1, axis=1)[:, :width]
        usable = np.take_along_axis(waiting, next_, 1) > -np.inf
        used[active[:, None], next_] = True
        fresh = np.where(usable[:, :, None], graph[kept[active[:, None], next_]], -1).reshape(len(active), width * graph.shape[1])
    return found[:, :-1]
