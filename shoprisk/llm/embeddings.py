"""Near-duplicate vectors by cosine similarity, through a neighbour graph.

Vectors are dealt to the cells of their nearest centres, each to several, so that close
vectors meet in at least one cell.  A cell, or a block of a crowded one, is small enough to
build a pruned neighbour graph in one task.  The edges that a vector has in different cells
are united, and each cell is then searched for all vectors in range of each of its own, from
vectors that together reach the whole cell.  A pair found in several cells counts in the first one only.  Every link is
verified with the full vectors.  What can be missed is measured twice, and the cells overlap
more if it is too much, until in the end all vectors are compared: before the search on made neighbours of sampled vectors, as a table
may have few links to tell by, and after it on a sample against all vectors.

A task gives back a number per vector and the group that the vector belongs to in the task,
never its pairs.  Exact copies are one vector with a weight.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import link_components
from ..session import shared_dir
from ..sources.readers import table_path
from .batches import limit_batches
from .flatgraph import build, entries, within_range

LEAST_COSINE = 0.9
CELL_VECTORS = 600  # on average, before they overlap
MOST_CENTRES = 4096  # a fixed number bounds what every task holds; beyond it cells are split into blocks
BLOCK_VECTORS = 2048
OVERLAPS = (2, 4, 8, 16)  # cells for each vector: the next number if too many links are missed
LEAST_RECALL = 0.97
SAMPLE = 2000  # vectors compared with all others to measure what is missed

_LOG = logging.getLogger(__name__)


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors of equal length as unit vectors in double precision."""
    rows = np.array([np.asarray(v, float) for v in column])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(embedding, id, copies): each usable vector once, with the smallest id and their number.

    Unusable are null vectors and those that are empty or zero or hold nulls or non-finite numbers.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))


def _centres(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Centres of the cells, by length of vector: sampled vectors, at least one of each length.

    Of sampled vectors that are near copies one is a centre, or else a large family would be
    scattered over many cells.
    """
    count = min(MOST_CENTRES, distinct.count() // CELL_VECTORS)
    some = distinct.orderBy(F.xxhash64("id"), "id").limit(count).select("embedding")
    one = distinct.groupBy(F.size("embedding")).agg(F.min_by("embedding", "id").alias("embedding")).select("embedding")
    rows = some.union(one).toPandas()["embedding"]
    centres = {}
    for n, own in rows.groupby(rows.map(len)):
        vectors = _matrix(own)
        alike, kept = vectors @ vectors.T >= LEAST_COSINE, np.ones(len(vectors), bool)
        for i in range(len(vectors)):
            kept[i + 1:] &= ~(kept[i] & alike[i, i + 1:])
        centres[n] = vectors[kept]
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-(vectors @ centres.T), axis=1, kind="stable")[:, :count]


def _sample(distinct: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of a sample, by length of vector."""
    rows = distinct.orderBy(F.xxhash64("id", F.lit("sample")), "id").limit(SAMPLE).select("id", "embedding").toPandas()
    return {n: (own["id"].to_numpy(), _matrix(own["embedding"])) for n, own in rows.groupby(rows["embedding"].map(len))}


def shared_cells(vectors: np.ndarray, centres: np.ndarray, least: float, overlap: int) -> float:
    """Share of ``vectors`` that have a cell in common with a neighbour just ``least`` alike.

    The neighbours are made by turning each vector towards another one, so that they differ
    in the directions in which the vectors do.
    """
    other = np.roll(vectors, 1, axis=0)
    aside = other - (vectors * other).sum(axis=1, keepdims=True) * vectors
    size = np.linalg.norm(aside, axis=1, keepdims=True)
    turned = least * vectors + np.sqrt(1 - min(least, 1.0) ** 2) * aside / np.maximum(size, 1e-12)
    own, near = _nearest(vectors, centres, overlap), _nearest(turned, centres, overlap)
    return float(np.mean([np.isin(a, b).any() for a, b in zip(own, near)]))


def _in_cells(distinct: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """A row for each of a vector's cells, with all of them in ``cells``, and the cell's blocks."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for n, own in rows.groupby(rows["embedding"].map(len)):
                near = _nearest(_matrix(own["embedding"]), centres[n], overlap)
                yield own.assign(cells=list(np.sort(near, axis=1)), length=n)

    dealt = distinct.mapInPandas(deal, "embedding array<double>, id long, copies long, cells array<int>, length int")
    dealt = dealt.select("*", F.explode("cells").alias("cell")).checkpoint()
    blocks = dealt.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    return dealt.join(blocks, ["length", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))


def _edges(rows: pd.DataFrame) -> pd.DataFrame:
    """The neighbours of each vector of a block."""
    graph, ids = build(_matrix(rows["embedding"])), rows["id"].to_numpy()
    return pd.DataFrame({"id": ids, "near": [ids[own[own >= 0]] for own in graph]})


def _groups(found: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors with a link and the smallest one that each reaches within the task."""
    a, b = np.nonzero(found)
    known, place = np.unique(np.concatenate((ids[a], others[b])), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    root = np.arange(len(known))
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if np.array_equal(before, root):
            break
    return known, known[root]


def _search(least: float, exact: bool):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Count the links from the asking vectors of a block to the held ones."""
        rows = rows.sort_values("id", kind="stable")
        held, asking = rows[rows["held"]], rows[rows["asks"]]
        if held.empty or asking.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        vectors, queries = _matrix(held["embedding"]), _matrix(asking["embedding"])
        ids, own = held["id"].to_numpy(), asking["id"].to_numpy()
        if exact:
            found = queries @ vectors.T >= least
        else:
            near = [np.searchsorted(ids, x[np.isin(x, ids)]) for x in held["near"]]
            graph = np.full((len(ids), max(1, *map(len, near))), -1)
            for i, x in enumerate(near):
                graph[i, :len(x)] = x
            found = within_range(vectors, graph, queries, np.tile(entries(vectors, graph), (len(own), 1)), least)
        found &= own[:, None] != ids
        if np.array_equal(own, ids):
            found |= found.T
        cells, cell = np.stack(held["cells"].to_list()), rows["cell"].iloc[0]
        a, b = np.nonzero(found)
        first = np.zeros(len(a), bool)
        asked = np.stack(asking["cells"].to_list())
        step = (1 << 24) // cells.shape[1] ** 2
        for at in range(0, len(a), step):
            x, y = asked[a[at:at + step]], cells[b[at:at + step]]
            shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
            first[at:at + step] = np.where(shared, x, np.iinfo(np.int32).max).min(axis=1) == cell
        links = np.bincount(a[first], held["copies"].to_numpy()[b[first]], len(own)).astype("int64")
        known, root = _groups(found, own, ids)
        return pd.concat([pd.DataFrame({"id": own, "links": links, "root": own}),
                          pd.DataFrame({"id": known, "links": 0, "root": root})])
    return links


def _find_links(distinct: DataFrame, centres: dict[int, np.ndarray], least: float, overlap: int,
                exact: bool = False) -> DataFrame:
    """(id, links, root) rows: parts of each vector's number of links, and vectors it is linked with.

    ``exact`` compares all vectors of a cell instead of searching its graph.
    """
    members = _in_cells(distinct, centres, overlap).checkpoint()
    none = F.array().cast("array<long>")
    edges = (members.select("id", none.alias("near")).distinct() if exact else members.groupBy("length", "cell", "block").applyInPandas(_edges, "id long, near array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # Every block of a cell is searched for the vectors of every block of it.
    held = members.join(edges, "id").select("*", F.explode(others).alias("for")).select(
        "*", F.lit(True).alias("held"), (F.col("for") == F.col("block")).alias("asks"))
    asking = (members.withColumn("near", none).withColumnRenamed("block", "for")
              .select("*", F.explode(others).alias("block"), F.lit(False).alias("held"), F.lit(True).alias("asks"))
              .where(F.col("for") != F.col("block")))
    return (held.unionByName(asking).groupBy("length", "cell", "block", "for")
            .applyInPandas(_search(least, exact), "id long, links long, root long").checkpoint())


def measured_recall(distinct: DataFrame, found: DataFrame, sample: dict[int, tuple[np.ndarray, np.ndarray]],
                    least: float) -> dict[int, float]:
    """Share of its links, counted against all vectors, that ``found`` has of a sampled vector.

    It is averaged over the vectors with 1 to 7 links, with 8 to 63 and so on (keys 1, 8, ...), so
    that a large family does not hide what is missed of small ones.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, part in rows.groupby(np.arange(len(rows)) // BLOCK_VECTORS):
                for n, own in part.groupby(part["embedding"].map(len)):
                    if n in sample:
                        ids, vectors = sample[n]
                        linked = (vectors @ _matrix(own["embedding"]).T >= least) & (ids[:, None] != own["id"].to_numpy())
                        links = linked @ own["copies"].to_numpy()
                        yield pd.DataFrame({"id": ids[links > 0], "links": links[links > 0]})

    wanted = distinct.mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("wanted"))
    got = found.groupBy("id").agg(F.sum("links").alias("got"))
    size = F.length(F.conv(F.col("wanted").cast("string"), 10, 8)) - 1
    shares = (wanted.join(got, "id", "left").groupBy(size.alias("size"))
              .agg(F.avg(F.least("wanted", F.coalesce("got", F.lit(0))) / F.col("wanted")).alias("share")).collect())
    return {8 ** r["size"]: r["share"] for r in sorted(shares)}


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors of equal length are linked if their cosine, in double precision, is at least
    ``least`` (which has to be above 0).  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the rows that carry
    it.  Vectors that are null, empty or zero or hold nulls or non-finite numbers link with
    nothing.  Rows with equal vectors are linked copies; rows without id are left out.
    """
    shared_dir(vectors.sparkSession)
    limit_batches(vectors.sparkSession)
    vectors = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>"))
    distinct = distinct_vectors(vectors).checkpoint()
    centres, sample = _centres(distinct), _sample(distinct)
    cells = max(map(len, centres.values()), default=1)
    for overlap in OVERLAPS:
        if overlap > OVERLAPS[0] and overlap ** 2 > cells:
            continue  # comparing all vectors takes no more pairs of blocks
        met = min((shared_cells(own, centres[n], least, overlap) for n, (_, own) in sample.items()), default=1.0)
        if met < LEAST_RECALL:
            continue
        found = _find_links(distinct, centres, least, overlap)
        recall = measured_recall(distinct, found, sample, least)
        _LOG.info("%d cells for each vector find these shares of the links, by their number: %s", overlap, recall)
        if min(recall.values(), default=1.0) >= LEAST_RECALL:
            break
    else:
        _LOG.info("comparing all vectors")
        found = _find_links(distinct, {n: own[:1] for n, own in centres.items()}, least, 1, exact=True)
    groups = link_components(found, "id", "root").withColumnRenamed("node", "id")
    known = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    return (vectors.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings."""
    return near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")))
