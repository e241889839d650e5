"""Nearest neighbours by inner product, found with a forest of random-projection trees.

Every tree halves space again and again by random planes, down to leaves.  A
query visits leaves of all trees from one shared priority queue: the leaf that
lies deepest on the query's side of its planes comes first, whichever tree it
is in, until the leaves visited hold ``budget`` times the table and as many
rows as asked for, if there are so many.  The rows in those leaves are compared
exactly.

The trees are a few hundred planes, fitted on a bounded sample and sent to
every task; all rows are indexed by them.  Vectors and queries are dealt into
blocks, and every pair of blocks is a task of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, DEPTH = 4, 6
SAMPLE = 8192
BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 16_384, 4096, 256


@dataclass
class Forest:
    """Planes and thresholds by tree, level and node, and how full each leaf is."""

    planes: list[list[np.ndarray]]
    thresholds: list[list[np.ndarray]]
    radius: float
    shares: np.ndarray

    def _points(self, vectors: np.ndarray) -> np.ndarray:
        """One more coordinate gives all rows the same length, so that a large inner product means near."""
        rest = np.sqrt(np.maximum(0, self.radius ** 2 - (vectors ** 2).sum(axis=1)))
        return np.concatenate((vectors, rest[:, None]), axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree."""
        points, found = self._points(vectors), []
        for planes, thresholds in zip(self.planes, self.thresholds):
            node = np.zeros(len(points), dtype=np.int64)
            for plane, threshold in zip(planes, thresholds):
                side = np.take_along_axis(points @ plane.T, node[:, None], axis=1)[:, 0] > threshold[node]
                node = 2 * node + side
            found.append(node)
        return np.stack(found)

    def visits(self, queries: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
        """Which leaves (tree after tree) each query visits within the budget, and the order of all leaves.

        A leaf's priority is the smallest margin by which the query lies on its
        side of a plane.  Sorting by it is the order in which one priority
        queue over all trees would hand the leaves out.
        """
        points = np.concatenate((queries, np.zeros((len(queries), 1))), axis=1)
        trees = []
        for planes, thresholds in zip(self.planes, self.thresholds):
            priority = np.full((len(points), 1), np.inf)
            for plane, threshold in zip(planes, thresholds):
                margin = points @ plane.T - threshold
                priority = np.stack((np.minimum(priority, -margin), np.minimum(priority, margin)), axis=2).reshape(len(points), -1)
            trees.append(priority)
        order = np.argsort(-np.concatenate(trees, axis=1), axis=1, kind="stable")
        seen = np.cumsum(self.shares[order], axis=1) - self.shares[order]
        visited = np.zeros(order.shape, dtype=bool)
        np.put_along_axis(visited, order, seen < budget, axis=1)
        return visited, order


def fit_forest(sample: np.ndarray, seed: int = 7) -> Forest:
    """Random planes that halve the sample at every node."""
    random = np.random.default_rng(seed)
    forest = Forest([], [], float(np.sqrt((sample ** 2).sum(axis=1).max())), np.empty(0))
    points = forest._points(sample)
    for _ in range(TREES):
        node, planes, thresholds = np.zeros(len(points), dtype=np.int64), [], []
        for level in range(DEPTH):
            plane = random.normal(size=(2 ** level, points.shape[1]))
            plane /= np.linalg.norm(plane, axis=1, keepdims=True)
            along = np.take_along_axis(points @ plane.T, node[:, None], axis=1)[:, 0]
            threshold = np.array([np.median(along[node == k]) if (node == k).any() else 0.0 for k in range(2 ** level)])
            node = 2 * node + (along > threshold[node])
            planes.append(plane)
            thresholds.append(threshold)
        forest.planes.append(planes)
        forest.thresholds.append(thresholds)
    return forest


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(forest: Forest, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            count: int, budget: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and inner product of each query's best rows among the leaves it visits."""
    leaves, found = forest.leaves(vectors), []
    rows_of = {tree * 2 ** DEPTH + leaf: np.flatnonzero(leaves[tree] == leaf) for tree in range(TREES) for leaf in np.unique(leaves[tree])}
    for lo in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[lo:lo + QUERIES_AT_ONCE]
        visited, order = forest.visits(some, budget)
        scores = np.full((len(some), len(vectors)), -np.inf)
        for leaf, rows in rows_of.items():
            who = np.flatnonzero(visited[:, leaf])
            if len(who):
                scores[np.ix_(who, rows)] = some[who] @ vectors[rows].T
        own = query_ids[lo:lo + len(some), None] == ids
        scores[own] = -np.inf
        due = np.minimum(count, len(ids) - own.sum(axis=1))
        for one in np.flatnonzero(np.isfinite(scores).sum(axis=1) < due):
            for leaf in order[one][~visited[one, order[one]]]:
                rows = rows_of.get(leaf, [])
                if not len(rows):
                    continue
                scores[one, rows] = vectors[rows] @ some[one]
                scores[one, own[one]] = -np.inf
                if np.isfinite(scores[one]).sum() >= due[one]:
                    break
        k = min(count, len(vectors))
        least = np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k]
        for one, query in enumerate(some):
            # Equal vectors must tie exactly, so all near the last place are summed again in one fixed order.
            slack = 1e-9 * (1 + abs(least[one])) if np.isfinite(least[one]) else 0
            near = np.flatnonzero((scores[one] >= least[one] - slack) & np.isfinite(scores[one]))
            exact = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:count]
            found.append((np.full(len(best), lo + one), near[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(forest, width: int, count: int, budget: float):
    def search(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = rows.column("id").to_numpy(), asked.column("id").to_numpy()
        one, row, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        if len(ids) and len(query_ids):
            one, row, score = nearest(forest.value, ids, _matrix(rows.column("vector"), width), query_ids,
                                      _matrix(asked.column("vector"), width), count, budget)
        return pa.table({"query_id": pa.array(query_ids[one], pa.int64()), "id": pa.array(ids[row], pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return search


def nearest_neighbours(vectors: DataFrame, is_query, id_column: str = "vec_id", vector_column: str = "embedding",
                       count: int = 20, budget: float = 1.5) -> DataFrame:
    """The ``count`` rows with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_column`` and ``score``, ties going
    to the smaller id.  ``budget`` is how many rows a query may look at over all
    ``TREES`` trees, as a multiple of the table; vectors without any structure
    need 1.5 for a recall of about 0.95, clustered ones far less.  A query is not
    its own neighbour.  Rows without id, null or zero vectors, vectors with null
    or non-finite components and vectors of an unusual width take no part; of
    rows with the same id, the one with the smallest vector does.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          is_query.alias("asks")).where("id is not null")
    rows = rows.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    total = rows.agg(F.mode(F.size("vector")).alias("width"), F.count("*").alias("n"), F.count_if("asks").alias("asks")).first()
    width = total.width or 1
    rows = rows.where(F.size("vector") == width)
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()] or [[1.0] * width])
    forest = fit_forest(sample)
    forest.shares = np.concatenate([np.bincount(tree, minlength=2 ** DEPTH) for tree in forest.leaves(sample)]) / len(sample)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)
    blocks, query_blocks = 1 + total.n // BLOCK, 1 + total.asks // QUERY_BLOCK

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = F.xxhash64("id")
    placed = rows.select("id", "vector", F.pmod(own, F.lit(blocks)).alias("block"), every(query_blocks).alias("part"))
    asked = rows.where("asks").select("id", "vector", F.pmod(own, F.lit(query_blocks)).alias("part"), every(blocks).alias("block"))
    keys = [F.col("block").cast("long"), F.col("part").cast("long")]
    found = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _search(shared, width, count, budget), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
