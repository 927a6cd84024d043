"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are split on a bounded sample; then every row is put into one leaf of
each tree.  A query walks all trees at once: one priority queue holds the
branches of the whole forest, ordered by how far the query is on their side of
the hyperplanes passed so far, and the best leaves are searched.  Their number is
the one that finds a given share of the sample's true neighbours.  Leaves and the queries that visit them meet in one task, which scores every row of the
leaf exactly and keeps the nearest.

Copies of a vector would crowd one leaf.  Only the ``k + 1`` smallest ids of equal
vectors can be among the ``k`` nearest of any query, so the others are not indexed,
and equal queries are searched once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir


class Forest:
    """Trees as arrays: node i of a tree has a hyperplane and two children; negative children are leaves."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int):
        rng = np.random.default_rng(seed)
        self.planes: list[np.ndarray] = []
        self.children: list[tuple[int, int]] = []
        self.leaves = 0
        self.roots = [self._grow(sample, leaf, rng) for _ in range(trees)]
        self.normals = np.array(self.planes or np.zeros((1, sample.shape[1])), np.float32)
        self.planes = []

    def _grow(self, points: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        if len(points) > leaf:
            for _ in range(5):
                a, b = points[rng.choice(len(points), 2, replace=False)]
                right = points @ (a - b) > 0
                if 0.05 < right.mean() < 0.95:
                    node = len(self.planes)
                    self.planes.append((a - b) / np.linalg.norm(a - b))
                    self.children.append((0, 0))
                    self.children[node] = (self._grow(points[~right], leaf, rng), self._grow(points[right], leaf, rng))
                    return node
        self.leaves += 1
        return -self.leaves

    def own_leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree."""
        out = np.empty((len(points), len(self.roots)), np.int32)
        children = np.array(self.children or [(0, 0)])
        for tree, root in enumerate(self.roots):
            at, inner = np.full(len(points), root), np.arange(len(points) if root >= 0 else 0)
            while len(inner):  # one level down, with one plane for each point
                side = np.einsum("ij,ij->i", points[inner], self.normals[at[inner]]) > 0
                at[inner] = children[at[inner], side.astype(np.int8)]
                inner = inner[at[inner] >= 0]
            out[:, tree] = -at
        return out

    def best_leaves(self, point: np.ndarray, leaves: int) -> list[int]:
        """Leaves of all trees that the point is nearest to."""
        margins, children = (self.normals @ point).tolist(), self.children
        queue, found = [(-np.inf, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(found) < leaves:
            reach, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node)
                continue
            left, right = children[node]
            heapq.heappush(queue, (max(reach, margins[node]), left))
            heapq.heappush(queue, (max(reach, -margins[node]), right))
        return found

    def leaves_for(self, points: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
        """How many leaves to search so that ``recall`` of the k nearest among ``points`` are found."""
        if len(points) < 2:
            return len(self.roots)
        own, place, needed = self.own_leaves(points), np.empty(self.leaves + 1), []
        for query in range(min(queries, len(points))):
            near = points @ points[query]
            near[query] = -np.inf
            order = self.best_leaves(points[query], self.leaves)
            place[order] = np.arange(1, len(order) + 1)
            needed += place[own[np.argsort(-near)[:min(k, len(points) - 1)]]].min(axis=1).tolist()
        return int(np.quantile(needed, recall, method="higher"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_vectors(embeddings: DataFrame, every: int = 50, k: int = 5, trees: int = 10, recall: float = 0.96,
                    leaf_rows: int = 400, sample: int = 100_000, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by cosine in double precision.

    Queries are the rows whose vec_id is divisible by ``every``; all rows but the
    query's own are candidates.  Returns query_id, rank from 1, vec_id and score;
    equal scores rank by vec_id.  Vectors that are NULL or zero, hold NULL, NaN or an
    infinity, lack an id, or have another length than most take no part.
    Repeated rows count once.  The trees and the number of leaves to search, for
    an expected ``recall``, are fit on ``sample`` rows at most, picked by hash.
    Leaves hold about ``leaf_rows`` rows as long as there are no more than
    ``leaf_rows * sample / 2`` vectors; beyond, they grow unless ``sample`` does.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    number = embeddings.schema["embedding"].dataType.elementType.simpleString()
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.col("embedding").alias("v")).where("vec_id IS NOT NULL AND v IS NOT NULL").where(sound)
    shape = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], schema)
    size, total = shape
    rows = rows.where(F.size("v") == size).dropDuplicates(["vec_id", "v"])
    copies = Window.partitionBy("v").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    picked = _matrix(indexed.orderBy(F.xxhash64("vec_id")).limit(sample).select("v").toArrow().column(0), size)
    picked /= np.linalg.norm(picked, axis=1, keepdims=True)
    grown = Forest(picked, trees, max(2, leaf_rows * len(picked) // total), seed)
    leaves = grown.leaves_for(picked, k, recall)
    forest = spark.sparkContext.broadcast(grown)
    queries = rows.where(F.col("vec_id") % every == 0).withColumn("query", F.xxhash64("v"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.value.own_leaves(_matrix(batch.column(1), size))
            at = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), *(c.take(at) for c in batch.columns)], names=["leaf", "vec_id", "v"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), size)
            found = [forest.value.best_leaves(point, leaves) for point in points / np.linalg.norm(points, axis=1, keepdims=True)]
            for start in range(0, len(found), 500):
                part = found[start:start + 500]
                at = pa.array(np.repeat(np.arange(start, start + len(part)), [len(each) for each in part]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part).astype(np.int32)), *(c.take(at) for c in batch.columns)],
                                                 names=["leaf", "query", "v"])

    def score(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asking) and len(held):
            points, ids = _matrix(held.column("v"), size), held.column("vec_id").to_numpy()
            norms = np.linalg.norm(points, axis=1)
            for name, query in zip(asking.column("query").to_numpy(), _matrix(asking.column("v"), size)):
                rough = points @ query / norms
                floor = np.partition(rough, -(k + 1))[-(k + 1)] if len(rough) > k + 1 else -np.inf
                near = np.flatnonzero(rough >= floor - 1e-9 * abs(floor)) if np.isfinite(floor) else np.arange(len(ids))
                # Summed row by row, equal vectors score exactly alike.
                exact = (points[near] * query).sum(axis=1) / (np.sqrt((points[near] ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum()))
                best = np.lexsort((ids[near], -exact))[:k + 1]
                out.append((np.full(len(best), name), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, names=["query", "vec_id", "score"])

    stored = indexed.mapInArrow(place, f"leaf int, vec_id long, v array<{number}>")
    asked = queries.select("query", "v").dropDuplicates(["query"]).mapInArrow(visit, f"leaf int, query long, v array<{number}>")
    scored = asked.groupBy("leaf").cogroup(stored.groupBy("leaf")).applyInArrow(score, "query long, vec_id long, score double").distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    kept = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    own = Window.partitionBy("query_id").orderBy("place")
    return (queries.select(F.col("vec_id").alias("query_id"), "query").join(kept, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
