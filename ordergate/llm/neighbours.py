"""Nearest neighbours through a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random projection.  A query
walks all trees through one priority queue: it always opens the branch that lies nearest to
it, in whichever tree, until the leaves it has reached hold enough vectors.  Those
candidates are then ranked by their exact distance.  How many are enough is measured: a few
queries are also answered by brute force, and the budget is set so that leaves hold the
wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.llm.storage import stored


@dataclass
class Forest:
    """directions: tree x level x dimension; cuts: tree x node, root at 1, children at 2n, 2n + 1."""

    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
        """Cut at the medians of a sample; all nodes of a level share one direction."""
        directions = np.random.default_rng(seed).standard_normal((trees, depth, sample.shape[1]))
        cuts = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), int)
            for level in range(depth):
                places = sample @ directions[tree, level]
                medians = pd.Series(places).groupby(nodes).median()
                cuts[tree, medians.index] = medians
                nodes = 2 * nodes + (places > cuts[tree, nodes])
        return cls(directions, cuts)

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def projections(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nd,tld->ntl", vectors, self.directions, optimize=True)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        places = self.projections(vectors)
        nodes = np.ones(places.shape[:2], int)
        for level in range(self.depth):
            nodes = 2 * nodes + (places[:, :, level] > self.cuts[np.arange(len(self.cuts)), nodes])
        return nodes - (1 << self.depth)

    def walk(self, places: np.ndarray) -> Iterator[tuple[int, int]]:
        """(tree, leaf) from the nearest on, for a query's projections (tree x level)."""
        queue = [(0.0, tree, 0, 1) for tree in range(len(places))]
        cuts, places = self.cuts, places.tolist()
        while queue:
            distance, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = places[tree][level] - cuts[tree, node]
                right = margin > 0
                heapq.heappush(queue, (max(distance, abs(margin)), tree, level + 1, 2 * node + (not right)))
                node, level = 2 * node + right, level + 1
            yield tree, node - (1 << self.depth)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that can take part, with double components.

    Vectors that are null, zero or hold null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return typed.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> pa.Table:
    """For each query its ``count`` nearest rows by exact distance, ties to smaller ids."""
    found = []
    for query, query_id in zip(queries, query_ids, strict=True):
        distances = np.sqrt(((rows - query) ** 2).sum(axis=1))
        best = np.lexsort((ids, distances))[:count]
        found.append((np.full(len(best), query_id), ids[best], distances[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table(dict(zip(["query", "vec_id", "score"], columns, strict=True)))


FOUND = "query long, vec_id long, score double"
ANSWERS = "query_id long, rank int, vec_id long, score double"


def _budget(index: DataFrame, queries: np.ndarray, forest: Forest, sizes: np.ndarray, count: int, recall: float) -> int:
    """How many vectors reached leaves must hold for the wanted recall of true neighbours.

    The queries are compared with every row; each is one pass over its partition.
    """
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def scan(batches):
        for batch in batches:
            near = _nearest(shared.value, np.arange(len(shared.value)), _matrix(batch["embedding"]), batch["vec_id"].to_numpy(), count)
            yield from near.to_batches()

    best = Window.partitionBy("query").orderBy("score", "vec_id")
    ranked = index.select("vec_id", "embedding").mapInArrow(scan, FOUND).withColumn("place", F.row_number().over(best))
    true = ranked.where(F.col("place") <= count).select("query", "vec_id")
    where = true.join(index.select("vec_id", "leaves"), "vec_id").select("query", "leaves").toPandas()
    places, needed = forest.projections(queries), []
    for query, group in where.groupby("query"):
        leaves = np.stack(group["leaves"])
        reached, total = np.full(len(leaves), np.inf), 0
        for tree, leaf in forest.walk(places[query]):
            total += sizes[tree, leaf]
            reached = np.minimum(reached, np.where(leaves[:, tree] == leaf, total, np.inf))
            if np.isfinite(reached).all():
                break
        needed.append(reached)
    return int(np.quantile(np.concatenate(needed), recall)) if needed else 1


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    trees: int = 4,
    leaf_rows: int = 512,
    max_sample: int = 40_000,
    tests: int = 100,
    task_rows: int = 20_000,
) -> DataFrame:
    """The ``count`` nearest vectors of every query, itself left out: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding, and queries are rows of ``vectors``.  The score is
    the Euclidean distance in double precision; ties go to the smaller vec_id.  The trees are
    fitted to at most ``max_sample`` vectors, but every vector is indexed.  Of equal vectors only
    the ``count + 1`` with the smallest ids can be an answer, so the others aren't searched,
    and equal queries are searched once.  A leaf with more than ``task_rows`` vectors or queries
    is searched in several tasks.

    Vectors of different lengths have no distance: each length gets a forest of its own.
    """
    kept, asked = usable(vectors), usable(queries)
    lengths = sorted(r.n for r in asked.select(F.size("embedding").alias("n")).distinct().collect())
    options = (count, recall, trees, leaf_rows, max_sample, tests, task_rows)
    found = [_among_one_length(*(x.where(F.size("embedding") == n) for x in (kept, asked)), *options) for n in lengths]
    return reduce(DataFrame.unionAll, found) if found else vectors.sparkSession.createDataFrame([], ANSWERS)


def _among_one_length(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float, trees: int, leaf_rows: int, max_sample: int, tests: int, task_rows: int
) -> DataFrame:
    """The nearest neighbours among usable vectors of one length."""
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    rows = stored(distinct.select("vec_id", "embedding"), "vectors")
    total = rows.count()
    if not total:
        return spark.createDataFrame([], ANSWERS)
    sample = np.stack(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toPandas()["embedding"])
    depth = max(0, math.ceil(math.log2(max(1.0, min(total / leaf_rows, len(sample) / 8)))))
    forest = Forest.fit(sample, trees, depth)
    shared = spark.sparkContext.broadcast(forest)

    def place(batches):
        for batch in batches:
            leaves = shared.value.leaves(_matrix(batch["embedding"]))
            yield batch.append_column("leaves", pa.array(leaves.tolist(), pa.list_(pa.int64())))

    index = stored(rows.mapInArrow(place, "vec_id long, embedding array<double>, leaves array<long>"), "vector-leaves")
    in_leaf = index.select(F.posexplode("leaves").alias("tree", "leaf"), "vec_id", "embedding")
    sizes = np.zeros((trees, 1 << depth), int)
    for tree, leaf, n in in_leaf.groupBy("tree", "leaf").count().collect():
        sizes[tree, leaf] = n

    same = queries.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    named = stored(queries.join(same, "embedding"), "queries")
    searched = named.where("vec_id = query").select("query", "embedding").distinct()
    some = searched.orderBy(F.xxhash64("query"), "query").limit(tests).toPandas()
    if some.empty:
        return spark.createDataFrame([], ANSWERS)
    budget = _budget(index, np.stack(some["embedding"]), forest, sizes, count + 1, recall)

    def visit(batches):
        for batch in batches:
            asking, visits = batch["query"].to_pylist(), []
            for row, places in enumerate(shared.value.projections(_matrix(batch["embedding"]))):
                reached = 0
                for tree, leaf in shared.value.walk(places):
                    visits.append((row, tree, leaf))
                    reached += sizes[tree, leaf]
                    if reached >= budget:
                        break
            picked, tree, leaf = np.array(visits, int).reshape(-1, 3).T
            yield pa.record_batch(
                {"query": pa.array(asking, pa.int64()).take(picked), "near": batch["embedding"].take(picked), "tree": tree.astype(np.int32), "leaf": leaf}
            )

    visits = stored(searched.mapInArrow(visit, "query long, near array<double>, tree int, leaf long"), "leaf-visits")

    def shares(name: str) -> Column:
        return F.ceil(F.count(F.lit(1)) / task_rows).alias(name)

    # One row per leaf, whose number the sample bounds.
    leaf = ["tree", "leaf"]
    cut = F.broadcast(in_leaf.groupBy(leaf).agg(shares("slices")).join(visits.groupBy(leaf).agg(shares("turns")), leaf))
    held = in_leaf.join(cut, leaf).select(
        *leaf, F.pmod(F.xxhash64("vec_id"), "slices").alias("slice"), F.explode(F.sequence(F.lit(1), "turns")).alias("turn"), "vec_id", "embedding"
    )
    asking = visits.join(cut, leaf).select(
        *leaf, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), (F.pmod(F.xxhash64("query"), "turns") + 1).alias("turn"), "query", "near"
    )

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            return _nearest(np.zeros((0, 1)), np.zeros(0), np.zeros((0, 1)), np.zeros(0), count)
        return _nearest(_matrix(asking["near"]), asking["query"].to_numpy(), _matrix(held["embedding"]), held["vec_id"].to_numpy(), count + 1)

    task = [*leaf, "slice", "turn"]
    found = asking.groupBy(task).cogroup(held.groupBy(task)).applyInArrow(rank, FOUND)
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    closest = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    answers = named.select(F.col("vec_id").alias("query_id"), "query").join(closest, "query").where("query_id != vec_id")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
