"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted to a bounded sample and every vector is filed under the leaf it descends to.
A query visits leaves best bin first: the nearest node seen so far is opened next. How many
leaves a query visits is calibrated: some queries are answered exactly, and the number grows until
the leaves visited would hold enough of their true neighbours. A query whose leaves are small visits
more of them, until they hold as many other vectors as it asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.vectors import matrix, usable
from pedalflow.sources.storage import cut_lineage

#: Vectors that the tree is fitted to at most, children of a node, and sample vectors that make a leaf.
SAMPLE, CHILDREN, LEAF = 10_000, 8, 100
#: Share of the true neighbours that calibration asks for, and the queries it answers exactly.
RECALL, CALIBRATION_QUERIES = 0.97, 100
#: Vectors and queries of a leaf that are compared at a time.
BLOCK, QUERY_BLOCK = 4_000, 500


@dataclass
class ClusterTree:
    """Centres of all nodes, each node's children, and its number as a leaf (-1: not a leaf)."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: list[int]

    @property
    def n_leaves(self) -> int:
        return max(self.leaf) + 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        found, open_nodes = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while open_nodes:
            node, members = open_nodes.pop()
            if self.leaf[node] >= 0:
                found[members] = self.leaf[node]
                continue
            nearest = _distances(rows[members], self.centres[self.children[node]]).argmin(axis=1)
            open_nodes += [(child, members[nearest == i]) for i, child in enumerate(self.children[node].tolist())]
        return found

    def visit(self, query: np.ndarray, leaves: int, sizes: list[int], least: int) -> list[int]:
        """The first leaves that a best-bin-first search opens: `leaves` of them, and more until they hold `least` vectors."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < least):
            node = heappop(queue)[1]
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                held += sizes[self.leaf[node]]
                continue
            for distance, child in zip(_distances(query[None], self.centres[self.children[node]])[0].tolist(),
                                       self.children[node].tolist()):
                heappush(queue, (distance, child))
        return found


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, up to rounding."""
    return (left * left).sum(axis=1)[:, None] - 2 * left @ right.T + (right * right).sum(axis=1)


def fit_tree(sample: np.ndarray) -> ClusterTree:
    """Cluster the sample into `CHILDREN` groups, and each group again, until groups have `LEAF` vectors or one point."""
    tree, draw, groups = ClusterTree(np.zeros((1, sample.shape[1])), [np.empty(0, np.int64)], [-1]), np.random.default_rng(1), [(0, sample)]
    while groups:
        node, rows = groups.pop()
        centres = np.unique(rows[draw.permutation(len(rows))[:4 * CHILDREN]], axis=0)
        if len(rows) <= LEAF or len(centres) < 2:
            tree.leaf[node] = tree.n_leaves
            continue
        centres = draw.permutation(centres)[:CHILDREN]
        for _ in range(10):
            nearest = _distances(rows, centres).argmin(axis=1)
            centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        nearest = _distances(rows, centres).argmin(axis=1)
        if (nearest == nearest[0]).all():
            tree.leaf[node] = tree.n_leaves
            continue
        first = len(tree.leaf)
        tree.children[node] = np.arange(first, first + len(centres))
        tree.centres = np.concatenate([tree.centres, centres])
        tree.children += [np.empty(0, np.int64)] * len(centres)
        tree.leaf += [-1] * len(centres)
        groups += [(first + i, rows[nearest == i]) for i in range(len(centres))]
    return tree


def _leaf_of(vector: Column, tree: ClusterTree) -> Column:
    @F.arrow_udf("int")
    def file(batch: pa.Array) -> pa.Array:
        return pa.array(tree.file(matrix(batch)) if len(batch) else [], pa.int32())

    return file(vector)


def _leaves_of(vector: Column, tree: ClusterTree, leaves: int, sizes: list[int], least: int) -> Column:
    @F.arrow_udf("array<int>")
    def visit(batch: pa.Array) -> pa.Array:
        return pa.array([tree.visit(q, leaves, sizes, least) for q in matrix(batch)] if len(batch) else [], pa.list_(pa.int32()))

    return visit(vector)


def _nearest(k: int):
    """Map function over pairs of a query block and a vector block: the k nearest of each query within the block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (asked, queries), (ids, vectors) = (
                    (block.field("id").to_numpy(), matrix(block.field("vector")))
                    for block in (batch.column(c)[row].values for c in ("queries", "vectors")))
                near = _distances(queries, vectors)
                near[asked[:, None] == ids] = np.inf
                slack = 1e-9 * ((queries * queries).sum(axis=1) + (vectors * vectors).sum(axis=1).max())
                limit = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] + slack
                for i, query in enumerate(asked.tolist()):
                    close = np.flatnonzero((near[i] <= limit[i]) & (near[i] < np.inf))
                    exact = np.sqrt(((vectors[close] - queries[i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[close], exact))[:k]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), pa.array(ids[close][best]), pa.array(exact[best]),
                                                      pa.array(np.full(len(best), batch.column("leaf")[row].as_py(), np.int32))],
                                                     names=["query_id", "vec_id", "score", "leaf"])

    return search


def _answer(queries: DataFrame, filed: DataFrame, tree: ClusterTree, leaves: int, sizes: list[int], k: int) -> DataFrame:
    """The k nearest vectors in the leaves that each query visits: (query_id, vec_id, score, leaf, rank)."""
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    asked = (queries.withColumn("leaf", F.explode(_leaves_of(F.col("vector"), tree, leaves, sizes, k + 1)))  # the query itself is one
             .groupBy("leaf", F.pmod(spread, "query_parts").alias("part"))
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    blocks = (filed.groupBy("leaf", F.pmod(spread, "parts").alias("block"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("vectors")))
    found = asked.join(blocks, "leaf").select("leaf", "queries", "vectors").mapInArrow(
        _nearest(k), "query_id bigint, vec_id bigint, score double, leaf int")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each row for which `queries` holds: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding; the score is the Euclidean distance, ties go to the smaller vec_id. Rows
    without a vec_id and vectors that are NULL or zero, hold NULL or non-finite components or differ in length
    from the sample's first take no part. Rows that repeat a vec_id count once.
    """
    rows = (vectors.where("vec_id is not null").where(usable(F.col("embedding")))
            .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), queries.alias("asked")))
    sample = [r[0] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = fit_tree(np.array([v for v in sample if len(v) == len(sample[0])], np.float64))
    filed = cut_lineage(rows.where(F.size("vector") == len(sample[0])).dropDuplicates(["id"])
                        .withColumn("leaf", _leaf_of(F.col("vector"), tree)))
    # One number per leaf; the sample's size bounds the leaves.
    counted = dict(filed.groupBy("leaf").count().collect())
    sizes = [counted.get(leaf, 0) for leaf in range(tree.n_leaves)]
    parts = F.lit([max(1, -(-size // BLOCK)) for size in sizes])
    filed = filed.withColumn("parts", F.element_at(parts, F.col("leaf") + 1))
    asked = filed.where("asked").select("id", "vector")
    query_parts = F.lit(max(1, -(-asked.count() // QUERY_BLOCK)))
    asked = asked.select("id", "vector", query_parts.alias("query_parts"))

    some = asked.orderBy(F.xxhash64("id", F.lit(1))).limit(CALIBRATION_QUERIES)
    order = {row.id: tree.visit(np.array(row.vector, np.float64), tree.n_leaves, sizes, 0) for row in some.collect()}
    ranks = [order[row.query_id].index(row.leaf) + 1 for row in _answer(some, filed, tree, tree.n_leaves, sizes, k).collect()]
    leaves = 1
    while ranks and np.mean(np.array(ranks) <= leaves) < RECALL:
        leaves += 1
    return _answer(asked, filed, tree, leaves, sizes, k).select("query_id", "rank", "vec_id", "score")
