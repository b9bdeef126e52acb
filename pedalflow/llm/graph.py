"""Connected components of a link table, and the small forests that tasks reduce their links to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.sources.storage import cut_lineage


class Forest:
    """Groups of a fixed set of nodes 0..n-1, joined pairwise; each group is named by its smallest node."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (above := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = above


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: rows (id, component), without ids that have no link.

    `links` has two long columns a and b. Each step hooks the larger neighbours of every id to its
    smallest neighbour, then the smaller ones, until every group is a star around its smallest id; the
    number of steps grows with the logarithm of the group size. Each step's table is checkpointed, so a
    lost executor costs one step at most. Hot ids are met by minimum aggregations, which combine before
    the shuffle, and by joins that Spark can split.
    """
    stars = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
                        .distinct())
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return stars.select("id", F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        seen = now
        both = stars.union(stars.select("low", "id")).toDF("id", "near")
        lowest = both.groupBy("id").agg(F.min("near").alias("m")).select("id", F.least("id", "m").alias("low"))
        larger = both.join(lowest, "id").where("near > id").select(F.col("near").alias("id"), "low")
        lowest = larger.groupBy("id").agg(F.min("low").alias("m"))
        smaller = larger.join(lowest, "id").where("low <> m").select(F.col("low").alias("id"), F.col("m").alias("low"))
        stars = cut_lineage(smaller.union(lowest).distinct())
