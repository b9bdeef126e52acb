"""Near-duplicate vectors by cosine similarity, found with Euclidean locality-sensitive hashing.

Vectors are normalised, projected on random directions and quantised; the quantised projections
of each table name a bucket. Vectors that share a bucket in any table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.graph import Forest, connected_components
from pedalflow.sources.storage import cut_lineage

LEAST_COSINE = 0.9
#: A pair at cosine 0.9 is 0.447 apart. At this cell width it agrees in one projection with probability 0.86 and in
#: all projections of one of the tables with probability 0.999; closer pairs are surer. More projections (with more
#: tables) compare fewer unrelated vectors.
TABLES, PROJECTIONS, WIDTH, SEED = 29, 10, 2.5, 17
#: Larger buckets are cut into blocks of about this many vectors, and a task compares two blocks.
BLOCK = 4_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def buckets(vector: Column) -> Column:
    """The vector's bucket in each table, array<int>."""

    @F.arrow_udf("array<int>")
    def hashed(batch: pa.Array) -> pa.Array:
        found = np.zeros((len(batch), TABLES), np.int32)
        sizes = np.diff(batch.offsets.to_numpy())
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            draw = np.random.default_rng([SEED, int(size)])
            lines = draw.standard_normal((size, TABLES * PROJECTIONS))
            cells = np.floor(unit(matrix(batch.take(pa.array(rows)))) @ lines / WIDTH + draw.random(TABLES * PROJECTIONS))
            mix = draw.integers(1 << 62, size=PROJECTIONS, dtype=np.uint64) | np.uint64(1)
            key = cells.astype(np.int64).view(np.uint64).reshape(len(rows), TABLES, PROJECTIONS) * mix
            found[rows] = (key.sum(axis=2) >> np.uint64(33)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * TABLES, pa.int32()), pa.array(found.ravel()))

    return hashed(vector)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each bucket in rows sorted by bucket: a row (id, n_links, low) for each linked vector.

    A pair counts in the first table in which it shares a bucket. `low` is the smallest id of the group that
    the vector's links form within the bucket.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("size", "number", "bucket", "one", "two")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for start, stop in zip(cuts, cuts[1:]):
            yield from _compare_bucket(table.slice(start, stop - start))
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield from _compare_bucket(rest)


def _compare_bucket(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(rows) < 2:
        return
    rows = rows.combine_chunks()
    column = {c: rows[c].to_numpy() for c in ("id", "copies", "own")}
    number, one, two = (rows[c][0].as_py() for c in ("number", "one", "two"))
    vectors = unit(matrix(rows["vector"].chunk(0)))
    keys = rows["keys"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)[:, :number]
    n_links, forest = np.zeros(len(rows), np.int64), Forest(len(rows))
    for start in range(0, len(rows), 256):
        part = slice(start, start + 256)
        near = vectors[part] @ vectors.T >= LEAST_COSINE
        near &= np.arange(len(rows))[part, None] != np.arange(len(rows))
        if one != two:  # each block has been compared with itself elsewhere
            near &= column["own"][part, None] != column["own"]
        left, right = np.nonzero(near)
        for few in range(0, len(left), 100_000):
            i, j = left[few:few + 100_000] + start, right[few:few + 100_000]
            new = ~(keys[i] == keys[j]).any(axis=1)
            np.add.at(n_links, i[new], column["copies"][j[new]])
            forest.join(i[new], j[new])
    linked = n_links > 0
    if linked.any():
        low = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(low, forest.root, column["id"])
        yield pa.RecordBatch.from_arrays([pa.array(column["id"][linked]), pa.array(n_links[linked]),
                                          pa.array(low[forest.root][linked])], names=["id", "n_links", "low"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept, from columns vec_id and embedding.

    Vectors link at a cosine of 0.9 or more. n_links counts the other vectors linked directly, component_id
    is the smallest vec_id reachable and kept marks that one. Vectors that are NULL or zero or hold NULL or
    non-finite components link with nothing. Equal vectors are compared as one and counted by their number.
    """
    vectors = cut_lineage(vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("vector")))
    same = vectors.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = cut_lineage(same.withColumn("keys", buckets(F.col("vector"))))
    places = nodes.select("id", F.size("vector").alias("size"), F.posexplode("keys").alias("number", "bucket"))
    full = places.groupBy("size", "number", "bucket").count().where(F.col("count") > BLOCK)
    cut = places.join(full, ["size", "number", "bucket"]).groupBy("id").agg(F.map_from_entries(F.collect_list(
        F.struct("number", F.ceil(F.col("count") / BLOCK)))).alias("blocks"))
    spread = (nodes.join(cut, "id", "left")
              .select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("number", "bucket"))
              .withColumn("parts", F.coalesce(F.try_element_at("blocks", "number"), F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
              .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
              .select("id", "copies", "vector", "keys", "size", "number", "bucket", "own",
                      F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    bucket = ["size", "number", "bucket", "one", "two"]
    found = cut_lineage(spread.repartition(*bucket).sortWithinPartitions(*bucket)
                        .mapInArrow(_compare, "id bigint, n_links bigint, low bigint"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    nodes = (nodes.select("id", "copies", "vector").join(links, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return vectors.join(nodes, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), F.lit(0)).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
