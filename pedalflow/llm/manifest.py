"""Merkle manifest of a document table: a root digest, and for every document the proof that it belongs to it.

Each language has a hash tree over its documents in doc_id order, and the trees' roots are the leaves of a last
tree. Every node starts with the sibling on its way to its parent. Joining each node to the ancestor where its way
ends joins the two ways and doubles their length, so after a few joins every leaf holds its siblings up to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.sources.storage import cut_lineage, stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels that are hashed in one step: a task holds 2 ** LEVELS nodes of a tree at once.
LEVELS = 6


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash(*parts: Column) -> Column:
    """SHA-256 of texts, joined, as bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes; `changed` replaces fields by other values."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return _hash(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def placed(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, name, digest, ...) with their place `at` in the order of names, and their tree's height.

    A range sort spreads large trees over tasks; places follow from the number of leaves in earlier partitions.
    """
    order = ["tree", "name", "digest", "copy"]  # equal leaves are interchangeable; `copy` spreads them
    leaves = leaves.withColumn("copy", F.monotonically_increasing_id())
    leaves = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    leaves = cut_lineage(leaves.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).drop("copy"))
    tree = Window.partitionBy("tree")
    parts = (leaves.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("size", F.sum("n").over(tree)))
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    parts = stored(parts.select("tree", "part", (F.col("before") - F.col("first")).alias("shift"), height.alias("height")))
    return leaves.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _parents(level: Column) -> Column:
    """Digests of every two consecutive nodes; a last single one is hashed alone."""
    firsts = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
    return F.transform(firsts, lambda i: _hash(_hex(F.get(level, i)), F.coalesce(_hex(F.get(level, i + 1)), F.lit(""))))


def _hashed_levels(nodes: DataFrame, low: int) -> DataFrame:
    """Nodes of the levels low to low + LEVELS, from those of the lowest one, with their siblings (NULL: none)."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest")))
    blocks = nodes.groupBy("tree", "height", F.shiftright("at", LEVELS).alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("level0", F.col("members.digest"))
    for k in range(1, LEVELS + 1):
        blocks = blocks.withColumn(f"level{k}", _parents(F.col(f"level{k - 1}")))

    def rows(k: int) -> Column:
        level = F.col(f"level{k}")
        return F.transform(level, lambda digest, i: F.struct(
            F.lit(low + k).alias("level"), (F.shiftleft("block", LEVELS - k) + i).alias("at"), digest.alias("digest"),
            F.get(level, i.bitwiseXOR(F.lit(1))).alias("side")))

    every = F.flatten(F.array(*[rows(k) for k in range(LEVELS + 1)]))
    return blocks.select("tree", "height", F.inline(every)).where("level <= height")


def proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs (tree, at, path) of placed leaves and their trees' roots (tree, root).

    A path has the sibling's digest for each level from the leaf to the root, and an empty one where there is none.
    """
    highest = leaves.agg(F.max("height")).first()[0] or 0
    base, nodes, roots = leaves, None, None
    for low in range(0, highest + 1, LEVELS):
        found = cut_lineage(_hashed_levels(base, low))
        top = found.where("level = height").select("tree", F.col("digest").alias("root"))
        inner = found.where((F.col("level") < F.col("height")) & (F.col("level") < low + LEVELS)).select(
            "tree", "level", "at", F.array(F.coalesce("side", F.lit(b""))).alias("path"))
        nodes, roots = (inner, top) if nodes is None else (nodes.union(inner), roots.union(top))
        base = found.where((F.col("level") == low + LEVELS) & (F.col("level") < F.col("height")))
    distance = 1
    while distance < highest:
        # Leaves end at ancestors `distance` levels up. Few ancestors are left when many leaves share one, and Spark broadcasts these.
        above = stored(nodes.where(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("at").alias("above"), F.col("path").alias("rest")))
        nodes = (nodes.where(F.col("level") % (2 * distance) == 0).withColumn("above", F.shiftright("at", distance))
                 .join(above, ["tree", "level", "above"], "left")
                 .select("tree", "level", "at", F.concat("path", F.coalesce("rest", F.array().cast("array<binary>"))).alias("path")))
        nodes = cut_lineage(nodes)
        distance *= 2
    return nodes.where("level = 0").select("tree", "at", "path"), roots


def folded(digest: Column, path: Column, at: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its path."""
    sides = F.transform(path, lambda side, i: F.struct(
        _hex(side).alias("side"), F.call_function("getbit", at, i).alias("right")))
    return F.aggregate(sides, digest, lambda below, step: F.when(
        step["right"] == 1, _hash(step["side"], _hex(below))).otherwise(_hash(_hex(below), step["side"])))


def manifest(docs: DataFrame, **extra: Column) -> DataFrame:
    """One row per document: doc_id, leaf, at and path in its language's tree, that tree's subroot, top_at and top_path, root.

    `extra` adds columns computed from a document's fields. Documents without a language have a tree of their own,
    which comes first; those without a doc_id come first in their tree. Repeated rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = placed(docs.select(tree.alias("tree"), F.col("doc_id").alias("name"), leaf_digest().alias("digest"),
                                *[column.alias(name) for name, column in extra.items()]))
    paths, subroots = proofs(leaves)
    tops = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")))
    top_paths, roots = proofs(tops)
    no_path = F.array().cast("array<binary>")
    tops = stored(tops.join(top_paths, ["tree", "at"], "left").join(roots, "tree").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("at").alias("top_at"),
        F.coalesce("path", no_path).alias("top_path"), "root"))
    return leaves.join(paths, ["tree", "at"], "left").join(tops, "tree").select(
        F.col("name").alias("doc_id"), F.col("digest").alias("leaf"), "at", F.coalesce("path", no_path).alias("path"),
        "subroot", "top_at", "top_path", "root", *extra)


def verified(found: DataFrame, leaf: Column) -> Column:
    """Root that another digest of the document leads to with its proof in the manifest."""
    return folded(folded(leaf, found["path"], found["at"]), found["top_path"], found["top_at"])


def tamper_report(docs: DataFrame) -> DataFrame:
    """Check of the manifest against a copy of the table in which about every seventh document has a wrong n_chars.

    Returns doc_id, leaf, subroot, root, a digest of the proof, the root that the copy's document leads to, and
    whether it is the manifest's.
    """
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf_digest(n_chars=F.col("n_chars") + 1))
    found = manifest(docs, altered=altered)
    proof = F.array_join(F.transform(F.concat("path", "top_path"), _hex), "")
    found = found.withColumn("folded", verified(found, F.coalesce("altered", "leaf"))).withColumn("proof", proof)
    return found.select("doc_id", *[_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], F.sha2("proof", 256).alias("proof_sha256"),
                        _hex(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
