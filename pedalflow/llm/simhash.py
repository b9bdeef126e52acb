"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within three bits of each other share at least five of their eight bytes, each at
its own position. An index keyed by one byte would pair a fixed share of all documents, so a
posting is keyed by three positional bytes: of the triples within either half of the
fingerprint, every pair that shares five bytes shares one. The shared bytes of each pair in a
posting are then counted, pairs with five or more are kept, and their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.graph import Forest, connected_components
from pedalflow.sources.storage import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
LEAST_BYTES = 8 - MAX_BITS
#: Postings with more fingerprints than this are keyed anew by five bytes, the fewest that a linked pair shares.
LONG_POSTING = 2_000
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]


def _fingerprint(text: bytes, shingle: int) -> int:
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: only A-Z are lowered and only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:max(0, len(words) - shingle)].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long: the majority, bit by bit, of the XXH64 hashes of its word shingles.

    Texts with fewer words than a shingle hash as a whole; texts without words (NULL, too) give 0.
    """

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = pc.fill_null(batch, "").cast(pa.binary())
            yield pa.array([_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text)


def _posting_keys(positions: list[tuple[int, ...]]) -> Column:
    """One key per tuple of byte positions: the tuple's number and the fingerprint's bytes there."""
    keys = []
    for number, chosen in enumerate(positions):
        mask = sum(0xFF << 8 * i for i in chosen)
        kept = F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        keys.append(F.xxhash64(F.lit(number), kept))
    return F.explode(F.array(*keys))


def _near_links(max_bits: int):
    """Map function over rows (key, print) sorted by key: links that hold together what is near in a posting."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(2)]
            if rest is not None:
                columns = [np.concatenate(pair) for pair in zip(rest, columns)]
            # The last posting may go on in the next batch.
            cut = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
            rest = [c[cut:] for c in columns]
            yield from found(*[c[:cut] for c in columns])
        if rest is not None:
            yield from found(*rest)

    def found(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes, place = np.unique(prints, return_inverse=True)
        forest, rows, step = Forest(len(nodes)), np.arange(len(keys)), 1
        while True:
            rows = rows[rows + step < len(keys)]
            rows = rows[keys[rows] == keys[rows + step]]
            if not len(rows):
                break
            apart = prints[rows] ^ prints[rows + step]
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = rows[(shared >= 8 - max_bits) & (np.bitwise_count(apart.view(np.uint64)) <= max_bits)]
            forest.join(place[near], place[near + step])
            step += 1
        tied = forest.root != np.arange(len(nodes))
        if tied.any():
            yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[forest.root[tied]])], names=["a", "b"])

    return links


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in at most three bits; component_id is the smallest
    doc_id reachable by links, the document's own included. Equal fingerprints, however many, are one
    node of the search. Repeated doc_ids share a component; a NULL doc_id is kept and names no component
    unless its whole component has none.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print"))
    return linked(prints).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def linked(prints: DataFrame) -> DataFrame:
    """Add component_id to rows (doc_id, print); doc_id may be of any type that has an order."""
    prints = cut_lineage(prints)
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("doc"))
    postings = nodes.select(_posting_keys(TRIPLES).alias("key"), "print")
    long = postings.groupBy("key").count().where(F.col("count") > LONG_POSTING).select("key")
    wider = [c for c in combinations(range(8), LEAST_BYTES)]
    again = postings.join(long, "key", "left_semi").select("print").distinct().select(_posting_keys(wider).alias("key"), "print")
    postings = postings.join(long, "key", "left_anti").union(again)
    links = (postings.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_near_links(MAX_BITS), "a bigint, b bigint"))
    groups = connected_components(links).withColumnRenamed("id", "print")
    named = nodes.join(groups, "print", "left").select("print", "doc", F.coalesce("component", "print").alias("component"))
    lowest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    names = named.join(lowest, "component").select("print", "component_id")
    return prints.join(names, "print").select("doc_id", "print", "component_id")
