"""How the sources of a language differ in their words: divergence between sources, and the words that set one apart.

A source's terms are kept as bitmaps, one for each number of occurrences: bit i of the bitmap for 3 is set if the
source has term i three times. Two sources' joint counts follow from them: the AND of a bitmap of each has the terms
with this pair of counts. Terms that a source lacks are the complement of all its bitmaps. The divergence of a term
depends on its pair of counts alone, so it is computed once for each pair and multiplied by the number of such terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.ragged import text_slices
from pedalflow.sources.storage import stored

#: Documents of a language that must have a term, and terms reported for a source.
MIN_DOCUMENTS, TOP_TERMS = 3, 200
#: Terms that share a task: a block of 64 words of 64 bits. Blocks hold terms of similar frequency.
BLOCK_BITS = 12
WORDS = 1 << BLOCK_BITS - 6
#: Counted rows that a task gathers before it sums them up.
GATHERED = 1_500_000
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _slice_counts(part: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term by language and source, and the documents that have it, for a few documents."""
    terms = pc.split_pattern_regex(pc.ascii_lower(part["text"]), NOT_LETTERS)
    doc, term = pc.list_parent_indices(terms).to_numpy(), terms.flatten().dictionary_encode()
    pair, n = np.unique(doc.astype(np.int64) << 32 | term.indices.to_numpy(), return_counts=True)
    doc, term = pa.array(pair >> 32), term.dictionary.take(pa.array(pair & 0xFFFFFFFF))
    found = pa.table([part["lang"].take(doc), part["source"].take(doc), term, n, np.ones(len(n), np.int64)], schema=COUNTED)
    return found.filter(pc.not_equal(found["term"], ""))


def term_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, term, n, docs). Terms are runs of letters with A-Z in lower case; NULLs count as empty texts.

    Each language and source also has a row with the empty term and its number of documents.
    """

    def summed(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by(COUNTED.names[:3]).aggregate([("n", "sum"), ("docs", "sum")])
        return found.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(COUNTED.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            ones = np.ones(len(batch), np.int64)
            gathered.append(pa.table([batch["lang"], batch["source"], pa.array([""] * len(batch), pa.string()), 0 * ones, ones], schema=COUNTED))
            start = 0
            for texts in text_slices(batch["text"], 2 << 20):
                gathered.append(_slice_counts(batch.slice(start, len(texts))))
                start += len(texts)
                if sum(map(len, gathered)) > GATHERED:
                    gathered = [summed(gathered)]
                    if len(gathered[0]) > GATHERED // 2:
                        yield from gathered.pop().to_batches(100_000)
        if gathered:
            yield from summed(gathered).to_batches(100_000)

    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = filled.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def chance(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (total + terms)), by long division so that no product overflows."""
    whole, rest = np.zeros(np.shape(count), np.int64), np.asarray(count, np.int64) + 1
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // (total + terms), rest * 1000 % (total + terms)
    return whole + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Bitmaps:
    """Bitmaps of one group of texts over a block: `counts` and for each the terms that have it, by rows of words.

    If the block's counts are many, each 64-bit word is a row of its own, so that only counts in one word meet.
    """

    def __init__(self, slots: np.ndarray, counts: np.ndarray, present: np.ndarray, narrow: bool):
        word, bit = slots >> 6, np.uint64(1) << (slots & 63).astype(np.uint64)
        # Levels are the different counts of a row, numbered within it.
        row = word if narrow else np.zeros_like(word)
        order = np.lexsort((counts, row))
        row, counts, word, bit = row[order], counts[order], word[order], bit[order]
        new = np.append(True, (row[1:] != row[:-1]) | (counts[1:] != counts[:-1]))[:len(row)]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
        level = np.cumsum(new)
        level -= np.repeat(level[first], np.diff(np.append(first, len(row))))
        levels = int(level.max(initial=-1)) + 2
        rows, width = (WORDS, 1) if narrow else (1, WORDS)
        self.counts = np.zeros((rows, levels), np.int64)
        self.bits = np.zeros((rows, levels, width), np.uint64)
        self.counts[row, level + 1] = counts
        np.bitwise_or.at(self.bits, (row, level + 1, 0 if narrow else word), bit)
        self.bits[:, 0] = present.reshape(rows, width) & ~np.bitwise_or.reduce(self.bits, axis=1)  # terms that it lacks

    def joint(self, other: Bitmaps) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of counts that terms have here and there: row and levels of each pair, and the number of terms."""
        terms = np.bitwise_count(self.bits[:, :, None] & other.bits[:, None]).sum(axis=-1, dtype=np.int64)
        row, here, there = np.nonzero(terms)
        return row, here, there, terms[row, here, there]


def _compared(lang: str, block: int, cells: pa.Table, groups: pa.Table) -> pa.Table:
    """A block's share of the divergence of each pair of sources, and each source's most typical terms in the block."""
    slot, number, count = (cells[c].to_numpy() for c in ("slot", "number", "n"))
    order = np.argsort(number, kind="stable")
    slot, number, count = slot[order], number[order], count[order]
    terms, names = groups["terms"][0].as_py(), groups["source"].to_pylist()
    totals = dict(zip(groups["number"].to_pylist(), groups["total"].to_pylist()))
    language, overall = sum(totals.values()), np.zeros(64 * WORDS, np.int64)
    np.add.at(overall, slot, count)
    held = np.flatnonzero(overall)
    present = np.zeros(WORDS, np.uint64)
    np.bitwise_or.at(present, held >> 6, np.uint64(1) << (held & 63).astype(np.uint64))
    ends = {k: (np.searchsorted(number, k), np.searchsorted(number, k, "right")) for k in totals}
    narrow = max((len(np.unique(part)) for part in [overall[held], *(count[a:b] for a, b in ends.values())]), default=0) > WORDS
    maps = {k: Bitmaps(slot[a:b], count[a:b], present, narrow) for k, (a, b) in ends.items()}
    whole = Bitmaps(held, overall[held], present, narrow)
    p = {k: chance(m.counts, totals[k], terms) for k, m in maps.items()} if terms else {}
    q = chance(whole.counts, language, terms) if terms else None
    out = []
    for at, one in enumerate(maps):
        for other in list(maps)[at + 1:]:
            there = back = 0
            if terms:
                row, a, b, n = maps[one].joint(maps[other])
                mine, its = p[one][row, a], p[other][row, b]
                there, back = int((excess(mine, its) * n).sum()), int((excess(its, mine) * n).sum())
            out += [(one, other, None, there), (other, one, None, back)]
        if not terms:
            continue
        row, a, b, n = maps[one].joint(whole)
        mine, its = p[one][row, a], q[row, b]
        some = np.flatnonzero((a > 0) & (mine > its))
        value = excess(mine, its)[some]
        order = np.argsort(-value, kind="stable")
        some, value = some[order], value[order]
        # Pairs of counts with the greatest values, until these have enough terms; equal values stay together.
        enough = np.searchsorted(np.cumsum(n[some]), TOP_TERMS)
        last = value[min(enough, len(value) - 1)] if len(value) else 0
        for k, v in zip(some[value >= last].tolist(), value[value >= last].tolist()):
            bits = maps[one].bits[row[k], a[k]] & whole.bits[row[k], b[k]]
            slots = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))[:TOP_TERMS] + (64 * int(row[k]) if narrow else 0)
            out += [(one, None, block << BLOCK_BITS | s, v) for s in slots.tolist()]
    name = dict(zip(totals, names))
    columns = list(zip(*[(lang, name[a], None if b is None else name[b], i, v) for a, b, i, v in out])) or [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["lang", "source", "other", "id", "value"])


def divergences(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every language and source; NULL language and source count as ''.

    Part `pair` compares the source with each other one of its language: the sum over all terms of (p - q)**2 / q, where
    p and q are the smoothed shares of a term in the two, in billionths, each summand rounded down. Part `term` lists the
    terms that are more frequent in the source than in its language, by the same measure. Terms in fewer than
    MIN_DOCUMENTS documents of the language are left out; repeated rows are documents of their own.
    """
    counts = stored(term_counts(docs))
    words = counts.where("term <> ''")
    kept = words.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCUMENTS)
    # Terms of a language are numbered by frequency, so a block's terms have similar counts and few bitmaps. Equal ones keep their order.
    order = [F.col("lang"), F.desc("n"), F.col("term")]
    kept = stored(kept.repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "term", F.monotonically_increasing_id().alias("id")))
    cells = stored(words.join(kept, ["lang", "term"]).select("lang", "source", "id", "n"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
                      F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("number")))
    groups = stored(groups)
    block = F.shiftright("id", BLOCK_BITS)
    # A language without terms has one empty block, so that its sources are compared, too.
    blocks = kept.select("lang", block.alias("block")).distinct().union(groups.where("terms = 0").select("lang", F.lit(-1).cast("bigint")).distinct())
    cells = cells.join(groups.select("lang", "source", "number"), ["lang", "source"]).select(
        "lang", block.alias("block"), F.col("id").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("slot"), F.col("number").alias("number"), "n")

    def compared(key: tuple, cells: pa.Table, groups: pa.Table) -> pa.Table:
        return _compared(key[0].as_py(), key[1].as_py(), cells, groups)

    found = stored(cells.groupBy("lang", "block").cogroup(groups.join(blocks, "lang").groupBy("lang", "block")).applyInArrow(
        compared, "lang string, source string, other string, id bigint, value bigint"))
    pairs = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    best = found.where("id is not null").join(kept, ["lang", "id"]).select("lang", "source", F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")),
             best.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term"))]
    return reduce(DataFrame.union, parts).select("lang", "source", "part", "item", "value", "rank")
