"""Token-id files compressed by grammar: tokenise documents, write shards, read them back.

A shard holds the ids of consecutive documents. Frequent pairs of neighbouring ids are replaced
by new symbols, pass after pass (Re-Pair), until no pair is frequent or the symbols run out; the rules and the length that each symbol expands to are
stored with the shard. No symbol spans two documents, so one document is decoded alone from
its own part of the sequence.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.ragged import coded_words, offsets_of, take_rows, text_slices
from pedalflow.sources.storage import shared_root

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: Ids in a shard, about: what one task holds in memory at a time.
SHARD_IDS = 1 << 21
#: New symbols of one pass over a shard, and how often a pair must occur to get one.
PASS_RULES, LEAST_USES = 2_500, 16
#: Symbols whose pairs are counted in a pass, the most frequent ones.
COMMON = 1 << 10
#: Symbols are stored in two bytes.
SYMBOLS = 1 << 16

SHARD_SCHEMA = ("part int, number int, first_doc bigint, last_doc bigint, n_ids bigint, doc_ids array<bigint>, "
                "doc_sizes array<int>, doc_cuts array<int>, first_rule int, rules binary, rule_sizes binary, symbols binary")


#: Signs that end a word. They are one token, apart from the letter or digit before them, unless it is a letter that
#: normalising turns into one with a mark after it, as marks belong with the signs. `|` and `>` can end a special token.
LAST_SIGNS = r"(\p{N}|[^\P{L}\x{130}\x{900}-\x{FFF}\x{FB1D}-\x{FB4F}])([!-&(-/:-=?@\[-`{}~]+)(\s|$)"
#: Bytes of words that a worker keeps with their ids from one slice of texts to the next; the first ones, as frequent words come early.
KNOWN_BYTES = 6 << 20


class WordIds:
    """Ids of words, white space apart, as a ragged table (`values`, `offsets`) whose row 0 stands for the end of a text."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.source = Tokenizer.from_str(vocabulary)
        self.size = self.source.get_vocab_size()
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for token, i in self.source.get_vocab().items() if token.endswith("</w>")]] = True
        self.words, self.values, self.offsets = pa.array([None], pa.string()), np.array([END_ID], np.uint16), np.array([0, 1])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each distinct word in a table, and the table's values and offsets. Only words that are not known yet are encoded."""
        rows = pc.index_in(words, value_set=self.words)
        new = words.filter(rows.is_null())
        values, sizes = self._encode(new)
        values, offsets = np.concatenate([self.values, values]), np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        rows = pc.fill_null(rows, -1).to_numpy()
        rows = np.where(rows < 0, len(self.words) - 1 + np.cumsum(rows < 0), rows)
        if self.words.nbytes + new.nbytes <= KNOWN_BYTES:
            self.words, self.values, self.offsets = pa.concat_arrays([self.words, new]), values, offsets
        return rows, values, offsets

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and how many each word has."""
        parts = np.empty(len(words), object)
        latin = pc.match_substring_regex(words, "^[A-Za-z]+$").to_numpy(zero_copy_only=False)
        # Normalising and splitting only lower-case such a word, so it goes to the merges at once.
        tokenize = self.source.model.tokenize
        parts[latin] = [array("H", [t.id for t in tokenize(w)]).tobytes() for w in pc.ascii_lower(words.filter(latin)).to_pylist()]
        # Words of letters only give one word end each, so many are encoded as one text and cut there.
        letters = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        alone = np.flatnonzero(~letters).tolist()
        rows = np.flatnonzero(letters & ~latin)
        for few in np.split(rows, range(5_000, len(rows), 5_000)):
            ids = np.array(self.source.encode_batch_fast([" ".join(words.take(few).to_pylist())], add_special_tokens=False)[0].ids, np.uint16)
            cuts = (2 * np.flatnonzero(self.ends[ids]) + 2).tolist()
            if len(cuts) != len(few):  # a letter that is not one once it is lower-cased
                alone += few.tolist()
                continue
            data = ids.tobytes()
            parts[few] = [data[start:stop] for start, stop in zip([0, *cuts], cuts)]
        for start in range(0, len(alone), 5_000):
            few = alone[start:start + 5_000]
            found = self.source.encode_batch_fast(words.take(few).to_pylist(), add_special_tokens=False)
            parts[few] = [array("H", f.ids).tobytes() for f in found]
        parts = parts.tolist()
        return np.frombuffer(b"".join(parts), np.uint16), np.fromiter(map(len, parts), np.int64, len(parts)) // 2


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def encode_texts(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text and the end id, as a ragged table.

    The vocabulary drops white space and never joins words across it, so each distinct word is encoded once.
    Signs that end a word are set apart first, so that a word is the same one with and without them.
    """
    apart = pc.replace_substring_regex(texts, LAST_SIGNS, r"\1 \2\3")
    words, index, rows = coded_words(pc.ascii_split_whitespace(apart))
    known, values, offsets = _word_ids(vocabulary).look_up(words.cast(pa.string()))
    ids, lengths = take_rows(values, offsets, np.insert(known[index], rows[1:], 0))
    return ids, offsets_of(lengths)[rows + np.arange(len(rows))]


def compress(ids: np.ndarray, offsets: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by symbols from `first_rule` on: the symbols, their offsets by document, the rules."""
    symbols, rules = ids.astype(np.uint16), np.empty((0, 2), np.uint16)
    filled = np.diff(offsets) > 0
    ends = offsets[1:][filled] - 1  # no pair starts at the last symbol of a document
    counts = np.bincount(symbols, minlength=SYMBOLS)
    while first_rule + len(rules) < SYMBOLS:
        # A pair occurs no more often than its rarer symbol, so the most frequent pairs are made of frequent symbols.
        common = np.argsort(-counts, kind="stable")[:COMMON - 1]
        rank = np.full(SYMBOLS, COMMON - 1)
        rank[common] = np.arange(COMMON - 1)
        ranks = rank[symbols]
        pairs = ranks * COMMON
        pairs[:-1] += ranks[1:]
        pairs[ends] = COMMON * COMMON - 1
        uses = np.bincount(pairs, minlength=COMMON * COMMON).reshape(COMMON, COMMON)
        uses[-1], uses[:, -1] = 0, 0
        often = np.flatnonzero(uses.ravel() >= LEAST_USES)
        room = min(PASS_RULES, SYMBOLS - first_rule - len(rules))
        chosen = often[np.argsort(-uses.ravel()[often], kind="stable")[:room]]
        if not len(chosen):
            break
        rule_of = np.full(COMMON * COMMON, -1, np.int16)
        rule_of[chosen] = np.arange(len(chosen))
        rule = rule_of[pairs]
        at = np.flatnonzero(rule >= 0)
        # Pairs that overlap form a run; every second one is taken, from the left.
        first = np.flatnonzero(np.append(True, np.diff(at) > 1))
        at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
        taken, number = rule[at].astype(np.int64), first_rule + len(rules)
        symbols[at] = number + taken
        symbols = np.delete(symbols, at + 1)
        ends -= np.searchsorted(at + 1, ends, side="right")
        left, right = common[chosen // COMMON], common[chosen % COMMON]
        counts[number:number + len(chosen)] = taken = np.bincount(taken, minlength=len(chosen))
        np.subtract.at(counts, left, taken)
        np.subtract.at(counts, right, taken)
        rules = np.concatenate([rules, np.stack([left, right], axis=1).astype(np.uint16)])
    sizes = np.zeros(len(filled), np.int64)
    sizes[filled] = np.diff(np.append(-1, ends))
    return symbols, offsets_of(sizes), rules


def expand(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that a sequence of symbols stands for; `sizes` are the expansion lengths of the rules."""
    offsets = offsets_of(np.concatenate([np.ones(first_rule, np.int64), sizes]))
    table = np.empty(offsets[-1], np.uint16)
    table[:first_rule] = np.arange(first_rule)
    cuts = offsets.tolist()
    for number, (left, right) in enumerate(rules.tolist(), first_rule):
        middle = cuts[number] + cuts[left + 1] - cuts[left]
        table[cuts[number]:middle] = table[cuts[left]:cuts[left + 1]]
        table[middle:cuts[number + 1]] = table[cuts[right]:cuts[right + 1]]
    return take_rows(table, offsets, symbols.astype(np.int64))[0]


def rule_sizes(rules: np.ndarray, first_rule: int) -> np.ndarray:
    sizes = [1] * first_rule
    for left, right in rules.tolist():
        sizes.append(sizes[left] + sizes[right])
    return np.array(sizes[first_rule:], np.int64)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file `word_bpe_49k.json` in `folder` (default: the TOKENIZER_DIR folder), as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, vocabulary: str) -> str:
    """Tokenise documents in ascending doc_id order into shards in a new folder of the shared store; returns it.

    NULL texts count as empty and hold the end id alone; repeated doc_ids stay apart, in no fixed order.
    """
    first_rule = _word_ids(vocabulary).size

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def shard() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([h[0] for h in held])
            ids, sizes = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            symbols, cuts, rules = compress(ids, offsets_of(sizes), first_rule)
            known = pc.min_max(doc_ids)
            row = {"part": part, "number": number, "first_doc": known["min"].as_py(), "last_doc": known["max"].as_py(),
                   "n_ids": len(ids), "doc_ids": doc_ids, "doc_sizes": sizes, "doc_cuts": np.diff(cuts), "first_rule": first_rule,
                   "rules": rules.tobytes(), "rule_sizes": rule_sizes(rules, first_rule).astype(np.uint32).tobytes(),
                   "symbols": symbols.tobytes()}
            kinds = {"part": pa.int32(), "number": pa.int32(), "first_rule": pa.int32(), "doc_ids": pa.list_(pa.int64()),
                     "doc_sizes": pa.list_(pa.int32()), "doc_cuts": pa.list_(pa.int32())}
            return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in row.items()], names=list(row))

        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), 4 << 20):
                ids, offsets = encode_texts(texts, vocabulary)
                held.append((batch.column("doc_id").slice(start, len(texts)), ids, np.diff(offsets)))
                start += len(texts)
                if sum(len(h[1]) for h in held) >= SHARD_IDS:
                    yield shard()
                    number, held = number + 1, []
        if held:
            yield shard()

    folder = f"{shared_root(docs.sparkSession)}/pedalflow/tokens-{uuid.uuid4().hex}"
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARD_SCHEMA).write.parquet(folder))
    return folder


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """crc32 of each document's ids as little-endian unsigned 32-bit integers."""
    cuts = offsets.tolist()
    return pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])], pa.int64())


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None, checksum: bool = False) -> DataFrame:
    """Documents of a folder of shards: doc_id, start (ids before it), n_tokens, ids.

    With `doc_id`, only shards that can hold it are read and only its own symbols are expanded. With `checksum`,
    the crc32 of the ids (`ids_crc32`) stands in their place, so that the ids never leave the task that reads them.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    # One row per shard, of millions of ids each.
    before = shards.select("part", "number", (F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col("n_ids")).alias("start"))
    if doc_id is not None:
        shards = shards.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, first = row["doc_ids"], row["first_rule"]
                sizes, cuts = np.array(row["doc_sizes"], np.int64), offsets_of(np.array(row["doc_cuts"], np.int64))
                rules = np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
                symbols, spans = np.frombuffer(row["symbols"], np.uint16), np.frombuffer(row["rule_sizes"], np.uint32)
                starts, chosen = row["start"] + offsets_of(sizes)[:-1], np.arange(len(doc_ids))
                if doc_id is not None:
                    chosen = np.array([i for i, d in enumerate(doc_ids) if d == doc_id], np.int64)
                    symbols = take_rows(symbols, cuts, chosen)[0]
                ids = expand(symbols, rules, spans.astype(np.int64), first)
                offsets = offsets_of(sizes[chosen])
                last = (_checksums(ids, offsets) if checksum
                        else pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[i] for i in chosen], pa.int64()), pa.array(starts[chosen]), pa.array(sizes[chosen]), last],
                    names=["doc_id", "start", "n_tokens", name])

    name, kind = ("ids_crc32", "bigint") if checksum else ("ids", "array<int>")
    return shards.join(before, ["part", "number"]).mapInArrow(documents, f"doc_id bigint, start bigint, n_tokens bigint, {name} {kind}")
