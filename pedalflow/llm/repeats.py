"""Removal of passages that an earlier document holds already, found with sorted suffixes.

Every 50-byte string of a text is filed under the smallest hash among its 32-byte parts, so equal
strings meet wherever they occur. Keys that only one document has are dropped first. Keys with very many
passages, as at the ends of boilerplate, are given up: their strings are filed one by one under a hash of all
50 bytes, so no key gathers more than a bounded number of different passages. Passages that are
equal as a whole are merged, and the different ones under the same keys are sorted by all their
suffixes at once: column by column from the right, each round puts one more byte of every passage in front of its last suffix and finds the new
suffix's place through the Burrows-Wheeler transform built so far. Neighbours in the finished order
that agree in 50 bytes are the same string, and the smallest doc_id among them has it first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.ragged import offsets_of, take_rows

LENGTH = 50
PART = 32
#: Strings in one passage at most, and bytes of text that a task handles at a time.
PASSAGE, SHARD_BYTES = 64, 6 << 20
#: Passages that may be filed under one key; the strings of those under a fuller key are filed one by one.
KEY_PASSAGES = 10_000
#: Passages whose suffixes are sorted together, so that all they need fits a processor's cache. Those of one key stay together.
SORTED_TOGETHER = 4096
NO_ID = np.iinfo(np.int64).max
FACTOR = 0x9E3779B97F4A7C15


def _part_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position on, from hashes of 1, 2, 4, 8 and 16 bytes."""
    size, found = 1, text.astype(np.uint64) + np.uint64(1)
    while size < PART:
        found = found[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + found[size:]
        size *= 2
    return _mixed(found)


def _mixed(found: np.ndarray) -> np.ndarray:
    found = (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def passages(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with the same key: first string, number of strings and key.

    `text` holds the documents end to end, `starts` their offsets. No run leaves its document.
    """
    first, count, keys = [], [], []
    slices = np.append(np.flatnonzero(np.append(True, np.diff(starts[:-1] >> 21) > 0)), len(starts) - 1)
    for low, high in zip(slices, slices[1:]):
        begin = starts[low]
        part = text[begin:starts[high]]
        if len(part) < LENGTH:
            continue
        least = _part_hashes(part)
        for step in (1, 2, 4, 8, 3):  # the smallest of 2, 4, 8, 16 and 19 hashes
            least = np.minimum(least[:-step], least[step:])
        inside = np.zeros(len(part) + 1, np.int8)
        long = np.flatnonzero(np.diff(starts[low:high + 1]) >= LENGTH) + low
        inside[starts[long] - begin] += 1
        inside[starts[long + 1] - begin - LENGTH + 1] -= 1
        inside = np.cumsum(inside, dtype=np.int8)[:len(least)] > 0
        cut = np.append(True, least[1:] != least[:-1])
        cut[starts[low:high][starts[low:high] - begin < len(cut)] - begin] = True
        cut[::PASSAGE] = True
        cut[1:] |= inside[1:] != inside[:-1]
        at = np.flatnonzero(cut)
        size = np.diff(np.append(at, len(least)))
        good = inside[at]
        first.append(at[good] + begin)
        count.append(size[good])
        keys.append(least[at[good]])
    none = np.empty(0, np.int64)
    return tuple(np.concatenate([*parts, none.astype(kind)]) for parts, kind in ((first, np.int64), (count, np.int64), (keys, np.uint64)))


def distinct(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different passages of a text: where each occurs first, and each passage's number among them."""
    width = int(sizes.max(initial=0))
    rows = np.zeros((len(starts), width + 1), np.uint8)
    rows[:, width] = sizes
    for column in range(width):
        some = np.flatnonzero(sizes > column)
        rows[some, column] = text[starts[some] + column]
    _, first, number = np.unique(rows.view(f"V{width + 1}").ravel(), return_index=True, return_inverse=True)
    return first, number


def single_strings(text: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The 50-byte strings of some passages: each one's passage, its number among the different ones, those one after another, their hashes."""
    counts = np.diff(offsets)[rows] - LENGTH + 1
    owner = np.repeat(rows, counts)
    start = np.arange(len(owner)) + np.repeat(offsets[rows] - offsets_of(counts)[:-1], counts)
    kept, number = distinct(text, start, np.full(len(start), LENGTH))
    letters = text[start[kept, None] + np.arange(LENGTH)]
    ends = [_part_hashes(part.ravel())[::PART] for part in (letters[:, :PART], letters[:, -PART:])] if len(kept) else [np.empty(0, np.uint64)] * 2
    return owner, number, letters.ravel(), _mixed(ends[0] * np.uint64(FACTOR) + ends[1])


def sorted_suffixes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the passages in order, as passage numbers and suffix lengths.

    Bytes must be below 255. Each round inserts one byte per passage; passages that are used up rest.
    """
    sizes, n = np.diff(offsets), len(offsets) - 1
    kind = np.int32 if n <= 1 << 15 else np.int64

    def front(passage: np.ndarray, done: int) -> np.ndarray:
        """The byte before the last `done` ones plus 1, or 0 if none is left."""
        left = sizes[passage] - done
        return np.where(left > 0, text[offsets[passage] + np.maximum(left - 1, 0)].astype(kind) + 1, 0)

    # Each suffix in order as one number: its passage, its length, and in the lowest byte the letter before it.
    suffix = np.arange(n, dtype=kind)
    suffix = suffix << 16 | front(suffix, 0)
    newest = np.arange(n)
    for done in range(1, int(sizes.max(initial=0)) + 1):
        before = (suffix & 255).astype(np.uint8)
        order = np.argsort(before, kind="stable")[len(before) - np.count_nonzero(before):]
        grows = np.zeros(len(before), bool)
        grows[newest] = True
        rank = np.flatnonzero(grows[order])  # the suffixes that grow by a byte, in their new order
        passage = suffix[order[rank]] >> 16
        newest = n + rank
        old = np.ones(n + len(order), bool)
        old[newest] = False
        merged = np.empty(len(old), kind)
        merged[old] = suffix
        merged[newest] = passage << 16 | done << 8 | front(passage, done)
        suffix = merged
    return suffix >> 16, suffix >> 8 & 255


def first_holders(text: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each 50-byte string of the passages, in their order, the smallest id among passages that hold it."""
    owner, length = sorted_suffixes(text, offsets)
    whole = length >= LENGTH
    owner, length = owner[whole], length[whole]
    start = offsets[owner + 1] - length
    new = np.ones(len(start), bool)
    for part in range(1, len(start), 1 << 18):  # neighbours that agree in 50 bytes are one string
        rows = text[start[part - 1:part + (1 << 18), None] + np.arange(LENGTH)]
        new[part:part + (1 << 18)] = (rows[1:] != rows[:-1]).any(axis=1)
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(docs[owner], np.flatnonzero(new)) if len(start) else np.empty(0, np.int64)
    windows = offsets_of(np.maximum(np.diff(offsets) - LENGTH + 1, 0))
    found = np.empty(windows[-1], np.int64)
    found[windows[owner] + start - offsets[owner]] = least[group]
    return found


def holders_by_key(text: np.ndarray, offsets: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """As `first_holders`, for passages that can only have strings in common if their keys are equal."""
    _, keys = np.unique(keys, return_inverse=True)
    longest = np.zeros(len(keys), np.int64)
    np.maximum.at(longest, keys, np.diff(offsets))
    order = np.lexsort((keys, longest[keys]))  # keys with equally long passages together, so that these end in the same round
    ends = np.append(np.flatnonzero(np.diff(keys[order])) + 1, len(order))
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    windows, low = offsets_of(counts), 0
    found = np.empty(windows[-1], np.int64)
    while low < len(order):
        high = ends[min(np.searchsorted(ends, low + SORTED_TOGETHER), len(ends) - 1)]
        part = order[low:high]
        some, sizes = take_rows(text, offsets, part)
        at = np.repeat(windows[part] - offsets_of(counts[part])[:-1], counts[part])
        found[at + np.arange(len(at))] = first_holders(some, offsets_of(sizes), docs[part])
        low = high
    return found


def _in_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket and half of the hash: as buckets are equally large, few keys of one bucket share that half."""
    return keys % np.uint64(buckets) << np.uint64(32) | keys >> np.uint64(32)


class _Shard:
    """The documents of a shard by ascending id, end to end, and their passages."""

    def __init__(self, rows: pa.Table, buckets: int):
        rows = rows.sort_by([("doc", "ascending"), ("row", "ascending")]).combine_chunks()
        self.ids, self.docs = rows["doc_id"], rows["doc"].to_numpy()
        texts = rows["text"].chunk(0) if len(rows) else pa.array([], pa.binary())
        self.starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[self.starts[0]:self.starts[-1]]
        self.starts -= self.starts[0]
        self.first, self.count, keys = passages(self.text, self.starts)
        self.keys = _in_buckets(keys, buckets)
        self.doc = self.docs[np.searchsorted(self.starts, self.first, side="right") - 1]

    def shared(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Passages with one of the keys, equal ones once: which passages those are, each one's number, text, offsets."""
        keys = np.sort(keys)
        at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, self.keys), len(keys) - 1)] == self.keys) if len(keys) else np.empty(0, np.int64)
        sizes = self.count[at] + LENGTH - 1
        kept, number = distinct(self.text, self.first[at], sizes)
        offsets = offsets_of(sizes[kept])
        letters = self.text[np.repeat(self.first[at[kept]] - offsets[:-1], sizes[kept]) + np.arange(offsets[-1])]
        return at, number, letters, offsets


def _packed(values: np.ndarray, kind=None) -> bytes:
    """Values as compressed bytes behind their size. Sorted passages share their beginnings and shrink well."""
    values = np.ascontiguousarray(values, kind)
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()  # all first bytes, then all second ones: high bytes hardly differ
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    data = (np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), codec="zstd", asbytes=True), np.uint8) for x in column.to_pylist())
    return [np.ascontiguousarray(part.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for part in data]


def _steps(rising: np.ndarray) -> bytes:
    """Rising numbers as their differences, packed."""
    return _packed(np.diff(rising, prepend=0), np.int32)


def _from_steps(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([*map(np.cumsum, _unpacked(column, np.int32)), np.empty(0, np.int64)])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([*_unpacked(column, kind), np.empty(0, kind)])


def _bucket_keys(rows: pa.Table, column: str = "keys") -> np.ndarray:
    """Keys that were sent without their bucket, which is the upper half."""
    parts = [np.uint64(bucket) << np.uint64(32) | keys for bucket, keys in zip(rows["bucket"].to_pylist(), _unpacked(rows[column], np.uint32))]
    return np.concatenate([*parts, np.empty(0, np.uint64)])


def _by_bucket(keys: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each bucket, among all or the given ones."""
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable") if rows is None else rows[np.argsort(bucket[rows], kind="stable")]
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        yield int(bucket[part[0]]), part


def filed_passages(docs: DataFrame, n: int) -> DataFrame:
    """Passages that several documents may hold, by bucket and shard, from rows (shard, doc_id, doc, row, text)."""
    most = KEY_PASSAGES

    def keys_of(key: tuple, rows: pa.Table) -> pa.Table:
        """The shard's keys by bucket, which of them two of its documents have, and their passages."""
        shard = _Shard(rows, n)
        order = np.lexsort((shard.doc, shard.keys))
        keys, doc = shard.keys[order], shard.doc[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(keys))[:len(starts)] - 1
        keys, twice = keys[starts], doc[starts] != doc[ends]
        uses = ends - starts + 1
        out = [(b, key[0].as_py(), _packed(keys[part], np.uint32), _packed(twice[part]), _packed(uses[part], np.uint32)) for b, part in _by_bucket(keys)]
        return pa.table([list(c) for c in zip(*out)] or [[]] * 5, schema=pa.schema(
            [("bucket", pa.int32()), ("shard", pa.int32())] + [(c, pa.binary()) for c in ("keys", "twice", "uses")]))

    def shared_keys(rows: pa.Table) -> pa.Table:
        """For each shard, the keys of a bucket that another document has, too, and which of them are too full."""
        parts = _unpacked(rows["keys"], np.uint32)
        every, number = np.unique(np.concatenate(parts), return_inverse=True)
        often = np.bincount(number) > 1
        often[number[_joined(rows["twice"], bool)]] = True
        full = often & (np.bincount(number, _joined(rows["uses"], np.uint32)) > most)
        keys, fuller = ([_packed(part[some[np.searchsorted(every, part)]]) for part in parts] for some in (often, full))
        return pa.table({"bucket": rows["bucket"], "shard": rows["shard"], "keys": pa.array(keys, pa.binary()), "full": pa.array(fuller, pa.binary())})

    def shared_passages(key: tuple, rows: pa.Table, keys: pa.Table) -> pa.Table:
        """The shard's passages under shared keys, by bucket, each distinct one once with its first document.

        Rows with `full` hold single strings instead; the first of them names the keys that these had.
        """
        shard, out = _Shard(rows, n), []
        at, number, letters, offsets = shard.shared(_bucket_keys(keys))
        doc, own = np.full(len(offsets) - 1, NO_ID), np.zeros(len(offsets) - 1, np.uint64)
        np.minimum.at(doc, number, shard.doc[at])
        own[number] = shard.keys[at]
        full = _bucket_keys(keys, "full")
        single = np.isin(own, full)
        for bucket, part in _by_bucket(own, np.flatnonzero(~single)):
            text, sizes = take_rows(letters, offsets, part)
            out.append((bucket, key[0].as_py(), _steps(part), _packed(own[part], np.uint32),
                        _packed(doc[part]), _packed(sizes, np.uint8), _packed(text), None))
        owner, number, letters, hashes = single_strings(letters, offsets, np.flatnonzero(single))
        first, own = np.full(len(hashes), NO_ID), _in_buckets(hashes, n)
        np.minimum.at(first, number, doc[owner])
        for bucket, part in _by_bucket(own):
            out.append((bucket, key[0].as_py(), _steps(part), _packed(own[part], np.uint32), _packed(first[part]),
                        _packed(np.full(len(part), LENGTH), np.uint8), _packed(letters.reshape(-1, LENGTH)[part]), _packed(full)))
            full = full[:0]
        return pa.table([list(c) for c in zip(*out)] or [[]] * 8, schema=pa.schema(
            [("bucket", pa.int32()), ("shard", pa.int32())] + [(c, pa.binary()) for c in ("number", "keys", "doc", "sizes", "text", "full")]))

    keys = docs.groupBy("shard").applyInArrow(keys_of, "bucket int, shard int, keys binary, twice binary, uses binary")
    keys = keys.groupBy("bucket").applyInArrow(shared_keys, "bucket int, shard int, keys binary, full binary")
    return docs.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(
        shared_passages, "bucket int, shard int, number binary, keys binary, doc binary, sizes binary, text binary, full binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, kept (binary) and the removed spans (start, stop in bytes).

    A byte goes if it lies in a 50-byte string that also starts in a document with a smaller doc_id. NULL texts
    count as empty. Documents that share a doc_id remove nothing from each other; those without one count as the last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    n = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(n // SHARD_BYTES) + 1
    docs = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("shard"), "doc_id",
                       F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc"), F.xxhash64("text").alias("row"), "text")

    def holders(rows: pa.Table) -> pa.Table:
        """For each passage of a bucket, runs of strings with the same first holder: their number and that id."""
        data = {c: _unpacked(rows[c], kind) for c, kind in (("doc", np.int64), ("keys", np.uint32), ("sizes", np.uint8), ("text", np.uint8))}
        text, sizes = np.concatenate(data["text"]), np.concatenate(data["sizes"]).astype(np.int64)
        offsets = offsets_of(sizes)
        kept, number = distinct(text, offsets[:-1], sizes)
        doc = np.full(len(kept), NO_ID)
        np.minimum.at(doc, number, np.concatenate(data["doc"]))
        # A passage with a key of its own has no string in common with another.
        _, key, uses = np.unique(np.concatenate(data["keys"])[kept], return_inverse=True, return_counts=True)
        least, strings = np.repeat(doc, sizes[kept] - LENGTH + 1), offsets_of(sizes[kept] - LENGTH + 1)
        mixed = np.flatnonzero(uses[key] > 1)
        some, some_sizes = take_rows(text, offsets, kept[mixed])
        least[np.repeat(uses[key] > 1, np.diff(strings))] = holders_by_key(some, offsets_of(some_sizes), doc[mixed], key[mixed])
        least, _ = take_rows(least, strings, number)
        windows = offsets_of(sizes - LENGTH + 1)
        cut = np.append(True, least[1:] != least[:-1])
        cut[windows[:-1]] = True
        at = np.flatnonzero(cut)
        per_passage = np.searchsorted(at, windows)
        run = np.diff(np.append(at, len(least)))
        ends = np.cumsum([0, *map(len, data["sizes"])])
        out = {"runs": [], "length": [], "first": []}
        for a, b in zip(ends, ends[1:]):
            part = slice(per_passage[a], per_passage[b])
            out["runs"].append(_packed(np.diff(per_passage[a:b + 1]), np.uint8))
            out["length"].append(_packed(run[part], np.uint8))
            out["first"].append(_packed(least[at[part]]))
        return pa.table({"bucket": rows["bucket"], "shard": rows["shard"], "number": rows["number"], "keys": rows["keys"], "full": rows["full"]} | {c: pa.array(v, pa.binary()) for c, v in out.items()})

    def kept(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        shard = _Shard(rows, n)
        strings, found = found.filter(pc.is_valid(found["full"])), found.filter(pc.is_null(found["full"]))
        data = {"number": _from_steps(found["number"])} | {c: _joined(found[c], kind) for c, kind in
                                                           (("runs", np.uint8), ("length", np.uint8), ("first", np.int64))}
        full = _joined(strings["full"], np.uint64)
        at, number, letters, offsets = shard.shared(np.append(_bucket_keys(found), full))
        # Passages that were filed string by string get a run for each string.
        own = np.zeros(len(offsets) - 1, np.uint64)
        own[number] = shard.keys[at]
        single = np.flatnonzero(np.isin(own, full))
        owner, which, _, hashes = single_strings(letters, offsets, single)
        first = np.empty(len(hashes), np.int64)
        first[_from_steps(strings["number"])] = _joined(strings["first"], np.int64)
        for column, more in (("number", single), ("runs", np.diff(offsets)[single] - LENGTH + 1), ("length", np.ones(len(owner), np.uint8)), ("first", first[which])):
            data[column] = np.append(data[column], more)
        row = np.empty(len(data["number"]), np.int64)
        row[data["number"]] = np.arange(len(row))
        runs = offsets_of(data["runs"])
        length, _ = take_rows(data["length"].astype(np.int64), runs, row[number])
        first, per = take_rows(data["first"], runs, row[number])
        which = np.repeat(np.arange(len(at)), per)
        stop = np.cumsum(length)
        start = shard.first[at][which] + stop - length - (offsets_of(shard.count[at])[:-1])[which]
        gone = first < shard.doc[at][which]
        cover = np.zeros(len(shard.text) + 1, np.int32)
        np.add.at(cover, start[gone], 1)
        np.add.at(cover, (start + length)[gone] + LENGTH - 1, -1)
        removed = np.cumsum(cover, dtype=np.int32)[:-1] > 0
        edge = np.diff(np.concatenate([[0], removed.astype(np.int8), [0]]))
        edge_at_start = np.zeros(len(removed) + 1, bool)
        edge_at_start[shard.starts] = True
        rise = np.append(removed, False) & ((edge == 1) | edge_at_start)
        fall = np.append(False, removed) & ((edge == -1) | edge_at_start)
        starts, stops = np.flatnonzero(rise), np.flatnonzero(fall)
        doc = np.searchsorted(shard.starts, starts, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(starts - shard.starts[doc]), pa.array(stops - shard.starts[doc])], names=["start", "stop"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, shard.starts), pa.int32()), spans)
        left = offsets_of(~removed)[shard.starts]
        texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(left.astype(np.int32).tobytes()), pa.py_buffer(shard.text[~removed].tobytes())])
        return pa.table({"doc_id": shard.ids, "n_bytes": np.diff(shard.starts), "kept": texts, "removed": spans})

    found = filed_passages(docs, n)
    found = found.groupBy("bucket").applyInArrow(holders, "bucket int, shard int, number binary, keys binary, full binary, runs binary, length binary, first binary")
    return docs.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
        kept, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, stop: bigint>>")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes, removed spans and a digest of what is left, for each document."""
    return without_repeats(docs).select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
                                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
