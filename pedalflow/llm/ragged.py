"""Small Arrow and numpy helpers for text columns: bounded slices, words of a column, ragged tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut a string column into consecutive slices of about `max_bytes` (one text at least), NULL as empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts.slice(start, stop - start)


def coded_words(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a column of word lists, each word's index into them, and the rows' offsets."""
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(), (offsets - offsets[0]).astype(np.int64)


def column_words(lists: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """`coded_words` with the distinct words as a list."""
    words, index, rows = coded_words(lists)
    return words.to_pylist(), index, rows


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges (first, last) of a ragged table's rows, with up to `size` values each (one row at least)."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def take_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged table (values cut at offsets), joined in the order asked for, and their lengths."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(lengths)
    source = np.repeat(offsets[rows] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    return values[source], lengths
