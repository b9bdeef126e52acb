"""SentencePiece encoding and decoding with a public BPE piece vocabulary.

The best path of a text is found word by word. The distinct marked words of a slice of
texts are sorted, which is the depth-first order of their trie, and the forward table of
one word is kept for the prefix that it shares with the next, so a common prefix is
scored once. In a BPE model, the best path of every prefix has one last piece, and two
neighbouring pieces belong to a best path exactly when their joined text is encoded as
these two; the forward table therefore holds the last piece of each prefix. The ids are
those of the SentencePiece library for the same model file.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.ragged import coded_words, offsets_of, row_blocks, take_rows, text_slices

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words or ids that are held as Python strings or put into texts at a time.
TOGETHER = 1 << 17


@dataclass
class PieceModel:
    """Pieces of a model: text to (id, score), the bytes that each id stands for, ids of single bytes."""

    pieces: dict[str, tuple[int, float]]
    spelled: list[bytes]
    byte_ids: list[int]
    longest: int = 0
    stable: dict[tuple[str, str], bool] = field(default_factory=dict)

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-scored neighbours, leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.pieces[t][1], -i) for i in range(len(parts) - 1)
                      if (t := parts[i] + parts[i + 1]) in self.pieces]
            if not joined:
                break
            i = -max(joined)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def neighbours(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their joined text is encoded."""
        if len(self.stable) > 300_000:  # a cache only
            self.stable.clear()
        fits = self.stable[sys.intern(left), sys.intern(right)] = self.merge(left + right) == ([left, right] if left else [right])
        return fits

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the words, each with a mark before it, in sorted order as a ragged table (values, offsets), and each word's row in it."""
        pieces, stable, longest = self.pieces, self.stable, self.longest
        order = pc.sort_indices(words)
        ordered = (MARK + w for first in range(0, len(words), TOGETHER) for w in words.take(order.slice(first, TOGETHER)).to_pylist())
        values, offsets = array("i"), np.zeros(len(words) + 1, np.int64)
        # Per prefix length of the word at hand: its last piece, that piece's start and its id (None: not a piece).
        before, last, begin, code = "", [""], [0], [None]
        for k, word in enumerate(ordered, 1):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], begin[shared + 1:], code[shared + 1:]
            size = len(word)
            for end in range(shared + 1, size + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    if piece in pieces or start == end - 1:
                        fits = stable.get((last[start], piece))
                        if fits or fits is None and self.neighbours(last[start], piece):
                            last.append(piece)
                            begin.append(start)
                            code.append(pieces[piece][0] if piece in pieces else None)
                            break
            before, ids = word, []
            while size:
                if code[size] is None:
                    ids.extend(self.byte_ids[b] for b in reversed(last[size].encode()))
                else:
                    ids.append(code[size])
                size = begin[size]
            ids.reverse()
            values.extend(ids)
            offsets[k] = len(values)
        rank = np.empty(len(words), np.int64)
        rank[order.to_numpy()] = np.arange(len(words))
        return np.array(values, np.int32), offsets, rank

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Consecutive runs of the texts, each with its ids as a ragged table. An empty text has none.

        Equal words of all the texts are encoded once; the ids of all the texts are never held together.
        """
        filled = pc.not_equal(texts, "")
        # A word is cut before a single space; further and leading spaces belong to the word that follows.
        marked = pc.replace_substring_regex(texts.filter(filled), "^ ", MARK)
        marked = pc.replace_substring(pc.replace_substring(marked, "  ", " " + MARK), MARK + " ", MARK + MARK)
        words, index, rows = coded_words(pc.split_pattern(marked, " "))
        del marked
        values, offsets, rank = self.encode_words(words)
        per_text = np.zeros(len(texts), np.int64)
        per_text[filled.to_numpy(zero_copy_only=False)] = np.diff(rows)
        starts = offsets_of(per_text)
        for first, last in row_blocks(starts, TOGETHER):
            ids, lengths = take_rows(values, offsets, rank[index[starts[first]:starts[last]]])
            yield texts.slice(first, last - first), ids, offsets_of(lengths)[starts[first:last + 1] - starts[first]]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of a ragged table of ids: pieces joined, marks read as spaces, without the leading mark."""
        starts = offsets_of(np.fromiter(map(len, self.spelled), np.int64, len(self.spelled)))
        spelled = np.frombuffer(b"".join(self.spelled), np.uint8)
        texts = []
        for first, last in row_blocks(offsets, TOGETHER):  # every letter takes some dozens of bytes on its way
            letters, sizes = take_rows(spelled, starts, ids[offsets[first]:offsets[last]])
            data, cuts = letters.tobytes(), offsets_of(sizes)[offsets[first:last + 1] - offsets[first]].tolist()
            texts += [data[a + 1:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        return texts


def load_model(folder: str | None = None) -> PieceModel:
    """Read the vocabulary `piece_bpe_32k.model` from `folder` (default: the TOKENIZER_DIR folder)."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    names = [source.id_to_piece(i) for i in range(source.get_piece_size())]
    plain = [i for i in range(len(names)) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
    if any(MARK in names[i].lstrip(MARK) or " " in names[i] for i in plain):
        raise ValueError("this vocabulary has pieces that cross words")
    byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    spelled = [b""] * len(names)
    for i in plain:
        spelled[i] = names[i].replace(MARK, " ").encode()
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return PieceModel({names[i]: (i, source.get_score(i)) for i in plain}, spelled, byte_ids,
                      max(len(names[i]) for i in plain))


def encoded(text: Column, model: PieceModel) -> Column:
    """Piece ids of a text column, array<int>; NULL and empty texts have no ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                for _, ids, offsets in model.encode(texts):
                    yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return encode(text)


def decoded(ids: Column, model: PieceModel) -> Column:
    """Text of a column of piece ids; NULL and empty lists give the empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            batch = pc.fill_null(batch, pa.scalar([], batch.type))
            offsets = batch.offsets.to_numpy().astype(np.int64)
            values = batch.flatten().to_numpy()
            yield pa.array(model.decode(values, offsets - offsets[0]), pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: doc_id, ids, n_ids and whether decoding the ids restores the text.

    The vocabulary writes a space and the mark U+2581 alike, so a text restores with that mark
    read as a space. Repeated rows give repeated results; other columns are not read.
    """

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                for run, ids, offsets in model.encode(texts):  # each run is sent on at once
                    same = pc.equal(pa.array(model.decode(ids, offsets), pa.string()), pc.replace_substring(run, MARK, " "))
                    yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), same], names=["ids", "restored"])

    found = docs.select("doc_id", encode("text").alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").alias("n_ids"), "found.restored")
