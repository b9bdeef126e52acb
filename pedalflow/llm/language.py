"""Language identification by unigram piece models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability
of a word is the sum over all ways to cut it into pieces, found by a forward pass over its
letters; a text's score is the product over its words. Piece probabilities are learned from
labelled words by expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.ragged import column_words, text_slices
from pedalflow.sources.storage import stored

MARK = "▁"
UNKNOWN = "und"
#: Different texts of each language that the probabilities are learned from, about; all labelled ones if there are fewer.
LEARN_ROWS = 4_000
PASSES = 3
FLOOR = 1e-7


@dataclass
class Lattice:
    """The vocabulary as a trie: sorted (node, letter) keys with the node they lead to, and each node's piece."""

    letters: dict[str, int]
    steps: np.ndarray
    leads: np.ndarray
    piece: np.ndarray
    n_pieces: int
    longest: int

    def codes(self, words: list[str]) -> np.ndarray:
        """Letters of equally long words as a matrix of codes; 0 for letters outside the vocabulary."""
        points = np.array([MARK + w for w in words]).view(np.int32).reshape(len(words), -1)
        known = np.array(sorted(map(ord, self.letters)), np.int32)
        place = np.minimum(np.searchsorted(known, points), len(known) - 1)
        return np.where(known[place] == points, place + 1, 0)

    def pieces_from(self, codes: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pieces that begin at `start`: their end, the words that have them and their numbers (-1: a lone letter)."""
        rows, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for end in range(start, min(codes.shape[1], start + self.longest)):
            key = node * (len(self.letters) + 1) + codes[rows, end]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[place] == key
            if end == start and not on.all():
                yield end + 1, rows[~on], np.full(int((~on).sum()), -1)
            rows, node = rows[on], self.leads[place[on]]
            if not len(rows):
                return
            number = self.piece[node]
            real = number >= 0 if end > start else slice(None)
            if len(rows[real]):
                yield end + 1, rows[real], number[real]

    def forward(self, codes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log of the summed probability of every prefix: (letters + 1, words, languages).

        `chances` holds log probabilities, languages by pieces; its last column is for lone letters without a piece.
        """
        reach = np.full((codes.shape[1] + 1, len(codes), len(chances)), -np.inf)
        reach[0] = 0
        for start in range(codes.shape[1]):
            for end, rows, number in self.pieces_from(codes, start):
                reach[end, rows] = np.logaddexp(reach[end, rows], reach[start, rows] + chances[:, number].T)
        return reach

    def expected(self, codes: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in the words, by their counts, for one language (last entry: lone letters)."""
        ahead, size = self.forward(codes, chances[None])[:, :, 0], codes.shape[1]
        behind = np.full((size + 1, len(codes)), -np.inf)
        behind[size] = 0
        total = np.zeros(self.n_pieces + 1)
        for start in range(size - 1, -1, -1):
            for end, rows, number in self.pieces_from(codes, start):
                path = chances[number] + behind[end, rows]
                behind[start, rows] = np.logaddexp(behind[start, rows], path)
                np.add.at(total, number, counts[rows] * np.exp(ahead[start, rows] + path - ahead[size, rows]))
        return total


def public_pieces(folder: str | None = None) -> Lattice:
    """Trie of the pieces of `piece_bpe_32k.model` that consist of lower-case letters, word starts marked."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = (source.id_to_piece(i) for i in range(source.get_piece_size()))
    pieces = sorted({p for p in names if (w := p.removeprefix(MARK)) == w.lower() and (w.isalpha() or p == MARK)})
    letters = {c: i for i, c in enumerate(sorted({c for p in pieces for c in p}), 1)}
    width, edges, ends = len(letters) + 1, {}, {}
    for number, piece in enumerate(pieces):
        node = 0
        for c in piece:
            node = edges.setdefault(node * width + letters[c], len(edges) + 1)
        ends[node] = number
    steps = np.array(sorted(edges))
    piece = np.full(len(edges) + 1, -1)
    piece[list(ends)] = list(ends.values())
    return Lattice(letters, steps, np.array([edges[k] for k in steps.tolist()]), piece, len(pieces), max(map(len, pieces)))


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    yield from (part for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(part))


def _letters_only(texts: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " "), " ")


@dataclass
class LanguageModel:
    lattice: Lattice
    languages: list[str]
    chances: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each text (-1: no letters or nothing learned) and its posterior."""
        plain = _letters_only(texts)
        words, index, rows = column_words(pc.split_pattern(plain, " "))
        scores = np.zeros((len(words), len(self.languages)))
        for part in _by_length(words):
            if words[part[0]]:
                for rest in range(0, len(part), 20_000):
                    few = part[rest:rest + 20_000]
                    scores[few] = self.lattice.forward(self.lattice.codes([words[i] for i in few]), self.chances)[-1]
        summed = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(scores[index], axis=0)])
        per_text = summed[rows[1:]] - summed[rows[:-1]]
        if not len(self.languages):
            return np.full(len(texts), -1), np.zeros(len(texts))
        best = per_text.argmax(axis=1)
        posterior = 1 / np.exp(per_text - per_text.max(axis=1, keepdims=True)).sum(axis=1)
        empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
        return np.where(empty, -1, best), np.where(empty, 0.0, posterior)


def learn_languages(labelled: DataFrame, lattice: Lattice, rows: int = LEARN_ROWS) -> LanguageModel:
    """Fit piece probabilities to rows (text, lang); rows without either are passed over.

    Each text of a language counts once, however many copies it has. About `rows` texts of each language are
    used, chosen by a hash, so what one language gathers in a task is bounded. No labelled rows give a model that knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    texts = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    share = stored(texts.groupBy("lang").count().select("lang", (F.lit(float(rows)) / F.col("count")).alias("share")))
    chosen = labelled.join(share, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    chosen = chosen.select("lang", "text").distinct()
    words = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count())

    def fit(group: pa.Table) -> pa.Table:
        found, counts = group["word"].to_pylist(), group["count"].to_numpy().astype(float)
        chances = np.full(lattice.n_pieces + 1, -np.log(lattice.n_pieces))
        for _ in range(PASSES):
            uses = sum(lattice.expected(lattice.codes([found[i] for i in part]), counts[part], chances)
                       for part in _by_length(found))
            chances = np.log(uses / uses.sum() + FLOOR)
        return pa.table({"lang": [group["lang"][0].as_py()], "chances": pa.array([chances], pa.list_(pa.float64()))})

    learned = sorted(words.groupBy("lang").applyInArrow(fit, "lang string, chances array<double>").collect())
    return LanguageModel(lattice, [r[0] for r in learned],
                         np.array([r[1] for r in learned]).reshape(len(learned), lattice.n_pieces + 1))


def identified(text: Column, model: LanguageModel) -> Column:
    """Language and posterior of a text column, struct<lang_pred, score>; `und` and 0 for texts without letters."""
    names = np.array([*model.languages, UNKNOWN])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            best, score = [np.empty(0, np.int64)], [np.empty(0)]
            for texts in text_slices(batch):
                one, other = model.predict(texts)
                best.append(one)
                score.append(other)
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()),
                                              pa.array(np.concatenate(score))], names=["lang_pred", "score"])

    return identify(text)
