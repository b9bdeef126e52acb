"""Toxic passages, tagged by a linear-chain conditional random field over the words of a text.

Documents are labelled as a whole, so the labelled words that the field learns from are derived first: in a toxic
document, those that more toxic documents have than chance explains. The field has two tags. A word's score comes from the word and from
its beginning, and neighbouring tags depend on each other. The forward-backward pass gives each word's probability of
being toxic; a document's score is the highest of them, and the passages above a threshold are its offending offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.ragged import column_words, text_slices
from pedalflow.sources.storage import cut_lineage, stored

#: Labelled documents of each label that the field is fitted to, about; all if there are fewer.
LEARN_DOCUMENTS = 2_000
#: Words of a training passage, passages taken of a document, and letters of a word's beginning.
WINDOW, WINDOWS, BEGINNING = 15, 4, 5
#: Steps of the fit, and the weight that keeps its parameters small.
STEPS, SHRINK = 150, 0.02
THRESHOLD = 0.3
#: Words whose probabilities are multiplied up step by step; longer texts are joined from such blocks.
BLOCK = 64


def _running_products(steps: np.ndarray) -> np.ndarray:
    """Products of all matrices up to each one, scaled: steps is (2, 2, n), as are the products."""
    n = steps.shape[2]
    rows = -(-n // BLOCK)
    padded = np.zeros((2, 2, rows * BLOCK))
    padded[0, 0, n:] = padded[1, 1, n:] = 1
    padded[:, :, :n] = steps
    # Column k holds the k-th matrix of every block.
    found = np.ascontiguousarray(padded.reshape(2, 2, rows, BLOCK).transpose(3, 0, 1, 2))
    for k in range(1, BLOCK):
        found[k] = _times(found[k - 1], found[k])
    if rows > 1:
        carried = _running_products(found[-1])
        for k in range(BLOCK):
            found[k, :, :, 1:] = _times(carried[:, :, :-1], found[k, :, :, 1:])
    return found.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    product = np.stack([np.stack([a[i, 0] * b[0, j] + a[i, 1] * b[1, j] for j in (0, 1)]) for i in (0, 1)])
    return product / product.max(axis=(0, 1))


def toxic_chances(scores: np.ndarray, starts: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each word, by a forward and a backward pass over all chains at once.

    `scores` are the words' log-odds of being toxic, `starts` marks the first word of each text, and `links` holds the
    scores of two neighbouring tags.
    """
    if not len(scores):
        return np.empty(0)
    emit = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -40, 40))])
    steps = np.where(starts, 1.0, np.exp(links)[:, :, None]) * emit
    steps /= steps.max(axis=(0, 1))
    ahead = _running_products(steps)[0]
    # Backwards, the matrices apply from the last word on, transposed.
    turned = np.ascontiguousarray(steps.transpose(1, 0, 2)[:, :, ::-1])
    behind = np.ones((2, len(scores)))
    behind[:, :-1] = _running_products(turned).sum(axis=0)[:, ::-1][:, 1:]
    both = ahead * behind
    return both[1] / both.sum(axis=0)


@dataclass
class ToxicModel:
    """Log-odds of words and of beginnings, the score of any word, and the scores of neighbouring tags."""

    words: dict[str, float]
    beginnings: dict[str, float]
    base: float
    links: np.ndarray

    def tagged(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Each word's probability of being toxic, the texts' offsets into the words, and the words."""
        parts = pc.split_pattern_regex(texts, r"\P{L}+")
        words, index, rows = column_words(parts)
        low = [w.lower() for w in words]
        odds = np.array([self.words.get(w, 0.0) + self.beginnings.get(w[:BEGINNING], 0.0) for w in low]) + self.base
        if "" in words:  # before a leading and after a trailing sign
            odds[words.index("")] = -40.0
        starts = np.zeros(len(index) + 1, bool)
        starts[rows[:-1]] = True
        return toxic_chances(odds[index], starts[:-1], self.links), rows, parts


def _fitted(words: list[list[str]], tags: list[list[int]]) -> ToxicModel:
    """Maximum-likelihood field for passages of tagged words, by gradient steps with a step size for each parameter."""
    longest = max(map(len, words))
    names = sorted({w for passage in words for w in passage})
    starts = sorted({w[:BEGINNING] for w in names})
    number, begins = ({w: i for i, w in enumerate(known)} for known in (names, starts))
    begin = np.array([begins[w[:BEGINNING]] for w in names] + [0])
    # Words of each passage by position; positions behind its end count for nothing.
    ids = np.full((longest, len(words)), len(names))
    gold = np.zeros((longest, len(words)), np.int64)
    for column, (passage, marks) in enumerate(zip(words, tags)):
        ids[:len(passage), column] = [number[w] for w in passage]
        gold[:len(marks), column] = marks
    real = ids < len(names)
    weights = {"word": np.zeros(len(names) + 1), "begin": np.zeros(len(starts)), "base": np.zeros(1), "links": np.zeros((2, 2))}
    sums = {name: np.full(value.shape, 1e-6) for name, value in weights.items()}
    wanted = np.zeros((2, 2))
    np.add.at(wanted, (gold[:-1][real[1:]], gold[1:][real[1:]]), 1)
    for _ in range(STEPS):
        odds = (weights["word"][ids] + weights["begin"][begin[ids]] + weights["base"]) * real
        links = np.exp(weights["links"])
        emit = np.stack([np.ones_like(odds), np.exp(np.clip(odds, -40, 40))], axis=1)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(axis=0)
        for k in range(1, longest):
            ahead[k] = np.where(real[k], links.T @ ahead[k - 1], ahead[k - 1]) * emit[k]
            ahead[k] /= ahead[k].sum(axis=0)
        for k in range(longest - 1, 0, -1):
            behind[k - 1] = np.where(real[k], links @ (emit[k] * behind[k]), behind[k])
            behind[k - 1] /= behind[k - 1].sum(axis=0)
        both = ahead * behind
        miss = (gold - both[:, 1] / both.sum(axis=1)) * real
        pairs = ahead[:-1, :, None] * links[:, :, None] * (emit * behind)[1:, None]
        pairs = pairs / pairs.sum(axis=(1, 2), keepdims=True) * real[1:, None, None]
        word = np.bincount(ids.ravel(), miss.ravel(), len(names) + 1)
        slopes = {"word": word, "begin": np.bincount(begin, word, len(starts)), "base": miss.sum(keepdims=True).ravel(),
                  "links": wanted - pairs.sum(axis=(0, 3))}
        for name, slope in slopes.items():
            slope = slope - (SHRINK if name != "base" else 0) * weights[name]
            sums[name] += slope ** 2
            weights[name] += 0.5 * slope / np.sqrt(sums[name])
    return ToxicModel({w: float(v) for w, v in zip(names, weights["word"]) if abs(v) > 0.01},
                      {w: float(v) for w, v in zip(starts, weights["begin"]) if abs(v) > 0.01}, float(weights["base"][0]), weights["links"])


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"\P{L}+"), lambda w: w != "")


def _telling_words(texts: DataFrame) -> list[str]:
    """Words that more toxic texts have than chance explains, from rows (toxic, words, kin).

    A word's evidence is the log-likelihood ratio between its own share of toxic texts and the overall one. It must
    outweigh the number of words that are tried.
    """
    totals = texts.agg(F.count_distinct("kin"), F.count_distinct(F.when(F.col("toxic") == 1, F.col("kin")))).first()
    if not totals[1]:
        return []
    share = min(totals[1] / totals[0], 0.999)
    per_word = texts.select("toxic", "kin", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "toxic").agg(F.count_distinct("kin").alias("n"))
    found = per_word.groupBy("word").agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col("n"))), F.lit(0)).alias(n) for k, n in ((1, "bad"), (0, "good"))])
    every = F.col("bad") + F.col("good")
    told = F.col("bad") * F.log(F.greatest("bad", F.lit(1)) / every / share) + F.col("good") * F.log(F.greatest("good", F.lit(1)) / every / (1 - share))
    found = cut_lineage(found.withColumn("told", F.when(F.col("bad") > every * share, told)))
    return [r.word for r in found.where(F.col("told") > np.log(max(found.count(), 1)) + 3).select("word").collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, size: int = LEARN_DOCUMENTS) -> ToxicModel:
    """Fit the field to documents (doc_id, text) with labels (doc_id, toxic); rows without a label or an id are passed over.

    About `size` documents of each label are used, chosen by a hash of the id, and some passages of each. Of conflicting
    labels of one document the toxic one counts. Without toxic documents the model finds nothing.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = labels.groupBy("toxic").agg((F.lit(float(size)) / F.count("*")).alias("share"))
    chosen = labels.join(F.broadcast(share), "toxic").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    # The sample is small, and Spark broadcasts it as a stored table: texts are not shuffled for it.
    words = _words(F.col("text"))
    # Near copies mostly share their smallest hash of three neighbouring words, and then count once.
    neighbours = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))), lambda i: F.xxhash64(F.slice("words", i + 1, 3)))
    texts = stored(docs.join(stored(chosen.select("doc_id", "toxic")), "doc_id").select("toxic", words.alias("words"))
                   .where(F.size("words") > 0).withColumn("kin", F.array_min(neighbours)))
    marked = _telling_words(texts)
    if not marked:
        return ToxicModel({}, {}, -40.0, np.zeros((2, 2)))
    # Passages around marked words of toxic documents, and evenly spread ones of clean documents.
    tags = F.transform("words", lambda w: w.isin(marked).cast("int"))
    hits = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("tags", i) == 1)
    spread = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS - 1)), lambda i: F.floor(i * F.size("words") / WINDOWS).cast("int"))
    at = F.when(F.col("toxic") == 1, F.slice(hits, 1, WINDOWS)).otherwise(spread)
    begin = F.greatest(F.col("at") - WINDOW // 2, F.lit(0)) + 1
    known = F.when(F.col("toxic") == 1, tags).otherwise(F.transform("words", lambda w: F.lit(0)))
    passages = (texts.withColumn("tags", known).withColumn("at", F.explode(at))
                .select(F.slice("words", begin, WINDOW).alias("words"), F.slice("tags", begin, WINDOW).alias("tags")).distinct().collect())
    passages.sort()
    return _fitted([r.words for r in passages], [r.tags for r in passages])


def toxic_passages(text: Column, model: ToxicModel) -> Column:
    """Toxicity of a text column: struct<score, spans>, with the spans of toxic words as start and stop in characters.

    The score is 0 for NULL and for texts without letters. Neighbouring toxic words share a span.
    """

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, stop: int>>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            scores, spans = [np.empty(0)], []
            for texts in text_slices(batch, 2 << 20):
                chances, rows, parts = model.tagged(texts)
                scores.append(np.maximum.reduceat(chances, rows[:-1]))
                found = [None] * len(texts)
                for i in np.flatnonzero(scores[-1] >= THRESHOLD).tolist():
                    found[i] = _spans(texts[i], parts[i], chances[rows[i]:rows[i + 1]] >= THRESHOLD)
                spans += [s or [] for s in found]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind)], names=["score", "spans"])

    return tag(text)


def _spans(text: pa.Scalar, words: pa.ListScalar, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Characters of the runs of toxic words, from the lengths of the words and of what is between them."""
    sizes = pc.utf8_length(words.values).to_numpy()
    between = pc.utf8_length(pc.split_pattern_regex(pa.array([text.as_py()]), r"\p{L}+").flatten()).to_numpy()
    filled = sizes > 0
    sizes, toxic = sizes[filled], toxic[filled]
    stops = np.cumsum(between[:len(sizes)] + sizes)
    edge = np.diff(np.concatenate([[0], toxic.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    return list(zip((stops - sizes)[first].tolist(), stops[last].tolist()))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of each document, by a field that has not seen a fourth of the documents (`held_out`).

    NULL and empty texts score 0; repeated rows give repeated results; documents without an id are never learned from.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_toxicity(docs, labels.where(~held))
    found = docs.select("doc_id", held.alias("held_out"), toxic_passages(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"), F.col("found.spans").alias("spans"))
