"""Personal data in texts: base patterns, and further spans that a weakly supervised classifier accepts.

Loose patterns propose spans. Labelers vote on each proposal: a format check, a gazetteer of number
prefixes and one of the words that stand before it, and its length. Expectation-maximisation
estimates how reliable each labeler is from their agreement alone, and a logistic classifier over
the span's own features is trained on the resulting probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.spans import MATCHES, labelled, matches, report, running

BASE = ("email", "ip", "card", "phone")
#: A match starts at a run's first character or where the last match ended, so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL = r"(?<![0-9+.)-]|[0-9+)]\x20)\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])"

#: Words that announce a number of a person, and words that announce another number.
PERSONAL_WORDS = "tel|telephone|phone|mobile|cell|call|fax|card|visa|mastercard|account|iban|contact|telefon|karte|konto|carte|compte|tarjeta|cuenta"
OTHER_WORDS = "order|invoice|ref|reference|isbn|issn|version|build|page|figure|table|serial|part|item|id|nr|no"
#: First digits of payment cards by their issuers.
CARD_PREFIX = "^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5|4[4-9])|35|30[0-5]|36|38)"

#: Positions before and behind every text.
NOWHERE = (-1, 1 << 40)

LABELERS = ("format", "prefix", "words", "length")
FEATURES = ("long", "spaced", "announced", "other", "leading")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def proposed_spans(text: Column) -> Column:
    """All spans to decide on, sorted: the base kinds, and loose ones of kind `account` and `national`."""
    def size(span: Column) -> Column:
        return F.length(_digits(span["value"]))

    def card(span: Column) -> Column:
        return size(span).between(14, 19) & _luhn(_digits(span["value"]))

    def where(sign: Column, pattern: str) -> Column:
        """Matches in texts that hold a sign of the pattern, which is quick to see."""
        return F.when(sign, matches(text, pattern)).otherwise(F.array().cast(MATCHES))

    digits = F.rlike(text, F.lit("[0-9]{3}"))
    numbers = where(F.rlike(text, F.lit(r"[0-9][\x20-]?[0-9]")), CARD)
    emails = where(F.contains(text, F.lit("@")), EMAIL)
    hosts = F.filter(where(F.rlike(text, F.lit(r"[0-9]\.[0-9]")), IP), lambda s: F.rlike(s["value"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
    phones = F.filter(where(F.contains(text, F.lit("+")), PHONE), lambda s: size(s).between(10, 15))
    kinds = [labelled(emails, "email", 0), labelled(hosts, "ip", 1), labelled(F.filter(numbers, card), "card", 2),
             labelled(phones, "phone", 3), labelled(F.filter(numbers, lambda s: ~card(s) & size(s).between(12, 19)), "account", 4),
             labelled(where(digits, NATIONAL), "national", 5)]
    return F.array_sort(F.concat(*kinds))


def _votes(span: Column) -> dict[str, Column]:
    """Vote of each labeler on a span: 1 for personal data, -1 against, 0 to abstain."""
    digits = _digits(span["value"])
    words = F.lower(span["before"])
    number = span["kind"].isin("card", "account")
    return {
        "format": F.when(span["kind"].isin("email", "phone"), 1).when(number, F.when(_luhn(digits), 1).otherwise(-1)).otherwise(0),
        "prefix": F.when(number, F.when(F.rlike(digits, F.lit(CARD_PREFIX)), 1).otherwise(-1))
                   .when(span["kind"] == "ip", F.when(F.rlike(span["value"], F.lit(r"^(?:0|10|127|192\.168)\.")), -1).otherwise(1)).otherwise(0),
        "words": F.when(F.rlike(words, F.lit(rf"\b(?:{PERSONAL_WORDS})\b[^a-z]*$")), 1)
                  .when(F.rlike(words, F.lit(rf"\b(?:{OTHER_WORDS})\b[^a-z]*$")), -1).otherwise(0),
        "length": F.when(number, F.when(F.length(digits).isin(15, 16), 1).otherwise(-1))
                   .when(span["kind"].isin("phone", "national"), F.when(F.length(digits).between(9, 12), 1).otherwise(-1)).otherwise(0),
    }


def _features(span: Column) -> dict[str, Column]:
    """What the classifier sees of a span, each 0 or 1."""
    digits, words = _digits(span["value"]), F.lower(span["before"])
    seen = {
        "long": F.length(digits) >= 15, "spaced": F.rlike(span["value"], F.lit(r"[\x20-]")),
        "announced": F.rlike(words, F.lit(rf"\b(?:{PERSONAL_WORDS})\b")), "other": F.rlike(words, F.lit(rf"\b(?:{OTHER_WORDS})\b")),
        "leading": F.rlike(digits, F.lit("^[1-9]")),
    }
    return {name: value.cast("int") for name, value in seen.items()}


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation-maximisation over independent labelers.

    `votes` holds -1, 0 or 1 by pattern and labeler. The start is the majority vote.
    """
    chance = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        score = np.zeros((len(votes), 2))
        for side, weight in enumerate((counts * (1 - chance), counts * chance)):
            score[:, side] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                uses = np.array([weight[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                score[:, side] += np.log(uses / uses.sum())[labeler + 1]
        chance = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))
    return chance


def train_classifier(rows: np.ndarray, chance: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier (first: the constant) for 0/1 features, by gradient steps on soft labels."""
    rows = np.hstack([np.ones((len(rows), 1)), rows])
    weights, share = np.zeros(rows.shape[1]), counts / counts.sum()
    for _ in range(steps):
        error = 1 / (1 + np.exp(-rows @ weights)) - chance
        weights -= 2.0 * (rows.T @ (share * error) + 1e-3 * weights)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with their personal data in a column `spans`, sorted (see `spans.labelled`).

    Spans of the base kinds always count; loose ones count when the classifier gives them half or more and
    they overlap no base span. NULL texts count as empty; a column `spans`
    that the documents had is replaced; repeated rows give repeated results. The texts are read once to train
    and once to decide.
    """
    found = docs.withColumn("spans", proposed_spans(F.coalesce("text", F.lit(""))))
    span = F.col("span")
    votes, features = _votes(span), _features(span)
    # At most a row for each combination of votes and features.
    seen = (found.select(F.explode("spans").alias("span")).groupBy(*[v.alias(n) for n, v in votes.items()], *[f.alias(f"f_{n}") for n, f in features.items()])
            .count().collect())
    if not seen:
        return found
    table = np.array([list(r) for r in seen])
    counts = table[:, -1].astype(float)
    chance = reliabilities(table[:, :len(LABELERS)], counts)
    weights = train_classifier(table[:, len(LABELERS):-1], chance, counts)

    def kept(spans: Column) -> Column:
        def good(span: Column, last: Column, following: Column) -> Column:
            score = sum((F.lit(float(w)) * f for w, f in zip(weights[1:], _features(span).values())), F.lit(float(weights[0])))
            return span["kind"].isin(*BASE) | ((score >= 0) & (last <= span["start"]) & (following >= span["stop"]))

        # Spans are sorted by start: a base span overlaps a loose one if it ends behind the loose one's start or begins before its end.
        ends = running(F.transform(spans, lambda s: F.when(s["kind"].isin(*BASE), s["stop"]).otherwise(NOWHERE[0])), F.greatest, F.lit(NOWHERE[0]))
        begins = F.transform(F.reverse(spans), lambda s: F.when(s["kind"].isin(*BASE), s["start"]).otherwise(NOWHERE[1]))
        rows = F.arrays_zip(spans.alias("span"), ends.alias("last"), F.reverse(running(begins, F.least, F.lit(NOWHERE[1]))).alias("following"))
        return F.transform(F.filter(rows, lambda r: good(r["span"], r["last"], r["following"])), lambda r: r["span"])

    loose = F.exists("spans", lambda s: ~s["kind"].isin(*BASE))
    return found.withColumn("spans", F.when(loose, kept(F.col("spans"))).otherwise(F.col("spans")))


def personal_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text, for each document."""
    return report(find_personal_data(docs), BASE)
