"""Secret scan over an inverted index of trigrams.

Each rule's pattern is reduced to a Boolean query: a match must hold all trigrams of one of a few
alternatives. The texts' postings for those trigrams are intersected, and only texts that satisfy a
rule's query are searched with its pattern. Patterns without mandatory trigrams search every text.
"""

from __future__ import annotations

from itertools import product
from re import _constants as token
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.spans import labelled, matches, report

#: Kind of secret, its pattern, the group with the secret itself and that group's least length. The first three
#: kinds are the base rules; the others add the formats of widely used keys.
RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
    ("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
    ("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    ("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
]
BASE = ("assign", "access", "hex")
#: Alternatives of a pattern that are followed at most; beyond them its literals are taken in parts.
ALTERNATIVES = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match of the pattern holds whole.

    An empty alternative means that a match may hold no trigram at all.
    """
    done, texts = [frozenset()], [""]

    def close() -> None:
        nonlocal done, texts
        # Every third trigram and the last one cover a literal.
        grams = {frozenset(t[min(i, len(t) - 3):][:3] for i in range(0, len(t), 3)) if len(t) > 2 else frozenset() for t in texts}
        if frozenset() not in grams:
            done = [a | b for a, b in product(done, grams)]
        texts = [""]

    def literals(items) -> list[str] | None:
        """All texts that the items can match, lower-cased; None if these are many."""
        found = [""]
        for kind, value in items:
            if kind is token.LITERAL:
                more = [chr(value).lower()]
            elif kind is token.SUBPATTERN:
                more = literals(value[3])
            elif kind is token.BRANCH:
                parts = [literals(part) for part in value[1]]
                more = None if None in parts else [t for part in parts for t in part]
            elif kind is token.IN and all(k is token.LITERAL for k, _ in value):
                more = sorted({chr(c).lower() for _, c in value})
            elif kind in (token.MAX_REPEAT, token.POSSESSIVE_REPEAT) and value[1] <= 3:
                one = literals(value[2])
                more = one and ["".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)]
            else:
                more = None
            if more is None or len(found) * len(more) > ALTERNATIVES:
                return None
            found = [a + b for a, b in product(found, more)]
        return found

    for item in _parser.parse(pattern):
        more = literals([item])
        if more is None or len(texts) * len(more) > ALTERNATIVES:
            close()
            more = more or [""]
        texts = [a + b for a, b in product(texts, more)]
    close()
    return [grams for grams in done if not any(fewer < grams for fewer in done)]


def candidates(texts: DataFrame, rules: list[tuple]) -> DataFrame:
    """Rows (key, rules): for each text key the rules whose trigram query its postings satisfy."""
    clauses = [(name, number, gram, len(grams)) for name, pattern, *_ in rules
               for number, grams in enumerate(trigram_query(pattern)) for gram in sorted(grams)]
    held = F.array(*[F.when(F.contains(F.col("lower"), F.lit(g)), F.lit(g)) for g in sorted({c[2] for c in clauses})])
    postings = texts.select("key", F.lower("text").alias("lower")).select("key", F.explode(held).alias("gram")).where("gram is not null")
    query = F.array(*[F.struct(F.lit(a).alias("rule"), F.lit(b).alias("clause"), F.lit(c).alias("gram"), F.lit(d).alias("grams"))
                      for a, b, c, d in clauses])
    asked = texts.sparkSession.range(1).select(F.inline(query))
    return (postings.join(asked, "gram").groupBy("key", "rule", "clause", "grams").agg(F.count_distinct("gram").alias("held"))
            .where("held = grams").groupBy("key").agg(F.collect_set("rule").alias("rules")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text and its secrets as sorted spans (see `spans.labelled`).

    NULL texts count as empty. Positions count code points. Repeated rows give repeated results.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    indexed = [r for r in RULES if all(trigram_query(r[1]))]
    marked = texts.join(candidates(texts, indexed), "key", "left")

    def spans(number: int, kind: str, pattern: str, group: int, least: int) -> Column:
        found = F.filter(matches(F.col("text"), pattern, group), lambda s: F.length(s["inner"]) >= least)
        found = labelled(found, kind, number)
        if (kind, pattern, group, least) in indexed:
            return F.when(F.array_contains("rules", kind), found)
        return found

    every = [F.coalesce(spans(n, *rule), F.array()) for n, rule in enumerate(RULES)]
    return marked.select("doc_id", "text", F.array_sort(F.concat(*every)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text, for each document."""
    return report(find_secrets(docs), BASE)
