"""Character spans of regular expressions, as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHES = "array<struct<start: bigint, stop: bigint, value: string, inner: string, before: string>>"
#: Characters of the parts that a text is cut into when it is rewritten.
PART = 512


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times, which is then computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], none: Column) -> Column:
    """Running totals of an array: each pass combines every total with the one 1, 2, 4, ... places before.

    So the time grows with n log n, where a total that is carried along with a growing result takes n squared.
    """
    def one_pass(totals: Column, k: Column) -> Column:
        return F.transform(totals, lambda v, i: combine(F.coalesce(F.get(totals, i - F.call_function("shiftleft", F.lit(1), k)), none), v))

    return let(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(v)))), v, one_pass))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern that never matches nothing.

    Each has start and stop in code points (stop exclusive), the matched value, one group of it and the 24
    characters before it. Positions follow from the lengths of the pieces between matches.
    """
    rows = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("inner"),
                        F.split(text, pattern, -1).alias("gap"))
    rows = F.filter(rows, lambda row: row["value"].isNotNull())  # behind the last match there is only a gap

    def placed(rows: Column) -> Column:
        sizes = F.transform(rows, lambda row: (F.length(row["gap"]) + F.length(row["value"])).cast("bigint"))
        return let(running(sizes, lambda a, b: a + b, F.lit(0).cast("bigint")), lambda stops: F.transform(rows, lambda row, i: F.struct(
            (F.get(stops, i) - F.length(row["value"])).alias("start"), F.get(stops, i).alias("stop"), row["value"].alias("value"),
            row["inner"].alias("inner"), F.right(row["gap"], F.lit(24)).alias("before"))))

    return F.when(F.rlike(text, F.lit(pattern)), let(rows, placed).cast(MATCHES)).otherwise(F.array().cast(MATCHES))


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first one stands."""
    none = F.lit(0).cast("bigint")

    def rewritten(rows: Column) -> Column:
        """The text from its parts, cut so that a piece is found without counting characters from the start."""
        def piece(start: Column, stop: Column) -> Column:
            first = F.floor(start / PART)
            near = F.slice(rows["parts"], (first + 1).cast("int"), (F.floor(stop / PART) - first + 1).cast("int"))
            return F.substring(F.array_join(near, ""), (start - first * PART + 1).cast("int"), F.greatest(stop - start, none).cast("int"))

        def before(i: Column) -> Column:
            return F.coalesce(F.get(rows["ends"], i - 1), none)

        pieces = F.transform(rows["spans"], lambda s, i: F.when(s["start"] < before(i), "").otherwise(
            F.concat(piece(before(i), s["start"]), F.lit("<"), s["kind"], F.lit(">"))))
        return F.concat(F.array_join(pieces, ""), piece(before(F.size(rows["spans"])), rows["size"]))

    ends = running(F.transform(spans, lambda s: s["stop"]), F.greatest, none)
    rows = F.struct(spans.alias("spans"), ends.alias("ends"), F.length(text).cast("bigint").alias("size"),
                    F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)).alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(let(rows, rewritten))


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans as struct<start, order, stop, kind, value, before>, which sorts them by start and then by kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["stop"].alias("stop"),
                                                 F.lit(kind).alias("kind"), s["value"].alias("value"), s["before"].alias("before")))


def listing(spans: Column) -> Column:
    """Sorted spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """From rows (doc_id, spans): a count for each base kind, a digest of the base spans and all spans as text."""
    spans = F.col("spans")
    counts = [F.size(of_kinds(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listing(of_kinds(spans, *base)), 256).alias("base_sha256"),
                        listing(spans).alias("spans"))
