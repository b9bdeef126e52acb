"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources alike) and 1 (as
they are). The exponent is bisected until the mixture has the wanted entropy or keeps to a repetition
limit. The weights become numbers of passes over each source: whole passes, and a last one over as
many blocks of its documents, in permuted order, as the rest of the budget pays for.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pedalflow.sources.storage import cut_lineage, stored

#: Blocks of a source, a power of two. The last pass meets its budget to within one block.
BLOCKS = 4_096
#: Bisection steps that one pass over the source table decides.
STEPS_AT_ONCE, PASSES = 4, 6


def tokens(text: Column) -> Column:
    """Number of words, which stands for the tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))


def _place(passed: Column) -> Column:
    """A block's place in a pass: an affine permutation that differs by source and pass."""
    draw = F.xxhash64("source", passed)
    return F.pmod(_block() * (F.pmod(draw, F.lit(BLOCKS)) * 2 + 1) + F.shiftright(draw, 32), F.lit(BLOCKS))


def bisected(measure: Callable[[list[float]], list[float]], wanted: float) -> float:
    """Exponent in 0..1 at which a falling measure comes down to the wanted value (an end of the range if it never does)."""
    low, high, cells = 0.0, 1.0, 2 ** STEPS_AT_ONCE
    for _ in range(PASSES):
        grid = [low + (high - low) * i / cells for i in range(cells + 1)]
        above = [value > wanted for value in measure(grid)]
        first, last = 0, cells
        if not above[first]:
            return grid[first]
        if above[last]:
            return grid[last]
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (middle, last) if above[middle] else (first, middle)
        low, high = grid[first], grid[last]
    return high


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """Exponent for a table with a column `share`: the flattest mixture within `max_repeats`, or the one with `entropy`.

    Repeats are passes over the most repeated source for each pass over the least repeated one; the entropy is in nats.
    """
    log = F.log("share")
    if entropy is None:
        ends = sources.agg(F.min(log), F.max(log)).first()
        spread = (ends[1] or 0.0) - (ends[0] or 0.0)
        return bisected(lambda grid: [math.exp((1 - a) * spread) for a in grid], max_repeats)

    def entropies(grid: list[float]) -> list[float]:
        sums = sources.agg(*[F.sum(F.exp(log * a) * part) for a in grid for part in (F.lit(1.0), log)]).first()
        return [math.log(sums[2 * i]) - a * sums[2 * i + 1] / sums[2 * i] if sums[2 * i] else 0.0 for i, a in enumerate(grid)]

    return bisected(entropies, entropy)


def mixing_plan(docs: DataFrame, max_repeats: float | None = 1.5, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """One row per source: source, n_tokens, share, weight, whole passes and blocks of the last pass.

    `budget` is the size of the mixture in tokens; without it, the mixture is the smallest one that reads
    every document. Sources without tokens are passed once.
    """
    blocks = cut_lineage(docs.groupBy("source", _place(F.lit(-1)).alias("place")).agg(F.sum(tokens(F.col("text"))).alias("n_tokens")))
    sources = blocks.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"))
    total = sources.agg(F.sum("n_tokens")).first()[0] or 0
    full = sources.where("n_tokens > 0").withColumn("share", F.col("n_tokens") / F.lit(float(max(total, 1))))
    exponent = mixing_exponent(full, max_repeats, entropy)
    sums = full.agg(F.sum(F.pow("share", F.lit(exponent))), F.max(F.pow("share", F.lit(1 - exponent)))).first()
    scale, rarest = sums[0] or 1.0, sums[1] or 1.0
    size = float(budget) if budget is not None else total * scale * rarest
    planned = (sources.withColumn("share", F.col("n_tokens") / F.lit(float(max(total, 1))))
               .withColumn("weight", F.when(F.col("n_tokens") > 0, F.pow("share", F.lit(exponent)) / scale).otherwise(0.0))
               .withColumn("passes", F.when(F.col("n_tokens") > 0, F.round(F.col("weight") * size / F.col("n_tokens"), 9)).otherwise(1.0)))
    # The last pass takes blocks in their permuted order while at least half of the next one fits.
    sofar = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("place")) - F.col("n_tokens") / 2
    paid = (blocks.withColumn("sofar", sofar).join(planned.select(F.col("source").alias("name"), "passes", F.col("n_tokens").alias("all")),
                                                   F.col("source").eqNullSafe(F.col("name")))
            .where(F.col("sofar") <= (F.col("passes") - F.floor("passes")) * F.col("all")).where("passes > floor(passes)")
            .groupBy("name").agg((F.max("place") + 1).alias("blocks")))
    return stored(planned.join(paid, F.col("source").eqNullSafe(F.col("name")), "left")
                  .select("source", "n_tokens", "share", "weight", F.floor("passes").cast("int").alias("whole"),
                          F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks")))


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents, each as often as the plan passes over it, with the pass (`epoch`) and its block's `place` in it.

    Ordered by epoch and place, the rows are the mixture in blocks. Documents without doc_id share a block;
    columns `epoch` and `place` that the documents had are replaced.
    """
    plan = plan.select(F.struct("source", "whole", "blocks").alias("planned_source"))
    partial = F.when(_place(F.lit(-1)) < F.col("planned_source.blocks"), 1).otherwise(0)
    passes = F.col("planned_source.whole") + partial
    repeated = (docs.join(plan, docs["source"].eqNullSafe(F.col("planned_source.source"))).where(passes > 0)
                .withColumn("epoch", F.explode(F.sequence(F.lit(0), passes - 1))))
    last = F.col("epoch") == F.col("planned_source.whole")
    return repeated.withColumn("place", F.when(last, _place(F.lit(-1))).otherwise(_place(F.col("epoch")))).drop("planned_source")


def mixture(docs: DataFrame) -> DataFrame:
    """The whole mixture as rows (doc_id, source, epoch, place)."""
    return mixed(docs, mixing_plan(docs)).select("doc_id", "source", "epoch", "place")
