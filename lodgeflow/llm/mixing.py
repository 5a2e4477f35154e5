"""Mixtures of sources by temperature.

The token share of each source is raised to an exponent between 1 (in
proportion) and 0 (all sources alike) and normalised. The exponent is found by
bisection: the one that mixes most evenly without repeating any source more
often than allowed, or the one that reaches a wanted entropy.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024
#: With more sources than this, Spark chooses how to join them.
BROADCAST_SOURCES = 100_000


@dataclass
class Mixture:
    exponent: float
    weights: list[float]
    epochs: list[float]


def _weights(tokens: list[int], exponent: float) -> list[float]:
    most = max(tokens)
    raised = [(t / most) ** exponent for t in tokens]
    total = math.fsum(raised)
    return [r / total for r in raised]


def _entropy(weights: list[float]) -> float:
    return -math.fsum(w * math.log(w) for w in weights if w)


def _smallest(holds: Callable[[float], bool]) -> float:
    """The smallest exponent for which `holds`, which stays true from there to 1."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def temper(tokens: list[int], most_epochs: float | None = 2.0, entropy: float | None = None, budget: int | None = None) -> Mixture:
    """Weights and epochs of sources with the given numbers of tokens, all above 0.

    Give either `most_epochs` or `entropy` (in nats, reached from below). Without
    a `budget` of tokens, the smallest one is used that takes every source at
    least once. Raises a ValueError if no exponent meets the target.
    """

    def epochs(exponent: float) -> list[float]:
        weights = _weights(tokens, exponent)
        whole = max(t / w for t, w in zip(tokens, weights, strict=True)) if budget is None else budget
        return [w * whole / t for t, w in zip(tokens, weights, strict=True)]

    if entropy is not None:
        if not _entropy(_weights(tokens, 1)) - 1e-9 <= entropy <= math.log(len(tokens)) + 1e-9:
            raise ValueError("the entropy lies outside what these sources can reach")
        exponent = _smallest(lambda x: _entropy(_weights(tokens, x)) <= entropy)
    else:
        if max(epochs(1)) > most_epochs + 1e-9:
            raise ValueError("the budget repeats the sources more often than allowed")
        exponent = _smallest(lambda x: max(epochs(x)) <= most_epochs + 1e-9)
    return Mixture(exponent, _weights(tokens, exponent), epochs(exponent))


def _place(block: Column, source: Column, epoch: Column, seed: int) -> Column:
    """Where a block comes in an epoch: a keyed permutation of all blocks of a source."""
    odd = F.xxhash64(F.lit(seed), source, epoch).bitwiseOR(F.lit(1).cast("long"))
    start = F.xxhash64(source, epoch, F.lit(seed))
    return F.pmod(block * F.pmod(odd, F.lit(BLOCKS)) + F.pmod(start, F.lit(BLOCKS)), F.lit(BLOCKS))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 1,
    **target,
) -> DataFrame:
    """`docs` repeated so that their sources have the weights that `temper` finds for `target`.

    Each source is dealt into 1,024 blocks by hash. Every epoch takes them in a new
    order, and the last one stops at the block that meets the source's budget, so
    a source is at most one block over or under. Adds `epoch` (from 0) and
    `position` (0 to 1, the place in the mixture: sort by it to interleave the
    sources), in place of columns of those names.

    Tokens are words between blanks. Rows with a null source are a source of their
    own. Sources without any word stay as they are, once. One row per source goes
    to the driver. No rows give no rows.
    """
    source = F.col(source_column)
    tokens = F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), id_column, F.xxhash64(text_column)), F.lit(BLOCKS))
    blocks = docs.groupBy(source.alias("mixed"), block.alias("block")).agg(F.sum(tokens).alias("tokens")).checkpoint()
    totals = blocks.groupBy("mixed").agg(F.sum("tokens").alias("tokens")).collect()
    counted = [r for r in totals if r["tokens"]]
    epochs = temper([r["tokens"] for r in counted], **target).epochs if counted else []
    planned = [(r["mixed"], int(e + 1e-9), max(0.0, e - int(e + 1e-9)) * r["tokens"]) for r, e in zip(counted, epochs, strict=True)]
    planned += [(r["mixed"], 1, 0.0) for r in totals if not r["tokens"]]
    kind = docs.schema[source_column].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(planned, f"mixed {kind}, whole int, rest double")

    in_order = Window.partitionBy("mixed").orderBy("place")  # at most BLOCKS rows each
    ranked = blocks.join(plan.withColumnRenamed("mixed", "planned"), F.col("mixed").eqNullSafe(F.col("planned"))).withColumn(
        "place", _place(F.col("block"), F.col("mixed"), F.col("whole"), seed)
    )
    middle = F.sum("tokens").over(in_order) - F.col("tokens") / 2
    taken = ranked.withColumn("taken", (F.col("rest") > 0) & (middle <= F.col("rest"))).where("taken")
    cuts = taken.groupBy("mixed", "whole").agg(F.max("place").alias("last"))
    cut = plan.join(
        cuts.select(F.col("mixed").alias("cut"), "last"), F.col("mixed").eqNullSafe(F.col("cut")), "left"
    ).select("mixed", "whole", F.coalesce("last", F.lit(-1)).alias("last"))
    rows = cut.collect()  # one per source
    few = docs.sparkSession.createDataFrame(rows, cut.schema).select(F.struct("*").alias("plan"))
    if len(rows) <= BROADCAST_SOURCES:
        few = F.broadcast(few)  # the documents stay where they are, however large one source is

    columns = [c for c in docs.columns if c.lower() not in ("epoch", "position")]
    packed = docs.select(F.struct(*columns).alias("doc"), source.alias("mixed"), block.alias("block"))
    joined = packed.join(few, F.col("mixed").eqNullSafe(F.col("plan.mixed")))
    partly = _place(F.col("block"), F.col("mixed"), F.col("plan.whole"), seed) <= F.col("plan.last")
    times = F.col("plan.whole") + partly.cast("int")
    repeated = joined.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    place = _place(F.col("block"), F.col("mixed"), F.col("epoch"), seed)
    within = F.pmod(F.xxhash64(F.lit(seed), "epoch", f"doc.{id_column}"), F.lit(1 << 30)) / float(1 << 30)
    length = F.col("plan.whole") + (F.col("plan.last") + 1) / BLOCKS
    return repeated.select("doc.*", "epoch", ((F.col("epoch") + (place + within) / BLOCKS) / length).alias("position"))
