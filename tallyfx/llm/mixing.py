"""Mixing of sources to target weights by weighted fair queueing.

Each source sends its shuffled documents one after the other.  A document's virtual
finish time is the number of tokens that its source has then sent, divided by the
source's target, so that all sources near their targets together at time 1.  Sorted by
that time, the documents are taken until the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallyfx.llm.ordered import in_ranges, running_total
from tallyfx.llm.stored import stored

MOST_TURNS = 3
ROWS_PER_PART = 50_000


def targets(sources: DataFrame, budget: int, most_turns: int = MOST_TURNS) -> DataFrame:
    """``sources`` (with columns weight and source_size) with the tokens that each should give, as ``target``.

    The budget is shared by weight.  No source gives more than ``most_turns`` times its
    size; what it can't give is shared by weight among the others, until none is above.
    """
    most = F.col("source_size") * most_turns
    rate = -1.0
    while True:
        full = most <= F.col("weight") * rate
        given, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        last, rate = rate, (budget - (given or 0)) / weight if weight else rate
        if rate <= last:
            return sources.withColumn("target", F.least(most, F.col("weight") * rate).cast("double"))


def cycled_weights(sources: DataFrame, source: str, weights: Sequence[int]) -> DataFrame:
    """``sources`` with a weight each: the given ones in turn, by code point of the name, null last."""
    order = [F.col(source).asc_nulls_last()]
    placed = running_total(in_ranges(sources, order), [], order, F.lit(1), "_place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))
    return placed.withColumn("weight", weight).drop("_place", "_range")


def mixed(
    docs: DataFrame, keep: Sequence[str], source: str, size: Column, shuffle: Column, weights: Sequence[int], most_turns: int = MOST_TURNS
) -> DataFrame:
    """The ``keep`` columns and source of every document, its size, source_size, target and turns.

    The mix is as large as all documents together.  ``turns`` holds the virtual finish times at
    which the mix takes the document, ascending: none if it stays out, several if its source
    repeats.  Sorting all turns gives the order of the mix.  ``shuffle`` is a long that orders a
    source's documents; equal input gives equal turns.  A document of size 0 has no turn, and a
    null source is a source.  Each source's share differs from its target by about one document.
    """
    read = docs.select(F.struct(*keep).alias("_row"), F.col(source).alias("_source"), size.cast("long").alias("size"), shuffle.alias("_shuffle"))
    rows = stored(read, "sizes")
    sources = stored(rows.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")), "sources")
    budget, count = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    aims = stored(targets(cycled_weights(sources, "_source", weights), budget, most_turns), "targets")

    # The shuffle key is uniform, so its leading bits cut a source into even parts.
    parts = max(1, count // ROWS_PER_PART)
    parted = rows.withColumn("_part", F.floor((F.col("_shuffle") / 2.0**64 + 0.5) * parts))
    sent = running_total(parted, ["_source"], [F.col("_shuffle"), F.col("_row"), F.col("size")], F.col("size"), "_sent", "_part")
    aims = aims.select(F.col("_source").alias("_of"), "source_size", "target")
    sent = sent.join(aims, F.col("_source").eqNullSafe(F.col("_of")))
    finish = F.transform(
        F.sequence(F.lit(0), F.lit(most_turns - 1)), lambda turn: F.try_divide(turn * F.col("source_size") + F.col("_sent"), F.col("target"))
    )
    sent = stored(sent.withColumn("turns", F.when(F.col("size") > 0, finish).otherwise(F.array().cast("array<double>"))), "sent")

    by_finish = [F.col("finish")]
    queue = in_ranges(sent.select("size", F.explode("turns").alias("finish")), by_finish)
    taken = running_total(queue, [], by_finish, F.col("size"), "_taken", ties_together=True)
    last = taken.where(F.col("_taken") >= budget).agg(F.min("finish")).first()[0]
    turns = F.filter("turns", lambda t: t <= last) if last is not None else F.col("turns")
    return sent.select("_row.*", F.col("_source").alias(source), "size", "source_size", "target", turns.alias("turns"))
