"""Running totals over groups of any size: ranges of rows are summed apart and then joined up."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyfx.llm.stored import stored


def in_ranges(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` sorted into ranges of about equal size, with the number of its range in column _range."""
    return stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")


def running_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], value: Column, name: str, part: str = "_range", ties_together: bool = False
) -> DataFrame:
    """``rows`` with the sum of ``value`` over their group, from its first row to this one, in column ``name``.

    ``part`` numbers parts of the rows that follow one another in ``order``; one task sees one
    part of a group.  Rows equal in ``order`` count one after the other, or all at once if
    ``ties_together``.  Null group values form a group.
    """
    # One row per part: written, so that Spark knows how small it is when it plans the join.
    sums = stored(rows.groupBy(*group, part).agg(F.sum(value).alias("_sum")), "sums")
    earlier = F.sum("_sum").over(Window.partitionBy(*group).orderBy(part)) - F.col("_sum")
    keys = [*group, part]
    before = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys], earlier.alias("_before"))
    window = Window.partitionBy(*keys).orderBy(*order)
    frame = window.rangeBetween if ties_together else window.rowsBetween
    within = F.sum(value).over(frame(Window.unboundedPreceding, Window.currentRow))
    joined = rows.withColumn("_within", within).join(before, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]))
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within", *[f"_of_{k}" for k in keys])
