"""Reconciling computed positions with the official snapshot and with themselves.

Two kinds of break:

* snapshot breaks: a computed day disagrees with the official row of that day;
* chain breaks: a computed opening differs from the closing before it.

Positions have one row per currency and day, so every window here runs over
days, not trades, and a per-currency partition stays small at any volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.money import MONEY, differs, differs_null_safe

BREAK_COLUMNS = [
    "snapshot_date",
    "currency",
    "computed_opening",
    "snapshot_opening",
    "computed_net_buys",
    "snapshot_net_buys",
    "computed_net_sells",
    "snapshot_net_sells",
    "computed_closing",
    "snapshot_closing",
    "divergence_usd",
    "break_type",
]

CHAIN_BREAK = "integrity_chain_break"
SUMMARY_COLUMNS = [
    "currency",
    "break_date",
    "expected_position",
    "actual_snapshot_position",
    "divergence_amount",
    "days_affected",
]

CLOSING = "closing"
ANY = "any"


def compare_to_snapshot(positions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pair each position with every snapshot row of its date and currency."""
    p = positions.select(
        "snapshot_date",
        "currency",
        F.col("opening_position_usd").alias("computed_opening"),
        F.col("net_buys_usd").alias("computed_net_buys"),
        F.col("net_sells_usd").alias("computed_net_sells"),
        F.col("closing_position_usd").alias("computed_closing"),
    )
    s = snapshots.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date",
        "currency",
        F.col("opening_position_usd").alias("snapshot_opening"),
        F.col("net_buys_usd").alias("snapshot_net_buys"),
        F.col("net_sells_usd").alias("snapshot_net_sells"),
        F.col("closing_position_usd").alias("snapshot_closing"),
    )
    return p.join(s, ["snapshot_date", "currency"], "inner")


def _measure_differs(scope: str):
    return differs if scope == CLOSING else differs_null_safe


def classify_breaks(compared: DataFrame, scope: str = CLOSING) -> DataFrame:
    """Keep the disagreeing days and label each, the first matching label winning.

    ``closing``: days whose two closings are present and differ.  ``any``: days
    where any of the four measures differs, a NULL against a value counting as
    a difference, so a day with equal closings but other flows is a flows break.
    """
    if scope not in (CLOSING, ANY):
        raise ValueError(f"scope must be {CLOSING!r} or {ANY!r}")
    diff = _measure_differs(scope)

    def d(measure: str) -> Column:
        return diff(F.col(f"computed_{measure}"), F.col(f"snapshot_{measure}"))

    flows = d("net_buys") | d("net_sells")
    label = (
        F.when(d("opening") & flows, "opening_and_flows_break")
        .when(d("closing") & flows, "closing_and_flows_break")
        .when(flows, "flows_break")
        .when(d("opening"), "opening_break")
        .otherwise("closing_break")
    )
    keep = d("closing") if scope == CLOSING else (d("opening") | flows | d("closing"))
    return (
        compared.where(keep)
        .withColumn("divergence_usd", (F.col("computed_closing") - F.col("snapshot_closing")).cast(MONEY))
        .withColumn("break_type", label)
        .select(*BREAK_COLUMNS)
    )


def snapshot_breaks(positions: DataFrame, snapshots: DataFrame, scope: str = CLOSING) -> DataFrame:
    """Days where the computed position and the official snapshot disagree, classified."""
    return classify_breaks(compare_to_snapshot(positions, snapshots), scope)


def _by_currency() -> Window:
    return Window.partitionBy("currency").orderBy("snapshot_date")


def chain_breaks(positions: DataFrame) -> DataFrame:
    """Openings that differ from the previous calendar row's closing, across date gaps.

    Keeps the whole position row so the break can be reported with its
    computed measures.
    """
    prev = F.lag("closing_position_usd").over(_by_currency())
    return (
        positions.withColumn("previous_closing_usd", prev)
        .withColumn(
            "divergence_usd",
            (F.col("opening_position_usd") - F.col("previous_closing_usd")).cast(MONEY),
        )
        .where(F.col("divergence_usd").isNotNull() & (F.col("divergence_usd") != 0))
    )


def chain_break_report(chain: DataFrame) -> DataFrame:
    return chain.select(
        "snapshot_date", "currency", "opening_position_usd", "previous_closing_usd", "divergence_usd"
    )


def carry_forward_breaks(positions: DataFrame) -> DataFrame:
    """Openings that differ from the closing of exactly the previous calendar day.

    A row after a missing date has no partner and is never reported.
    """
    w = _by_currency()
    return (
        positions.select(
            F.col("snapshot_date").alias("break_date"),
            "currency",
            F.col("opening_position_usd").alias("opening_today"),
            F.lag("closing_position_usd").over(w).alias("closing_yesterday"),
            F.lag("snapshot_date").over(w).alias("previous_date"),
        )
        .where(
            (F.datediff("break_date", "previous_date") == 1)
            & differs(F.col("opening_today"), F.col("closing_yesterday"))
        )
        .select(
            "break_date",
            "currency",
            "opening_today",
            "closing_yesterday",
            (F.col("opening_today") - F.col("closing_yesterday")).cast(MONEY).alias("break_amount"),
        )
    )


def union_breaks(snapshot: DataFrame, chain: DataFrame) -> DataFrame:
    """All breaks in one table: snapshot disagreements plus chain breaks."""
    null_money = F.lit(None).cast(MONEY)
    chain_rows = chain.select(
        "snapshot_date",
        "currency",
        F.col("opening_position_usd").alias("computed_opening"),
        null_money.alias("snapshot_opening"),
        F.col("net_buys_usd").alias("computed_net_buys"),
        null_money.alias("snapshot_net_buys"),
        F.col("net_sells_usd").alias("computed_net_sells"),
        null_money.alias("snapshot_net_sells"),
        F.col("closing_position_usd").alias("computed_closing"),
        null_money.alias("snapshot_closing"),
        "divergence_usd",
        F.lit(CHAIN_BREAK).alias("break_type"),
    )
    return snapshot.select(*BREAK_COLUMNS).unionByName(chain_rows)


def reconciliation(positions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot breaks (closing scope) plus chain breaks."""
    return union_breaks(snapshot_breaks(positions, snapshots, CLOSING), chain_breaks(positions))


def _summary_columns(breaks: DataFrame, days_affected: Column) -> DataFrame:
    return breaks.select(
        "currency",
        F.col("snapshot_date").alias("break_date"),
        F.col("computed_closing").alias("expected_position"),
        F.col("snapshot_closing").alias("actual_snapshot_position"),
        F.col("divergence_usd").alias("divergence_amount"),
        days_affected.cast("long").alias("days_affected"),
    )


def reconciliation_summary(breaks: DataFrame) -> DataFrame:
    """Each break with the number of the currency's break rows from it to the last.

    Counted with a ``row_number`` over the reversed order rather than a frame
    reaching to the partition's end, which Spark evaluates in quadratic time.
    """
    # Rows of a currency are ordered by date, then label, then the remaining
    # values (NULL first) so rows differing only in values get a fixed order;
    # this is that order reversed.
    reverse = [
        F.col(c).desc_nulls_last()
        for c in ["snapshot_date", "break_type", "divergence_usd", "computed_closing", "snapshot_closing"]
    ]
    w = Window.partitionBy("currency").orderBy(*reverse)
    return _summary_columns(breaks, F.row_number().over(w))


def reconciliation_summary_contiguous(breaks: DataFrame) -> DataFrame:
    """As ``reconciliation_summary``, counting only the remaining days of the unbroken run of break dates."""
    days = breaks.select("currency", "snapshot_date").distinct()
    w = Window.partitionBy("currency").orderBy("snapshot_date")
    runs = days.withColumn("run", F.date_sub("snapshot_date", F.row_number().over(w) - 1))
    ends = runs.withColumn(
        "days_left",
        F.datediff(F.max("snapshot_date").over(Window.partitionBy("currency", "run")), "snapshot_date") + 1,
    ).select("currency", "snapshot_date", "days_left")
    joined = breaks.join(ends, ["currency", "snapshot_date"], "inner")
    return _summary_columns(joined, F.col("days_left"))


def root_breaks(breaks: DataFrame) -> DataFrame:
    """Each currency's first break, in order of date then label.

    A ``min`` over a struct, so it aggregates partially before the shuffle.
    """
    first = breaks.groupBy("currency").agg(
        F.min(
            F.struct(
                "snapshot_date",
                "break_type",
                "divergence_usd",
                "computed_closing",
                "snapshot_closing",
            )
        ).alias("b")
    )
    return first.select(
        "currency",
        F.col("b.snapshot_date").alias("break_date"),
        F.col("b.break_type").alias("break_type"),
        F.col("b.divergence_usd").alias("divergence_usd"),
        F.col("b.computed_closing").alias("expected_position"),
        F.col("b.snapshot_closing").alias("actual_snapshot_position"),
    )
