"""Daily net open position (NOP) per currency over the snapshot calendar.

The official snapshot is the calendar: one row per (snapshot_date, currency).
Each currency's chain starts from the official opening of its first date and
runs ``opening(d) = opening(d-1) + buys(d-1) - sells(d-1)`` over the calendar
rows in date order.  The recurrence is a prefix sum, so it is one running
``sum`` over a window per currency; the window sees one row per day, never
individual trades, because flows are aggregated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.dates import parse_date
from tallyfx.functions.money import MONEY

SNAPSHOT_COLUMNS = [
    "snapshot_date",
    "currency",
    "is_trading_day",
    "opening_position_usd",
    "net_buys_usd",
    "net_sells_usd",
    "closing_position_usd",
    "confirmed_trade_count",
]

POSITION_COLUMNS = SNAPSHOT_COLUMNS

DEFER = "defer"
IGNORE = "ignore"


def stage_snapshots(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Type the raw snapshot: read the text date, pass everything else through."""
    return raw.select(
        parse_date(F.col("snapshot_date"), strict).alias("snapshot_date"),
        "currency",
        "is_trading_day",
        "opening_position_usd",
        "net_buys_usd",
        "net_sells_usd",
        "closing_position_usd",
        "confirmed_trade_count",
    )


def calendar(snapshots: DataFrame) -> DataFrame:
    """One row per distinct (snapshot_date, currency) with its trading flag and seed opening.

    A key trades if any of its rows says so (NULL counts as not trading); the
    seed is the greatest official opening among the key's rows.
    """
    return (
        snapshots.where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "currency")
        .agg(
            F.coalesce(F.bool_or("is_trading_day"), F.lit(False)).alias("is_trading_day"),
            F.max("opening_position_usd").alias("official_opening"),
        )
    )


def fill_calendar(days: DataFrame, flows: DataFrame) -> DataFrame:
    """Attach each calendar day's flows; days without trades get 0, 0 and 0.

    Flows whose date and currency are not on the calendar are not attached;
    ``lost_trade_flows`` exposes them.
    """
    f = flows.select(
        F.col("trade_date").alias("snapshot_date"),
        "currency",
        "net_buys_usd",
        "net_sells_usd",
        "confirmed_trade_count",
    )
    return days.join(f, ["snapshot_date", "currency"], "left").select(
        "snapshot_date",
        "currency",
        "is_trading_day",
        "official_opening",
        F.coalesce("net_buys_usd", F.lit(0)).cast(MONEY).alias("net_buys_usd"),
        F.coalesce("net_sells_usd", F.lit(0)).cast(MONEY).alias("net_sells_usd"),
        F.coalesce("confirmed_trade_count", F.lit(0)).cast("long").alias("confirmed_trade_count"),
    )


def position_chain(filled: DataFrame, non_trading_flows: str = DEFER) -> DataFrame:
    """Chain openings and closings per currency in date order.

    ``defer`` (default): a non-trading day's flows are shown and left out of its
    closing, and enter the next opening, so the chain jumps after such a day.
    ``ignore``: a non-trading day's buys and sells are shown as 0 and add
    nothing, so every opening equals the previous closing.
    """
    if non_trading_flows not in (DEFER, IGNORE):
        raise ValueError(f"non_trading_flows must be {DEFER!r} or {IGNORE!r}")
    rows = filled
    if non_trading_flows == IGNORE:
        zero = F.lit(0).cast(MONEY)
        rows = rows.withColumn(
            "net_buys_usd", F.when(F.col("is_trading_day"), F.col("net_buys_usd")).otherwise(zero)
        ).withColumn("net_sells_usd", F.when(F.col("is_trading_day"), F.col("net_sells_usd")).otherwise(zero))

    w = Window.partitionBy("currency").orderBy("snapshot_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("net_buys_usd") - F.col("net_sells_usd")
    seed = F.first("official_opening").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.coalesce(F.sum(net).over(before), F.lit(0))
    opening = (seed + carried).cast(MONEY)
    return (
        rows.withColumn("opening_position_usd", opening)
        .withColumn(
            "closing_position_usd",
            F.when(
                F.col("is_trading_day"),
                F.col("opening_position_usd") + F.col("net_buys_usd") - F.col("net_sells_usd"),
            )
            .otherwise(F.col("opening_position_usd"))
            .cast(MONEY),
        )
        .select(*POSITION_COLUMNS)
    )


def computed_positions(
    snapshots: DataFrame, flows: DataFrame, non_trading_flows: str = DEFER
) -> DataFrame:
    """Daily NOP per currency from staged snapshots and daily trade flows."""
    return position_chain(fill_calendar(calendar(snapshots), flows), non_trading_flows)


def lost_trade_flows(flows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Daily flows whose date and currency match no snapshot row, so reach no position."""
    keys = (
        snapshots.where(F.col("snapshot_date").isNotNull())
        .select(F.col("snapshot_date").alias("trade_date"), "currency")
        .distinct()
    )
    return flows.join(keys, ["trade_date", "currency"], "left_anti")


def holiday_calendar(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Recompute each calendar day's trading flag: a weekday that is no public holiday of its currency.

    A day is a holiday if any country with the currency has one.  ``holiday`` is the day's
    holiday name, the first by alphabet where several meet, or "Public holiday" where none is known.
    """
    named = F.coalesce(F.min("holiday_name"), F.lit("Public holiday")).alias("holiday")
    dated = holidays.groupBy("currency", F.col("holiday_date").alias("snapshot_date")).agg(named)
    weekday = ~F.dayofweek("snapshot_date").isin(1, 7)
    return (
        days.withColumnRenamed("is_trading_day", "official_trading_day")
        .join(dated, ["currency", "snapshot_date"], "left")
        .withColumn("is_trading_day", weekday & F.col("holiday").isNull())
    )


def holiday_calendar_positions(
    snapshots: DataFrame, flows: DataFrame, holidays: DataFrame, non_trading_flows: str = DEFER
) -> DataFrame:
    """Positions rebuilt on the holiday calendar, with the holiday name and the official flag kept."""
    days = holiday_calendar(calendar(snapshots), holidays)
    filled = fill_calendar(days.drop("holiday", "official_trading_day"), flows)
    chained = position_chain(filled, non_trading_flows)
    return chained.join(
        days.select("snapshot_date", "currency", "holiday", "official_trading_day"),
        ["snapshot_date", "currency"],
        "inner",
    )
