"""Alert rules, the cooldown and the alert log.

Three rules read computed positions: a closing outside the position limits,
an opening that differs from the previous day's closing, and a run of days
without confirmed trades.  One alerting run fires at most one alert per
(alert_type, currency) and suppresses keys fired less than the cooldown ago.
Every step is a set operation over all keys at once: no per-row queries and
no driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions import alert_text as text
from tallyfx.functions.dates import date_literal, utc_timestamp_literal
from tallyfx.functions.money import MONEY
from tallyfx.sources.schemas import RECENT_TRADES

LONG_LIMIT = 2_000_000
SHORT_LIMIT = -1_500_000
RECENT_TRADE_COUNT = 3
STALE_WINDOW_DAYS = 15
STALE_MIN_LENGTH = 5
COOLDOWN_MINUTES = 30
DAY_MICROS = 86_400_000_000

ALERT_COLUMNS = ["alert_type", "currency", "payload", "message"]
FIRED_COLUMNS = ["triggered_at", "alert_type", "currency", "payload", "message"]
KEY = ["alert_type", "currency"]


def _date(value) -> Column:
    return value if isinstance(value, Column) else date_literal(value)


def _instant(value) -> Column:
    return value if isinstance(value, Column) else utc_timestamp_literal(value)


# -- position limits ---------------------------------------------------------
def _limit_breaches(positions: DataFrame, long_limit, short_limit) -> DataFrame:
    closing = F.col("closing_position_usd")
    is_long = closing > F.lit(long_limit)
    is_short = closing < F.lit(short_limit)
    return (
        positions.where(is_long | is_short)
        .withColumn("side", F.when(is_long, F.lit("long")).otherwise(F.lit("short")))
        .withColumn(
            "breach_amount",
            F.when(is_long, closing - F.lit(long_limit)).otherwise(closing - F.lit(short_limit)).cast(MONEY),
        )
    )


def position_limit_breaches(
    positions: DataFrame, as_of, long_limit=LONG_LIMIT, short_limit=SHORT_LIMIT
) -> DataFrame:
    """Closings on ``as_of`` strictly above the long or below the short limit."""
    on_day = positions.where(F.col("snapshot_date") == _date(as_of))
    return _limit_breaches(on_day, long_limit, short_limit).select(
        "snapshot_date", "currency", "closing_position_usd", "breach_amount"
    )


def limit_breach_history(positions: DataFrame, long_limit=LONG_LIMIT, short_limit=SHORT_LIMIT) -> DataFrame:
    """Every day on which a currency's closing broke a limit, with the side and excess."""
    return _limit_breaches(positions, long_limit, short_limit).select(
        "snapshot_date", "currency", "closing_position_usd", "side", "breach_amount"
    )


def last_trades_per_breach(breaches: DataFrame, confirmed: DataFrame, k: int = RECENT_TRADE_COUNT) -> DataFrame:
    """For each breach, the currency's ``k`` most recent confirmed trades on or before its date.

    Most recent means trade_date, then ingested_at, then trade_ref, all
    descending.  Trades are first cut to the top ``k`` per currency and day, which
    each task does before its shuffle, so a currency holding a large share of
    all trades reaches the join as a few rows per day.
    """
    keys = breaches.select("currency", "snapshot_date")
    trades = confirmed.where(F.col("trade_date").isNotNull()).select(
        "currency", "trade_ref", "trade_date", "side", "usd_equivalent", "ingested_at"
    )
    day = Window.partitionBy("currency", "trade_date").orderBy(F.col("ingested_at").desc(), F.col("trade_ref").desc())
    trades = trades.withColumn("place", F.row_number().over(day)).where(F.col("place") <= k).drop("place")
    candidates = keys.join(trades, "currency", "inner").where(F.col("trade_date") <= F.col("snapshot_date"))
    w = Window.partitionBy("currency", "snapshot_date").orderBy(
        F.col("trade_date").desc(), F.col("ingested_at").desc(), F.col("trade_ref").desc()
    )
    top = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    lists = top.groupBy("currency", "snapshot_date").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "trade_ref", "trade_date", "side", "usd_equivalent"))
        ).alias("ranked")
    )

    def element(r: Column) -> Column:
        return F.struct(
            r["trade_ref"].alias("trade_ref"),
            r["trade_date"].alias("trade_date"),
            r["side"].alias("side"),
            r["usd_equivalent"].alias("usd_equivalent"),
        )

    return keys.join(lists, ["currency", "snapshot_date"], "left").select(
        "currency",
        "snapshot_date",
        F.coalesce(F.transform("ranked", element), F.array().cast(RECENT_TRADES)).alias("last_3_trades"),
    )


def position_limit_alerts(breaches: DataFrame, recent: DataFrame) -> DataFrame:
    """The position-limit alert of each breach: JSON payload and message."""
    b = breaches.join(recent, ["currency", "snapshot_date"], "left")
    trades = F.coalesce(F.col("last_3_trades"), F.array().cast(RECENT_TRADES))
    return b.select(
        F.lit(text.POSITION_LIMIT).alias("alert_type"),
        "currency",
        "snapshot_date",
        F.col("closing_position_usd").alias("current_position"),
        "breach_amount",
        text.json_payload(
            F.col("currency"),
            F.col("closing_position_usd").alias("current_position"),
            F.col("breach_amount"),
            trades.alias("last_3_trades"),
            F.col("snapshot_date"),
        ).alias("payload"),
        text.position_limit_message(
            F.col("currency"), F.col("snapshot_date"), F.col("closing_position_usd"), F.col("breach_amount"), trades
        ).alias("message"),
    )


# -- carry-forward -----------------------------------------------------------
def carry_forward_alerts(breaks: DataFrame, since=None) -> DataFrame:
    """A carry-forward alert for each break, optionally only those on or after ``since``."""
    rows = breaks if since is None else breaks.where(F.col("break_date") >= _date(since))
    return rows.select(
        F.lit(text.CARRY_FORWARD).alias("alert_type"),
        "currency",
        "break_date",
        "opening_today",
        "closing_yesterday",
        "break_amount",
        text.json_payload(
            F.col("currency"),
            F.col("break_amount"),
            F.col("break_date"),
            F.col("opening_today"),
            F.col("closing_yesterday"),
        ).alias("payload"),
        text.carry_forward_message(
            F.col("currency"), F.col("break_date"), F.col("opening_today"), F.col("closing_yesterday"),
            F.col("break_amount"),
        ).alias("message"),
    )


# -- stale positions ---------------------------------------------------------
def zero_trade_runs(positions: DataFrame) -> DataFrame:
    """Runs of adjacent rows without confirmed trades, per currency in date order.

    Gaps and islands: the running count of rows with trades is constant along
    a run of zero-trade rows, so it labels the run.  Missing dates do not
    break a run; only a row with trades does.
    """
    w = Window.partitionBy("currency").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    traded = (F.col("confirmed_trade_count") != 0).cast("long")
    labelled = positions.withColumn("run", F.sum(traded).over(w))
    return (
        labelled.where(F.col("confirmed_trade_count") == 0)
        .groupBy("currency", "run")
        .agg(
            F.count(F.lit(1)).alias("streak_length"),
            F.min("snapshot_date").alias("streak_start"),
            F.max("snapshot_date").alias("streak_end"),
        )
        .drop("run")
    )


def stale_position_streaks(
    positions: DataFrame,
    as_of,
    days: int = STALE_WINDOW_DAYS,
    min_length: int = STALE_MIN_LENGTH,
    business_days: bool = False,
) -> DataFrame:
    """Runs of at least ``min_length`` zero-trade rows within ``as_of - days`` .. ``as_of``.

    Calendar rows count by default, weekends included; with ``business_days``
    non-trading rows are removed before runs are formed.
    """
    end = _date(as_of)
    rows = positions.where(F.col("snapshot_date").between(F.date_sub(end, days), end))
    if business_days:
        rows = rows.where(F.col("is_trading_day"))
    runs = zero_trade_runs(rows).where(F.col("streak_length") >= min_length)
    return runs.select("currency", "streak_length", "streak_start", "streak_end")


def stale_streak_history(positions: DataFrame, min_length: int = STALE_MIN_LENGTH) -> DataFrame:
    """Every run of ``min_length`` or more zero-trade rows over all history."""
    runs = zero_trade_runs(positions).where(F.col("streak_length") >= min_length)
    return runs.select("currency", "streak_start", "streak_end", "streak_length")


def stale_position_alerts(streaks: DataFrame) -> DataFrame:
    """A stale-position alert for each run."""
    return streaks.select(
        F.lit(text.STALE_POSITION).alias("alert_type"),
        "currency",
        "streak_length",
        "streak_start",
        "streak_end",
        text.json_payload(
            F.col("currency"), F.col("streak_length"), F.col("streak_start"), F.col("streak_end")
        ).alias("payload"),
        text.stale_position_message(
            F.col("currency"), F.col("streak_length"), F.col("streak_start"), F.col("streak_end")
        ).alias("message"),
    )


# -- one alerting run --------------------------------------------------------
def alert_candidates(limit_alerts: DataFrame, carry_alerts: DataFrame, stale_alerts: DataFrame) -> DataFrame:
    """All candidates of one run with the date that orders them within a key."""
    return (
        limit_alerts.select(*ALERT_COLUMNS, F.col("snapshot_date").alias("event_date"))
        .unionByName(carry_alerts.select(*ALERT_COLUMNS, F.col("break_date").alias("event_date")))
        .unionByName(stale_alerts.select(*ALERT_COLUMNS, F.col("streak_end").alias("event_date")))
    )


def most_recent_per_key(candidates: DataFrame) -> DataFrame:
    """The most recent candidate per (alert_type, currency); ties by payload text."""
    best = candidates.groupBy(*KEY).agg(F.max(F.struct("event_date", "payload", "message")).alias("c"))
    return best.select(*KEY, "c.payload", "c.message")


def active_cooldowns(state: DataFrame, now, minutes: int = COOLDOWN_MINUTES) -> DataFrame:
    """Keys fired less than ``minutes`` before ``now`` (or stamped after it)."""
    cutoff = _instant(now) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return state.where(F.col("last_triggered_at") > cutoff).select(*KEY).distinct()


def fire(candidates: DataFrame, state: DataFrame, now, minutes: int = COOLDOWN_MINUTES) -> DataFrame:
    """The alerts of one run: one per key, unless its cooldown is active."""
    chosen = most_recent_per_key(candidates)
    fired = chosen.join(active_cooldowns(state, now, minutes), KEY, "left_anti")
    return fired.select(_instant(now).alias("triggered_at"), *ALERT_COLUMNS)


def append_alert_events(log: DataFrame, fired: DataFrame) -> DataFrame:
    """Fired alerts whose (triggered_at, alert_type, currency) is not in the log yet."""
    key = ["triggered_at", *KEY]
    return fired.select(*key, "payload").join(log.select(*key).distinct(), key, "left_anti")


def update_cooldown_state(state: DataFrame, fired: DataFrame, now) -> DataFrame:
    """The state after a run: fired keys get ``now``, all others keep their time."""
    fired_keys = fired.select(*KEY).distinct().withColumn("fired_at", _instant(now))
    merged = state.select(*KEY, "last_triggered_at").join(fired_keys, KEY, "full_outer")
    return merged.groupBy(*KEY).agg(
        F.max(F.coalesce(F.col("fired_at"), F.col("last_triggered_at"))).alias("last_triggered_at")
    )


# -- replaying the cooldown over history ---------------------------------------
def cooldown_replay(candidates: DataFrame, minutes: int = COOLDOWN_MINUTES) -> DataFrame:
    """The alerts a cooldown of ``minutes`` would have let through over all detections.

    Per (alert_type, currency) the distinct detection times fire greedily: the
    first fires, and each later one fires if it is at least ``minutes`` after
    the last one that fired.  The rule is sequential, but a day needs to know
    only the last firing before it, and whatever that was, the day's first
    firing is one of its detections up to the first that lies ``minutes`` after
    midnight.  So every day is replayed by itself from each of these possible
    first firings to its last firing; a short walk over the days of a key then
    picks each day's true first firing, and the days are replayed from there.
    No task holds more than one day's detections of a key, or one summary per day.
    """
    width = F.lit(int(minutes) * 60_000_000)
    times = candidates.select(*KEY, F.unix_micros("detected_at").alias("t"))
    days = times.groupBy(*KEY, F.floor(F.col("t") / F.lit(DAY_MICROS)).alias("day")).agg(
        F.sort_array(F.collect_set("t")).alias("ts")
    )

    opened = F.col("day") * F.lit(DAY_MICROS) + width
    early = F.filter("ts", lambda t: t < opened)
    possible = F.slice("ts", F.lit(1), F.size(early) + 1)
    summaries = days.select(
        *KEY,
        "day",
        F.transform(possible, lambda first: F.struct(first.alias("first"), _last_firing(first, width).alias("last"))).alias(
            "runs"
        ),
    )

    by_day = summaries.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("day", "runs"))).alias("days"))
    run_type = "struct<day:bigint,first:bigint,last:bigint>"
    walked = F.aggregate(
        "days",
        F.array().cast(f"array<{run_type}>"),
        lambda taken, day: F.concat(taken, _run_after(taken, day, width).cast(f"array<{run_type}>")),
    )
    firsts = by_day.select(*KEY, F.explode(walked).alias("run")).select(*KEY, "run.day", "run.first")

    fired = F.aggregate(
        "ts",
        F.array("first"),
        lambda taken, t: F.when(t - F.element_at(taken, -1) >= width, F.array_append(taken, t)).otherwise(taken),
    )
    replayed = days.join(firsts, [*KEY, "day"]).select(*KEY, F.explode(fired).alias("t"))
    return replayed.select(*KEY, F.timestamp_micros("t").alias("fired_at"))


def _last_firing(first: Column, width: Column) -> Column:
    """The last of a day's times ``ts`` to fire when ``first`` is the first to do so."""
    return F.aggregate("ts", first, lambda last, t: F.when(t - last >= width, t).otherwise(last))


def _run_after(taken: Column, day: Column, width: Column) -> Column:
    """The run of ``day`` that follows the runs ``taken`` before it, as an array of one or, if nothing fires, none."""
    last = F.try_element_at(taken, F.lit(-1))["last"]
    open_runs = F.filter(day["runs"], lambda run: last.isNull() | (run["first"] - last >= width))
    return F.transform(
        F.slice(open_runs, 1, 1),
        lambda run: F.struct(day["day"].alias("day"), run["first"].alias("first"), run["last"].alias("last")),
    )


def as_of_date(now: dt.datetime | str) -> str:
    """The calendar date of a run's clock, as ISO text."""
    if isinstance(now, str):
        return now[:10]
    return now.date().isoformat()
