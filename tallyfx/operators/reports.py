"""Reports over computed positions: exposure, staleness, restatement and limits.

All of them read positions (one row per currency and day) and late trades;
windows run per currency over days, and per-currency statistics are
aggregates that Spark combines partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.dates import utc_date
from tallyfx.functions.money import MONEY, money_sum
from tallyfx.operators.alerts import LONG_LIMIT, SHORT_LIMIT

PERCENTILE_ACCURACY = 10_000
VOLATILITY_ROWS = 20
VOLATILITY_DEVIATIONS = 3


def exposure_days(positions: DataFrame, long_limit=LONG_LIMIT, short_limit=SHORT_LIMIT) -> DataFrame:
    """Per currency: days above the long limit, days below the short limit, extreme closings."""
    closing = F.col("closing_position_usd")
    return positions.groupBy("currency").agg(
        F.count_if(closing > F.lit(long_limit)).alias("days_long"),
        F.count_if(closing < F.lit(short_limit)).alias("days_short"),
        F.max(closing).alias("max_closing"),
        F.min(closing).alias("min_closing"),
    )


def stale_day_stats(positions: DataFrame) -> DataFrame:
    """Per currency over all history: zero-trade days and the longest run of them."""
    w = Window.partitionBy("currency").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    traded = (F.col("confirmed_trade_count") != 0).cast("long")
    labelled = positions.withColumn("run", F.sum(traded).over(w)).withColumn(
        "zero", (F.col("confirmed_trade_count") == 0).cast("long")
    )
    runs = labelled.groupBy("currency", "run").agg(F.sum("zero").alias("length"))
    return runs.groupBy("currency").agg(
        F.sum("length").cast("long").alias("zero_trade_days"),
        F.coalesce(F.max("length"), F.lit(0)).cast("long").alias("longest_zero_run"),
    )


def late_restatement(positions: DataFrame, late: DataFrame) -> DataFrame:
    """Each day's closing as known that day, before late trades booked to it had arrived.

    A late trade is unknown on the days from its trade date up to the day
    before its UTC ingestion date.  As events: its impact enters on the trade
    date and leaves on the ingestion date; a running sum of those per-day
    deltas, over the calendar rows and the event days together, gives each
    day's unknown amount.  The window sees one row per currency and day.
    """
    impact = F.col("net_nop_impact_usd")
    entering = late.select("currency", F.col("trade_date").alias("day"), impact.alias("delta"))
    leaving = late.select("currency", utc_date(F.col("ingested_at")).alias("day"), (-impact).alias("delta"))
    deltas = (
        entering.unionByName(leaving)
        .where(F.col("day").isNotNull())
        .groupBy("currency", "day")
        .agg(F.coalesce(F.sum("delta"), F.lit(0)).alias("delta"))
    )
    days = positions.select(
        "currency", F.col("snapshot_date").alias("day"), "closing_position_usd", F.lit(True).alias("on_calendar")
    )
    timeline = days.join(deltas, ["currency", "day"], "full_outer")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    unknown = F.coalesce(F.sum(F.coalesce("delta", F.lit(0))).over(w), F.lit(0)).cast(MONEY)
    return (
        timeline.withColumn("late_unknown_usd", unknown)
        .where(F.col("on_calendar"))
        .select(
            F.col("day").alias("snapshot_date"),
            "currency",
            "closing_position_usd",
            "late_unknown_usd",
            (F.col("closing_position_usd") - F.col("late_unknown_usd")).cast(MONEY).alias("closing_as_known"),
        )
    )


def percentile_limits(positions: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Currency-specific limits: approximate low and high percentiles of daily closings.

    ``percentile_approx`` keeps a bounded sketch per currency and merges the
    sketches after the shuffle; with accuracy 10,000 its rank error is at most
    one hundredth of a percent of the rows.
    """
    closing = F.col("closing_position_usd")
    q = F.percentile_approx(closing, [low, high], PERCENTILE_ACCURACY)
    return (
        positions.where(closing.isNotNull())
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
        .select(
            "currency",
            "observations",
            F.col("q")[0].cast("double").alias("short_limit"),
            F.col("q")[1].cast("double").alias("long_limit"),
        )
    )


def volatility_limits(
    positions: DataFrame, rows: int = VOLATILITY_ROWS, deviations: int = VOLATILITY_DEVIATIONS
) -> DataFrame:
    """Rolling sample standard deviation of daily position change, and a limit of ``deviations`` of it.

    NULL while fewer than ``rows`` rows exist so far or any of them has no change.
    """
    change = (F.col("closing_position_usd") - F.col("opening_position_usd")).cast(MONEY)
    w = Window.partitionBy("currency").orderBy("snapshot_date").rowsBetween(-(rows - 1), 0)
    full = (F.count(F.lit(1)).over(w) == rows) & (F.count("change_usd").over(w) == rows)
    std = F.when(full, F.stddev_samp(F.col("change_usd").cast("double")).over(w))
    return (
        positions.select("snapshot_date", "currency", change.alias("change_usd"))
        .withColumn("rolling_std_usd", std)
        .withColumn("volatility_limit_usd", F.col("rolling_std_usd") * F.lit(float(deviations)))
    )


def counterparty_exposure(confirmed: DataFrame) -> DataFrame:
    """Each counterparty's share of a currency's confirmed flows; NULL counterparties and currencies are groups."""

    def flow(side: str) -> Column:
        return money_sum(F.when(F.col("side") == side, F.col("usd_equivalent")))

    parties = confirmed.groupBy("currency", "counterparty").agg(
        flow("BUY").alias("bought_usd"), flow("SELL").alias("sold_usd"), F.count("*").alias("trade_count")
    )
    gross = (F.col("bought_usd") + F.col("sold_usd")).cast("double")
    totals = confirmed.where(F.col("side").isin("BUY", "SELL")).groupBy(F.col("currency").alias("of")).agg(money_sum("usd_equivalent").alias("total"))
    return parties.join(totals, F.col("currency").eqNullSafe(F.col("of")), "left").select(
        "currency",
        "counterparty",
        "bought_usd",
        "sold_usd",
        (F.col("bought_usd") - F.col("sold_usd")).cast(MONEY).alias("net_usd"),
        "trade_count",
        F.try_divide(gross, F.col("total").cast("double")).alias("gross_share"),
    )


def dynamic_limit_breaches(positions: DataFrame, rows: int = 365, long_limit=LONG_LIMIT, short_limit=SHORT_LIMIT) -> DataFrame:
    """Closings beyond the 5th or 95th percentile of the currency's ``rows`` closings before them.

    A percentile is the smallest closing that at least that share of them does
    not exceed.  Rows with a shorter past have no limits and are left out.
    """
    past = Window.partitionBy("currency").orderBy("snapshot_date").rowsBetween(-rows, -1)
    closing = F.col("closing_position_usd")
    known = positions.where(closing.isNotNull()).withColumn("past", F.sort_array(F.collect_list(closing).over(past))).where(F.size("past") == rows)
    limits = known.select(
        "snapshot_date",
        "currency",
        "closing_position_usd",
        F.col("past")[-(-5 * rows // 100) - 1].alias("short_limit_usd"),
        F.col("past")[-(-95 * rows // 100) - 1].alias("long_limit_usd"),
    )
    side = F.when(closing > F.col("long_limit_usd"), "long").when(closing < F.col("short_limit_usd"), "short")
    crossed = F.when(F.col("side") == "long", F.col("long_limit_usd")).otherwise(F.col("short_limit_usd"))
    return (
        limits.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .withColumn("breach_amount", (closing - crossed).cast(MONEY))
        .withColumn("breaks_global_limit", (closing > F.lit(long_limit)) | (closing < F.lit(short_limit)))
    )


def desk_dashboard(
    positions: DataFrame, breaks: DataFrame, late_by_currency: DataFrame, alert_events: DataFrame, long_limit=LONG_LIMIT, short_limit=SHORT_LIMIT
) -> DataFrame:
    """One row per currency: where it stands now, and its history of exposure, stale days, breaks, late trades and alerts."""
    closing = F.col("closing_position_usd")
    latest = positions.groupBy("currency").agg(F.max_by(F.struct("snapshot_date", "closing_position_usd"), "snapshot_date").alias("last"))
    state = (
        F.when(closing > F.lit(long_limit), "long").when(closing < F.lit(short_limit), "short").when(closing.isNotNull(), "within")
    )
    now = latest.select("currency", F.col("last.snapshot_date").alias("as_of_date"), "last.closing_position_usd").withColumn("limit_state", state)
    parts = [
        exposure_days(positions, long_limit, short_limit).select("currency", "days_long", "days_short"),
        stale_day_stats(positions),
        breaks.groupBy("currency").agg(F.countDistinct("snapshot_date").alias("break_days")),
        late_by_currency.select("currency", "late_trade_count", "net_nop_impact_usd"),
        alert_events.groupBy("currency").agg(F.count("*").alias("alerts_logged"), F.max("triggered_at").alias("last_alert_at")),
    ]
    for part in parts:
        now = now.join(part, "currency", "left")
    counts = ["days_long", "days_short", "zero_trade_days", "longest_zero_run", "break_days", "late_trade_count", "alerts_logged"]
    return now.fillna(0, counts).withColumn("net_nop_impact_usd", F.coalesce("net_nop_impact_usd", F.lit(0)).cast(MONEY))
