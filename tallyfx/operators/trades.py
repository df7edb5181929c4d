"""From raw trade versions to confirmed trades, daily flows and late-trade impact.

The blotter holds every version of a trade.  Staging types the text columns
and recomputes USD exactly; the newest version of each trade wins; only
trades whose newest version is exactly ``confirmed`` count towards positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallyfx.functions.dates import parse_date, parse_utc_timestamp, utc_date
from tallyfx.functions.money import MONEY, differs, money_sum, usd_from_local

STAGED_COLUMNS = [
    "trade_ref",
    "trade_date",
    "value_date",
    "currency",
    "side",
    "amount_local",
    "rate",
    "usd_equivalent",
    "counterparty",
    "trader",
    "status",
    "notes",
    "ingested_at",
]

CONFIRMED_COLUMNS = [
    "trade_ref",
    "trade_date",
    "currency",
    "side",
    "amount_local",
    "rate",
    "status",
    "usd_equivalent",
    "ingested_at",
]

# Order in which tied versions are ranked after ingested_at; the greatest wins.
VERSION_TIEBREAK = [
    "trade_date",
    "value_date",
    "currency",
    "side",
    "amount_local",
    "rate",
    "counterparty",
    "trader",
    "status",
    "notes",
]

LATE_AFTER_DAYS = 3


def stage_trades(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Type the raw blotter, one row per input row.

    Dates and the ingestion time are read from text (impossible text gives
    NULL, or fails the run when ``strict``); USD is recomputed from the local
    amount and rate, ignoring the stored value.  Text columns pass unchanged.
    """
    return raw.select(
        F.col("trade_ref"),
        parse_date(F.col("trade_date"), strict).alias("trade_date"),
        parse_date(F.col("value_date"), strict).alias("value_date"),
        F.col("currency"),
        F.col("side"),
        F.col("amount_local"),
        F.col("rate"),
        usd_from_local("amount_local", "rate").alias("usd_equivalent"),
        F.col("counterparty"),
        F.col("trader"),
        F.col("status"),
        F.col("notes"),
        parse_utc_timestamp(F.col("ingested_at"), strict).alias("ingested_at"),
    )


def _version_key() -> Column:
    """Ranking key of a version: ingested_at, then the tie-break columns, NULL lowest."""
    return F.struct(
        F.col("ingested_at"),
        *[F.col(c) for c in VERSION_TIEBREAK],
        F.col("usd_equivalent"),
    ).alias("v")


def newest_versions(staged: DataFrame) -> DataFrame:
    """Each trade's newest version, NULL trade_refs forming one group; no status filter.

    Written as a ``max`` over a struct, so the aggregate runs partially on the
    map side: a hot trade_ref (the NULL group, say) collapses to one row per
    task before the shuffle instead of landing whole in one task.
    """
    best = staged.groupBy("trade_ref").agg(F.max(_version_key()).alias("v"))
    return best.select(
        "trade_ref",
        *[F.col(f"v.{c}").alias(c) for c in STAGED_COLUMNS if c != "trade_ref"],
    ).select(*STAGED_COLUMNS)


def numbered_versions(staged: DataFrame) -> DataFrame:
    """All versions of each trade, numbered from 1 as ``version_seq``; exact repeats count once.

    Versions run in ingestion order; among versions ingested at the same
    moment, the one kept as newest comes last.  Versions without a trade_ref
    belong to no trade and are left out.
    """
    # One shuffle by trade serves both the removal of repeats and the window.
    versions = staged.where(F.col("trade_ref").isNotNull()).repartition("trade_ref").dropDuplicates()
    order = [F.col("ingested_at").asc()] + [
        F.col(c).asc_nulls_first() for c in [*VERSION_TIEBREAK, "usd_equivalent"]
    ]
    return versions.withColumn("version_seq", F.row_number().over(Window.partitionBy("trade_ref").orderBy(*order)))


def _as_text(schema: StructType, name: str) -> Column:
    """Column ``name`` as exact text; decimals keep all their places and never take an exponent."""
    dtype = schema[name].dataType
    if isinstance(dtype, DecimalType):
        digits = "9" * (dtype.precision - dtype.scale - 1) + "0." + "0" * dtype.scale
        return F.trim(F.to_char(F.col(name), F.lit(f"MI{digits}")))
    return F.col(name).cast("string")


def trade_amendments(staged: DataFrame) -> DataFrame:
    """What each new version of a trade changed: one row per version and column that differs.

    Each version from the second on is compared with the one before it, column
    by column; a NULL differs from any value but not from another NULL.
    """
    values = F.struct(*[_as_text(staged.schema, c).alias(c) for c in VERSION_TIEBREAK])
    earlier = F.lag("v").over(Window.partitionBy("trade_ref").orderBy("version_seq"))
    pairs = (
        numbered_versions(staged)
        .select("trade_ref", F.col("version_seq").cast("bigint").alias("version_seq"), "ingested_at", values.alias("v"))
        .withColumn("old", earlier)
        .where(F.col("version_seq") > 1)
    )
    changes = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"v.{c}").alias("new_value"))
            for c in VERSION_TIEBREAK
        ]
    )
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select("trade_ref", "version_seq", "ingested_at", F.explode(changed).alias("c")).select(
        "trade_ref", "version_seq", "c.field", "c.old_value", "c.new_value", "ingested_at"
    )


def latest_trade_versions(staged: DataFrame) -> DataFrame:
    """Newest version per trade, dropping trades whose newest version has no status.

    An older version never takes the place of a dropped one.
    """
    return newest_versions(staged).where(F.col("status").isNotNull())


def confirmed_trades(latest: DataFrame) -> DataFrame:
    """Newest versions whose status is exactly ``confirmed``, nine columns."""
    return latest.where(F.col("status") == F.lit("confirmed")).select(*CONFIRMED_COLUMNS)


def daily_trade_flows(confirmed: DataFrame) -> DataFrame:
    """Gross USD buys and sales and a trade count per trade date and currency.

    Only sides exactly ``BUY`` and ``SELL`` carry money; every row is counted.
    """
    usd = F.col("usd_equivalent")
    return confirmed.groupBy("trade_date", "currency").agg(
        money_sum(F.when(F.col("side") == "BUY", usd)).alias("net_buys_usd"),
        money_sum(F.when(F.col("side") == "SELL", usd)).alias("net_sells_usd"),
        F.count(F.lit(1)).alias("confirmed_trade_count"),
    )


def late_trade_impact(confirmed: DataFrame, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Confirmed trades whose newest version arrived more than ``max_days`` after the trade date.

    The missed flows are what a position built on the trade date lacked until
    the trade arrived; any side other than ``BUY`` counts as a sale in the
    signed impact.
    """
    usd = F.col("usd_equivalent")
    side = F.col("side")
    days_late = F.datediff(utc_date(F.col("ingested_at")), F.col("trade_date")).cast("long")
    return (
        confirmed.withColumn("days_late", days_late)
        .where(F.col("days_late") > max_days)
        .select(
            "trade_ref",
            "trade_date",
            "currency",
            "side",
            "usd_equivalent",
            "ingested_at",
            F.when(side == "BUY", usd).otherwise(F.lit(0)).cast(MONEY).alias("missed_net_buys_usd"),
            F.when(side == "SELL", usd).otherwise(F.lit(0)).cast(MONEY).alias("missed_net_sells_usd"),
            F.when(side == "BUY", usd).otherwise(-usd).cast(MONEY).alias("net_nop_impact_usd"),
            F.lit(1).cast("long").alias("late_trade_count"),
            "days_late",
        )
    )


def late_impact_by_currency(late: DataFrame) -> DataFrame:
    """Late-trade impact rolled up per currency, with the worst delay."""
    return late.groupBy("currency").agg(
        F.count(F.lit(1)).alias("late_trade_count"),
        money_sum("missed_net_buys_usd").alias("missed_net_buys_usd"),
        money_sum("missed_net_sells_usd").alias("missed_net_sells_usd"),
        money_sum("net_nop_impact_usd").alias("net_nop_impact_usd"),
        F.max("days_late").alias("max_days_late"),
    )


def rounding_noise_by_currency(raw: DataFrame) -> DataFrame:
    """How far the stored USD amounts stray from amount / rate, per currency as stored."""
    compared = raw.select(
        "currency",
        F.col("usd_equivalent").alias("stored"),
        usd_from_local("amount_local", "rate").alias("recomputed"),
    ).withColumn("mismatch", differs(F.col("stored"), F.col("recomputed")))
    return compared.groupBy("currency").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("mismatch").alias("mismatched_rows"),
        money_sum(F.when(F.col("mismatch"), F.col("stored") - F.col("recomputed"))).alias(
            "stored_minus_recomputed"
        ),
    )
