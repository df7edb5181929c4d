"""Declared schemas of the source tables and of the relations built from them.

Sources are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S = StringType()
_MONEY = DecimalType(20, 2)
_AMOUNT = DecimalType(24, 4)
_RATE = DecimalType(18, 8)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per trade version, as exported; dates and ingestion time are text.
RAW_TRADE_BLOTTER = _schema(
    ("trade_ref", _S),
    ("trade_date", _S),
    ("value_date", _S),
    ("currency", _S),
    ("side", _S),
    ("amount_local", _AMOUNT),
    ("rate", _RATE),
    ("usd_equivalent", _MONEY),
    ("counterparty", _S),
    ("trader", _S),
    ("status", _S),
    ("notes", _S),
    ("ingested_at", _S),
)

# The official position per currency and calendar day; the date is text.
RAW_DAILY_NOP_SNAPSHOT = _schema(
    ("snapshot_date", _S),
    ("currency", _S),
    ("is_trading_day", BooleanType()),
    ("opening_position_usd", _MONEY),
    ("net_buys_usd", _MONEY),
    ("net_sells_usd", _MONEY),
    ("closing_position_usd", _MONEY),
    ("confirmed_trade_count", LongType()),
)

# Trade events as landed from the message queue.
LEDGER_MESSAGES = _schema(
    ("message_id", LongType()),
    ("event_id", _S),
    ("event_type", _S),
    ("trade_ref", _S),
    ("publish_time", TimestampType()),
    ("landed_at", TimestampType()),
    ("payload", _S),
)

# Detections of the five-minute alert runs.
ALERT_CANDIDATES = _schema(
    ("detected_at", TimestampType()),
    ("alert_type", _S),
    ("currency", _S),
    ("payload", _S),
)

# Cooldown state: last firing per alert type and currency.
ALERT_STATE = _schema(
    ("alert_type", _S),
    ("currency", _S),
    ("last_triggered_at", TimestampType()),
)

# Append-only alert log, keyed by (triggered_at, alert_type, currency).
ALERT_EVENTS = _schema(
    ("triggered_at", TimestampType()),
    ("alert_type", _S),
    ("currency", _S),
    ("payload", _S),
)

# Dated public holidays; a currency used in two countries has the holidays of both.
PUBLIC_HOLIDAYS = _schema(
    ("country", _S),
    ("currency", _S),
    ("holiday_date", DateType()),
    ("holiday_name", _S),
)

# The official record of end-of-day positions.
EOD_POSITIONS = _schema(
    ("eod_date", DateType()),
    ("currency", _S),
    ("eod_position_usd", _MONEY),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "public_holidays": PUBLIC_HOLIDAYS,
    "eod_positions": EOD_POSITIONS,
    "trade_blotter": RAW_TRADE_BLOTTER,
    "daily_nop_snapshot": RAW_DAILY_NOP_SNAPSHOT,
    "ledger_messages": LEDGER_MESSAGES,
    "alert_candidates": ALERT_CANDIDATES,
    "alert_state": ALERT_STATE,
    "alert_events": ALERT_EVENTS,
}

# Typed trade versions (stage_trades, latest_trade_versions).
STAGED_TRADES = _schema(
    ("trade_ref", _S),
    ("trade_date", DateType()),
    ("value_date", DateType()),
    ("currency", _S),
    ("side", _S),
    ("amount_local", _AMOUNT),
    ("rate", _RATE),
    ("usd_equivalent", _MONEY),
    ("counterparty", _S),
    ("trader", _S),
    ("status", _S),
    ("notes", _S),
    ("ingested_at", TimestampType()),
)

# The confirmed-trades table.
CONFIRMED_TRADES = _schema(
    ("trade_ref", _S),
    ("trade_date", DateType()),
    ("currency", _S),
    ("side", _S),
    ("amount_local", _AMOUNT),
    ("rate", _RATE),
    ("status", _S),
    ("usd_equivalent", _MONEY),
    ("ingested_at", TimestampType()),
)

# Element of an alert's list of recent trades.
RECENT_TRADE = StructType(
    [
        StructField("trade_ref", _S),
        StructField("trade_date", DateType()),
        StructField("side", _S),
        StructField("usd_equivalent", _MONEY),
    ]
)
RECENT_TRADES = ArrayType(RECENT_TRADE)
