"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so the work stays inside the JVM and whole-stage code generation.
"""

from tallyfx.functions.dates import parse_date, parse_utc_timestamp, utc_date, utc_timestamp_literal
from tallyfx.functions.money import (
    MONEY,
    AMOUNT,
    RATE,
    differs,
    differs_null_safe,
    divide_round_half_away,
    money_sum,
    to_money,
    usd_from_local,
)

__all__ = [
    "AMOUNT",
    "MONEY",
    "RATE",
    "differs",
    "differs_null_safe",
    "divide_round_half_away",
    "money_sum",
    "parse_date",
    "parse_utc_timestamp",
    "to_money",
    "usd_from_local",
    "utc_date",
    "utc_timestamp_literal",
]
