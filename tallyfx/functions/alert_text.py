"""Alert payloads (JSON text) and readable messages, as column expressions.

Payloads are ``to_json`` of a struct: dates become ISO text and decimals
JSON numbers equal to their value.  Messages give money to two places by
casting the ``decimal(20,2)`` values to text, which keeps both decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_LIMIT = "position_limit_breach"
CARRY_FORWARD = "carry_forward_break"
STALE_POSITION = "stale_position"

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_payload(*fields: Column) -> Column:
    """JSON object text of the given named columns, NULL fields kept as ``null``."""
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("n/a"))


def position_limit_message(
    currency: Column, snapshot_date: Column, closing: Column, breach: Column, trades: Column
) -> Column:
    """Heading, closing and breach, then each listed trade or a note that there are none."""
    listed = F.array_join(
        F.transform(
            trades,
            lambda t: F.concat_ws(
                " ",
                _text(t["trade_ref"]),
                _text(t["trade_date"]),
                _text(t["side"]),
                _text(t["usd_equivalent"]),
                F.lit("USD"),
            ),
        ),
        "; ",
    )
    trade_text = F.when(F.size(trades) > 0, F.concat(F.lit("Recent trades: "), listed)).otherwise(
        F.lit("No confirmed trades on or before that date.")
    )
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Position limit breach: "), _text(currency), F.lit(" on "), _text(snapshot_date)),
        F.concat(F.lit("Closing position: "), _text(closing), F.lit(" USD")),
        F.concat(F.lit("Beyond the limit by: "), _text(breach), F.lit(" USD")),
        trade_text,
    )


def carry_forward_message(
    currency: Column, break_date: Column, opening: Column, closing_before: Column, amount: Column
) -> Column:
    """Heading, today's opening, yesterday's closing and the break amount."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Carry-forward break: "), _text(currency), F.lit(" on "), _text(break_date)),
        F.concat(F.lit("Opening today: "), _text(opening), F.lit(" USD")),
        F.concat(F.lit("Closing yesterday: "), _text(closing_before), F.lit(" USD")),
        F.concat(F.lit("Break amount: "), _text(amount), F.lit(" USD")),
    )


def stale_position_message(currency: Column, length: Column, start: Column, end: Column) -> Column:
    """Heading, run length and the run's first and last dates."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Stale position: "), _text(currency)),
        F.concat(F.lit("No confirmed trades for "), _text(length), F.lit(" days")),
        F.concat(F.lit("From "), _text(start), F.lit(" to "), _text(end)),
    )
