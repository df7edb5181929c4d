"""Incremental upsert of the confirmed-trades table.

The table is keyed by trade_ref.  An incremental run looks back a fixed
number of days from the table's newest ingestion time (its high-water mark)
and upserts the trades seen since.  NULL trade_refs count as one key, so
joins on the key are NULL-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.operators import trades as tr

LOOKBACK_DAYS = 7


def high_water_mark(table: DataFrame | None) -> int | None:
    """Greatest ingested_at in the table as epoch microseconds; None when missing or empty.

    A single aggregate; its one value comes back to the driver so the
    lookback becomes a literal filter, free of any session time zone.
    """
    if table is None:
        return None
    return table.agg(F.max(F.unix_micros("ingested_at")).alias("h")).collect()[0]["h"]


def _cutoff(mark: int, days: int):
    return F.timestamp_micros(F.lit(mark - days * 86_400_000_000))


def _null_safe_anti(left: DataFrame, right_keys: DataFrame) -> DataFrame:
    keys = right_keys.select(F.col("trade_ref").alias("changed_ref")).distinct()
    return left.join(keys, left["trade_ref"].eqNullSafe(keys["changed_ref"]), "left_anti")


def merge_confirmed(
    target: DataFrame | None,
    staged: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    retract: bool = False,
) -> DataFrame:
    """The confirmed-trades table after one incremental run over ``staged`` trade versions.

    A missing or empty target means a full load.  Otherwise, with H the
    target's high-water mark, versions ingested at or after H minus the
    lookback are the changes.  Filtering versions before picking the newest is
    safe: a trade whose newest version lies inside the lookback keeps the same
    newest version, and a trade with none inside drops out either way.

    ``retract=False`` upserts the changed trades that are confirmed and leaves
    every other target row alone, so a trade confirmed earlier and reversed
    since stays.  ``retract=True`` also removes the target rows of changed
    trades whose newest version is no longer confirmed, so the result equals
    a full rebuild when every change lies inside the lookback.
    """
    mark = high_water_mark(target)
    if mark is None:
        return tr.confirmed_trades(tr.latest_trade_versions(staged))
    recent = staged.where(F.col("ingested_at") >= _cutoff(mark, lookback_days))
    newest = tr.newest_versions(recent)
    confirmed = tr.confirmed_trades(newest.where(F.col("status").isNotNull()))
    changed_keys = newest if retract else confirmed
    kept = _null_safe_anti(target.select(*tr.CONFIRMED_COLUMNS), changed_keys)
    return kept.unionByName(confirmed)
