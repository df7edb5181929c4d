"""Streaming jobs run to completion over a folder of source tables.

Each job starts its stream with ``availableNow`` into a new store under the
session's warehouse, waits for it to drain, and returns the maintained table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyfx.functions.money import MONEY, money_sum
from tallyfx.plans.batch import LEDGER_FIRST_DAY, LEDGER_LAST_DAY
from tallyfx.sources.store import TableStore
from tallyfx.sources.tables import stream_location
from tallyfx.streaming import jobs, ledger


def _booked(spark: SparkSession, source_dir: str) -> ledger.LedgerTables:
    store = TableStore.fresh(spark, "ledger")
    path, glob = stream_location(spark, source_dir, "ledger_messages")
    ledger.book_messages(spark, path, store, glob=glob).awaitTermination()
    return ledger.LedgerTables(store)


def ingest_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger landed from the queue messages, each event once."""
    return _booked(spark, source_dir).messages()


def stream_ledger_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed ledger entries, kept up to date by the stream of queue messages."""
    return _booked(spark, source_dir).entries()


def run_ledger_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and USD total of every table that the running ledger keeps: (relation, row_count, total_usd)."""
    store = TableStore.fresh(spark, "ledger")
    path, glob = stream_location(spark, source_dir, "ledger_messages")
    tables = ledger.drain(spark, path, store, LEDGER_FIRST_DAY, LEDGER_LAST_DAY, glob=glob)
    relations = [
        ("ingest_ledger", tables.messages(), None),
        ("valid_messages", tables.valid_messages(), None),
        ("split_dead_letters", tables.dead_letters(), None),
        ("ledger_entries", tables.entries(), "signed_usd"),
        ("live_positions", tables.positions(), "position_usd"),
        ("eod_snapshots", tables.eod_positions(), "eod_position_usd"),
        ("ingest_lag", tables.delivery_windows(), None),
    ]
    sizes = [
        rows.agg(F.count("*").alias("row_count"), (money_sum(usd) if usd else F.lit(None).cast(MONEY)).alias("total_usd")).select(
            F.lit(name).alias("relation"), "row_count", "total_usd"
        )
        for name, rows, usd in relations
    ]
    return reduce(DataFrame.unionByName, sizes)


def stream_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trade's newest version, maintained from the blotter read as a stream."""
    store = TableStore.fresh(spark, "blotter-stream")
    path, glob = stream_location(spark, source_dir, "trade_blotter")
    query = jobs.stream_latest_versions(spark, path, store, store.checkpoint_path("latest_trade_versions"), glob=glob)
    query.awaitTermination()
    return jobs.latest_versions(store)


def stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts fired by the cooldown over the stream of detections."""
    store = TableStore.fresh(spark, "alert-stream")
    path, glob = stream_location(spark, source_dir, "alert_candidates")
    query = jobs.stream_alerts(spark, path, store, store.checkpoint_path("alerts"), glob=glob)
    query.awaitTermination()
    return store.read("alerts_fired")
