"""The streaming ledger over several files: late events, redeliveries, stops and restarts change nothing."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tallyfx.plans import batch
from tallyfx.sources.schemas import LEDGER_MESSAGES
from tallyfx.sources.store import TableStore
from tallyfx.streaming import ledger

DAYS = ("2024-01-01", "2024-01-06")


def message(number: int, event: str, kind: str, trade: str, published: str, landed: str, **fields) -> tuple:
    """A made-up queue message; ``fields`` overwrite those of its payload."""
    payload = {
        "trade_ref": trade, "trade_date": "2024-01-02", "currency": "NGN", "side": "BUY", "amount_local": 100, "rate": 1, "status": "confirmed",
    } | fields
    return number, event, kind, trade, f"2024-01-{published}", f"2024-01-{landed}", json.dumps(payload)


def land(spark, folder: str, name: str, messages: list[tuple]) -> None:
    rows = spark.createDataFrame(messages, "message_id long, event_id string, event_type string, trade_ref string, publish_time string, landed_at string, payload string")
    times = {c: F.col(c).cast("timestamp") for c in ("publish_time", "landed_at")}
    rows.withColumns(times).select(*LEDGER_MESSAGES.fieldNames()).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


GOOD = '{"trade_ref":"T","trade_date":"2024-01-02","currency":"NGN","side":"BUY","amount_local":1.5,"rate":2,"status":"confirmed"}'


PAYLOADS = [
    (GOOD, None),
    (GOOD + "  \n", None),
    ('{"note":1,"note":2,' + GOOD[1:], None),
    (GOOD.replace("1.5", "-2.5e3"), None),
    (GOOD + " stray", "unparseable_payload"),
    (GOOD + "] [", "unparseable_payload"),
    (GOOD + '},"y":{', "unparseable_payload"),
    (GOOD + "," + GOOD, "unparseable_payload"),
    (f"[{GOOD}]", "unparseable_payload"),
    (GOOD[:-5], "unparseable_payload"),
    ("null", "unparseable_payload"),
    ("", "unparseable_payload"),
    (None, "unparseable_payload"),
    (GOOD.replace("1.5", "null"), "missing_field"),
    ("{}", "missing_field"),
    (GOOD.replace("1.5", '"1.5"'), "bad_type"),
    (GOOD.replace("01-02", "02-30"), "bad_type"),
]


def test_a_retried_micro_batch_joins_the_log_once(spark):
    store = TableStore.fresh(spark, "test-ledger")
    for batch_id, rows in [(0, 3), (0, 3), (1, 2)]:
        store.append_batch(spark.range(rows).withColumn("kind", F.lit("entry")), "log", batch_id, partition_by=["kind"])
    assert store.read_log("log", "id long").count() == 5


def test_booking_runs_no_python_per_trade(spark):
    message = (
        "taken timestamp, published long, landed long, message_id long, event_id string, event_type string, payload string, "
        "reason string, booked boolean, trade_date date, currency string, signed_usd decimal(20,2)"
    )
    rows = ledger.log_rows(spark.createDataFrame([], f"trade_ref string, messages array<struct<{message.replace(' ', ': ').replace(',: ', ', ')}>>"))
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_booking_shuffles_each_trade_once(spark):
    message = (
        "taken: timestamp, published: long, landed: long, message_id: long, event_id: string, event_type: string, payload: string, "
        "reason: string, booked: boolean, trade_date: date, currency: string, signed_usd: decimal(20,2)"
    )
    rows = ledger.log_rows(spark.createDataFrame([("T", [])], f"trade_ref string, messages array<struct<{message}>>"))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_ledger_jobs_read_their_messages_once(spark, sf0001):
    for job in (batch.dead_letter_triage, batch.eod_snapshots, batch.eod_correction_audit):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1
        assert "Join" not in plan
