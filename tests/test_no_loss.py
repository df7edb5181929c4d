"""Nothing is lost: retried alert runs, columns of later files, half-written dates."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from comparing import rows_of
from pyspark.sql import functions as F

from tallyfx.functions.dates import parse_date
from tallyfx.operators.merge import merge_confirmed
from tallyfx.operators.positions import holiday_calendar
from tallyfx.plans import batch
from tallyfx.plans.build import BatchBuild
from tallyfx.sources.store import TableStore


def test_a_retry_keeps_the_outbox(spark, sf0001):
    store = TableStore.fresh(spark, "retry")
    fired = rows_of(batch.alert_run(spark, sf0001, store))
    assert fired
    assert batch.alert_run(spark, sf0001, store).count() == 0
    assert rows_of(store.read_log("alert_outbox")) == fired


def test_drift_report_reads_the_schema_of_every_file(spark, sf0001, tmp_path):
    for name in batch.RAW_TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet").limit(5)
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
        rows.withColumn("added_later", F.lit(1)).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    report = batch.schema_drift_report(spark, str(tmp_path))
    assert sum("added_later" in tuple(row) for row in report.collect()) == len(batch.RAW_TABLES)


def test_only_full_iso_dates_are_dates(spark):
    texts = ["2024-01-05", "2024", "2024-01-05 junk", "2024-02-30", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_date(F.col("text"))).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 1, 5)] + [None] * 5


def test_frozen_days_stay_and_a_second_run_adds_none(spark, sf0001):
    store = TableStore.fresh(spark, "freeze")
    before = rows_of(batch.freeze_closed_days(spark, sf0001, store, "2024-12-30"))
    after = rows_of(batch.freeze_closed_days(spark, sf0001, store, "2024-12-31"))
    added = [r for r in after if r not in set(before)]
    assert len(after) == len(before) + len(added) and {str(r[0]) for r in added} == {"2024-12-31"}
    assert rows_of(batch.freeze_closed_days(spark, sf0001, store, "2024-12-31")) == after


def test_a_dated_holiday_is_no_trading_day(spark):
    days = spark.sql("SELECT c AS currency, DATE '2023-12-25' AS snapshot_date, true AS is_trading_day FROM VALUES ('MZN'), ('ZMW'), ('XOF') AS t(c)")
    rows = [("MZ", "MZN", "Family Day"), ("ZM", "ZMW", None), ("ZM", "ZMW", None)]
    holidays = spark.createDataFrame(rows, "country string, currency string, holiday_name string").withColumn("holiday_date", F.to_date(F.lit("2023-12-25")))
    found = {r["currency"]: (r["is_trading_day"], r["holiday"]) for r in holiday_calendar(days, holidays).collect()}
    assert found == {"MZN": (False, "Family Day"), "ZMW": (False, "Public holiday"), "XOF": (True, None)}


def test_files_of_conflicting_types_are_reported(spark, sf0001, tmp_path):
    for name in batch.RAW_TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet").limit(5).coalesce(1)
        for _ in range(3):
            rows.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    blotter = spark.read.parquet(f"{sf0001}/trade_blotter.parquet").limit(5)
    blotter.withColumn("currency", F.lit(1)).write.mode("append").parquet(f"{tmp_path}/trade_blotter.parquet")
    found = [tuple(row) for row in batch.schema_drift_report(spark, str(tmp_path)).collect()]
    assert found == [("trade_blotter", "currency", "string", "int, string")]


def test_merge_skips_files_older_than_the_lookback(spark, sf0001):
    store = TableStore.fresh(spark, "lookback")
    build = BatchBuild(spark, sf0001)
    staged = store.replace(build.staged_trades, "stage_trades", cluster_by=["ingested_at"])
    target = store.replace(build.confirmed, "confirmed_trades")

    merged = merge_confirmed(target, staged, retract=True)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingested_at," in plan
    assert rows_of(merged) == rows_of(build.confirmed)

    # The filter can skip a file only if the file states the range of its timestamps.
    for path in staged.inputFiles():
        groups = pq.ParquetFile(path.removeprefix("file://")).metadata
        for g in range(groups.num_row_groups):
            columns = {groups.row_group(g).column(c).path_in_schema: groups.row_group(g).column(c) for c in range(groups.num_columns)}
            assert columns["ingested_at"].statistics.has_min_max
