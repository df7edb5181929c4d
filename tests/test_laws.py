"""Laws of the jobs: reruns change nothing, plans stay on the JVM without cartesian joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyfx.operators import trades as tr
from tallyfx.plans import batch
from tallyfx.plans.build import BatchBuild
from tallyfx.sources.store import TableStore

from comparing import rows_of

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

PLANNED = [
    batch.computed_positions_ignore,
    batch.daily_trade_flows,
    batch.snapshot_breaks_any,
    batch.carry_forward_breaks,
    batch.reconciliation_summary_contiguous,
    batch.root_breaks,
    batch.late_restatement,
    batch.last_trades_per_breach,
    batch.position_limit_alerts,
    batch.stale_position_alerts,
    batch.cooldown_replay,
    batch.blotter_profile,
    batch.ledger_entries,
    batch.ledger_trade_state,
    batch.eod_snapshots,
    batch.reconcile_live_to_eod,
    batch.blotter_signed_entries,
    batch.trade_amendments,
    batch.computed_positions_as_known,
    batch.percentile_limits,
    batch.volatility_limits,
]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_stay_on_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for operator in FORBIDDEN:
        assert operator not in plan, f"{job.__name__} plans {operator}"


def test_alert_run_is_idempotent_on_one_clock(spark, sf001):
    store = TableStore.fresh(spark, "test-alert-run")
    fired = rows_of(batch.alert_run(spark, sf001, store))
    log_after_first = rows_of(store.read_log("alert_events"))
    state_after_first = rows_of(store.read("alert_state"))
    again = batch.alert_run(spark, sf001, store)
    assert again.count() == 0
    assert rows_of(store.read_log("alert_events")) == log_after_first
    assert rows_of(store.read("alert_state")) == state_after_first
    keys = {(r[1], r[2]) for r in fired}
    assert len(keys) == len(fired)


def test_raw_load_twice_changes_nothing(spark, sf0001):
    store = TableStore.fresh(spark, "test-raw")
    first = rows_of(batch.load_raw(spark, sf0001, store))
    assert rows_of(batch.load_raw(spark, sf0001, store)) == first


def test_merge_twice_changes_nothing_and_retract_equals_full_rebuild(spark, sf001):
    build = BatchBuild(spark, sf001)
    store = TableStore.fresh(spark, "test-merge")
    before = build.staged_trades.where(F.col("ingested_at") < F.lit("2024-10-01 00:00:00Z").cast("timestamp"))
    initial = tr.confirmed_trades(tr.latest_trade_versions(before))
    once = rows_of(batch.merge_into_store(store, build.staged_trades, retract=True, initial=initial))
    twice = rows_of(batch.merge_into_store(store, build.staged_trades, retract=True))
    assert once == twice == rows_of(build.confirmed)


def test_percentile_limits_are_observed_closings_within_rank_tolerance(spark, sf001):
    limits = {r.currency: r for r in batch.percentile_limits(spark, sf001).collect()}
    positions = batch.computed_positions(spark, sf001).where(F.col("closing_position_usd").isNotNull())
    closings: dict[str, list[float]] = {}
    for r in positions.select("currency", "closing_position_usd").collect():
        closings.setdefault(r.currency, []).append(float(r.closing_position_usd))
    assert set(limits) == set(closings)
    for currency, values in closings.items():
        n = len(values)
        row = limits[currency]
        assert row.observations == n
        for q, v in ((0.05, row.short_limit), (0.95, row.long_limit)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1
