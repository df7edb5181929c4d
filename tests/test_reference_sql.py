"""Each batch query against its reference SQL, on a sample and on the odd copy of the tables."""

from __future__ import annotations

import pytest

from tallyfx.plans import batch
from tallyfx.plans import reference_sql as ref
from tallyfx.plans import streams

from comparing import assert_matches_sql

CASES = {
    "stage_trades": (batch.stage_trades, ref.STAGE_TRADES_SQL),
    "stage_snapshots": (batch.stage_snapshots, ref.STAGE_SNAPSHOTS_SQL),
    "latest_trade_versions": (batch.latest_trade_versions, ref.LATEST_TRADE_VERSIONS_SQL),
    "confirmed_trades": (batch.confirmed_trades, ref.CONFIRMED_TRADES_SQL),
    "daily_trade_flows": (batch.daily_trade_flows, ref.DAILY_TRADE_FLOWS_SQL),
    "computed_positions": (batch.computed_positions, ref.COMPUTED_POSITIONS_SQL),
    "computed_positions_ignore": (batch.computed_positions_ignore, ref.COMPUTED_POSITIONS_IGNORE_SQL),
    "lost_trade_flows": (batch.lost_trade_flows, ref.LOST_TRADE_FLOWS_SQL),
    "snapshot_breaks": (batch.snapshot_breaks, ref.SNAPSHOT_BREAKS_SQL),
    "snapshot_breaks_any": (batch.snapshot_breaks_any, ref.SNAPSHOT_BREAKS_ANY_SQL),
    "chain_breaks": (batch.chain_breaks, ref.CHAIN_BREAKS_SQL),
    "carry_forward_breaks": (batch.carry_forward_breaks, ref.CARRY_FORWARD_BREAKS_SQL),
    "reconciliation": (batch.reconciliation, ref.RECONCILIATION_SQL),
    "reconciliation_summary": (batch.reconciliation_summary, ref.RECONCILIATION_SUMMARY_SQL),
    "reconciliation_summary_contiguous": (
        batch.reconciliation_summary_contiguous,
        ref.RECONCILIATION_SUMMARY_CONTIGUOUS_SQL,
    ),
    "root_breaks": (batch.root_breaks, ref.ROOT_BREAKS_SQL),
    "late_trade_impact": (batch.late_trade_impact, ref.LATE_TRADE_IMPACT_SQL),
    "late_impact_by_currency": (batch.late_impact_by_currency, ref.LATE_IMPACT_BY_CURRENCY_SQL),
    "late_restatement": (batch.late_restatement, ref.LATE_RESTATEMENT_SQL),
    "rounding_noise_by_currency": (batch.rounding_noise_by_currency, ref.ROUNDING_NOISE_BY_CURRENCY_SQL),
    "exposure_days": (batch.exposure_days, ref.EXPOSURE_DAYS_SQL),
    "limit_breach_history": (batch.limit_breach_history, ref.LIMIT_BREACH_HISTORY_SQL),
    "position_limit_breaches": (batch.position_limit_breaches, ref.POSITION_LIMIT_BREACHES_SQL),
    "stale_streak_history": (batch.stale_streak_history, ref.STALE_STREAK_HISTORY_SQL),
    "stale_position_streaks": (batch.stale_position_streaks, ref.STALE_POSITION_STREAKS_SQL),
    "stale_position_streaks_business_days": (
        batch.stale_position_streaks_business_days,
        ref.STALE_POSITION_STREAKS_BUSINESS_DAYS_SQL,
    ),
    "stale_day_stats": (batch.stale_day_stats, ref.STALE_DAY_STATS_SQL),
    "volatility_limits": (batch.volatility_limits, ref.VOLATILITY_LIMITS_SQL),
    "cooldown_replay": (batch.cooldown_replay, ref.COOLDOWN_REPLAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, source_dir), source_dir, sql)

MORE = {
    "load_raw_tables": (batch.load_raw_tables, ref.LOAD_RAW_TABLES_SQL),
    "schema_drift_report": (batch.schema_drift_report, ref.SCHEMA_DRIFT_REPORT_SQL),
    "data_quality_suite": (batch.data_quality_suite, ref.DATA_QUALITY_SUITE_SQL),
    "blotter_profile": (batch.blotter_profile, ref.BLOTTER_PROFILE_SQL),
    "confirmed_trades_merge": (batch.confirmed_trades_merge, ref.CONFIRMED_TRADES_MERGE_SQL),
    "confirmed_trades_merge_retract": (batch.confirmed_trades_merge_retract, ref.CONFIRMED_TRADES_MERGE_RETRACT_SQL),
    "nightly_build": (batch.nightly_build, ref.NIGHTLY_BUILD_SQL),
}


@pytest.mark.parametrize("name", sorted(MORE))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_build_steps_match_reference(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    job, sql = MORE[name]
    assert_matches_sql(job(spark, source_dir), source_dir, sql)

LEDGER = {
    "split_dead_letters": (batch.split_dead_letters, ref.SPLIT_DEAD_LETTERS_SQL),
    "ledger_entries": (batch.ledger_entries, ref.LEDGER_ENTRIES_SQL),
    "ledger_trade_state": (batch.ledger_trade_state, ref.LEDGER_TRADE_STATE_SQL),
    "live_positions": (batch.live_positions, ref.LIVE_POSITIONS_SQL),
    "positions_as_known": (batch.positions_as_known, ref.POSITIONS_AS_KNOWN_SQL),
    "eod_snapshots": (batch.eod_snapshots, ref.EOD_SNAPSHOTS_SQL),
    "eod_freeze_daily": (batch.eod_freeze_daily, ref.EOD_FREEZE_DAILY_SQL),
    "reconcile_live_to_eod": (batch.reconcile_live_to_eod, ref.RECONCILE_LIVE_TO_EOD_SQL),
    "ingest_lag": (batch.ingest_lag, ref.INGEST_LAG_SQL),
    "blotter_signed_entries": (batch.blotter_signed_entries, ref.BLOTTER_SIGNED_ENTRIES_SQL),
    "trade_amendments": (batch.trade_amendments, ref.TRADE_AMENDMENTS_SQL),
    "computed_positions_as_known": (batch.computed_positions_as_known, ref.COMPUTED_POSITIONS_AS_KNOWN_SQL),
}


@pytest.mark.parametrize("name", sorted(LEDGER))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ledger_matches_reference(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    job, sql = LEDGER[name]
    assert_matches_sql(job(spark, source_dir), source_dir, sql)

STREAMS = {
    "ingest_ledger": (streams.ingest_ledger, ref.INGEST_LEDGER_SQL),
    "stream_ledger_entries": (streams.stream_ledger_entries, ref.STREAM_LEDGER_ENTRIES_SQL),
    "run_ledger_stream": (streams.run_ledger_stream, ref.RUN_LEDGER_STREAM_SQL),
    "stream_latest_versions": (streams.stream_latest_versions, ref.STREAM_LATEST_VERSIONS_SQL),
    "stream_alerts": (streams.stream_alerts, ref.STREAM_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_final_tables_match_reference(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    job, sql = STREAMS[name]
    assert_matches_sql(job(spark, source_dir), source_dir, sql)

REPORTS = {
    "counterparty_exposure": (batch.counterparty_exposure, ref.COUNTERPARTY_EXPOSURE_SQL),
    "dynamic_limit_breaches": (batch.dynamic_limit_breaches, ref.DYNAMIC_LIMIT_BREACHES_SQL),
    "desk_dashboard": (batch.desk_dashboard, ref.DESK_DASHBOARD_SQL),
    "eod_correction_audit": (batch.eod_correction_audit, ref.EOD_CORRECTION_AUDIT_SQL),
    "dead_letter_triage": (batch.dead_letter_triage, ref.DEAD_LETTER_TRIAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monitoring_reports_match_reference(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    job, sql = REPORTS[name]
    assert_matches_sql(job(spark, source_dir), source_dir, sql)
