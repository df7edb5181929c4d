"""Batch jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding one Parquet dataset per source table
(``trade_blotter.parquet``, ``daily_nop_snapshot.parquet``, ...).  Jobs that
publish a table write it to the session's table store (see
``tallyfx.sources.store``) and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.functions.dates import utc_timestamp_literal
from tallyfx.functions.money import usd_from_local
from tallyfx.operators import alerts as al
from tallyfx.operators import ledger as lg
from tallyfx.operators import merge as mg
from tallyfx.operators import quality as qa
from tallyfx.operators import positions as pos
from tallyfx.operators import reconcile as rc
from tallyfx.operators import reports as rp
from tallyfx.operators import trades as tr
from tallyfx.plans.build import BatchBuild
from tallyfx.sources.store import TableStore
from tallyfx.sources.schemas import SOURCE_SCHEMAS
from tallyfx.sources.tables import found_schemas, read_source, source_path


def stage_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trade versions with USD recomputed exactly; one row per blotter row."""
    return BatchBuild(spark, source_dir).staged_trades


def stage_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed official snapshot rows; one row per input row."""
    return BatchBuild(spark, source_dir).staged_snapshots


def latest_trade_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trade's newest version, trades whose newest version lacks a status dropped."""
    return BatchBuild(spark, source_dir).latest_versions


def confirmed_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the confirmed-trades table, clustered by trade date and currency."""
    build = BatchBuild(spark, source_dir)
    store = TableStore.for_session(spark)
    return store.replace(build.confirmed, "confirmed_trades", cluster_by=["trade_date", "currency"])


def daily_trade_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross USD buys, sales and trade count per trade date and currency."""
    return BatchBuild(spark, source_dir).flows


def computed_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net open position per currency, published as a fully replaced table."""
    build = BatchBuild(spark, source_dir)
    return TableStore.for_session(spark).replace(build.positions, "computed_positions")


def computed_positions_ignore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily positions with non-trading days' flows treated as zero."""
    return BatchBuild(spark, source_dir).positions_ignore


def lost_trade_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed flows whose date and currency are not on the snapshot calendar."""
    build = BatchBuild(spark, source_dir)
    return pos.lost_trade_flows(build.flows, build.staged_snapshots)


# -- reconciliation ------------------------------------------------------------
def snapshot_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose computed and official closings differ, classified."""
    build = BatchBuild(spark, source_dir)
    return rc.snapshot_breaks(build.positions, build.staged_snapshots, rc.CLOSING)


def snapshot_breaks_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where any of the four measures differs from the snapshot, NULL-safely."""
    build = BatchBuild(spark, source_dir)
    return rc.snapshot_breaks(build.positions, build.staged_snapshots, rc.ANY)


def chain_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Openings that differ from the previous calendar row's closing."""
    return rc.chain_break_report(rc.chain_breaks(BatchBuild(spark, source_dir).positions))


def carry_forward_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Openings that differ from the closing of exactly the previous day."""
    return rc.carry_forward_breaks(BatchBuild(spark, source_dir).positions)


def _reconciliation(build: BatchBuild) -> DataFrame:
    return rc.reconciliation(build.positions, build.staged_snapshots)


def reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """All breaks in one table, published as a fully replaced table."""
    breaks = _reconciliation(BatchBuild(spark, source_dir))
    return TableStore.for_session(spark).replace(breaks, "reconciliation")


def reconciliation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each break against the official position, with the break rows that follow it."""
    summary = rc.reconciliation_summary(_reconciliation(BatchBuild(spark, source_dir)))
    return TableStore.for_session(spark).replace(summary, "reconciliation_summary", cluster_by=["currency", "break_date"])


def reconciliation_summary_contiguous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break summary counting only the rest of each unbroken run of break dates."""
    return rc.reconciliation_summary_contiguous(_reconciliation(BatchBuild(spark, source_dir)))


def root_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each currency's first break."""
    return rc.root_breaks(_reconciliation(BatchBuild(spark, source_dir)))


# -- late trades ---------------------------------------------------------------
def late_trade_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed trades that arrived more than three days late, with the flows they hid."""
    return BatchBuild(spark, source_dir).late


def late_impact_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-trade impact per currency."""
    return tr.late_impact_by_currency(BatchBuild(spark, source_dir).late)


def late_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's closing as known that day, before its late trades arrived."""
    build = BatchBuild(spark, source_dir)
    return rp.late_restatement(build.positions, build.late)


def rounding_noise_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored USD amounts against amount / rate, per currency."""
    return tr.rounding_noise_by_currency(BatchBuild(spark, source_dir).raw_blotter)


# -- reports -------------------------------------------------------------------
def exposure_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days above and below the position limits per currency, with extreme closings."""
    return rp.exposure_days(BatchBuild(spark, source_dir).positions)


def stale_day_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-trade days and the longest run of them, per currency."""
    return rp.stale_day_stats(BatchBuild(spark, source_dir).positions)


def limit_breach_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day on which a closing broke a position limit."""
    return al.limit_breach_history(BatchBuild(spark, source_dir).positions)


def stale_streak_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every run of five or more zero-trade calendar rows."""
    return al.stale_streak_history(BatchBuild(spark, source_dir).positions)


def percentile_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th and 95th percentiles of each currency's daily closing."""
    return rp.percentile_limits(BatchBuild(spark, source_dir).positions)


def volatility_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling 20-row deviation of daily position change and a three-deviation limit."""
    return rp.volatility_limits(BatchBuild(spark, source_dir).positions)


def counterparty_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed flows per currency and counterparty, and each one's share."""
    return rp.counterparty_exposure(BatchBuild(spark, source_dir).latest_versions.where(F.col("status") == "confirmed"))


def dynamic_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closings outside the limits that each currency's own past year sets."""
    return rp.dynamic_limit_breaches(BatchBuild(spark, source_dir).positions)


def desk_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The desk's monitoring table; positions are published first, as most of it reads them."""
    build = BatchBuild(spark, source_dir)
    positions = TableStore.fresh(spark, "dashboard").replace(build.positions, "computed_positions")
    breaks = rc.reconciliation(positions, build.staged_snapshots)
    return rp.desk_dashboard(positions, breaks, tr.late_impact_by_currency(build.late), build.source("alert_events"))


# -- alerts --------------------------------------------------------------------
AS_OF = "2024-12-31"
RUN_CLOCK = "2024-12-31 18:00:00"


def position_limit_breaches(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Closings outside the position limits on the as-of date."""
    return al.position_limit_breaches(BatchBuild(spark, source_dir).positions, as_of)


def last_trades_per_breach(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The three most recent confirmed trades of each breaching currency."""
    build = BatchBuild(spark, source_dir)
    return al.last_trades_per_breach(al.position_limit_breaches(build.positions, as_of), build.confirmed)


def _limit_alerts(build: BatchBuild, as_of: str) -> DataFrame:
    breaches = al.position_limit_breaches(build.positions, as_of)
    return al.position_limit_alerts(breaches, al.last_trades_per_breach(breaches, build.confirmed))


def position_limit_alerts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Position-limit alerts with payload and message."""
    return _limit_alerts(BatchBuild(spark, source_dir), as_of)


def carry_forward_alerts(spark: SparkSession, source_dir: str, since: str | None = None) -> DataFrame:
    """Carry-forward alerts over all history (or from ``since``)."""
    return al.carry_forward_alerts(rc.carry_forward_breaks(BatchBuild(spark, source_dir).positions), since)


def stale_position_streaks(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Zero-trade runs of five or more calendar rows in the sixteen days to the as-of date."""
    return al.stale_position_streaks(BatchBuild(spark, source_dir).positions, as_of)


def stale_position_streaks_business_days(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Zero-trade runs counted over trading days only."""
    return al.stale_position_streaks(BatchBuild(spark, source_dir).positions, as_of, business_days=True)


def stale_position_alerts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stale-position alerts with payload and message."""
    return al.stale_position_alerts(al.stale_position_streaks(BatchBuild(spark, source_dir).positions, as_of))


def alert_messages(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every alert of the three rules as readable text for the delivery channel."""
    build = BatchBuild(spark, source_dir)
    candidates = _all_candidates(build, as_of)
    return candidates.select("alert_type", "currency", "event_date", "message")


def _all_candidates(build: BatchBuild, as_of: str) -> DataFrame:
    positions = build.positions
    limit = _limit_alerts(build, as_of)
    carry = al.carry_forward_alerts(rc.carry_forward_breaks(positions))
    stale = al.stale_position_alerts(al.stale_position_streaks(positions, as_of))
    return al.alert_candidates(limit, carry, stale)


def alert_run(spark: SparkSession, source_dir: str, store: TableStore, now: str = RUN_CLOCK) -> DataFrame:
    """One alerting run on clock ``now`` against the cooldown state and log kept in ``store``.

    Steps, each safe to retry on the same clock: compute the fired alerts;
    add those not yet in the delivery outbox, which only grows; append to the alert log the fired
    alerts whose key is not logged yet; publish the new cooldown state.
    Recording never waits on delivery.  A rerun on the same clock finds every
    fired key in cooldown and fires nothing.
    """
    _seed_alert_tables(spark, source_dir, store)
    build = BatchBuild(spark, source_dir)
    state = store.read("alert_state")
    fired = al.fire(_all_candidates(build, al.as_of_date(now)), state, now)
    fired = store.replace(fired, "fired_alerts")
    delivered = store.read_log("alert_outbox")
    keys = ["triggered_at", "alert_type", "currency"]
    unsent = fired if delivered is None else fired.join(delivered.select(*keys), keys, "left_anti")
    store.append(store.replace(unsent.select(*fired.columns), "outbox_pending"), "alert_outbox")
    new_rows = store.replace(al.append_alert_events(store.read_log("alert_events"), fired), "alert_log_pending")
    store.append(new_rows, "alert_events")
    store.replace(al.update_cooldown_state(state, fired, now), "alert_state")
    return fired


def _seed_alert_tables(spark: SparkSession, source_dir: str, store: TableStore) -> None:
    """Start a store's alert state and log from the source tables when it has none."""
    if not store.exists("alert_state"):
        store.replace(read_source(spark, source_dir, "alert_state"), "alert_state")
    if store.read_log("alert_events") is None:
        store.append(read_source(spark, source_dir, "alert_events"), "alert_events")


def run_alerts(spark: SparkSession, source_dir: str, now: str = RUN_CLOCK) -> DataFrame:
    """The alerts fired by one run on ``now``, as added to the delivery outbox."""
    return alert_run(spark, source_dir, TableStore.fresh(spark, "alerts"), now)


def append_alert_events(spark: SparkSession, source_dir: str, now: str = RUN_CLOCK) -> DataFrame:
    """The alert log after one run's fired alerts were appended."""
    store = TableStore.fresh(spark, "alerts")
    alert_run(spark, source_dir, store, now)
    return store.read_log("alert_events")


def update_cooldown_state(spark: SparkSession, source_dir: str, now: str = RUN_CLOCK) -> DataFrame:
    """The cooldown state after one run."""
    store = TableStore.fresh(spark, "alerts")
    alert_run(spark, source_dir, store, now)
    return store.read("alert_state")


def cooldown_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerts a 30-minute cooldown would have let through over all detections."""
    return al.cooldown_replay(read_source(spark, source_dir, "alert_candidates"))


# -- loading, quality and drift ------------------------------------------------
RAW_TABLES = ["trade_blotter", "daily_nop_snapshot"]


def load_raw(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Load the raw source tables into ``store`` when absent; (table_name, row_count) after the load.

    Sources are read with their declared schemas.  A table already in the
    store is left as it is, so a second load changes nothing.
    """
    counts = []
    for name in RAW_TABLES:
        table = store.create_if_absent(read_source(spark, source_dir, name), name)
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return counts[0].unionByName(counts[1])


def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the blotter and snapshot into raw tables of a new store and report their sizes."""
    return load_raw(spark, source_dir, TableStore.fresh(spark, "raw"))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw sources, in any of their files, that are missing, undocumented or of another type."""
    found = {name: found_schemas(spark, source_path(source_dir, name)) for name in RAW_TABLES}
    documented = {name: SOURCE_SCHEMAS[name] for name in RAW_TABLES}
    return qa.schema_drift(spark, found, documented)


def _relations(build: BatchBuild) -> dict[str, DataFrame]:
    return {
        "stage_trades": build.staged_trades,
        "stage_snapshots": build.staged_snapshots,
        "latest_trade_versions": build.latest_versions,
        "confirmed_trades": build.confirmed,
        "daily_trade_flows": build.flows,
        "reconciliation": _reconciliation(build),
    }


def run_quality_suite(relations: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Count every check and keep the violating rows in ``store``; failures are reported, never raised."""
    checks = qa.standard_checks()
    violations = store.replace(qa.violation_rows(relations, checks), "quality_violations")
    return store.replace(qa.summarize_from(violations, checks), "quality_summary")


def data_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The project's assertions over the batch build; violating rows kept in a new store."""
    build = BatchBuild(spark, source_dir)
    return run_quality_suite(_relations(build), TableStore.fresh(spark, "quality"))


def blotter_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the blotter's documented faults and of the rows left at each stage."""
    build = BatchBuild(spark, source_dir)
    with_stored = build.raw_blotter.select(
        "amount_local",
        "status",
        F.col("usd_equivalent").alias("stored_usd"),
        usd_from_local("amount_local", "rate").alias("usd_equivalent"),
    )
    return qa.blotter_profile(with_stored, build.newest_versions)


# -- incremental confirmed trades ----------------------------------------------
STATE_BUILT_BEFORE = "2024-10-01 00:00:00"


def _merge_run(spark: SparkSession, source_dir: str, retract: bool) -> DataFrame:
    store = TableStore.fresh(spark, "confirmed-merge")
    build = BatchBuild(spark, source_dir)
    before = build.staged_trades.where(F.col("ingested_at") < utc_timestamp_literal(STATE_BUILT_BEFORE))
    initial = tr.confirmed_trades(tr.latest_trade_versions(before))
    return merge_into_store(store, build.staged_trades, retract, initial)


def merge_into_store(
    store: TableStore, staged: DataFrame, retract: bool, initial: DataFrame | None = None
) -> DataFrame:
    """One incremental run of the confirmed-trades table kept in ``store``.

    ``initial`` seeds the table when the store has none.  The merged table is
    written as a new version, never over the version being read, clustered by
    trade date and currency.
    """
    layout = ["trade_date", "currency"]
    if initial is not None and not store.exists("confirmed_trades"):
        store.replace(initial, "confirmed_trades", cluster_by=layout)
    merged = mg.merge_confirmed(store.read("confirmed_trades"), staged, retract=retract)
    return store.replace(merged, "confirmed_trades", cluster_by=layout)


def confirmed_trades_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental upsert of confirmed trades with a 7-day lookback, keeping reversed trades."""
    return _merge_run(spark, source_dir, retract=False)


def confirmed_trades_merge_retract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental upsert that also removes trades no longer confirmed."""
    return _merge_run(spark, source_dir, retract=True)


# -- the nightly build ---------------------------------------------------------
def nightly(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """The whole batch build into ``store``, then the assertions; (relation, row_count) per table.

    Each relation is written after its inputs and read back from the store by
    the relations that use it, which cuts the lineage at every published
    table.  Confirmed trades are merged into the store's existing table (a
    full load the first time); the others are fully replaced.
    """
    build = BatchBuild(spark, source_dir)
    written: dict[str, DataFrame] = {}
    written["stage_trades"] = store.replace(build.staged_trades, "stage_trades")
    written["stage_snapshots"] = store.replace(build.staged_snapshots, "stage_snapshots")
    written["latest_trade_versions"] = store.replace(
        tr.latest_trade_versions(written["stage_trades"]), "latest_trade_versions"
    )
    written["confirmed_trades"] = merge_into_store(store, written["stage_trades"], retract=True)
    written["daily_trade_flows"] = store.replace(tr.daily_trade_flows(written["confirmed_trades"]), "daily_trade_flows")
    written["late_trade_impact"] = store.replace(tr.late_trade_impact(written["confirmed_trades"]), "late_trade_impact")
    positions = pos.computed_positions(written["stage_snapshots"], written["daily_trade_flows"])
    written["computed_positions"] = store.replace(positions, "computed_positions")
    written["carry_forward_breaks"] = store.replace(
        rc.carry_forward_breaks(written["computed_positions"]), "carry_forward_breaks"
    )
    written["reconciliation"] = store.replace(
        rc.reconciliation(written["computed_positions"], written["stage_snapshots"]), "reconciliation"
    )
    written["reconciliation_summary"] = store.replace(
        rc.reconciliation_summary(written["reconciliation"]),
        "reconciliation_summary",
        cluster_by=["currency", "break_date"],
    )
    run_quality_suite({k: written[k] for k in _relations_order()}, store)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        for name, df in written.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _relations_order() -> list[str]:
    return [
        "stage_trades",
        "stage_snapshots",
        "latest_trade_versions",
        "confirmed_trades",
        "daily_trade_flows",
        "reconciliation",
    ]


def nightly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly build into a new store, with no earlier confirmed-trades table."""
    return nightly(spark, source_dir, TableStore.fresh(spark, "nightly"))


# -- the trade ledger ----------------------------------------------------------
LEDGER_FIRST_DAY = "2023-01-01"
LEDGER_LAST_DAY = "2024-12-31"
AS_KNOWN_CUTOFF = "2024-06-30 18:00:00"


class LedgerBuild:
    """Relations of the ledger over the landed messages of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.messages = read_source(spark, source_dir, "ledger_messages")
        self.ledger = lg.first_landed(self.messages)
        self.versions = lg.landed_versions(self.messages)
        self.valid_versions = self.versions.where(F.col("reason").isNull())
        self.entries = lg.version_entries(self.valid_versions)


def split_dead_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed messages that fail validation, each with its reason."""
    return lg.dead_letters(LedgerBuild(spark, source_dir).ledger)


def ledger_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed USD entries of every trade's valid events."""
    return LedgerBuild(spark, source_dir).entries


def ledger_trade_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ledger trade's booked version after all its valid events."""
    return lg.version_state(LedgerBuild(spark, source_dir).valid_versions)


def live_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position per currency from all ledger entries."""
    return lg.entry_positions(LedgerBuild(spark, source_dir).entries)


def positions_as_known(spark: SparkSession, source_dir: str, cutoff: str = AS_KNOWN_CUTOFF) -> DataFrame:
    """Position per currency from the entries published up to ``cutoff``."""
    return lg.positions_as_known(LedgerBuild(spark, source_dir).entries, cutoff)


def eod_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day positions per currency and day, as known at each day's 18:00 UTC cutoff."""
    return lg.eod_snapshots(LedgerBuild(spark, source_dir).entries, LEDGER_FIRST_DAY, LEDGER_LAST_DAY)


def eod_correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day positions as reported, against those with all later corrections."""
    return lg.eod_correction_audit(LedgerBuild(spark, source_dir).entries, LEDGER_FIRST_DAY, LEDGER_LAST_DAY)


def dead_letter_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades with dead letters, and which of them need a resend."""
    return lg.dead_letter_triage(LedgerBuild(spark, source_dir).versions)


def freeze_closed_days(spark: SparkSession, source_dir: str, store: TableStore, last_closed_day: str) -> DataFrame:
    """Append the end-of-day positions of closed days that ``store``'s record lacks; returns the record.

    The record starts as the source's eod_positions.  Written days are never touched, so a
    retry adds nothing and days that a failed run left out are caught up.
    """
    if store.read_log("eod_positions") is None:
        store.append(read_source(spark, source_dir, "eod_positions"), "eod_positions")
    closed = lg.eod_snapshots(LedgerBuild(spark, source_dir).entries, LEDGER_FIRST_DAY, last_closed_day)
    store.append(lg.unfrozen_days(closed, store.read_log("eod_positions")), "eod_positions")
    return store.read_log("eod_positions")


def eod_freeze_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The official end-of-day record after the daily run."""
    return freeze_closed_days(spark, source_dir, TableStore.fresh(spark, "eod"), LEDGER_LAST_DAY)


def reconcile_live_to_eod(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live minus the last frozen end-of-day position, against the entries after its cutoff."""
    entries = LedgerBuild(spark, source_dir).entries
    live = lg.entry_positions(entries)
    eod = lg.eod_snapshots(entries, LEDGER_FIRST_DAY, LEDGER_LAST_DAY)
    return lg.reconcile_live_to_eod(live, eod, entries, LEDGER_LAST_DAY)


def ingest_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay per five-minute landing window, every landed row included."""
    return lg.ingest_lag(read_source(spark, source_dir, "ledger_messages"))


def blotter_signed_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The blotter's replaced versions recast as retract and add entries."""
    return lg.blotter_signed_entries(BatchBuild(spark, source_dir).staged_trades)


KNOWN_AT = "2024-06-30 18:00:00"


def trade_amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field by field, what each new version of a trade changed, from what to what, and when."""
    return tr.trade_amendments(BatchBuild(spark, source_dir).staged_trades)


def computed_positions_as_known(spark: SparkSession, source_dir: str, known_at: str = KNOWN_AT) -> DataFrame:
    """Positions as known at ``known_at`` against positions now, and the restatement between them.

    The earlier build sees only versions ingested by ``known_at``; calendar
    and seed still come from the whole snapshot.
    """
    now = BatchBuild(spark, source_dir)
    known = now.staged_trades.where(F.col("ingested_at") <= utc_timestamp_literal(known_at))
    then_flows = tr.daily_trade_flows(tr.confirmed_trades(tr.latest_trade_versions(known)))
    then_positions = pos.computed_positions(now.staged_snapshots, then_flows)
    return (
        then_positions.where(F.col("snapshot_date") <= F.lit(known_at[:10]).cast("date"))
        .select("snapshot_date", "currency", F.col("closing_position_usd").alias("closing_as_known"))
        .join(
            now.positions.select("snapshot_date", "currency", F.col("closing_position_usd").alias("closing_now")),
            ["snapshot_date", "currency"],
            "inner",
        )
        .select(
            "snapshot_date",
            "currency",
            "closing_as_known",
            "closing_now",
            (F.col("closing_now") - F.col("closing_as_known")).cast("decimal(20,2)").alias("restatement_usd"),
        )
    )


def holiday_calendar_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions on a calendar of weekdays minus each country's public holidays."""
    build = BatchBuild(spark, source_dir)
    return pos.holiday_calendar_positions(build.staged_snapshots, build.flows, read_source(spark, source_dir, "public_holidays"))


def holiday_stale_position_streaks(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stale-position runs in business days of the holiday calendar."""
    build = BatchBuild(spark, source_dir)
    positions = pos.holiday_calendar_positions(build.staged_snapshots, build.flows, read_source(spark, source_dir, "public_holidays"))
    return al.stale_position_streaks(positions, as_of, business_days=True)
