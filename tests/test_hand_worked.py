"""A small hand-worked desk and edge cases, with expected values worked out by hand.

All trades and snapshot rows below are made up for the test: one currency
(NGN) at a rate of 1500 local units per USD, in January 2024.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyfx.operators import alerts as al
from tallyfx.operators import reconcile as rc
from tallyfx.operators import trades as tr
from tallyfx.plans.build import BatchBuild
from tallyfx.sources.schemas import ALERT_CANDIDATES, ALERT_STATE, RAW_DAILY_NOP_SNAPSHOT, RAW_TRADE_BLOTTER

RATE = D("1500")


def blotter_row(ref, day, side, amount, status, ingested, rate=RATE, currency="NGN"):
    return (
        ref, day, None, currency, side, D(amount), rate, None, "CPY-000001", "tr001", status, None, ingested,
    )


BLOTTER = [
    blotter_row("ref1", "2024-01-05", "BUY", "3000000000", "confirmed", "2024-01-05 10:00:00"),
    blotter_row("ref2", "2024-01-05", "SELL", "150000000", "confirmed", "2024-01-05 11:00:00"),
    blotter_row("ref2", "2024-01-05", "SELL", "300000000", "confirmed", "2024-01-08 09:00:00"),
    blotter_row("ref3", "2024-01-06", "BUY", "15000000", "confirmed", "2024-01-06 12:00:00"),
    blotter_row("ref4", "2024-01-08", "SELL", "75000000", "confirmed", "2024-01-12 08:00:00"),
    blotter_row("ref5", "2024-01-08", "BUY", "1500000", "confirmed", "2024-01-08 10:00:00"),
    blotter_row("ref5", "2024-01-08", "BUY", "1500000", "reversed", "2024-01-09 10:00:00"),
    blotter_row("ref6", "2024-01-08", "BUY", "1500000", "confirmed", "2024-01-08 11:00:00"),
    blotter_row("ref6", "2024-01-08", "BUY", "1500000", None, "2024-01-09 11:00:00"),
    blotter_row("ref7", "2024-01-09", "BUY", "1500000", "pending", "2024-01-09 12:00:00"),
    blotter_row("ref8", "2024-01-09", "BUY", "1000", "confirmed", "2024-01-09 13:00:00"),
]


def snap(day, trading, opening, buys, sells, closing, count):
    return (day, "NGN", trading, D(opening), D(buys), D(sells), D(closing), count)


SNAPSHOT = [
    snap("2024-01-05", True, "1000000", "2000000", "200000", "2800000", 2),
    snap("2024-01-06", False, "2800000", "0", "0", "2800000", 0),
    snap("2024-01-07", False, "2800000", "0", "0", "2800000", 0),
    snap("2024-01-08", True, "2800000", "0", "0", "2800000", 0),
    snap("2024-01-09", True, "2760000", "0", "0", "2760000", 0),
]


@pytest.fixture(scope="module")
def build(spark):
    return BatchBuild(
        spark,
        "unused",
        raw_blotter=spark.createDataFrame(BLOTTER, RAW_TRADE_BLOTTER),
        raw_snapshot=spark.createDataFrame(SNAPSHOT, RAW_DAILY_NOP_SNAPSHOT),
    )


def _money(v):
    return None if v is None else D(v).quantize(D("0.01"))


def test_dedup_and_confirmed(build):
    assert build.latest_versions.count() == 7
    assert sorted(r.trade_ref for r in build.confirmed.collect()) == ["ref1", "ref2", "ref3", "ref4", "ref8"]


def test_positions_defer(build):
    rows = {r.snapshot_date.isoformat(): r for r in build.positions.collect()}
    expected = {
        "2024-01-05": ("1000000", "2000000", "200000", "2800000", 2),
        "2024-01-06": ("2800000", "10000", "0", "2800000", 1),
        "2024-01-07": ("2810000", "0", "0", "2810000", 0),
        "2024-01-08": ("2810000", "0", "50000", "2760000", 1),
        "2024-01-09": ("2760000", "0.67", "0", "2760000.67", 1),
    }
    for day, (o, b, s, c, n) in expected.items():
        r = rows[day]
        assert (r.opening_position_usd, r.net_buys_usd, r.net_sells_usd, r.closing_position_usd) == tuple(
            _money(x) for x in (o, b, s, c)
        ), day
        assert r.confirmed_trade_count == n


def test_positions_ignore_never_break(build):
    rows = sorted(build.positions_ignore.collect(), key=lambda r: r.snapshot_date)
    closings = [str(r.closing_position_usd) for r in rows]
    assert closings == ["2800000.00", "2800000.00", "2800000.00", "2750000.00", "2750000.67"]
    for before, after in zip(rows, rows[1:]):
        assert after.opening_position_usd == before.closing_position_usd


def test_breaks_and_summary(build):
    breaks = rc.reconciliation(build.positions, build.staged_snapshots)
    got = sorted((r.snapshot_date.isoformat(), r.break_type, str(r.divergence_usd)) for r in breaks.collect())
    assert got == [
        ("2024-01-07", "integrity_chain_break", "10000.00"),
        ("2024-01-07", "opening_break", "10000.00"),
        ("2024-01-08", "opening_and_flows_break", "-40000.00"),
        ("2024-01-09", "closing_and_flows_break", "0.67"),
    ]
    summary = sorted(
        (r.break_date.isoformat(), str(r.divergence_amount), r.days_affected)
        for r in rc.reconciliation_summary(breaks).collect()
    )
    assert summary == [
        ("2024-01-07", "10000.00", 3),
        ("2024-01-07", "10000.00", 4),
        ("2024-01-08", "-40000.00", 2),
        ("2024-01-09", "0.67", 1),
    ]
    any_scope = rc.snapshot_breaks(build.positions, build.staged_snapshots, rc.ANY)
    labels = {(r.snapshot_date.isoformat(), r.break_type) for r in any_scope.collect()}
    assert ("2024-01-06", "flows_break") in labels


def test_carry_forward_and_late(build):
    cf = rc.carry_forward_breaks(build.positions).collect()
    assert [(r.break_date.isoformat(), str(r.opening_today), str(r.closing_yesterday)) for r in cf] == [
        ("2024-01-07", "2810000.00", "2800000.00")
    ]
    late = build.late.collect()
    assert [(r.trade_ref, r.days_late, str(r.missed_net_sells_usd), str(r.net_nop_impact_usd)) for r in late] == [
        ("ref4", 4, "50000.00", "-50000.00")
    ]


def test_limit_alert_lists_recent_trades(build):
    breaches = al.position_limit_breaches(build.positions, "2024-01-09")
    recent = al.last_trades_per_breach(breaches, build.confirmed).collect()
    assert [t.trade_ref for t in recent[0].last_3_trades] == ["ref8", "ref4", "ref3"]
    alert = al.position_limit_alerts(breaches, al.last_trades_per_breach(breaches, build.confirmed)).collect()[0]
    assert str(alert.breach_amount) == "760000.67"
    assert '"breach_amount":760000.67' in alert.payload
    assert "2760000.67" in alert.message and "ref8" in alert.message
    stale = al.stale_position_streaks(build.positions, "2024-01-09").collect()
    assert stale == []


def test_limit_edges(spark):
    rows = [(dt.date(2024, 1, 9), c, D(v)) for c, v in [("A", "2000000"), ("B", "-1500000"), ("C", "-1500000.01")]]
    positions = spark.createDataFrame(rows, "snapshot_date date, currency string, closing_position_usd decimal(20,2)")
    got = [(r.currency, str(r.breach_amount)) for r in al.position_limit_breaches(positions, "2024-01-09").collect()]
    assert got == [("C", "-0.01")]


def test_rounding_and_zero_rate(spark):
    rows = [
        blotter_row("a", "2024-01-05", "BUY", "1.005", "confirmed", "2024-01-05 10:00:00", rate=D("1")),
        blotter_row("b", "2024-01-05", "BUY", "-1.005", "confirmed", "2024-01-05 10:00:00", rate=D("1")),
        blotter_row("c", "2024-01-05", "BUY", "5", "confirmed", "2024-01-05 10:00:00", rate=D("0")),
        blotter_row("d", "2024-01-05", "BUY", "1000", "confirmed", "2024-01-05 10:00:00", rate=D("3")),
    ]
    staged = {r.trade_ref: r.usd_equivalent for r in tr.stage_trades(spark.createDataFrame(rows, RAW_TRADE_BLOTTER)).collect()}
    assert staged == {"a": D("1.01"), "b": D("-1.01"), "c": None, "d": D("333.33")}


def test_impossible_dates(spark):
    rows = [blotter_row("x", "2024-02-30", "BUY", "1", "confirmed", "2024-01-05 10:00:00")]
    raw = spark.createDataFrame(rows, RAW_TRADE_BLOTTER)
    assert tr.stage_trades(raw).collect()[0].trade_date is None
    with pytest.raises(Exception):
        tr.stage_trades(raw, strict=True).collect()


def test_tied_versions_same_winner_in_any_order(spark):
    a = blotter_row("t", "2024-01-05", "BUY", "10", "confirmed", "2024-01-05 10:00:00")
    b = blotter_row("t", "2024-01-05", "SELL", "10", "pending", "2024-01-05 10:00:00")
    for rows in ([a, b], [b, a], [a, b, a]):
        latest = tr.latest_trade_versions(tr.stage_trades(spark.createDataFrame(rows, RAW_TRADE_BLOTTER))).collect()
        assert [(r.side, r.status) for r in latest] == [("SELL", "pending")]


def _positions(spark, counts, start="2024-01-01", trading=None):
    first = dt.date.fromisoformat(start)
    rows = []
    for i, n in enumerate(counts):
        day = first + dt.timedelta(days=i)
        is_trading = day.weekday() < 5 if trading is None else trading
        rows.append((day, "UGX", is_trading, n))
    return spark.createDataFrame(rows, "snapshot_date date, currency string, is_trading_day boolean, confirmed_trade_count bigint")


def test_stale_calendar_and_business_days(spark):
    # 2024-01-04 is a Thursday; no trades Thursday to Monday, trades before and after.
    counts = [1, 1, 1, 0, 0, 0, 0, 0, 1]
    positions = _positions(spark, counts)
    assert [r.streak_length for r in al.stale_position_streaks(positions, "2024-01-09").collect()] == [5]
    assert al.stale_position_streaks(positions, "2024-01-09", business_days=True).collect() == []


def test_stale_window_cuts_long_run(spark):
    positions = _positions(spark, [0] * 20)
    streaks = al.stale_position_streaks(positions, "2024-01-20").collect()
    assert [(r.streak_length, r.streak_start.isoformat()) for r in streaks] == [(16, "2024-01-05")]


def test_cooldown_replay_edges(spark):
    base = dt.datetime(2024, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(minutes=m), "stale_position", "UGX", None) for m in (0, 20, 30, 45, 60, 60)]
    fired = al.cooldown_replay(spark.createDataFrame(rows, ALERT_CANDIDATES)).collect()
    minutes = sorted(int((r.fired_at.replace(tzinfo=dt.timezone.utc) - base).total_seconds() // 60) for r in fired)
    assert minutes == [0, 30, 60]


def test_cooldown_replay_of_keys_that_never_pause(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 30, 23, 50, tzinfo=dt.timezone.utc)
    times = {}
    for currency, longest_gap in [("NGN", 7), ("KES", 29), ("GHS", 400), ("UGX", 3000)]:
        at, times[currency] = start, []
        for _ in range(900):
            at += dt.timedelta(minutes=draw.randint(1, longest_gap), seconds=draw.choice([0, 0, 13]))
            times[currency].append(at)
    want = set()
    for currency, seen in times.items():
        last = None
        for t in seen:
            if last is None or t - last >= dt.timedelta(minutes=30):
                want.add((currency, t))
                last = t
    rows = [(t, "stale_position", c, None) for c, seen in times.items() for t in seen]
    draw.shuffle(rows)
    fired = al.cooldown_replay(spark.createDataFrame(rows, ALERT_CANDIDATES))
    got = [(r.currency, r.t) for r in fired.select("currency", F.unix_seconds("fired_at").alias("t")).collect()]
    assert sorted(got) == sorted((c, int(t.timestamp())) for c, t in want)


def test_one_run_fires_once_per_key_and_respects_cooldown(spark):
    now = "2024-12-31 18:00:00"
    cands = spark.createDataFrame(
        [
            ("carry_forward_break", "NGN", '{"d": 1}', "m1", dt.date(2024, 12, 30)),
            ("carry_forward_break", "NGN", '{"d": 2}', "m2", dt.date(2024, 12, 31)),
            ("stale_position", "UGX", '{"s": 1}', "m3", dt.date(2024, 12, 31)),
            ("position_limit_breach", "KES", '{"p": 1}', "m4", dt.date(2024, 12, 31)),
        ],
        "alert_type string, currency string, payload string, message string, event_date date",
    )
    utc = dt.timezone.utc
    state = spark.createDataFrame(
        [
            ("stale_position", "UGX", dt.datetime(2024, 12, 31, 17, 31, tzinfo=utc)),
            ("position_limit_breach", "KES", dt.datetime(2024, 12, 31, 17, 30, tzinfo=utc)),
        ],
        ALERT_STATE,
    )
    fired = {(r.alert_type, r.currency): r.payload for r in al.fire(cands, state, now).collect()}
    assert fired == {("carry_forward_break", "NGN"): '{"d": 2}', ("position_limit_breach", "KES"): '{"p": 1}'}
    new_state = al.update_cooldown_state(state, al.fire(cands, state, now), now)
    assert al.fire(cands, new_state, now).count() == 0
