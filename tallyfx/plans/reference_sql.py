"""Reference SQL of the batch queries, for DuckDB over the source tables.

Each constant is one SELECT over views named after the source tables
(``trade_blotter``, ``daily_nop_snapshot``, ...).  They restate what each
query returns in plain set-based SQL, written independently of the Spark
code, and the tests compare the two.  Exact money in DuckDB needs integer
arithmetic, since its decimal division returns a double.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# USD cents of amount_local / rate, half away from zero, from the unscaled integers.
_USD = """CASE WHEN amount_local IS NULL OR rate IS NULL OR rate = 0 THEN NULL ELSE
  CAST(CAST(sign(amount_local) * sign(rate) *
     ((abs(CAST(CAST(amount_local AS DECIMAL(38,4)) * 10000 AS HUGEINT)) * 2000000 + abs(CAST(CAST(rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT)))
      // (2 * abs(CAST(CAST(rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT)))) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2))
  AS DECIMAL(20,2)) END"""

STAGED = f"""staged AS (
  SELECT trade_ref, TRY_CAST(trade_date AS DATE) AS trade_date, TRY_CAST(value_date AS DATE) AS value_date,
         currency, side, amount_local, rate, {_USD} AS usd_equivalent,
         counterparty, trader, status, notes, TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_at
  FROM trade_blotter)"""

NEWEST = """newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_ref ORDER BY ingested_at DESC,
      trade_date DESC NULLS LAST, value_date DESC NULLS LAST, currency DESC NULLS LAST,
      side DESC NULLS LAST, amount_local DESC NULLS LAST, rate DESC NULLS LAST,
      counterparty DESC NULLS LAST, trader DESC NULLS LAST, status DESC NULLS LAST,
      notes DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1)"""

LATEST = "latest AS (SELECT * FROM newest WHERE status IS NOT NULL)"

CONFIRMED = """confirmed AS (
  SELECT trade_ref, trade_date, currency, side, amount_local, rate, status, usd_equivalent, ingested_at
  FROM latest WHERE status = 'confirmed')"""

FLOWS = """flows AS (
  SELECT trade_date, currency,
         CAST(coalesce(sum(CASE WHEN side = 'BUY' THEN usd_equivalent END), 0) AS DECIMAL(20,2)) AS net_buys_usd,
         CAST(coalesce(sum(CASE WHEN side = 'SELL' THEN usd_equivalent END), 0) AS DECIMAL(20,2)) AS net_sells_usd,
         CAST(count(*) AS BIGINT) AS confirmed_trade_count
  FROM confirmed GROUP BY trade_date, currency)"""

SNAP = """snap AS (
  SELECT TRY_CAST(snapshot_date AS DATE) AS snapshot_date, currency, is_trading_day, opening_position_usd,
         net_buys_usd, net_sells_usd, closing_position_usd, confirmed_trade_count
  FROM daily_nop_snapshot)"""

CAL = """cal AS (
  SELECT snapshot_date, currency, coalesce(bool_or(is_trading_day), false) AS is_trading_day,
         max(opening_position_usd) AS official_opening
  FROM snap WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date, currency)"""

FILLED = """filled AS (
  SELECT c.snapshot_date, c.currency, c.is_trading_day, c.official_opening,
         coalesce(f.net_buys_usd, 0) AS b, coalesce(f.net_sells_usd, 0) AS s,
         coalesce(f.confirmed_trade_count, 0) AS n
  FROM cal c LEFT JOIN flows f ON f.trade_date = c.snapshot_date AND f.currency = c.currency)"""


def _positions(name: str, ignore: bool) -> str:
    b = "CASE WHEN is_trading_day THEN b ELSE 0 END" if ignore else "b"
    s = "CASE WHEN is_trading_day THEN s ELSE 0 END" if ignore else "s"
    return f"""{name}_chain AS (
  SELECT snapshot_date, currency, is_trading_day, {b} AS b2, {s} AS s2, n,
         first_value(official_opening) OVER (PARTITION BY currency ORDER BY snapshot_date)
         + coalesce(sum({b} - {s}) OVER (PARTITION BY currency ORDER BY snapshot_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening
  FROM filled),
{name} AS (
  SELECT snapshot_date, currency, is_trading_day,
         CAST(opening AS DECIMAL(20,2)) AS opening_position_usd,
         CAST(b2 AS DECIMAL(20,2)) AS net_buys_usd, CAST(s2 AS DECIMAL(20,2)) AS net_sells_usd,
         CAST(CASE WHEN is_trading_day THEN opening + b2 - s2 ELSE opening END AS DECIMAL(20,2)) AS closing_position_usd,
         CAST(n AS BIGINT) AS confirmed_trade_count
  FROM {name}_chain)"""


POSITIONS = _positions("positions", ignore=False)
POSITIONS_IGNORE = _positions("positions_ignore", ignore=True)

_CHAIN = [STAGED, NEWEST, LATEST, CONFIRMED, FLOWS, SNAP, CAL, FILLED, POSITIONS]

STAGE_TRADES_SQL = _with(STAGED) + "SELECT * FROM staged"

STAGE_SNAPSHOTS_SQL = _with(SNAP) + "SELECT * FROM snap"

LATEST_TRADE_VERSIONS_SQL = _with(STAGED, NEWEST, LATEST) + "SELECT * FROM latest"

CONFIRMED_TRADES_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED) + "SELECT * FROM confirmed"

DAILY_TRADE_FLOWS_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED, FLOWS) + "SELECT * FROM flows"

COMPUTED_POSITIONS_SQL = _with(*_CHAIN) + "SELECT * FROM positions"

COMPUTED_POSITIONS_IGNORE_SQL = (
    _with(STAGED, NEWEST, LATEST, CONFIRMED, FLOWS, SNAP, CAL, FILLED, POSITIONS_IGNORE)
    + "SELECT * FROM positions_ignore"
)

LOST_TRADE_FLOWS_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED, FLOWS, SNAP) + """
SELECT f.* FROM flows f
WHERE f.trade_date IS NULL OR NOT EXISTS (
  SELECT 1 FROM snap s WHERE s.snapshot_date = f.trade_date AND s.currency = f.currency)"""

# -- reconciliation ------------------------------------------------------------
PAIRS = """pairs AS (
  SELECT p.snapshot_date, p.currency,
         p.opening_position_usd AS computed_opening, s.opening_position_usd AS snapshot_opening,
         p.net_buys_usd AS computed_net_buys, s.net_buys_usd AS snapshot_net_buys,
         p.net_sells_usd AS computed_net_sells, s.net_sells_usd AS snapshot_net_sells,
         p.closing_position_usd AS computed_closing, s.closing_position_usd AS snapshot_closing
  FROM positions p JOIN snap s ON s.snapshot_date = p.snapshot_date AND s.currency = p.currency)"""


def _labelled(name: str, differ: str, keep: str) -> str:
    def d(m: str) -> str:
        return differ.format(a=f"computed_{m}", b=f"snapshot_{m}")

    flows = f"({d('net_buys')} OR {d('net_sells')})"
    return f"""{name} AS (
  SELECT snapshot_date, currency, computed_opening, snapshot_opening, computed_net_buys, snapshot_net_buys,
         computed_net_sells, snapshot_net_sells, computed_closing, snapshot_closing,
         CAST(computed_closing - snapshot_closing AS DECIMAL(20,2)) AS divergence_usd,
         CASE WHEN {d('opening')} AND {flows} THEN 'opening_and_flows_break'
              WHEN {d('closing')} AND {flows} THEN 'closing_and_flows_break'
              WHEN {flows} THEN 'flows_break'
              WHEN {d('opening')} THEN 'opening_break'
              ELSE 'closing_break' END AS break_type
  FROM pairs WHERE {keep.format(d_open=d('opening'), d_close=d('closing'), flows=flows)})"""


_STRICT = "coalesce({a} <> {b}, false)"
_NULL_SAFE = "({a} IS DISTINCT FROM {b})"
SNAPSHOT_BREAKS = _labelled("snapshot_breaks", _STRICT, "computed_closing <> snapshot_closing")
SNAPSHOT_BREAKS_ANY = _labelled(
    "snapshot_breaks_any",
    _NULL_SAFE,
    "{d_open} OR {flows} OR {d_close}",
)

CHAIN = """chain AS (
  SELECT *, lag(closing_position_usd) OVER (PARTITION BY currency ORDER BY snapshot_date) AS previous_closing_usd
  FROM positions),
chain_breaks AS (
  SELECT *, CAST(opening_position_usd - previous_closing_usd AS DECIMAL(20,2)) AS divergence_usd
  FROM chain WHERE opening_position_usd - previous_closing_usd <> 0)"""

RECON = """recon AS (
  SELECT * FROM snapshot_breaks
  UNION ALL
  SELECT snapshot_date, currency, opening_position_usd, NULL, net_buys_usd, NULL, net_sells_usd, NULL,
         closing_position_usd, NULL, divergence_usd, 'integrity_chain_break'
  FROM chain_breaks)"""

_RECON_CHAIN = [*_CHAIN, PAIRS, SNAPSHOT_BREAKS, CHAIN, RECON]

SNAPSHOT_BREAKS_SQL = _with(*_CHAIN, PAIRS, SNAPSHOT_BREAKS) + "SELECT * FROM snapshot_breaks"

SNAPSHOT_BREAKS_ANY_SQL = _with(*_CHAIN, PAIRS, SNAPSHOT_BREAKS_ANY) + "SELECT * FROM snapshot_breaks_any"

CHAIN_BREAKS_SQL = _with(*_CHAIN, CHAIN) + """
SELECT snapshot_date, currency, opening_position_usd, previous_closing_usd, divergence_usd FROM chain_breaks"""

CARRY_FORWARD_BREAKS_SQL = _with(*_CHAIN) + """
SELECT t.snapshot_date AS break_date, t.currency, t.opening_position_usd AS opening_today,
       y.closing_position_usd AS closing_yesterday,
       CAST(t.opening_position_usd - y.closing_position_usd AS DECIMAL(20,2)) AS break_amount
FROM positions t JOIN positions y ON y.currency = t.currency AND y.snapshot_date + 1 = t.snapshot_date
WHERE t.opening_position_usd <> y.closing_position_usd"""

RECONCILIATION_SQL = _with(*_RECON_CHAIN) + "SELECT * FROM recon"

RECONCILIATION_SUMMARY_SQL = _with(*_RECON_CHAIN) + """
SELECT currency, snapshot_date AS break_date, computed_closing AS expected_position,
       snapshot_closing AS actual_snapshot_position, divergence_usd AS divergence_amount,
       CAST(row_number() OVER (PARTITION BY currency ORDER BY snapshot_date DESC, break_type DESC,
            divergence_usd DESC NULLS LAST, computed_closing DESC NULLS LAST, snapshot_closing DESC NULLS LAST)
            AS BIGINT) AS days_affected
FROM recon"""

RECONCILIATION_SUMMARY_CONTIGUOUS_SQL = _with(*_RECON_CHAIN) + """,
break_days AS (SELECT DISTINCT currency, snapshot_date FROM recon),
runs AS (
  SELECT currency, snapshot_date,
         date_diff('day', DATE '2000-01-01', snapshot_date)
           - row_number() OVER (PARTITION BY currency ORDER BY snapshot_date) AS grp
  FROM break_days),
left_in_run AS (
  SELECT currency, snapshot_date,
         date_diff('day', snapshot_date, max(snapshot_date) OVER (PARTITION BY currency, grp)) + 1 AS days_left
  FROM runs)
SELECT r.currency, r.snapshot_date AS break_date, r.computed_closing AS expected_position,
       r.snapshot_closing AS actual_snapshot_position, r.divergence_usd AS divergence_amount,
       CAST(l.days_left AS BIGINT) AS days_affected
FROM recon r JOIN left_in_run l ON l.currency = r.currency AND l.snapshot_date = r.snapshot_date"""

ROOT_BREAKS_SQL = _with(*_RECON_CHAIN) + """
SELECT currency, snapshot_date AS break_date, break_type, divergence_usd,
       computed_closing AS expected_position, snapshot_closing AS actual_snapshot_position
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY snapshot_date, break_type,
        divergence_usd NULLS FIRST, computed_closing NULLS FIRST, snapshot_closing NULLS FIRST) AS rn
      FROM recon)
WHERE rn = 1"""

# -- late trades ---------------------------------------------------------------
LATE = """late AS (
  SELECT trade_ref, trade_date, currency, side, usd_equivalent, ingested_at,
         CAST(CASE WHEN side = 'BUY' THEN usd_equivalent ELSE 0 END AS DECIMAL(20,2)) AS missed_net_buys_usd,
         CAST(CASE WHEN side = 'SELL' THEN usd_equivalent ELSE 0 END AS DECIMAL(20,2)) AS missed_net_sells_usd,
         CAST(CASE WHEN side = 'BUY' THEN usd_equivalent ELSE -usd_equivalent END AS DECIMAL(20,2)) AS net_nop_impact_usd,
         CAST(1 AS BIGINT) AS late_trade_count,
         CAST(date_diff('day', trade_date, CAST(ingested_at AS DATE)) AS BIGINT) AS days_late
  FROM confirmed
  WHERE date_diff('day', trade_date, CAST(ingested_at AS DATE)) > 3)"""

LATE_TRADE_IMPACT_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED, LATE) + "SELECT * FROM late"

LATE_IMPACT_BY_CURRENCY_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED, LATE) + """
SELECT currency, CAST(count(*) AS BIGINT) AS late_trade_count,
       CAST(coalesce(sum(missed_net_buys_usd), 0) AS DECIMAL(20,2)) AS missed_net_buys_usd,
       CAST(coalesce(sum(missed_net_sells_usd), 0) AS DECIMAL(20,2)) AS missed_net_sells_usd,
       CAST(coalesce(sum(net_nop_impact_usd), 0) AS DECIMAL(20,2)) AS net_nop_impact_usd,
       CAST(max(days_late) AS BIGINT) AS max_days_late
FROM late GROUP BY currency"""

LATE_RESTATEMENT_SQL = _with(*_CHAIN, LATE) + """
SELECT p.snapshot_date, p.currency, p.closing_position_usd,
       CAST(coalesce(sum(l.net_nop_impact_usd), 0) AS DECIMAL(20,2)) AS late_unknown_usd,
       CAST(p.closing_position_usd - coalesce(sum(l.net_nop_impact_usd), 0) AS DECIMAL(20,2)) AS closing_as_known
FROM positions p LEFT JOIN late l
  ON l.currency = p.currency AND l.trade_date <= p.snapshot_date AND CAST(l.ingested_at AS DATE) > p.snapshot_date
GROUP BY p.snapshot_date, p.currency, p.closing_position_usd"""

ROUNDING_NOISE_BY_CURRENCY_SQL = _with(STAGED.replace("staged AS", "recomputed AS").replace(
    "TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_at", "usd_equivalent AS stored_usd")) + """
SELECT currency, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE stored_usd <> usd_equivalent) AS BIGINT) AS mismatched_rows,
       CAST(coalesce(sum(stored_usd - usd_equivalent) FILTER (WHERE stored_usd <> usd_equivalent), 0)
            AS DECIMAL(20,2)) AS stored_minus_recomputed
FROM recomputed GROUP BY currency"""

# -- reports over positions ----------------------------------------------------
EXPOSURE_DAYS_SQL = _with(*_CHAIN) + """
SELECT currency,
       CAST(count(*) FILTER (WHERE closing_position_usd > 2000000) AS BIGINT) AS days_long,
       CAST(count(*) FILTER (WHERE closing_position_usd < -1500000) AS BIGINT) AS days_short,
       max(closing_position_usd) AS max_closing, min(closing_position_usd) AS min_closing
FROM positions GROUP BY currency"""

LIMIT_BREACH_HISTORY_SQL = _with(*_CHAIN) + """
SELECT snapshot_date, currency, closing_position_usd,
       CASE WHEN closing_position_usd > 2000000 THEN 'long' ELSE 'short' END AS side,
       CAST(CASE WHEN closing_position_usd > 2000000 THEN closing_position_usd - 2000000
                 ELSE closing_position_usd + 1500000 END AS DECIMAL(20,2)) AS breach_amount
FROM positions WHERE closing_position_usd > 2000000 OR closing_position_usd < -1500000"""

POSITION_LIMIT_BREACHES_SQL = _with(*_CHAIN) + """
SELECT snapshot_date, currency, closing_position_usd,
       CAST(CASE WHEN closing_position_usd > 2000000 THEN closing_position_usd - 2000000
                 ELSE closing_position_usd + 1500000 END AS DECIMAL(20,2)) AS breach_amount
FROM positions
WHERE snapshot_date = DATE '2024-12-31' AND (closing_position_usd > 2000000 OR closing_position_usd < -1500000)"""


def _zero_runs(source: str, where: str) -> str:
    return f"""rows_in AS (SELECT * FROM {source} WHERE {where}),
labelled AS (
  SELECT *, sum(CASE WHEN confirmed_trade_count <> 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY currency ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS grp
  FROM rows_in),
runs AS (
  SELECT currency, CAST(count(*) AS BIGINT) AS streak_length,
         min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end
  FROM labelled WHERE confirmed_trade_count = 0 GROUP BY currency, grp)"""


STALE_STREAK_HISTORY_SQL = _with(*_CHAIN, _zero_runs("positions", "true")) + """
SELECT currency, streak_start, streak_end, streak_length FROM runs WHERE streak_length >= 5"""

_WINDOW = "snapshot_date BETWEEN DATE '2024-12-31' - 15 AND DATE '2024-12-31'"

STALE_POSITION_STREAKS_SQL = _with(*_CHAIN, _zero_runs("positions", _WINDOW)) + """
SELECT currency, streak_length, streak_start, streak_end FROM runs WHERE streak_length >= 5"""

STALE_POSITION_STREAKS_BUSINESS_DAYS_SQL = _with(
    *_CHAIN, _zero_runs("positions", _WINDOW + " AND is_trading_day")
) + """
SELECT currency, streak_length, streak_start, streak_end FROM runs WHERE streak_length >= 5"""

STALE_DAY_STATS_SQL = _with(*_CHAIN, _zero_runs("positions", "true")) + """
SELECT c.currency, CAST(coalesce(sum(r.streak_length), 0) AS BIGINT) AS zero_trade_days,
       CAST(coalesce(max(r.streak_length), 0) AS BIGINT) AS longest_zero_run
FROM (SELECT DISTINCT currency FROM positions) c LEFT JOIN runs r ON r.currency = c.currency
GROUP BY c.currency"""

VOLATILITY_LIMITS_SQL = _with(*_CHAIN) + """,
changes AS (
  SELECT snapshot_date, currency, CAST(closing_position_usd - opening_position_usd AS DECIMAL(20,2)) AS change_usd
  FROM positions),
rolled AS (
  SELECT *, count(*) OVER w AS n, count(change_usd) OVER w AS n_change,
         stddev_samp(CAST(change_usd AS DOUBLE)) OVER w AS sd
  FROM changes WINDOW w AS (PARTITION BY currency ORDER BY snapshot_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT snapshot_date, currency, change_usd,
       CASE WHEN n = 20 AND n_change = 20 THEN sd END AS rolling_std_usd,
       CASE WHEN n = 20 AND n_change = 20 THEN sd * 3 END AS volatility_limit_usd
FROM rolled"""

# -- cooldown ------------------------------------------------------------------
COOLDOWN_REPLAY_SQL = """WITH RECURSIVE
cand AS (SELECT DISTINCT alert_type, currency, detected_at FROM alert_candidates),
fired(alert_type, currency, fired_at) AS (
  SELECT alert_type, currency, min(detected_at) FROM cand GROUP BY alert_type, currency
  UNION ALL
  SELECT f.alert_type, f.currency,
         (SELECT min(c.detected_at) FROM cand c
          WHERE c.alert_type = f.alert_type AND c.currency = f.currency
            AND c.detected_at >= f.fired_at + INTERVAL 30 MINUTE)
  FROM fired f WHERE f.fired_at IS NOT NULL)
SELECT alert_type, currency, fired_at FROM fired WHERE fired_at IS NOT NULL"""

# -- loading, quality and drift ------------------------------------------------
LOAD_RAW_TABLES_SQL = """
SELECT 'trade_blotter' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM trade_blotter
UNION ALL
SELECT 'daily_nop_snapshot', CAST(count(*) AS BIGINT) FROM daily_nop_snapshot"""

# Documented column types of the two raw sources, as Spark type names.
_DOCUMENTED = """documented(table_name, column_name, expected_type) AS (VALUES
  ('trade_blotter', 'trade_ref', 'string'), ('trade_blotter', 'trade_date', 'string'),
  ('trade_blotter', 'value_date', 'string'), ('trade_blotter', 'currency', 'string'),
  ('trade_blotter', 'side', 'string'), ('trade_blotter', 'amount_local', 'decimal(24,4)'),
  ('trade_blotter', 'rate', 'decimal(18,8)'), ('trade_blotter', 'usd_equivalent', 'decimal(20,2)'),
  ('trade_blotter', 'counterparty', 'string'), ('trade_blotter', 'trader', 'string'),
  ('trade_blotter', 'status', 'string'), ('trade_blotter', 'notes', 'string'),
  ('trade_blotter', 'ingested_at', 'string'),
  ('daily_nop_snapshot', 'snapshot_date', 'string'), ('daily_nop_snapshot', 'currency', 'string'),
  ('daily_nop_snapshot', 'is_trading_day', 'boolean'),
  ('daily_nop_snapshot', 'opening_position_usd', 'decimal(20,2)'),
  ('daily_nop_snapshot', 'net_buys_usd', 'decimal(20,2)'),
  ('daily_nop_snapshot', 'net_sells_usd', 'decimal(20,2)'),
  ('daily_nop_snapshot', 'closing_position_usd', 'decimal(20,2)'),
  ('daily_nop_snapshot', 'confirmed_trade_count', 'bigint'))"""

SCHEMA_DRIFT_REPORT_SQL = "WITH " + _DOCUMENTED + """,
found AS (
  SELECT table_name, column_name,
         CASE WHEN data_type = 'VARCHAR' THEN 'string'
              WHEN data_type = 'BOOLEAN' THEN 'boolean'
              WHEN data_type = 'BIGINT' THEN 'bigint'
              WHEN data_type = 'INTEGER' THEN 'int'
              WHEN data_type = 'DOUBLE' THEN 'double'
              WHEN data_type = 'DATE' THEN 'date'
              WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
              WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
              ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name IN ('trade_blotter', 'daily_nop_snapshot'))
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.actual_type
FROM documented d FULL JOIN found f ON f.table_name = d.table_name AND f.column_name = d.column_name
WHERE d.expected_type IS DISTINCT FROM f.actual_type"""


def _count(relation: str, column: str, test: str, source: str, where: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, '{column}' AS column_name, '{test}' AS test, "
        f"CAST(count(*) AS BIGINT) AS failing_rows FROM {source} WHERE {where}"
    )


def _dup(relation: str, column: str, source: str, cols: str) -> str:
    present = " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.split(","))
    return (
        f"SELECT '{relation}', '{column}', 'unique', CAST(count(*) AS BIGINT) FROM "
        f"(SELECT {cols} FROM {source} WHERE {present} GROUP BY {cols} HAVING count(*) > 1)"
    )


_CHECKS = "\nUNION ALL ".join(
    [
        _count("stage_trades", "trade_ref", "not_null", "staged", "trade_ref IS NULL"),
        _count("stage_trades", "trade_date", "not_null", "staged", "trade_date IS NULL"),
        _count("stage_trades", "ingested_at", "not_null", "staged", "ingested_at IS NULL"),
        _count("stage_snapshots", "snapshot_date", "not_null", "snap", "snapshot_date IS NULL"),
        _count("stage_snapshots", "currency", "not_null", "snap", "currency IS NULL"),
        _count("stage_snapshots", "closing_position_usd", "not_null", "snap", "closing_position_usd IS NULL"),
        _count("latest_trade_versions", "trade_ref", "not_null", "latest", "trade_ref IS NULL"),
        _count("confirmed_trades", "trade_ref", "not_null", "confirmed", "trade_ref IS NULL"),
        _count("confirmed_trades", "trade_date", "not_null", "confirmed", "trade_date IS NULL"),
        _count("daily_trade_flows", "trade_date", "not_null", "flows", "trade_date IS NULL"),
        _count("reconciliation", "divergence_usd", "not_null", "recon", "divergence_usd IS NULL"),
        _dup("latest_trade_versions", "trade_ref", "latest", "trade_ref"),
        _dup("confirmed_trades", "trade_ref", "confirmed", "trade_ref"),
        _dup("stage_snapshots", "snapshot_date,currency", "snap", "snapshot_date, currency"),
        _count(
            "latest_trade_versions", "status", "accepted_values", "latest",
            "status IS NOT NULL AND status NOT IN ('confirmed', 'pending', 'reversed')",
        ),
        _count("confirmed_trades", "status", "accepted_values", "confirmed", "status IS NOT NULL AND status <> 'confirmed'"),
        _count("stage_trades", "side", "accepted_values", "staged", "side IS NOT NULL AND side NOT IN ('BUY', 'SELL')"),
    ]
)

DATA_QUALITY_SUITE_SQL = _with(*_RECON_CHAIN) + f"""
SELECT relation, column_name, test, failing_rows, failing_rows = 0 AS passed FROM (
{_CHECKS})"""

_STORED = STAGED.replace("staged AS", "with_stored AS").replace(
    "TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_at", "trade_blotter.usd_equivalent AS stored_usd"
).replace("FROM trade_blotter)", "FROM trade_blotter)").replace(" AS usd_equivalent,", " AS recomputed_usd,")

BLOTTER_PROFILE_SQL = _with(STAGED, NEWEST, _STORED) + """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM trade_blotter) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM trade_blotter WHERE abs(amount_local) > 2147483647) AS amount_over_32_bits,
  (SELECT CAST(count(*) AS BIGINT) FROM with_stored WHERE stored_usd <> recomputed_usd) AS usd_mismatch_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM trade_blotter WHERE status IS NULL) AS null_status_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM newest) AS version_groups,
  (SELECT CAST(count(*) AS BIGINT) FROM newest WHERE status IS NULL) AS null_status_trades,
  (SELECT CAST(count(*) AS BIGINT) FROM newest WHERE status IS NOT NULL) AS deduped_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM newest WHERE status = 'confirmed') AS confirmed_rows"""

# -- incremental confirmed trades ----------------------------------------------
# The state table: confirmed trades built from versions ingested before 2024-10-01.
_STATE = [
    "staged_t AS (SELECT * FROM staged WHERE ingested_at < TIMESTAMP '2024-10-01 00:00:00')",
    NEWEST.replace("newest AS", "newest_t AS").replace("FROM staged)", "FROM staged_t)"),
    "latest_t AS (SELECT * FROM newest_t WHERE status IS NOT NULL)",
    CONFIRMED.replace("confirmed AS", "state_t AS").replace("FROM latest ", "FROM latest_t "),
    "mark AS (SELECT max(ingested_at) - INTERVAL 7 DAY AS cutoff FROM state_t)",
]

CONFIRMED_TRADES_MERGE_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED, *_STATE) + """,
candidates AS (SELECT c.* FROM confirmed c, mark WHERE c.ingested_at >= mark.cutoff)
SELECT * FROM candidates
UNION ALL
SELECT t.* FROM state_t t
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.trade_ref IS NOT DISTINCT FROM t.trade_ref)"""

CONFIRMED_TRADES_MERGE_RETRACT_SQL = _with(STAGED, NEWEST, LATEST, CONFIRMED, *_STATE) + """,
changed AS (SELECT n.trade_ref, n.status FROM newest n, mark WHERE n.ingested_at >= mark.cutoff)
SELECT t.* FROM state_t t
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.trade_ref IS NOT DISTINCT FROM t.trade_ref)
UNION ALL
SELECT c.* FROM confirmed c
WHERE EXISTS (SELECT 1 FROM changed g WHERE g.trade_ref IS NOT DISTINCT FROM c.trade_ref)"""

# -- the nightly build ---------------------------------------------------------
NIGHTLY_BUILD_SQL = _with(*_RECON_CHAIN, LATE) + """,
carry AS (
  SELECT t.snapshot_date FROM positions t JOIN positions y
    ON y.currency = t.currency AND y.snapshot_date + 1 = t.snapshot_date
  WHERE t.opening_position_usd <> y.closing_position_usd)
SELECT 'stage_trades' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM staged
UNION ALL SELECT 'stage_snapshots', count(*) FROM snap
UNION ALL SELECT 'latest_trade_versions', count(*) FROM latest
UNION ALL SELECT 'confirmed_trades', count(*) FROM confirmed
UNION ALL SELECT 'daily_trade_flows', count(*) FROM flows
UNION ALL SELECT 'late_trade_impact', count(*) FROM late
UNION ALL SELECT 'computed_positions', count(*) FROM positions
UNION ALL SELECT 'carry_forward_breaks', count(*) FROM carry
UNION ALL SELECT 'reconciliation', count(*) FROM recon
UNION ALL SELECT 'reconciliation_summary', count(*) FROM recon"""

# -- the trade ledger ----------------------------------------------------------
LANDED = """landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, message_id) AS rn
    FROM ledger_messages) WHERE rn = 1)"""

_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
CHECKED = f"""checked AS (
  SELECT *, CASE
    WHEN event_type IS NULL OR event_type NOT IN ('confirmation', 'amendment', 'reversal') THEN 'unknown_event_type'
    WHEN payload IS NULL OR NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT'
      THEN 'unparseable_payload'
    WHEN coalesce(json_type(payload, '$.trade_ref'), 'NULL') = 'NULL'
      OR coalesce(json_type(payload, '$.trade_date'), 'NULL') = 'NULL'
      OR coalesce(json_type(payload, '$.currency'), 'NULL') = 'NULL'
      OR coalesce(json_type(payload, '$.side'), 'NULL') = 'NULL'
      OR coalesce(json_type(payload, '$.amount_local'), 'NULL') = 'NULL'
      OR coalesce(json_type(payload, '$.rate'), 'NULL') = 'NULL'
      OR coalesce(json_type(payload, '$.status'), 'NULL') = 'NULL' THEN 'missing_field'
    WHEN json_type(payload, '$.amount_local') NOT IN {_NUMBER}
      OR json_type(payload, '$.rate') NOT IN {_NUMBER}
      OR json_type(payload, '$.trade_date') <> 'VARCHAR'
      OR NOT regexp_full_match(payload ->> '$.trade_date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      OR TRY_CAST(payload ->> '$.trade_date' AS DATE) IS NULL THEN 'bad_type'
  END AS reason
  FROM landed)"""

VERSIONS = """versions AS (
  SELECT event_id, event_type, trade_ref, publish_time,
         TRY_CAST(payload ->> '$.trade_date' AS DATE) AS v_date, payload ->> '$.currency' AS v_ccy,
         payload ->> '$.side' AS v_side,
         CAST(payload ->> '$.amount_local' AS DECIMAL(38,10)) AS amt, CAST(payload ->> '$.rate' AS DECIMAL(38,10)) AS rt,
         event_type <> 'reversal' AND coalesce(payload ->> '$.status' = 'confirmed', false) AS booked
  FROM checked WHERE reason IS NULL),
valued AS (
  SELECT *,
    CASE WHEN amt IS NULL OR rt IS NULL OR rt = 0 THEN NULL ELSE
      CAST(CAST(sign(amt) * sign(rt) *
        ((abs(CAST(amt * 10000000000 AS HUGEINT)) * 200 + abs(CAST(rt * 10000000000 AS HUGEINT)))
         // (2 * abs(CAST(rt * 10000000000 AS HUGEINT)))) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2))
      AS DECIMAL(20,2)) END AS usd
  FROM versions),
signed AS (
  SELECT *, CAST(CASE WHEN v_side = 'BUY' THEN usd WHEN v_side = 'SELL' THEN -usd
                      WHEN usd IS NOT NULL THEN 0 END AS DECIMAL(20,2)) AS val
  FROM valued)"""

ENTRIES = """seq AS (
  SELECT *, lag(booked) OVER w AS pb, lag(val) OVER w AS pv, lag(v_date) OVER w AS pd, lag(v_ccy) OVER w AS pc
  FROM signed WINDOW w AS (PARTITION BY trade_ref ORDER BY publish_time, event_id)),
entries AS (
  SELECT event_id, 'retract' AS entry_kind, trade_ref, pd AS trade_date, pc AS currency,
         CAST(-pv AS DECIMAL(20,2)) AS signed_usd, publish_time
  FROM seq WHERE coalesce(pb, false)
  UNION ALL
  SELECT event_id, 'add', trade_ref, v_date, v_ccy, val, publish_time FROM seq WHERE booked)"""

_LEDGER = [LANDED, CHECKED, VERSIONS, ENTRIES]

SPLIT_DEAD_LETTERS_SQL = _with(LANDED, CHECKED) + """
SELECT message_id, event_id, event_type, trade_ref, publish_time, landed_at, payload, reason
FROM checked WHERE reason IS NOT NULL"""

LEDGER_ENTRIES_SQL = _with(*_LEDGER) + "SELECT * FROM entries"

_TRADE_STATE = """SELECT trade_ref, event_id AS last_event_id, publish_time AS last_publish_time, booked,
       CASE WHEN booked THEN v_date END AS trade_date, CASE WHEN booked THEN v_ccy END AS currency,
       CASE WHEN booked THEN v_side END AS side,
       CASE WHEN booked THEN CAST(amt AS DECIMAL(24,4)) END AS amount_local,
       CASE WHEN booked THEN CAST(rt AS DECIMAL(18,8)) END AS rate,
       CASE WHEN booked THEN val END AS signed_usd
FROM (SELECT *, row_number() OVER (PARTITION BY trade_ref ORDER BY publish_time DESC, event_id DESC) AS rn FROM signed)
WHERE rn = 1"""

LEDGER_TRADE_STATE_SQL = _with(LANDED, CHECKED, VERSIONS) + _TRADE_STATE

LIVE_POSITIONS_SQL = _with(*_LEDGER) + """
SELECT currency, CAST(coalesce(sum(signed_usd), 0) AS DECIMAL(20,2)) AS position_usd,
       CAST(count(*) AS BIGINT) AS entry_count
FROM entries GROUP BY currency"""

POSITIONS_AS_KNOWN_SQL = _with(*_LEDGER) + """
SELECT currency, CAST(coalesce(sum(signed_usd), 0) AS DECIMAL(20,2)) AS position_usd,
       CAST(count(*) AS BIGINT) AS entry_count
FROM entries WHERE publish_time <= TIMESTAMPTZ '2024-06-30 18:00:00+00'
GROUP BY currency"""

EOD = """days AS (
  SELECT CAST(d AS DATE) AS eod_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS g(d)),
eod AS (
  SELECT k.eod_date, c.currency, CAST(coalesce(sum(e.signed_usd), 0) AS DECIMAL(20,2)) AS eod_position_usd
  FROM days k CROSS JOIN (SELECT DISTINCT currency FROM entries) c
  LEFT JOIN entries e ON e.currency IS NOT DISTINCT FROM c.currency
    AND e.publish_time <= CAST(CAST(k.eod_date AS VARCHAR) || ' 18:00:00+00' AS TIMESTAMPTZ)
  GROUP BY k.eod_date, c.currency)"""

EOD_SNAPSHOTS_SQL = _with(*_LEDGER, EOD) + "SELECT * FROM eod"

EOD_FREEZE_DAILY_SQL = _with(*_LEDGER, EOD) + """
SELECT eod_date, currency, eod_position_usd FROM eod_positions
UNION ALL
SELECT eod_date, currency, eod_position_usd FROM eod
WHERE eod_date NOT IN (SELECT eod_date FROM eod_positions)"""

RECONCILE_LIVE_TO_EOD_SQL = _with(*_LEDGER, EOD) + """,
live AS (SELECT currency, sum(signed_usd) AS live FROM entries GROUP BY currency),
frozen AS (SELECT currency, eod_position_usd AS eod FROM eod WHERE eod_date = DATE '2024-12-31'),
after_cut AS (
  SELECT currency, sum(signed_usd) AS after_cut FROM entries
  WHERE publish_time > TIMESTAMPTZ '2024-12-31 18:00:00+00' GROUP BY currency),
keys AS (SELECT currency FROM live UNION SELECT currency FROM frozen)
SELECT k.currency, CAST(coalesce(l.live, 0) AS DECIMAL(20,2)) AS live_position_usd,
       CAST(coalesce(f.eod, 0) AS DECIMAL(20,2)) AS eod_position_usd,
       CAST(coalesce(a.after_cut, 0) AS DECIMAL(20,2)) AS after_cutoff_usd,
       CAST(coalesce(l.live, 0) - coalesce(f.eod, 0) - coalesce(a.after_cut, 0) AS DECIMAL(20,2)) AS residue_usd
FROM keys k
LEFT JOIN live l ON l.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN frozen f ON f.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN after_cut a ON a.currency IS NOT DISTINCT FROM k.currency"""

INGEST_LAG_SQL = """
SELECT to_timestamp(floor(epoch_us(landed_at) / 300000000) * 300) AS window_start,
       to_timestamp(floor(epoch_us(landed_at) / 300000000) * 300 + 300) AS window_end,
       CAST(count(*) AS BIGINT) AS messages,
       max((epoch_us(landed_at) - epoch_us(publish_time)) / 1000000.0) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(publish_time) > 60000000) AS BIGINT) AS breaches
FROM ledger_messages
GROUP BY floor(epoch_us(landed_at) / 300000000)"""

_NUMBERED_VERSIONS = """bv AS (SELECT DISTINCT * FROM staged WHERE trade_ref IS NOT NULL),
bseq AS (
  SELECT *, row_number() OVER (PARTITION BY trade_ref ORDER BY ingested_at, trade_date NULLS FIRST,
    value_date NULLS FIRST, currency NULLS FIRST, side NULLS FIRST, amount_local NULLS FIRST, rate NULLS FIRST,
    counterparty NULLS FIRST, trader NULLS FIRST, status NULLS FIRST, notes NULLS FIRST) AS version_seq
  FROM bv)"""

BLOTTER_SIGNED_ENTRIES_SQL = _with(STAGED, _NUMBERED_VERSIONS) + """,
bval AS (
  SELECT *, coalesce(status = 'confirmed', false) AS booked,
         CAST(CASE WHEN side = 'BUY' THEN usd_equivalent WHEN side = 'SELL' THEN -usd_equivalent
                   WHEN usd_equivalent IS NOT NULL THEN 0 END AS DECIMAL(20,2)) AS val
  FROM bseq),
blag AS (
  SELECT *, lag(booked) OVER w AS pb, lag(val) OVER w AS pv, lag(trade_date) OVER w AS pd, lag(currency) OVER w AS pc
  FROM bval WINDOW w AS (PARTITION BY trade_ref ORDER BY version_seq))
SELECT trade_ref, CAST(version_seq AS BIGINT) AS version_seq, 'retract' AS entry_kind, pd AS trade_date,
       pc AS currency, CAST(-pv AS DECIMAL(20,2)) AS signed_usd, ingested_at
FROM blag WHERE coalesce(pb, false)
UNION ALL
SELECT trade_ref, CAST(version_seq AS BIGINT), 'add', trade_date, currency, val, ingested_at FROM blag WHERE booked"""

_AMENDED_FIELDS = [
    "trade_date", "value_date", "currency", "side", "amount_local", "rate", "counterparty", "trader", "status", "notes"
]

TRADE_AMENDMENTS_SQL = _with(STAGED, _NUMBERED_VERSIONS) + " UNION ALL ".join(
    f"""
SELECT b.trade_ref, CAST(b.version_seq AS BIGINT) AS version_seq, '{c}' AS field, CAST(a.{c} AS VARCHAR) AS old_value,
       CAST(b.{c} AS VARCHAR) AS new_value, b.ingested_at
FROM bseq a JOIN bseq b ON a.trade_ref = b.trade_ref AND b.version_seq = a.version_seq + 1
WHERE a.{c} IS DISTINCT FROM b.{c}"""
    for c in _AMENDED_FIELDS
)

_KNOWN = [
    "staged_k AS (SELECT * FROM staged WHERE ingested_at <= TIMESTAMP '2024-06-30 18:00:00')",
    NEWEST.replace("newest AS", "newest_k AS").replace("FROM staged)", "FROM staged_k)"),
    "latest_k AS (SELECT * FROM newest_k WHERE status IS NOT NULL)",
    CONFIRMED.replace("confirmed AS", "confirmed_k AS").replace("FROM latest WHERE", "FROM latest_k WHERE"),
    FLOWS.replace("flows AS", "flows_k AS").replace("FROM confirmed GROUP", "FROM confirmed_k GROUP"),
    FILLED.replace("filled AS", "filled_k AS").replace("LEFT JOIN flows f", "LEFT JOIN flows_k f"),
    _positions("positions_k", ignore=False).replace("FROM filled)", "FROM filled_k)"),
]

COMPUTED_POSITIONS_AS_KNOWN_SQL = _with(*_CHAIN, *_KNOWN) + """
SELECT k.snapshot_date, k.currency, k.closing_position_usd AS closing_as_known,
       p.closing_position_usd AS closing_now,
       CAST(p.closing_position_usd - k.closing_position_usd AS DECIMAL(20,2)) AS restatement_usd
FROM positions_k k JOIN positions p ON p.snapshot_date = k.snapshot_date AND p.currency = k.currency
WHERE k.snapshot_date <= DATE '2024-06-30'"""

# -- monitoring reports -------------------------------------------------------------
COUNTERPARTY_EXPOSURE_SQL = _with(STAGED, NEWEST, LATEST) + """,
parties AS (
  SELECT currency, counterparty,
         coalesce(sum(usd_equivalent) FILTER (WHERE side = 'BUY'), 0) AS bought,
         coalesce(sum(usd_equivalent) FILTER (WHERE side = 'SELL'), 0) AS sold, count(*) AS n
  FROM latest WHERE status = 'confirmed' GROUP BY currency, counterparty)
SELECT currency, counterparty, CAST(bought AS DECIMAL(20,2)) AS bought_usd, CAST(sold AS DECIMAL(20,2)) AS sold_usd,
       CAST(bought - sold AS DECIMAL(20,2)) AS net_usd, CAST(n AS BIGINT) AS trade_count,
       CAST(bought + sold AS DOUBLE) / nullif(CAST(sum(bought + sold) OVER (PARTITION BY currency) AS DOUBLE), 0) AS gross_share
FROM parties"""

DYNAMIC_LIMIT_BREACHES_SQL = _with(*_CHAIN) + """,
limits AS (
  SELECT snapshot_date, currency, closing_position_usd AS closing, count(*) OVER w AS n,
         list_sort(list(closing_position_usd) OVER w) AS past
  FROM positions WHERE closing_position_usd IS NOT NULL
  WINDOW w AS (PARTITION BY currency ORDER BY snapshot_date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING)),
sided AS (SELECT *, past[19] AS short_limit, past[347] AS long_limit FROM limits WHERE n = 365)
SELECT snapshot_date, currency, closing AS closing_position_usd, short_limit AS short_limit_usd, long_limit AS long_limit_usd,
       CASE WHEN closing > long_limit THEN 'long' ELSE 'short' END AS side,
       CAST(closing - CASE WHEN closing > long_limit THEN long_limit ELSE short_limit END AS DECIMAL(20,2)) AS breach_amount,
       closing > 2000000 OR closing < -1500000 AS breaks_global_limit
FROM sided WHERE closing > long_limit OR closing < short_limit"""

DEAD_LETTER_TRIAGE_SQL = _with(LANDED, CHECKED, VERSIONS, f"state AS ({_TRADE_STATE})") + """,
trades AS (
  SELECT trade_ref, count(*) FILTER (WHERE reason IS NOT NULL) AS dead,
         max(publish_time) FILTER (WHERE reason IS NOT NULL) AS last_dead,
         max(publish_time) FILTER (WHERE reason IS NULL) AS last_valid
  FROM checked GROUP BY trade_ref)
SELECT t.trade_ref, CAST(dead AS BIGINT) AS dead_letters, last_dead AS last_dead_at, last_valid AS last_valid_at,
       CASE WHEN last_valid IS NULL THEN 'missing' WHEN last_valid < last_dead THEN 'outdated' ELSE 'superseded' END AS state,
       s.signed_usd AS booked_usd
FROM trades t LEFT JOIN state s ON s.trade_ref = t.trade_ref WHERE dead > 0"""

EOD_CORRECTION_AUDIT_SQL = _with(*_LEDGER, EOD) + """
SELECT k.eod_date, k.currency, k.eod_position_usd AS reported_usd,
       CAST(coalesce(sum(e.signed_usd), 0) AS DECIMAL(20,2)) AS corrected_usd,
       CAST(coalesce(sum(e.signed_usd), 0) - k.eod_position_usd AS DECIMAL(20,2)) AS restatement_usd,
       CAST(count(*) FILTER (WHERE e.publish_time > CAST(CAST(k.eod_date AS VARCHAR) || ' 18:00:00+00' AS TIMESTAMPTZ)) AS BIGINT) AS late_entries
FROM eod k LEFT JOIN entries e ON e.currency = k.currency AND e.trade_date <= k.eod_date
GROUP BY k.eod_date, k.currency, k.eod_position_usd"""

DESK_DASHBOARD_SQL = _with(*_RECON_CHAIN, LATE, _zero_runs("positions", "true")) + """,
last AS (SELECT currency, max(snapshot_date) AS as_of,
           count(*) FILTER (WHERE closing_position_usd > 2000000) AS days_long,
           count(*) FILTER (WHERE closing_position_usd < -1500000) AS days_short FROM positions GROUP BY currency),
closing AS (SELECT l.currency, p.closing_position_usd AS c FROM last l JOIN positions p ON p.currency = l.currency AND p.snapshot_date = l.as_of),
idle AS (SELECT currency, sum(streak_length) AS days, max(streak_length) AS longest FROM runs GROUP BY currency),
broken AS (SELECT currency, count(DISTINCT snapshot_date) AS days FROM recon GROUP BY currency),
tardy AS (SELECT currency, count(*) AS n, sum(net_nop_impact_usd) AS usd FROM late GROUP BY currency),
alerts AS (SELECT currency, count(*) AS n, max(triggered_at) AS at FROM alert_events GROUP BY currency)
SELECT l.currency, l.as_of AS as_of_date, c.c AS closing_position_usd,
       CASE WHEN c.c > 2000000 THEN 'long' WHEN c.c < -1500000 THEN 'short' WHEN c.c IS NOT NULL THEN 'within' END AS limit_state,
       CAST(l.days_long AS BIGINT) AS days_long, CAST(l.days_short AS BIGINT) AS days_short,
       CAST(coalesce(i.days, 0) AS BIGINT) AS zero_trade_days, CAST(coalesce(i.longest, 0) AS BIGINT) AS longest_zero_run,
       CAST(coalesce(b.days, 0) AS BIGINT) AS break_days, CAST(coalesce(t.n, 0) AS BIGINT) AS late_trade_count,
       CAST(coalesce(t.usd, 0) AS DECIMAL(20,2)) AS net_nop_impact_usd, CAST(coalesce(a.n, 0) AS BIGINT) AS alerts_logged, a.at AS last_alert_at
FROM last l JOIN closing c ON c.currency = l.currency LEFT JOIN idle i ON i.currency = l.currency
LEFT JOIN broken b ON b.currency = l.currency LEFT JOIN tardy t ON t.currency = l.currency LEFT JOIN alerts a ON a.currency = l.currency"""

# -- streams, stated as their final tables ------------------------------------------
INGEST_LEDGER_SQL = _with(LANDED) + """
SELECT message_id, event_id, event_type, trade_ref, publish_time, landed_at, payload FROM landed"""

STREAM_LEDGER_ENTRIES_SQL = LEDGER_ENTRIES_SQL

RUN_LEDGER_STREAM_SQL = _with(*_LEDGER, EOD) + """
SELECT 'ingest_ledger' AS relation, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS DECIMAL(20,2)) AS total_usd FROM landed
UNION ALL SELECT 'valid_messages', count(*), NULL FROM checked WHERE reason IS NULL
UNION ALL SELECT 'split_dead_letters', count(*), NULL FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT 'ledger_entries', count(*), CAST(coalesce(sum(signed_usd), 0) AS DECIMAL(20,2)) FROM entries
UNION ALL SELECT 'live_positions', count(DISTINCT currency), CAST(coalesce(sum(signed_usd), 0) AS DECIMAL(20,2)) FROM entries
UNION ALL SELECT 'eod_snapshots', count(*), CAST(coalesce(sum(eod_position_usd), 0) AS DECIMAL(20,2)) FROM eod
UNION ALL SELECT 'ingest_lag', count(DISTINCT floor(epoch_us(landed_at) / 300000000)), NULL FROM ledger_messages"""

STREAM_LATEST_VERSIONS_SQL = LATEST_TRADE_VERSIONS_SQL

STREAM_ALERTS_SQL = COOLDOWN_REPLAY_SQL.replace(
    "SELECT alert_type, currency, fired_at FROM fired WHERE fired_at IS NOT NULL",
    """SELECT f.fired_at AS triggered_at, f.alert_type, f.currency, max(c.payload) AS payload
FROM fired f JOIN alert_candidates c
  ON c.alert_type = f.alert_type AND c.currency = f.currency AND c.detected_at = f.fired_at
WHERE f.fired_at IS NOT NULL
GROUP BY f.fired_at, f.alert_type, f.currency""",
)
