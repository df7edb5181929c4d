"""Structured Streaming jobs: the blotter's newest versions and alerting.

Both read files as a stream with a declared schema, keep their progress in a
checkpoint, and write so that replaying a micro-batch after a failure or
restart changes no result.

* ``stream_latest_versions``: keeps each trade's newest version as stream
  state and appends the versions that a micro-batch changed; the newest is a
  ``max`` per trade, so batch order and replays cannot change it.
* ``stream_alerts``: keeps all detections, replays the cooldown for the keys
  a batch touched, appends new firings and withdrawals to the alert log once
  and upserts the cooldown state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfx.operators import alerts as al
from tallyfx.operators import trades as tr
from tallyfx.sources.schemas import ALERT_CANDIDATES, ALERT_EVENTS, RAW_TRADE_BLOTTER
from tallyfx.sources.store import TableStore
from tallyfx.streaming.reading import read_files, start


# -- the blotter's newest versions ------------------------------------------------
def stream_latest_versions(
    spark: SparkSession,
    blotter_path: str,
    store: TableStore,
    checkpoint: str,
    **reading,
) -> StreamingQuery:
    """Maintain each trade's newest version from blotter files arriving in any order.

    The newest version of every trade, NULL status included, is the state of a
    streaming aggregation and lives in the checkpoint.  A micro-batch appends
    the trades that it changed to ``trade_versions_newest`` and reads or
    rewrites nothing that earlier ones wrote; read the table with
    ``latest_versions``.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        store.append(changed, "trade_versions_newest")

    newest = tr.newest_versions(tr.stage_trades(read_files(spark, blotter_path, RAW_TRADE_BLOTTER, **reading)))
    return start(newest.writeStream.outputMode("update").foreachBatch(write), checkpoint, **reading)


def latest_versions(store: TableStore) -> DataFrame | None:
    """Each trade's newest version as streamed so far, trades whose newest has no status dropped."""
    changes = store.read_log("trade_versions_newest")
    return None if changes is None else tr.latest_trade_versions(changes)


# -- alerting ------------------------------------------------------------------
def logged_alerts(store: TableStore) -> DataFrame | None:
    """The alerts of the streamed log that stand: logged, and not withdrawn since."""
    log = store.read_log("alert_events")
    if log is None:
        return None
    return log.groupBy(*ALERT_EVENTS.fieldNames()).agg(F.sum("change").alias("n")).where("n > 0").drop("n")


def stream_alerts(
    spark: SparkSession,
    candidates_path: str,
    store: TableStore,
    checkpoint: str,
    minutes: int = al.COOLDOWN_MINUTES,
    **reading,
) -> StreamingQuery:
    """Alerting over a stream of detections with a durable cooldown.

    Per micro-batch: add the batch's detections to ``alert_detections`` (one
    row per key and time, keeping the greatest payload); replay the cooldown
    over the whole history of the keys the batch touched, so late or
    out-of-order files give the same firings as one pass over everything;
    publish ``alerts_fired``; append to ``alert_events`` the firings not yet
    logged (change 1) and withdraw those that a late file has overturned
    (change -1); publish ``alert_state`` as the last firing per key.
    """
    key = al.KEY

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.groupBy(*key, "detected_at").agg(F.max("payload").alias("payload"))
        known = store.read("alert_detections")
        merged = incoming if known is None else known.unionByName(incoming)
        detections = store.replace(
            merged.groupBy(*key, "detected_at").agg(F.max("payload").alias("payload")), "alert_detections"
        )
        touched = incoming.select(*key).distinct()
        replayed = al.cooldown_replay(detections.join(touched, key, "left_semi"), minutes)
        fired_now = replayed.join(
            detections.withColumnRenamed("detected_at", "fired_at"), [*key, "fired_at"], "left"
        ).select(F.col("fired_at").alias("triggered_at"), *key, "payload")
        previous = store.read("alerts_fired")
        kept = None if previous is None else previous.join(touched, key, "left_anti")
        fired = store.replace(fired_now if kept is None else kept.unionByName(fired_now), "alerts_fired")

        logged, now = logged_alerts(store), fired_now.select(*ALERT_EVENTS.fieldNames())
        changes = now.withColumn("change", F.lit(1))
        if logged is not None:
            before = logged.join(touched, key, "left_semi").select(*now.columns)
            changes = now.exceptAll(before).withColumn("change", F.lit(1)).unionByName(before.exceptAll(now).withColumn("change", F.lit(-1)))
        store.append(store.replace(changes, "alert_log_pending"), "alert_events")
        store.replace(fired.groupBy(*key).agg(F.max("triggered_at").alias("last_triggered_at")), "alert_state")

    stream = read_files(spark, candidates_path, ALERT_CANDIDATES, **reading)
    return start(stream.writeStream.foreachBatch(handle), checkpoint, **reading)
