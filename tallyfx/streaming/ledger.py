"""The trade ledger as a running job: three streams over the landing folder of the message queue.

``book_messages`` keeps each trade's messages as state.  It lands every event once, tells valid
messages from dead letters and books the signed entries, all into one append-only log with a
folder per kind of row.  An event that lands after a later-published one of its trade changes
what that later event retracts; the log then gains a row that withdraws the old entry and one
with the new.  Each micro-batch joins the log once and as a whole.

``follow_positions`` reads the booked entries from the log, keeps their sums by currency and
day, and publishes live positions and end-of-day positions from these sums.

``watch_delivery`` keeps the delivery-delay windows of every landed message.

No stream reads or rewrites what earlier micro-batches wrote.  The number of shuffle partitions
at a stream's first start stays fixed for its state, so choose it for the years ahead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfx.functions.money import MONEY
from tallyfx.operators import ledger as lg
from tallyfx.sources.schemas import EOD_POSITIONS, LEDGER_MESSAGES
from tallyfx.sources.store import TableStore
from tallyfx.streaming.reading import read_files, start

_LOG = (
    "message_id long, event_id string, event_type string, trade_ref string, published long, landed long, payload string, reason string, "
    "entry_kind string, trade_date date, currency string, signed_usd decimal(20,2), replaced string, withdrawn boolean, kind string"
)
VALID, DEAD, ENTRY = "valid", "dead", "entry"
#: How long after a day's cutoff its late messages are awaited before the day is frozen.
GRACE = "1 hour"


def _log_row(kind: Column | str, **values: Column | str) -> Column:
    """A row of the log; columns without a value are NULL."""
    values["kind"] = F.lit(kind) if isinstance(kind, str) else kind
    columns = [c.rsplit(" ", 1) for c in _LOG.split(", ")]
    return F.struct(*[values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in columns])


def log_rows(trades: DataFrame) -> DataFrame:
    """Log rows for the newly landed messages of (trade_ref, messages); redelivered events give none.

    ``messages`` holds all that has landed of a trade, each message with the moment its
    micro-batch was ``taken``; the latest moment marks the new ones.  A retract entry is known
    by its event and the event whose version it ``replaced``.
    """
    # Both windows below run within trades, so one shuffle by trade serves them.
    landed = trades.repartition("trade_ref").select("trade_ref", F.array_max(F.col("messages")["taken"]).alias("latest"), F.inline("messages"))
    copies = Window.partitionBy("trade_ref", "event_id").orderBy("taken", "landed", "message_id")
    events = landed.withColumn("copy", F.row_number().over(copies)).where("copy = 1")

    new, valid = F.col("taken") == F.col("latest"), F.col("reason").isNull()
    version = F.struct("event_id", "booked", "trade_date", "currency", "signed_usd")
    earlier = Window.partitionBy("trade_ref").orderBy("published", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumns({
        "new": new,
        "before": F.last(F.when(valid, version), ignorenulls=True).over(earlier),
        "known_before": F.last(F.when(valid & ~new, version), ignorenulls=True).over(earlier),
    })

    of_event = {c: F.col(c) for c in ("event_id", "trade_ref", "published")}
    of_message = {c: F.col(c) for c in ("message_id", "event_type", "landed", "payload", "reason")}

    def retract(replaced: Column, withdrawn: bool) -> Column:
        values = {c: replaced[c] for c in ("trade_date", "currency")} | {"signed_usd": -replaced["signed_usd"], "replaced": replaced["event_id"]}
        return _log_row(ENTRY, **of_event, **values, entry_kind=F.lit("retract"), withdrawn=F.lit(withdrawn))

    added = {c: F.col(c) for c in ("trade_date", "currency", "signed_usd")}
    before, known = F.col("before"), F.col("known_before")
    moved = ~F.col("new") & ~before["event_id"].eqNullSafe(known["event_id"])
    rows = F.array(
        F.when(F.col("new"), _log_row(F.when(valid, VALID).otherwise(DEAD), **of_event, **of_message)),
        F.when(F.col("new") & valid & F.col("booked"), _log_row(ENTRY, **of_event, **added, entry_kind=F.lit("add"), withdrawn=F.lit(False))),
        F.when((F.col("new") | moved) & valid & before["booked"], retract(before, withdrawn=False)),
        F.when(moved & valid & known["booked"], retract(known, withdrawn=True)),
    )
    return events.select(F.explode(rows).alias("r")).where(F.col("r").isNotNull()).select("r.*")


@dataclass
class LedgerTables:
    """The tables that the ledger's streams keep in ``store``."""

    store: TableStore

    @property
    def log_path(self) -> str:
        return self.store.log_path("ledger_log")

    def _log(self, *kinds: str) -> DataFrame:
        return self.store.spark.read.schema(_LOG).parquet(self.log_path).where(F.col("kind").isin(*kinds))

    def _messages(self, *kinds: str, more: tuple[str, ...] = ()) -> DataFrame:
        moments = {"publish_time": F.timestamp_micros("published"), "landed_at": F.timestamp_micros("landed")}
        return self._log(*kinds).withColumns(moments).select(*lg.MESSAGE_COLUMNS, *more)

    def messages(self) -> DataFrame:
        """Every event once, as it first landed."""
        return self._messages(VALID, DEAD)

    def valid_messages(self) -> DataFrame:
        return self._messages(VALID)

    def dead_letters(self) -> DataFrame:
        """Messages that failed validation, with the reason."""
        return self._messages(DEAD, more=("reason",))

    def entries(self) -> DataFrame:
        """Signed entries as they stand: those in the log that no later row withdrew, which few do."""
        rows, key = self._log(ENTRY), ["event_id", "entry_kind", "replaced"]
        standing = rows.where(~F.col("withdrawn")).join(rows.where("withdrawn").select(*key), key, "left_anti")
        return standing.withColumn("publish_time", F.timestamp_micros("published")).select(*lg.ENTRY_COLUMNS)

    def positions(self) -> DataFrame | None:
        """Live position per currency."""
        return self.store.read("live_positions")

    def eod_positions(self) -> DataFrame | None:
        """Frozen end-of-day positions."""
        return self.store.read_log("eod_positions", EOD_POSITIONS)

    def delivery_windows(self) -> DataFrame:
        """Delivery-delay windows: of each, what the last micro-batch that changed it found."""
        names = ["window_end", "messages", "max_lag_seconds", "breaches"]
        last = self.store.read_log("delivery_windows").groupBy("window_start").agg(F.max_by(F.struct(*names), "batch_id").alias("w"))
        return last.select("window_start", "w.*")

    def freeze_days(self, first_day: str, last_day: str) -> None:
        """Append the end-of-day positions up to ``last_day`` that the record lacks; written ones are never touched.

        A currency's first entry may come after days were frozen; these days then get its row.
        """
        days = self.store.read("entry_days")
        if days is None:
            return
        closed, record = lg.eod_from_days(days, first_day, last_day), self.eod_positions()
        if record is not None:
            key = F.struct("eod_date", "currency")
            closed = closed.withColumn("_key", key).join(record.select(key.alias("_key")), "_key", "left_anti").drop("_key")
        self.store.append(closed.select(*EOD_POSITIONS.fieldNames()), "eod_positions")


def book_messages(spark: SparkSession, landing: str, store: TableStore, **reading) -> StreamingQuery:
    """Land, check and book the queue's messages into the ledger log."""
    checked = lg.with_reason(read_files(spark, landing, LEDGER_MESSAGES, **reading))
    values = lg.parsed_versions(checked, keep=["message_id", "landed_at", "payload", "reason"])
    message = F.struct(
        "taken",
        F.unix_micros("publish_time").alias("published"),
        F.unix_micros("landed_at").alias("landed"),
        *["message_id", "event_id", "event_type", "payload", "reason", "booked"],
        *[F.col(f"v_{c}").alias(c) for c in ("trade_date", "currency", "signed_usd")],
    )
    # This clock stands still for a whole micro-batch, also when the batch is retried.
    trades = values.withColumn("taken", F.current_timestamp()).groupBy("trade_ref").agg(F.collect_list(message).alias("messages"))

    def write(changed: DataFrame, batch_id: int) -> None:
        store.append_batch(log_rows(changed), "ledger_log", batch_id, partition_by=["kind"])

    writer = trades.writeStream.outputMode("update").foreachBatch(write)
    return start(writer, store.checkpoint_path("ledger_log"), **reading)


def follow_positions(spark: SparkSession, store: TableStore, first_day: str, last_day: str, **reading) -> StreamingQuery:
    """Keep live positions and freeze each day once ``GRACE`` has passed since its cutoff, up to ``last_day``.

    The moment of the last published entry is the clock, so that a replay freezes the same days.
    """
    tables = LedgerTables(store)
    # The log gains whole micro-batches, never parts: a day must not close on half a batch.
    entries = read_files(spark, f"{tables.log_path}/*/kind={ENTRY}", _LOG)
    sign = F.when(F.col("withdrawn"), -1).otherwise(1)
    day = lg.counted_from(F.timestamp_micros("published"))
    sums = entries.groupBy("currency", day.alias("day")).agg(
        F.sum(sign * F.col("signed_usd")).alias("delta"), F.sum(sign).alias("entries"), F.max("published").alias("last_published")
    )

    def publish(days: DataFrame, batch_id: int) -> None:
        days = store.replace(days.where("entries > 0"), "entry_days")
        live = days.groupBy("currency").agg(
            F.coalesce(F.sum("delta"), F.lit(0)).cast(MONEY).alias("position_usd"), F.sum("entries").alias("entry_count")
        )
        store.replace(live, "live_positions")
        clock = F.timestamp_micros(F.max("last_published")) - F.expr(f"interval {GRACE}")
        closed = days.agg(F.date_sub(lg.counted_from(clock), 1).cast("string")).first()[0]
        if closed and closed >= first_day:
            tables.freeze_days(first_day, min(closed, last_day))

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, store.checkpoint_path("live_positions"), **reading)


def watch_delivery(spark: SparkSession, landing: str, store: TableStore, **reading) -> StreamingQuery:
    """Keep the delay windows of all landed messages, redelivered ones included.

    A micro-batch writes the windows that it changed.  There is no watermark, so late files
    still count and the last window is written like any other.
    """
    windows = lg.ingest_lag(read_files(spark, landing, LEDGER_MESSAGES, **reading))

    def write(changed: DataFrame, batch_id: int) -> None:
        store.append(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), "delivery_windows")

    writer = windows.writeStream.outputMode("update").foreachBatch(write)
    return start(writer, store.checkpoint_path("delivery_windows"), **reading)


def drain(spark: SparkSession, landing: str, store: TableStore, first_day: str, last_day: str, **reading) -> LedgerTables:
    """Run the whole ledger over what has landed since the last run, then freeze the days up to ``last_day``.

    For a job that never ends, start the three streams with a ``processing_time`` instead.
    """
    book_messages(spark, landing, store, **reading).awaitTermination()
    follow_positions(spark, store, first_day, last_day, **reading).awaitTermination()
    watch_delivery(spark, landing, store, **reading).awaitTermination()
    tables = LedgerTables(store)
    tables.freeze_days(first_day, last_day)
    return tables
