"""Streams fed several files, in and out of order, stopped and restarted from their checkpoints.

Inputs are split from the sample tables into files of a temporary folder;
each stream's final table must equal the batch query over the whole table.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyfx.operators import alerts as al
from tallyfx.operators import trades as tr
from tallyfx.sources.store import TableStore
from tallyfx.sources.tables import read_source
from tallyfx.streaming import jobs

from comparing import rows_of


def split_into_files(source_dir: str, name: str, parts: int, sort_by: str | None, reverse: bool = False) -> str:
    """Write table ``name`` as ``parts`` Parquet files in a new folder, optionally sorted first."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        pq.write_table(chunk, os.path.join(folder, f"part-{i:04d}.parquet"))
    return folder


def run_twice(start):
    """Run a stream one file per batch, stop after the first pass, then restart to the end."""
    first = start(max_files=2)
    first.awaitTermination()
    second = start(max_files=1)
    second.awaitTermination()


@pytest.mark.parametrize("reverse", [False, True])
def test_latest_versions_stream_matches_batch(spark, sf0001, reverse):
    files = split_into_files(sf0001, "trade_blotter", 5, "ingested_at", reverse)
    folder = tempfile.mkdtemp(prefix="landing-late-")
    store = TableStore.fresh(spark, "test-latest")
    checkpoint = store.checkpoint_path("latest")
    # The second run restarts from the checkpoint and finds files that came since.
    for landed in (range(3), range(3, 5)):
        for i in landed:
            shutil.copy(os.path.join(files, f"part-{i:04d}.parquet"), folder)
        jobs.stream_latest_versions(spark, folder, store, checkpoint, max_files=1).awaitTermination()
    want = tr.latest_trade_versions(tr.stage_trades(read_source(spark, sf0001, "trade_blotter")))
    assert rows_of(jobs.latest_versions(store)) == rows_of(want)


@pytest.mark.parametrize("reverse", [False, True])
def test_alert_stream_matches_replay(spark, sf001, reverse):
    folder = split_into_files(sf001, "alert_candidates", 4, "detected_at", reverse)
    store = TableStore.fresh(spark, "test-alerts")
    checkpoint = store.checkpoint_path("alerts")
    run_twice(lambda max_files: jobs.stream_alerts(spark, folder, store, checkpoint, max_files=max_files))
    fired = store.read("alerts_fired").select("alert_type", "currency", "triggered_at")
    want = al.cooldown_replay(read_source(spark, sf001, "alert_candidates"))
    assert rows_of(fired) == rows_of(want)
    # The log agrees with the fired alerts, though late files overturned some that it had.
    assert rows_of(jobs.logged_alerts(store).select(*store.read("alerts_fired").columns)) == rows_of(store.read("alerts_fired"))
    assert (store.read_log("alert_events").where("change < 0").count() > 0) == reverse
