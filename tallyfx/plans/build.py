"""The batch build over one folder of source tables, as lazy relations.

``BatchBuild`` wires the operators into the dependency graph

    trade_blotter -> staged -> newest -> latest -> confirmed -> flows --+
    daily_nop_snapshot -> staged snapshots ----------------------------+-> positions

Each attribute is a lazily built DataFrame, created once per build object so
that a plan reading a relation twice shares one subtree (and one exchange).
Nothing here triggers a Spark job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import positions as pos
from tallyfx.operators import trades as tr
from tallyfx.sources.tables import read_source


class BatchBuild:
    """Relations of the batch build over ``source_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        strict: bool = False,
        raw_blotter: DataFrame | None = None,
        raw_snapshot: DataFrame | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.strict = strict
        self._raw_blotter = raw_blotter
        self._raw_snapshot = raw_snapshot

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def raw_blotter(self) -> DataFrame:
        return self._raw_blotter if self._raw_blotter is not None else self.source("trade_blotter")

    @cached_property
    def raw_snapshot(self) -> DataFrame:
        return self._raw_snapshot if self._raw_snapshot is not None else self.source("daily_nop_snapshot")

    @cached_property
    def staged_trades(self) -> DataFrame:
        return tr.stage_trades(self.raw_blotter, self.strict)

    @cached_property
    def staged_snapshots(self) -> DataFrame:
        return pos.stage_snapshots(self.raw_snapshot, self.strict)

    @cached_property
    def newest_versions(self) -> DataFrame:
        return tr.newest_versions(self.staged_trades)

    @cached_property
    def latest_versions(self) -> DataFrame:
        return tr.latest_trade_versions(self.staged_trades)

    @cached_property
    def confirmed(self) -> DataFrame:
        return tr.confirmed_trades(self.latest_versions)

    @cached_property
    def flows(self) -> DataFrame:
        return tr.daily_trade_flows(self.confirmed)

    @cached_property
    def positions(self) -> DataFrame:
        return pos.computed_positions(self.staged_snapshots, self.flows, pos.DEFER)

    @cached_property
    def positions_ignore(self) -> DataFrame:
        return pos.computed_positions(self.staged_snapshots, self.flows, pos.IGNORE)

    @cached_property
    def late(self) -> DataFrame:
        return tr.late_trade_impact(self.confirmed)
