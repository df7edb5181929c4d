"""A folder of named Parquet tables with versioned replacement and append-only logs.

Parquet has no transactions, so a table that is fully replaced on each run is
written as a new version folder ``<root>/<name>/v<stamp>-<id>`` and becomes
current once Spark's ``_SUCCESS`` marker is there.  Readers always take the
newest complete version, so a job never overwrites the files it is reading
and a failed write leaves the previous version in place.  Append-only tables
live in ``<root>/<name>/log`` and only ever gain files.

The root comes from the session: ``spark.tallyfx.warehouse`` when set, else a
``tallyfx`` folder under ``spark.checkpoint.dir``, the shared folder a cluster
names for checkpoints, else one under ``spark.sql.warehouse.dir``.  Nothing
here deletes files.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.tallyfx.warehouse"
_SUCCESS = "_SUCCESS"
_SCHEMA_FILE = "_schema.json"
_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError(
        "the session names no shared folder: set spark.checkpoint.dir (or spark.tallyfx.warehouse)"
    )


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the table store for this session.

    ``spark.tallyfx.warehouse`` when set; else a ``tallyfx`` folder under the
    shared checkpoint folder; else under Spark's own ``spark.sql.warehouse.dir``.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    try:
        return checkpoint_root(spark) + "/tallyfx"
    except ValueError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyfx"


def _stamp() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _timestamps_with_statistics(session: SparkSession) -> Iterator[None]:
    """Write timestamps as Parquet's own type, whose statistics let filters on time skip row groups.

    Spark's default type for them has no statistics.  It is a setting of the
    session, not of a single write, so the session gets its own value back.
    """
    before = session.conf.get(_TIMESTAMP_TYPE)
    session.conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        session.conf.set(_TIMESTAMP_TYPE, before)


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "TableStore":
        """The session's shared warehouse."""
        return cls(spark, warehouse_root(spark))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A new, empty store for one run, under the session's warehouse."""
        return cls(spark, f"{warehouse_root(spark)}/runs/{label}-{_stamp()}")

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hadoop_path

    def path_exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str | None:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # -- versioned tables ----------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        base = self.table_path(name)
        return [
            f"{base}/{v}"
            for v in self._children(base)
            if v.startswith("v") and self.path_exists(f"{base}/{v}/{_SUCCESS}")
        ]

    def current_path(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _read_version(self, path: str) -> DataFrame:
        text = self._read_text(f"{path}/{_SCHEMA_FILE}")
        reader = self.spark.read
        if text:
            reader = reader.schema(StructType.fromJson(json.loads(text)))
        return reader.parquet(path)

    def read(self, name: str) -> DataFrame | None:
        """The current version of ``name``, or None when it has none."""
        path = self.current_path(name)
        return None if path is None else self._read_version(path)

    def replace(
        self,
        df: DataFrame,
        name: str,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back.

        ``cluster_by`` range-partitions and sorts the rows so each file and row
        group covers a narrow span of those columns; Parquet statistics then let
        filters on them skip files.  ``partition_by`` writes one folder per value.
        """
        path = f"{self.table_path(name)}/v{_stamp()}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _timestamps_with_statistics(df.sparkSession):
            writer.parquet(path)
        self._write_text(f"{path}/{_SCHEMA_FILE}", df.schema.json())
        return self._read_version(path).select(*df.columns)

    def create_if_absent(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as ``name`` only when no version exists; return the table as it is."""
        if not self.exists(name):
            return self.replace(df, name)
        return self.read(name)

    # -- append-only logs ----------------------------------------------------
    def log_path(self, name: str) -> str:
        """Folder of the append-only table ``name``; its files may sit in nested batch folders."""
        return f"{self.table_path(name)}/log"

    def checkpoint_path(self, name: str) -> str:
        """Checkpoint folder for the stream that maintains ``name``."""
        return f"{self.root}/_checkpoints/{name}"

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to the append-only table ``name``; existing files are never touched."""
        path = self.log_path(name)
        with _timestamps_with_statistics(df.sparkSession):
            df.write.mode("append").parquet(path)
        if not self.path_exists(f"{path}/{_SCHEMA_FILE}"):
            self._write_text(f"{path}/{_SCHEMA_FILE}", df.schema.json())

    def append_batch(self, df: DataFrame, name: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Add a stream's micro-batch to the append-only table ``name``, once however often it is retried.

        Its folder gets its final name when all files are there, so readers see the whole batch or nothing.
        """
        fs, folder = self._fs_path(f"{self.log_path(name)}/batch_id={batch_id}")
        if fs.exists(folder):
            df.write.format("noop").mode("overwrite").save()  # the stream's state must still advance
            return
        written = f"{self.table_path(name)}/unfinished/{_stamp()}"
        df.write.partitionBy(*partition_by).parquet(written)
        fs.mkdirs(folder.getParent())
        if not fs.rename(self._fs_path(written)[1], folder):
            raise OSError(f"could not move {written} to {folder}")

    def read_log(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The append-only table ``name``, or None before its first append."""
        path = self.log_path(name)
        if not self.path_exists(path):
            return None
        if schema is None:
            text = self._read_text(f"{path}/{_SCHEMA_FILE}")
            schema = StructType.fromJson(json.loads(text)) if text else None
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
