"""Readers for the source tables, always with their declared schemas."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfx.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Location of source table ``name`` under ``source_dir`` (one Parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan a source table with its declared schema; Catalyst prunes columns and pushes filters."""
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    return spark.read.schema(declared).parquet(source_path(source_dir, name))


def found_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """The schemas of a Parquet table's files, merged as far as their types agree.

    Files whose types conflict can't be merged; the list is halved until they
    fall apart, so agreeing files cost one pass over their footers.
    """

    def merged(files: list[str]) -> list[StructType]:
        try:
            return [spark.read.option("mergeSchema", True).parquet(*files).schema]
        except (PySparkException, Py4JJavaError) as error:
            if len(files) == 1 or "CANNOT_MERGE" not in str(error):
                raise
        half = len(files) // 2
        return merged(files[:half]) + merged(files[half:])

    return merged(spark.read.parquet(path).inputFiles() or [path])


def stream_location(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds table ``name``: its folder, or ``source_dir`` plus a name filter.

    A file stream watches a folder.  A table stored as one Parquet file is
    streamed from its parent folder with a glob on its file name.
    """
    path = source_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return source_dir.rstrip("/"), f"{name}.parquet"
