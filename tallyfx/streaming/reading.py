"""Files as streams, and how a stream is triggered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_files(
    spark: SparkSession, path: str, schema: StructType | str, max_files: int | None = None, glob: str | None = None, **trigger
) -> DataFrame:
    """Parquet files of a folder as a stream; ``glob`` narrows them by name, ``max_files`` is the most per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None, **reading) -> StreamingQuery:
    """Start a stream that ends when it has read all files, or one that looks for new files every ``processing_time``."""
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=processing_time).start() if processing_time else writer.trigger(availableNow=True).start()
