"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyfx.sources.store import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Later steps then start from files instead of repeating the work, a lost executor
    loses nothing, and Spark knows the table's true size when it plans a join.
    """
    path = f"{checkpoint_root(df.sparkSession)}/text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
