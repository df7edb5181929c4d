"""Training corpus from raw documents: clean, deduplicate and pack, one stored stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyfx.llm import lines, packing, quality, queries, simhash, toxicity
from tallyfx.llm.stored import stored
from tallyfx.sources.tables import source_path

MAX_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, scores below MAX_TOXICITY."""
    score = toxicity.toxicity_score(F.col("text"), queries.toxicity_model(spark, source_dir), spark)
    return docs.where(score < MAX_TOXICITY)


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that keep every quality rule."""
    return docs.where(quality.keeps(F.col("text")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that too many of their source share; n_chars follows the text."""
    clean = lines.drop_boilerplate(docs, "source", "text")
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, or any if none has an id."""
    return simhash.first_of_each(docs, "text", "doc_id")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token-budget batches of the documents that are left, each sequence with its UTF-8 bytes."""
    return packing.pack(docs, F.octet_length("text"), ["doc_id"], content=F.encode("text", "UTF-8"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
