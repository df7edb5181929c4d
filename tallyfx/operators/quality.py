"""Data-quality checks, the blotter profile and schema drift.

A check is a DataFrame of violating rows; empty means pass.  The suite reads
each relation once for all its row checks, and once more for a key that must
be unique.  It writes the violating rows in one Spark job, each as JSON text
beside its check, and counts the summary from that small table, so failures
stay open to inspection.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfx.functions.money import differs

INT32_MAX = 2_147_483_647


def is_null(column: str) -> Column:
    """True for rows whose ``column`` is NULL."""
    return F.col(column).isNull()


def is_unaccepted(column: str, values: Sequence[str]) -> Column:
    """True for rows whose non-NULL ``column`` is outside ``values``, compared as exact text."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(values))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values (or tuples) of ``columns`` that occur more than once."""
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*columns).count().where(F.col("count") > 1)


@dataclass(frozen=True)
class Check:
    """A check of ``relation``: rows where ``fails`` is true violate it; without it, the columns must be unique."""

    relation: str
    column_name: str
    test: str
    fails: Column | None = None


NOT_NULL = [
    ("stage_trades", ["trade_ref", "trade_date", "ingested_at"]),
    ("stage_snapshots", ["snapshot_date", "currency", "closing_position_usd"]),
    ("latest_trade_versions", ["trade_ref"]),
    ("confirmed_trades", ["trade_ref", "trade_date"]),
    ("daily_trade_flows", ["trade_date"]),
    ("reconciliation", ["divergence_usd"]),
]
UNIQUE = [("latest_trade_versions", "trade_ref"), ("confirmed_trades", "trade_ref"), ("stage_snapshots", "snapshot_date,currency")]
ACCEPTED = [
    ("latest_trade_versions", "status", ["confirmed", "pending", "reversed"]),
    ("confirmed_trades", "status", ["confirmed"]),
    ("stage_trades", "side", ["BUY", "SELL"]),
]


def standard_checks() -> list[Check]:
    """The project's assertions over staged, deduplicated, confirmed, flow and break relations."""
    return [
        *[Check(relation, c, "not_null", is_null(c)) for relation, columns in NOT_NULL for c in columns],
        *[Check(relation, columns, "unique") for relation, columns in UNIQUE],
        *[Check(relation, c, "accepted_values", is_unaccepted(c, values)) for relation, c, values in ACCEPTED],
    ]


def violation_rows(relations: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """All violating rows of all checks in one table: the check's key and the row as JSON text."""

    def listed(rows: DataFrame, relation: str, column_name: str | Column, test: str | Column, columns: Sequence[str]) -> DataFrame:
        row = F.to_json(F.struct(*columns)).alias("row")
        return rows.select(F.lit(relation).alias("relation"), F.lit(column_name).alias("column_name"), F.lit(test).alias("test"), row)

    parts = []
    for name, df in relations.items():
        by_row = [c for c in checks if c.relation == name and c.fails is not None]
        if by_row:
            # All checks of a row at once: an array of those it fails.
            failed = F.array_compact(F.array(*[F.when(c.fails, F.struct(F.lit(c.column_name).alias("on"), F.lit(c.test).alias("test"))) for c in by_row]))
            rows = df.withColumn("_failed", failed).where(F.size("_failed") > 0).withColumn("_check", F.explode("_failed"))
            parts.append(listed(rows, name, F.col("_check.on"), F.col("_check.test"), df.columns))
        for check in checks:
            if check.relation == name and check.fails is None:
                repeated = check_unique(df, check.column_name.split(","))
                parts.append(listed(repeated, name, check.column_name, check.test, repeated.columns))
    return reduce(DataFrame.unionByName, parts)


def summarize_from(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The summary counted from a table of violating rows; checks without rows pass."""
    spark = violations.sparkSession
    listed = spark.createDataFrame([(c.relation, c.column_name, c.test) for c in checks], "relation string, column_name string, test string")
    counts = violations.groupBy("relation", "column_name", "test").agg(F.count(F.lit(1)).alias("failing_rows"))
    return (
        listed.join(counts, ["relation", "column_name", "test"], "left")
        .select(
            "relation",
            "column_name",
            "test",
            F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"),
        )
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def blotter_profile(staged: DataFrame, newest: DataFrame) -> DataFrame:
    """One row counting the blotter's documented faults and the rows left at each stage.

    ``staged`` carries the stored USD as ``stored_usd`` next to the recomputed
    ``usd_equivalent``; ``newest`` is each trade's newest version before the
    NULL-status drop.  Two one-row aggregates are merged by a union and a
    final ``max``, with no join.
    """
    raw_side = staged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.abs(F.col("amount_local")) > F.lit(INT32_MAX)).alias("amount_over_32_bits"),
        F.count_if(differs(F.col("stored_usd"), F.col("usd_equivalent"))).alias("usd_mismatch_rows"),
        F.count_if(F.col("status").isNull()).alias("null_status_rows"),
    )
    trade_side = newest.agg(
        F.count(F.lit(1)).alias("version_groups"),
        F.count_if(F.col("status").isNull()).alias("null_status_trades"),
        F.count_if(F.col("status").isNotNull()).alias("deduped_rows"),
        F.count_if(F.col("status") == "confirmed").alias("confirmed_rows"),
    )
    merged = raw_side.unionByName(trade_side, allowMissingColumns=True)
    columns = [
        "raw_rows",
        "amount_over_32_bits",
        "usd_mismatch_rows",
        "null_status_rows",
        "version_groups",
        "null_status_trades",
        "deduped_rows",
        "confirmed_rows",
    ]
    return merged.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in columns])


def schema_drift(spark: SparkSession, found: dict[str, list[StructType]], documented: dict[str, StructType]) -> DataFrame:
    """Differences between found and documented schemas, one row per column.

    A table's files may have several schemas; where they give a column several
    types, ``actual_type`` lists them all.

    Compares table metadata only (column names and Spark type names), so the
    report is built from the schemas, never from the rows.
    """
    rows = []
    for table, doc in documented.items():
        types: dict[str, set[str]] = defaultdict(set)
        for field in (f for schema in found[table] for f in schema.fields):
            types[field.name].add(field.dataType.simpleString())
        actual = {name: ", ".join(sorted(kinds)) for name, kinds in types.items()}
        expected = {f.name: f.dataType.simpleString() for f in doc.fields}
        for column, dtype in expected.items():
            if column not in actual:
                rows.append((table, column, dtype, None))
            elif actual[column] != dtype:
                rows.append((table, column, dtype, actual[column]))
        for column, dtype in actual.items():
            if column not in expected:
                rows.append((table, column, None, dtype))
    schema = "table_name string, column_name string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, schema)
