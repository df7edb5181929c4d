"""Loading headed CSV exports whose column layout changed over time.

Files are grouped by their header line, and each group is read with the
declared types put in that header's order.  Columns that a layout lacks are
NULL; columns that the schema does not know are left out.  A record that does
not fit, because it has too few or too many fields or a value that its
column's type can't hold, is never loaded in part: it is set aside whole, as
text, with its file and the reason.

Quoted values may hold commas, quotes (doubled) and line breaks.  A file is
therefore read by one task, so exports should come as many files of moderate
size.  An unquoted empty value is NULL; a quoted one is empty text,
which no number column can hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyfx.sources.store import TableStore

_RECORD = "_unreadable_record"
# Spark reads an unquoted empty value as the null marker; a marker no file holds keeps quoted empty text apart.
_TEXT = {
    "escape": '"',
    "nullValue": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_layouts(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The distinct headers under ``path``, each as (column names, files that have it).

    The first line of each file is found by a scan of plain text; only one
    line per layout and the file names come back.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    headers = (
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("line"),
            "value",
        )
        .where("start = 0")
        .groupBy("file")
        .agg(F.min_by("value", "line").alias("header"))
    )
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [
        ([name.strip().strip('"') for name in row["header"].lstrip("\ufeff").split(",")], row["files"])
        for row in found.collect()
    ]


def _read_layout(spark: SparkSession, names: list[str], files: list[str], schema: StructType) -> DataFrame:
    """Records of files that share one header: the declared columns, the record's text if unreadable, its file."""
    types = {field.name: field.dataType for field in schema.fields}
    ordered = StructType([StructField(name, types.get(name, StringType())) for name in names])
    records = (
        spark.read.schema(StructType([*ordered.fields, StructField(_RECORD, StringType())]))
        .options(**_TEXT)
        .option("header", "true")
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _RECORD)
        .option("columnPruning", "false")
        .csv(files)
    )
    # The same record read as plain text tells which value its column could not hold.
    as_text = ", ".join(f"`{name}` STRING" for name in names)
    text = F.from_csv(F.col(_RECORD), as_text, {**_TEXT, "mode": "PERMISSIVE"})
    typed = [field for field in ordered.fields if not isinstance(field.dataType, StringType)]
    misfits = [
        F.when(
            F.col(field.name).isNull() & text[field.name].isNotNull(),
            F.lit(f"{field.name} is not {field.dataType.simpleString()}"),
        )
        for field in typed
    ]
    named = F.concat_ws("; ", *misfits) if misfits else F.lit("")
    reason = F.when(named != "", named).otherwise(F.lit(f"does not have {len(names)} fields"))
    return records.select(
        *[
            (F.col(field.name) if field.name in names else F.lit(None).cast(field.dataType)).alias(field.name)
            for field in schema.fields
        ],
        F.col("_metadata.file_path").alias("_file"),
        F.when(F.col(_RECORD).isNotNull(), reason).alias("_reason"),
        F.col(_RECORD).alias("_record"),
    )


def parse_exports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record under ``path``: the columns of ``schema``, then ``_file``, ``_reason`` and ``_record``.

    The last two are NULL for readable records.  Write the result whole before
    filtering it: Spark parses only the columns a query asks for, so a query of
    a few columns would not notice what is wrong in the others.
    """
    layouts = export_layouts(spark, path)
    if not layouts:
        extra = [StructField(name, StringType()) for name in ["_file", "_reason", "_record"]]
        return spark.createDataFrame([], StructType([*schema.fields, *extra]))
    return reduce(DataFrame.unionByName, [_read_layout(spark, *layout, schema) for layout in layouts])


def load_exports(spark: SparkSession, path: str, schema: StructType, store: TableStore, name: str) -> DataFrame:
    """Create raw table ``name`` from the CSV exports under ``path`` unless it exists; return the table.

    The files are parsed once, into ``<name>_records``.  Rejected records
    (file, reason, record) go to ``<name>_rejected`` before the raw table is
    written, so whenever that is there, what it lacks can be looked up.  A
    second load changes nothing.
    """
    if not store.exists(name):
        records = store.replace(parse_exports(spark, path, schema), f"{name}_records")
        rejected = records.where(F.col("_record").isNotNull()).select(
            F.col("_file").alias("file"), F.col("_reason").alias("reason"), F.col("_record").alias("record")
        )
        store.replace(rejected, f"{name}_rejected")
        store.replace(records.where(F.col("_record").isNull()).select(*schema.fieldNames()), name)
    return store.read(name)
