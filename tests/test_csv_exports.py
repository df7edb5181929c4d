"""Loading CSV exports of different layouts, with unreadable records set aside."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tallyfx.sources.csv_exports import load_exports
from tallyfx.sources.store import TableStore

SCHEMA = StructType(
    [
        StructField("trade_ref", StringType()),
        StructField("amount_local", DecimalType(24, 4)),
        StructField("notes", StringType()),
    ]
)

# Made-up exports: three layouts, with damaged records among the good ones.
NEWER = (
    "trade_ref,amount_local,notes\n"
    'T1,10.5000," spaced, ""quoted""\nsecond line "\n'
    'T2,,""\n'
    "T3,n/a,kept whole\n"
    "T4,1.0000\n"
    "T5,1.0000,a,b\n"
    "T6,99999999999999999999999.0,too large\n"
)
OLDER = "amount_local,trade_ref\n7.2500,T7\n8\n"
WIDER = "desk,notes,trade_ref,amount_local\nLagos,,T8,3\n"


def _export(folder):
    for name, text in [("newer", NEWER), ("older", OLDER), ("wider", WIDER)]:
        (folder / name).mkdir(parents=True)
        (folder / name / "part.csv").write_text(text, encoding="utf-8")


def test_layouts_share_one_table_and_bad_records_stay_whole(spark, tmp_path):
    _export(tmp_path / "in")
    store = TableStore(spark, str(tmp_path / "store"))
    loaded = load_exports(spark, str(tmp_path / "in"), SCHEMA, store, "trades")
    rejected = store.read("trades_rejected")
    assert sorted(tuple(r) for r in loaded.collect()) == [
        ("T1", Decimal("10.5000"), ' spaced, "quoted"\nsecond line '),
        ("T2", None, ""),
        ("T7", Decimal("7.2500"), None),
        ("T8", Decimal("3.0000"), None),
    ]
    reasons = {r.record: (r.file.rsplit("/", 2)[1], r.reason) for r in rejected.collect()}
    assert reasons == {
        "T3,n/a,kept whole": ("newer", "amount_local is not decimal(24,4)"),
        "T4,1.0000": ("newer", "does not have 3 fields"),
        "T5,1.0000,a,b": ("newer", "does not have 3 fields"),
        "T6,99999999999999999999999.0,too large": ("newer", "amount_local is not decimal(24,4)"),
        "8": ("older", "does not have 2 fields"),
    }


def test_second_load_changes_nothing(spark, tmp_path):
    _export(tmp_path / "in")
    store = TableStore(spark, str(tmp_path / "store"))
    first = load_exports(spark, str(tmp_path / "in"), SCHEMA, store, "trades")
    again = load_exports(spark, str(tmp_path / "in"), SCHEMA, store, "trades")
    assert first.count() == again.count() == 4
    assert len(store.versions("trades")) == len(store.versions("trades_rejected")) == 1
    assert store.read("trades_rejected").count() == 5


def test_header_without_records_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "only.csv").write_text("trade_ref,amount_local,notes\n", encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "store"))
    loaded = load_exports(spark, str(tmp_path / "in"), SCHEMA, store, "trades")
    assert loaded.columns == SCHEMA.fieldNames()
    assert loaded.count() == store.read("trades_rejected").count() == 0
