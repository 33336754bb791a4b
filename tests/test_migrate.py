"""Migration: value lines, batches, the load script, reconciliation and oversize values."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dbcourier.operators.batches import number_rows
from dbcourier.plans import migrate

GOLDEN = (
    "INSERT ALL\n"
    "  INTO t (id,name,d) VALUES (1,'O''Brien',TO_DATE('2026-02-01', 'YYYY-MM-DD'))\n"
    "  INTO t (id,name,d) VALUES (2,NULL,NULL)\n"
    "SELECT 1 FROM DUAL;\n",
    "INSERT ALL\n"
    "  INTO t (id,name,d) VALUES (3,'a b',NULL)\n"
    "SELECT 1 FROM DUAL;\n",
)
COLUMNS = [("id", "int"), ("name", "varchar"), ("d", "date")]


def _t(spark):
    # Made-up rows: a quote in a name, a tab, an empty string and nulls.
    return spark.createDataFrame([(3, "a\tb", None), (1, "O'Brien", date(2026, 2, 1)), (2, "", None)],
                                 "id int, name string, d date")


def test_golden_statements(spark):
    rows = migrate.insert_statements(_t(spark), "t", COLUMNS, batch_size=2).orderBy("batch_no").collect()
    assert [(r.table_name, r.batch_no) for r in rows] == [("t", 1), ("t", 2)]
    assert tuple(r.statement for r in rows) == GOLDEN


@pytest.mark.parametrize("n,statements", [(0, 0), (1, 1), (500, 1), (501, 2), (1001, 3)])
def test_batch_counts(spark, n, statements):
    df = spark.range(n).select(F.col("id").cast("int"))
    out = migrate.insert_statements(df, "t", [("id", "int")]).collect()
    assert len(out) == statements
    lines = [line for r in out for line in r.statement.split("\n") if line.startswith("  INTO ")]
    assert len(lines) == n
    assert all(len([x for x in r.statement.split("\n") if x.startswith("  INTO ")]) <= 500 for r in out)


def test_number_rows_matches_a_global_numbering(spark):
    # Repeated keys, nulls and many input partitions.
    df = spark.range(0, 3000, numPartitions=7).select(
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").cast("string").alias("line"))
    order = [F.col("k").asc_nulls_first(), F.col("line")]
    got = {r.line: r.row_no for r in number_rows(df, order).collect()}
    want = {r.line: r.n for r in df.select("line", F.row_number().over(
        Window.orderBy(*order)).alias("n")).collect()}
    assert got == want


def test_script_layout(spark):
    st = migrate.insert_statements(_t(spark), "t", COLUMNS, batch_size=2)
    path = migrate.write_script(st, ["t", "u"], os.path.join(tempfile.mkdtemp(), "script"))
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    rule = "-- " + "=" * 68
    assert text == (
        "SET DEFINE OFF;\nWHENEVER SQLERROR EXIT SQL.SQLCODE;\n"
        "ALTER SESSION SET NLS_DATE_FORMAT='YYYY-MM-DD';\n"
        "ALTER SESSION SET NLS_TIMESTAMP_FORMAT='YYYY-MM-DD HH24:MI:SS';\n\n"
        f"{rule}\n-- TABLE: t\n{rule}\n\n" + GOLDEN[0] + "\n" + GOLDEN[1] + "\n"
        f"{rule}\n-- TABLE: u\n{rule}\n\n" + "COMMIT;\n")


def _catalog(spark, rows):
    return spark.createDataFrame(
        rows, "table_schema string, table_name string, table_type string, column_name string, "
              "ordinal_position int, data_type string")


def test_schema_tables_order_and_scope(spark):
    cat = _catalog(spark, [("app", "b", "BASE TABLE", "y", 2, "int"), ("app", "b", "BASE TABLE", "x", 1, "int"),
                           ("app", "a", "BASE TABLE", "z", 1, "text"), ("app", "v", "VIEW", "q", 1, "int"),
                           ("ops", "c", "BASE TABLE", "w", 1, "int")])
    assert migrate.schema_tables(cat, "app") == {"a": [("z", "text")], "b": [("x", "int"), ("y", "int")]}


def test_reconcile_fails_on_missing_column_and_script_mismatch(spark):
    cat = _catalog(spark, [("app", "t", "BASE TABLE", "id", 1, "int"), ("app", "t", "BASE TABLE", "name", 2, "varchar"),
                           ("app", "t", "BASE TABLE", "d", 3, "date")])
    t = _t(spark)
    out = migrate.reconcile(cat, lambda n: t, "app", batch_size=2).collect()
    assert [tuple(r) for r in out] == [("t", 3, 3, 2)]
    with pytest.raises(ValueError):
        migrate.reconcile(cat, lambda n: t.drop("d"), "app")
    script = spark.createDataFrame([("  INTO t (id) VALUES (1)",)], "value string")
    with pytest.raises(Exception):
        migrate.reconcile(cat, lambda n: t, "app", script=script).collect()


def test_oversize_values(spark):
    cat = _catalog(spark, [("app", "t", "BASE TABLE", "id", 1, "int"), ("app", "t", "BASE TABLE", "s", 2, "text"),
                           ("app", "t", "BASE TABLE", "b", 3, "blob")])
    big = "é" * 2001  # 4002 bytes
    df = spark.createDataFrame([(1, big, bytearray(b"x" * 5000)), (2, "a\r" * 4000, None), (3, None, None),
                                (1, big, None)], "id int, s string, b binary")
    out = sorted(tuple(r) for r in migrate.oversize_values(cat, lambda n: df, "app").collect())
    assert out == [("t", "s", "1", 4002), ("t", "s", "1", 4002)]
