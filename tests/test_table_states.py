"""Changes between exports, comparison after a migration, and target columns, on made-up tables."""

from __future__ import annotations

import glob
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dbcourier.functions.oracle import identifier
from dbcourier.plans import changes, migrate, target_schema

ROW = "id long, a string, b double, c binary"


def states(spark, seed=1):
    pick = random.Random(seed)
    row = lambda i: (i, pick.choice([None, "", "x", "X", "x "]), pick.choice([None, 0.5, float("nan")]), pick.choice([None, b"", b"\x00"]))
    old = [row(i) for i in range(-20, 60)]
    new = [r if pick.random() < 0.7 else row(r[0]) for r in old if r[0] % 9] + [row(i) for i in range(60, 70)]
    return spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW)


def rows(df):
    return Counter(str(tuple(r)) for r in df.collect())


def test_applying_the_changes_gives_the_new_state(spark, tmp_path):
    old, new = states(spark)
    found = changes.export_changes(old, new, "id", "t_changes", datetime(2026, 6, 30, 20, tzinfo=timezone.utc), str(tmp_path))
    kinds = Counter(r.change for r in found.collect())
    assert kinds["insert"] == 10 and kinds["delete"] == 9 and 0 < kinds["update"] < 30
    assert rows(changes.apply_changes(old, found, "id")) == rows(new)
    files = [open(f, encoding="utf-8").read() for f in glob.glob(f"{tmp_path}/2026/07/01/t_changes/part-*")]
    assert all(f.startswith("﻿id,change,a,b,c\n") for f in files) and sum(f.count("\n") - 1 for f in files) == found.count()
    snapshot = changes.write_snapshot(new, "id", str(tmp_path / "snapshot"))
    assert changes.changed_rows(snapshot, new, "id").count() == 0


def test_of_repeated_keys_the_greatest_row_counts(spark):
    df = spark.createDataFrame([(1, None, 9.0, None), (1, "a", None, None), (1, "a", 0.5, None), (None, "z", None, None)], ROW)
    assert sorted((tuple(r) for r in changes.newest_rows(df, "id").collect()), key=str) == [(1, "a", 0.5, None), (None, "z", None, None)]


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_faulty_copies_are_found(spark, block):
    source = spark.createDataFrame([(i, "a", float(i), None) for i in range(500)] + [(7, "b", 1.0, b"x"), (None, "n", 0.0, None)], ROW)
    change = F.when(F.col("id") == 100, F.lit("a ")).when(F.col("id") == 7, F.when(F.col("a") == "a", "b").otherwise("a")).otherwise(F.col("a"))
    target = source.filter("id is null or id != 300").withColumn("a", change)
    target = target.unionAll(target.filter("id = 400")).withColumn("c", F.when(F.col("id") == 101, F.lit(b"")).otherwise(F.col("c")))
    got = {tuple(r) for r in changes.compare_tables(source, target, "id", ranges=4, block=block).collect()}
    # Both rows of id 7 are there, with their letters swapped: no column differs by itself.
    assert got == {(100, 1, 1, "a"), (101, 1, 1, "c"), (300, 1, 0, "id,a,b,c"), (400, 1, 2, "id,a,b,c"), (7, 2, 2, "")}
    assert changes.compare_tables(source, source, "id", block=block).count() == 0


def test_equal_key_ranges_are_not_read_again(spark, tmp_path):
    spark.range(0, 100_000, numPartitions=10).withColumn("v", F.col("id") % 7).write.parquet(str(tmp_path / "t"))
    source = spark.read.parquet(str(tmp_path / "t"))
    target = source.withColumn("v", F.when(F.col("id") == 54_321, 9).otherwise(F.col("v")))
    plan = changes.compare_tables(source, target, "id")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,54272)" in plan and "LessThan(id,55296)" in plan


def test_target_columns_fit_every_value(spark, tmp_path):
    table = spark.createDataFrame([(1, "é" * 2000, "x" * 4001, "\r\0", 1.0), (2, "a\nb", None, "", None), (2, None, "", None, None)],
                                  "id long, `Long name` string, `date` string, empty string, n double")
    types = [("id", "bigint", "bigint(20)"), ("Long name", "varchar", "varchar(9)"), ("date", "text", "text"),
             ("empty", "char", "char(1)"), ("n", "decimal", "decimal(12, 3)")]
    catalog = spark.createDataFrame([("app", "my table", "BASE TABLE", c, i, d, t) for i, (c, d, t) in enumerate(types, 1)]
                                    + [("app", "v", "VIEW", "id", 1, "int", "int(11)")],
                                    "table_schema string, table_name string, table_type string, column_name string, "
                                    "ordinal_position int, data_type string, column_type string")
    out = target_schema.target_columns(catalog, lambda name: table, "app")
    assert [tuple(r)[1:] for r in out.orderBy("ordinal_position").collect()] == [
        (1, "id", "NUMBER", None, 0), (2, '"Long name"', "VARCHAR2(4000 BYTE)", 4000, 1), (3, '"date"', "CLOB", 4001, 2),
        (4, "empty", "VARCHAR2(1 BYTE)", 0, 3), (5, "n", "NUMBER(12,3)", None, 2)]
    target_schema.write_create_script(out, str(tmp_path / "script"))
    script = "".join(open(f).read() for f in glob.glob(f"{tmp_path}/script/part-*"))
    assert script.startswith('CREATE TABLE "my table" (\n  id NUMBER,\n  "Long name" VARCHAR2(4000 BYTE),\n') and script.count("CREATE") == 1
    # The load script names tables and columns by the same rule.
    lines = migrate.value_lines(table, "my table", [("id", "bigint"), ("date", "text")]).select(F.col("line").alias("value"))
    assert lines.first().value.startswith('  INTO "my table" (id,"date") VALUES (')
    assert [tuple(r) for r in migrate.script_value_lines(lines).collect()] == [("my table", 3)]
    assert [identifier(n) for n in ("a$1", "1a", "Level", "é")] == ["a$1", '"1a"', '"Level"', '"é"']


def test_load_order_from_values(spark):
    make = lambda columns, *rows: spark.createDataFrame(list(rows), columns)
    tables = {
        "item": make("i_itemkey long, i_shopkey int, i_tag string", (1, 5, "a"), (2, None, "b")),
        "shop": make("s_shopkey long, s_citykey long, s_itemkey long", (5, 1, 9), (6, 1, None)),  # 9 is no item
        "city": make("c_citykey long, c_landkey long", (1, 1), (1, 1)),  # its key repeats, so nothing refers to it
        "a": make("a_akey long, a_bkey long", (1, 1)), "b": make("b_bkey long, b_akey long", (1, 1)),  # a circle
        "child": make("x_id long, x_akey long", (1, 1)), "none": make("n_id2 long, n_shopkey long"),
    }
    assert {tuple(r) for r in target_schema.load_order(tables).collect()} == {
        ("item", "shop", "", 2), ("shop", "", "s_itemkey", 1), ("city", "", "", 1), ("a", "b", "", None), ("b", "a", "", None),
        ("child", "a", "", None), ("none", "", "", 1)}
