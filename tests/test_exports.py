"""Exports: strategies, CSV bytes, watermarks, reruns, backfills and weekly files."""

from __future__ import annotations

import glob
import os
import re
import tempfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dbcourier.operators import extract as ex
from dbcourier.operators.watermark import ControlStore
from dbcourier.plans import export

RUN = datetime(2026, 6, 30, 20, 0, tzinfo=timezone.utc)


def _dir():
    return tempfile.mkdtemp(prefix="export-test-")


def _csv_bytes(folder: str) -> list[bytes]:
    return [open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*")))]


def _store(spark, rows):
    store = ControlStore(spark, _dir())
    store.seed(spark.createDataFrame(rows, "table_name string, last_id bigint"))
    return store


def test_full_snapshot_dedups_before_cleansing(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, " a")], "id bigint, s string")
    result, rows = export.export_table(df, ex.TableSpec("t", full=True), RUN, _dir())
    assert result.rows == 2 and result.mode == "full_snapshot"
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a"), (1, "a")]


def test_year_range_sees_raw_text(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(
        ["20251231", "20260101", "20261231", "20270101", "00000000", " 20260505", None])],
        "id bigint, issue_date string")
    spec = ex.TableSpec("t", year_rule=(ex.YYYYMMDD_YEAR_RANGE, "issue_date"))
    result, rows = export.export_table(df, spec, RUN, _dir())
    assert result.mode == "year_snapshot(issue_date)"
    assert sorted(r.issue_date for r in rows.collect()) == ["20260101", "20261231"]


def test_unknown_year_rule_is_an_error(spark):
    df = spark.createDataFrame([(1, 2026)], "id bigint, year int")
    with pytest.raises(ValueError):
        export.export_table(df, ex.TableSpec("t", year_rule=("quarter", "year")), RUN, _dir())


def test_strategy_precedence_and_modes():
    assert ex.TableSpec("t", key="id", full=True).mode == "full_snapshot"
    assert ex.TableSpec("t", key="id", year_rule=(ex.YEAR_EQ, "year"),
                        recent_col="created_at").mode == "year_snapshot(year)"
    assert ex.TableSpec("t", key="id", recent_col="created_at").mode == "created_at_last_1day"
    assert ex.TableSpec("t", key="user_seq").mode == "id(user_seq)"


def test_increment_without_control_row_then_empty_increment(spark):
    df = spark.createDataFrame([(k, f"v{k}") for k in (-1, 0, 1, 2)], "id bigint, v string")
    store = _store(spark, [("other", 7)])
    spec = ex.TableSpec("t", key="id")
    base = _dir()
    result, rows = export.export_table(df, spec, RUN, base, store)
    assert (result.rows, result.new_last_id) == (2, 2)
    assert sorted(r.id for r in rows.collect()) == [1, 2]
    assert store.last_id("t") == 2
    version = store.control.current_version()
    # The day again: the same rows, and the control table is untouched.
    result, rows = export.export_table(df, spec, RUN, base, store)
    assert (result.rows, result.new_last_id) == (2, 2)
    assert sorted(r.id for r in rows.collect()) == [1, 2]
    assert b"".join(_csv_bytes(result.location)).count(b"v") == 2 + len(_csv_bytes(result.location))
    # The next day has nothing new: a header-only file.
    result, _ = export.export_table(df, spec, RUN + timedelta(days=1), base, store)
    assert (result.rows, result.new_last_id) == (0, 2)
    assert store.control.current_version() == version
    files = _csv_bytes(result.location)
    assert files and all(f == "\ufeffid,v\n".encode() for f in files)


def test_retry_after_one_table_failed_keeps_the_others(spark):
    df = spark.createDataFrame([(k, f"v{k}") for k in range(1, 5)], "id bigint, v string")
    store, base = _store(spark, [("a", 1), ("b", 2)]), _dir()
    specs = [ex.TableSpec("a", key="id"), ex.TableSpec("b", key="id")]
    broken = df.withColumn("v", F.raise_error(F.lit("the source is gone")).cast("string"))
    first = export.export_tables({"a": df, "b": broken}, specs, RUN, base, store)
    assert [r.rows for r in first] == [3, None] and store.last_id("b") == 2
    second = export.export_tables({"a": df, "b": df}, specs, RUN, base, store)
    assert [(r.rows, r.new_last_id) for r in second] == [(3, 4), (2, 4)]
    assert export.read_export(spark, second[0].location).count() == 3


def test_a_pending_day_is_settled_before_the_next(spark):
    day1 = spark.createDataFrame([(k,) for k in range(1, 6)], "id bigint")
    day2 = spark.createDataFrame([(k,) for k in range(1, 10)], "id bigint")
    store, base = _store(spark, []), _dir()
    run = lambda df, at, **more: export.export_increment_rerunnable(df, "t", "id", at, base, store, **more)
    run(day1, RUN, stop_before_commit=True)
    _, rows = run(day2, RUN + timedelta(days=1))
    assert sorted(r.id for r in rows.collect()) == [6, 7, 8, 9] and store.last_id("t") == 9
    _, rows = run(day2, RUN)
    assert sorted(r.id for r in rows.collect()) == [1, 2, 3, 4, 5] and store.last_id("t") == 9


def test_wide_text_is_no_range_key(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, memo string")
    ordered = ex.in_file_order(df, ex.TableSpec("t", key="id"))
    plan = ordered._sc._jvm.PythonSQLUtils.explainString(ordered._jdf.queryExecution(), "simple")
    (exchange,) = [line for line in plan.split("\n") if "rangepartitioning" in line]
    assert "rangepartitioning(id#" in exchange and not re.search(r"memo#\d+ ASC", exchange)


def test_one_shuffle_sorts_rows_and_drops_copies(spark):
    df = spark.createDataFrame([(k % 50, f"v{k % 100}") for k in range(400)], "id bigint, v string")
    ordered = ex.in_file_order(ex.key_range(df, "id", 9, 40), ex.TableSpec("t", key="id"))
    rows = [tuple(r) for r in ordered.collect()]
    assert [k for k, _ in rows] == [k for k in range(10, 41) for _ in range(2)]
    assert sorted(rows) == sorted({(k % 50, f"v{k}") for k in range(100) if 9 < k % 50 <= 40})
    plan = ordered._sc._jvm.PythonSQLUtils.explainString(ordered._jdf.queryExecution(), "simple")
    assert len(re.findall("Exchange ", plan.split("Initial Plan")[-1])) == 1


def test_failed_write_leaves_watermark(spark):
    df = spark.createDataFrame([(5, "x")], "id bigint, v string")
    store = _store(spark, [("t", 1)])
    blocker = tempfile.mktemp()
    with open(blocker, "w") as fh:  # a file where the export folder must go
        fh.write("x")
    with pytest.raises(Exception):
        export.export_table(df, ex.TableSpec("t", key="id"), RUN, blocker, store)
    assert store.last_id("t") == 1


def test_upsert_replaces_not_max(spark):
    store = _store(spark, [("t", 10), ("u", None)])
    store.set_last_id("t", 3)
    assert store.last_id("t") == 3 and store.last_id("u") == 0 and store.last_id("missing") == 0


def test_csv_bytes(spark):
    # Made-up rows exercising quoting, empty text, nulls and white space.
    df = spark.createDataFrame([(1, 'say "hi"', "", None, datetime(2026, 1, 2, 3, 4, 5, 6)),
                                (2, "a,b", " x ", "line\nbreak", None)],
                               "id bigint, a string, b string, c string, t timestamp_ntz")
    folder = os.path.join(_dir(), "out")
    from dbcourier.sinks.csv import write_csv

    write_csv(df.coalesce(1), folder)
    text = b"".join(_csv_bytes(folder)).decode("utf-8")
    assert text == ('﻿id,a,b,c,t\n1,"say ""hi""",,,2026-01-02 03:04:05.000006\n'
                    '2,"a,b", x ,"line\nbreak",\n')


def test_rerun_is_safe(spark):
    df = spark.createDataFrame([(k, f"v{k}") for k in range(1, 8)] + [(3, "v3")],
                               "id bigint, v string")
    store = _store(spark, [("t", 2)])
    base = _dir()
    entry, _ = export.export_increment_rerunnable(df, "t", "id", RUN, base, store,
                                                  stop_before_commit=True)
    assert entry["state"] == "pending" and store.last_id("t") == 2
    # Rows landing after the range was fixed do not enter this day's export.
    grown = df.unionByName(spark.createDataFrame([(9, "late")], "id bigint, v string"))
    entry, rows = export.export_increment_rerunnable(grown, "t", "id", RUN, base, store)
    assert store.last_id("t") == 7
    first = sorted(tuple(r) for r in rows.collect())
    entry, rows = export.export_increment_rerunnable(grown, "t", "id", RUN, base, store)
    assert store.last_id("t") == 7
    assert sorted(tuple(r) for r in rows.collect()) == first == [(k, f"v{k}") for k in range(3, 8)]


def test_export_tables_isolates_failures(spark):
    good = spark.createDataFrame([(1, "a")], "id bigint, v string")
    store = _store(spark, [])
    specs = [ex.TableSpec("good", key="id"), ex.TableSpec("bad", year_rule=("nope", "v"))]
    results = export.export_tables({"good": good, "bad": good}, specs, RUN, _dir(), store)
    by = {r.table: r for r in results}
    assert by["good"].rows == 1 and by["good"].new_last_id == 1
    assert by["bad"].rows is None and by["bad"].error
    assert store.last_id("good") == 1


def test_backfill_days_are_disjoint(spark):
    rows = [(1, datetime(2026, 12, 1, 4, 59)), (2, datetime(2026, 12, 1, 5, 0)),
            (3, datetime(2026, 12, 2, 4, 59, 59)), (4, datetime(2026, 12, 2, 5, 0)),
            (5, datetime(2026, 12, 3, 5, 0))]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    got = sorted((r.day, r.id) for r in export.backfill_rows(
        df, "created_at", date(2026, 12, 2), date(2026, 12, 3)).collect())
    assert got == [(date(2026, 12, 2), 2), (date(2026, 12, 2), 3), (date(2026, 12, 3), 4)]
    base = _dir()
    paths = export.export_backfill(df, "t", "created_at", date(2026, 12, 2), date(2026, 12, 3), base)
    assert sorted(paths) == [date(2026, 12, 2), date(2026, 12, 3)]
    assert paths[date(2026, 12, 2)].endswith("2026/12/02/t")


def test_weekly_export_folders(spark):
    df = spark.createDataFrame([(1, datetime(2024, 12, 30, 1)), (2, datetime(2027, 1, 1, 1))],
                               "id bigint, created_at timestamp_ntz")
    base = _dir()
    paths = export.weekly_export(df, base, "sales_contract", "created_at")
    assert sorted(os.listdir(base)) == ["sales_contract_2025_01", "sales_contract_2026_53"]
    assert sorted(paths) == ["2025_01", "2026_53"]
    assert b"".join(_csv_bytes(paths["2025_01"])).startswith("﻿id,created_at\n1,".encode())
    # A rerun replaces the week's export.
    export.weekly_export(df.filter("id = 2").unionByName(df.filter("id = 2")), base,
                         "sales_contract", "created_at")
    assert b"".join(_csv_bytes(paths["2026_53"])).count(b"\n2,") == 2
    assert [r.iso_week for r in export.weekly_rows(df, "created_at").orderBy("id").collect()] == \
        ["2025_01", "2026_53"]


def test_lag(spark):
    control = spark.createDataFrame([("a", 1), ("b", None)], "table_name string, last_id bigint")
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id bigint")
    b = spark.createDataFrame([], "id bigint")
    out = {r.table_name: tuple(r) for r in export.export_lag(control, {"a": (a, "id"), "b": (b, "id")}).collect()}
    assert out == {"a": ("a", 1, 3, 2), "b": ("b", 0, None, 0)}


def test_empty_export_writes_header_only(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, v string").filter(F.lit(False))
    result, _ = export.export_table(df, ex.TableSpec("t", full=True), RUN, _dir())
    assert result.rows == 0
    assert b"".join(_csv_bytes(result.location)).startswith("﻿id,v\n".encode())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_reconcile_finds_every_row_in_the_files(spark, request, folder):
    out = export.export_reconcile_job(spark, request.getfixturevalue(folder)).collect()
    assert {r.table for r in out} == {"sales_contract", "all_types"}
    assert all(r.ok and r.expected_rows == r.file_rows for r in out), out


def test_single_file_csv(spark):
    from dbcourier.sinks.csv import write_csv

    folder = os.path.join(_dir(), "one")
    write_csv(spark.range(0, 100, numPartitions=5).withColumn("v", F.lit("x")), folder, single_file=True)
    files = _csv_bytes(folder)
    assert len(files) == 1 and files[0].count(b"\n") == 101


def test_rerun_with_nothing_new(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    store = _store(spark, [("t", 5)])
    base = _dir()
    entry, rows = export.export_increment_rerunnable(df, "t", "id", RUN, base, store)
    assert entry["high"] is None and rows.count() == 0 and store.last_id("t") == 5
    files = _csv_bytes(export.daily_path(base, "t", RUN))
    assert files and all(f == "﻿id,v\n".encode() for f in files)
    entry, rows = export.export_increment_rerunnable(df, "t", "id", RUN, base, store)
    assert entry["state"] == "committed" and store.last_id("t") == 5


def test_one_backfill_day_reruns_alone(spark):
    rows = [(i, datetime(2026, 12, 1 + i % 3, 6 + i % 10)) for i in range(30)]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    base = _dir()
    paths = export.export_backfill(df, "t", "created_at", date(2026, 12, 2), date(2026, 12, 4), base)
    before = {d: (_csv_bytes(p), sorted(os.path.getmtime(f) for f in glob.glob(f"{p}/part-*")))
              for d, p in paths.items()}
    again = export.export_day(df, "t", "created_at", date(2026, 12, 3), base)
    assert again == paths[date(2026, 12, 3)]
    def data_lines(files):
        return sorted(line for f in files for line in f.split(b"\n")[1:] if line)

    for d, p in paths.items():
        assert data_lines(_csv_bytes(p)) == data_lines(before[d][0])  # same rows
        if d != date(2026, 12, 3):  # other days untouched
            assert sorted(os.path.getmtime(f) for f in glob.glob(f"{p}/part-*")) == before[d][1]
