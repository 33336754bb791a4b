"""Collated duplicates, merged exports, the cleansing audit, weekly datasets and outages."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dbcourier.operators import extract as ex
from dbcourier.operators.watermark import VersionedTable
from dbcourier.plans import export, monitoring, workload

T0 = datetime(2026, 3, 1)


def test_collated_duplicates_ignore_case_and_trailing_spaces(spark):
    rows = [(1, "Ab "), (1, "aB"), (1, " ab"), (1, "ab\t"), (1, None), (1, None), (2, "ab"), (1, "")]
    df = spark.createDataFrame(rows, "id bigint, s string")
    got = ex.extract(df, ex.TableSpec("t", full=True, collated=True)).collect()
    folded = sorted((r.id, r.s.lower().rstrip(" ")) for r in got if r.s is not None)
    assert folded == [(1, ""), (1, " ab"), (1, "ab"), (1, "ab\t"), (2, "ab")]
    assert sum(r.s is None for r in got) == 1


def test_merge_keeps_the_newest_row_of_each_key(spark):
    schema = "id bigint, created timestamp_ntz, updated timestamp_ntz, v string"
    day = timedelta(days=1)
    rows = [(1, T0, None, "first"), (1, T0, T0 + day, "second"), (2, T0 + 3 * day, None, "by creation"),
            (2, T0, T0 + day, "older"), (3, T0, None, " NULL "), (3, T0, None, "b"), (3, T0, None, "a"),
            (-1, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    state = VersionedTable(spark, tempfile.mkdtemp(), df.schema)
    first = export.merge_exports(state, df.limit(3), "id", "updated", "created")
    assert first.count() == 2
    for _ in range(2):
        merged = export.merge_exports(state, df, "id", "updated", "created")
        assert {r.id: r.v for r in merged.collect()} == {1: "second", 2: "by creation", 3: "b", -1: None}
        assert merged.columns == df.columns


def test_cleanse_audit_counts_distinct_rows(spark):
    rows = [(1, " NaN "), (1, " NaN "), (2, "nan"), (3, "00000000"), (4, "kept"), (5, ""), (6, None)]
    out = export.cleanse_audit({"t": spark.createDataFrame(rows, "id bigint, s string")}).collect()
    assert sorted(tuple(r) for r in out) == [("t", "s", v, 1, 0.2) for v in ("00000000", "NaN", "nan")]


def test_weekly_datasets_report_what_was_written(spark):
    good = spark.createDataFrame([(1, datetime(2024, 12, 30)), (1, datetime(2024, 12, 30)),
                                  (2, datetime(2027, 1, 1))], "id bigint, t timestamp_ntz")
    bad = good.withColumn("id", F.raise_error(F.lit("the source is gone")).cast("bigint"))
    written, failed = export.weekly_datasets({"bad": (bad, "t"), "good": (good, "t")}, tempfile.mkdtemp())
    assert written == [("good", "2025_01", "good_2025_01", 2), ("good", "2026_53", "good_2026_53", 1)]
    assert list(failed) == ["bad"]


def test_outages_end_at_the_next_running_scrape(spark):
    states = ["Yes", "No", None, "YES", "No", "yes", "Connecting", "No"]
    rows = [("s", "m", T0 + timedelta(hours=9 * i), state, "Yes", 10 * i) for i, state in enumerate(states)]
    df = spark.createDataFrame(rows + rows[:2], "server string, source_server string, scraped_at timestamp_ntz, "
                               "io_state string, sql_state string, seconds_behind_source bigint")
    at = [r[2] for r in rows]
    got = sorted(tuple(r)[2:] for r in monitoring.replication_outages(df).collect())
    assert got == [(at[1], 2, at[3], 30), (at[4], 1, at[5], 50), (at[6], 2, None, None)]


def test_period_report_skips_older_snapshots(spark, sf0001):
    snapshots = spark.read.parquet(f"{sf0001}/digest_snapshots.parquet")
    times = [r[0] for r in snapshots.select("scraped_at").distinct().orderBy("scraped_at").collect()]
    start = times[len(times) // 2]
    end = times[-1] + timedelta(days=1)
    out = workload.digest_increments(snapshots, start, end)
    plan = out._sc._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
    scans = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert all("LessThan(scraped_at" in line for line in scans if "GreaterThanOrEqual" in line)
    assert sum("GreaterThanOrEqual(scraped_at" in line for line in scans) >= 2, scans
    want = workload.digest_increments(snapshots).filter(
        (F.col("scraped_at") >= F.lit(start)) & (F.col("scraped_at") < F.lit(end)))
    assert sorted(map(repr, out.collect())) == sorted(map(repr, want.collect()))
