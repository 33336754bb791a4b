"""Hand-made rows with expected values for rules of the reports and the streaming export."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from dbcourier.operators.watermark import ControlStore
from dbcourier.plans import migrate, monitoring, storage_health, workload
from dbcourier.session import new_run_dir
from dbcourier.streaming.jobs import stream_export

MIB = 1024 * 1024
DAY = datetime(2026, 12, 1)


def test_verdict_changes_compare_with_the_previous_measurement(spark):
    sizes = [(0, 40, 4), (1, 40, 4), (3, 39, 4), (4, 20, 4), (5, 1280, 128), (5, 1280, 128)]
    df = spark.createDataFrame(
        [("s1", DAY + timedelta(d), "app", "t", "BASE TABLE", size * MIB, 0, free * MIB) for d, size, free in sizes],
        "server string, measured_at timestamp_ntz, table_schema string, table_name string, table_type string, "
        "data_length bigint, index_length bigint, data_free bigint")
    got = [(r.measured_at.day, r.prev_measured_at.day, r.prev_verdict, r.verdict)
           for r in storage_health.verdict_changes(df).orderBy("measured_at").collect()]
    assert got == [(4, 2, "monitor", "keep"), (5, 4, "keep", "hold"), (6, 5, "hold", "optimize_now")]


def test_replication_lag_keeps_unknown_values(spark):
    lags = [(0, 5), (0, 5), (20, 9), (40, None), (50, 3), (60, 1)]
    df = spark.createDataFrame(
        [("b", DAY + timedelta(hours=h), "a", lag, "Yes", "Yes") for h, lag in reversed(lags)],
        "server string, scraped_at timestamp_ntz, source_server string, seconds_behind_source bigint, "
        "io_state string, sql_state string")
    rows = monitoring.replication_lag(df).orderBy("scraped_at").collect()
    assert [(r.seconds_behind, r.change_seconds) for r in rows] == [(5, None), (9, 4), (None, None), (3, None), (1, -2)]
    assert [r.prev_scraped_at for r in rows] == [None, *[r.scraped_at for r in rows[:-1]]]


def test_a_week_without_time_is_no_regression(spark):
    # Cumulative totals: 20 calls each week; the first digest took no time until its last week.
    rows = [("s", DAY + timedelta(7 * w), "app", d, "q", 20 * w, Decimal(total), Decimal(0), 0, DAY, DAY)
            for d, totals in (("idle", [0, 0, 0, 50]), ("busy", [0, 10, 20, 50])) for w, total in enumerate(totals)]
    df = spark.createDataFrame(
        rows, "server string, scraped_at timestamp_ntz, schema_name string, digest string, digest_text string, "
        "count_star bigint, sum_timer_wait decimal(26,0), avg_timer_wait decimal(26,0), sum_rows_examined bigint, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz")
    assert {r.digest for r in workload.digest_regressions(df).collect()} == {"busy"}


def test_reconciling_an_empty_schema_gives_no_rows(spark, sf0001):
    catalog = spark.read.parquet(f"{sf0001}/catalog_columns.parquet")
    assert migrate.reconcile(catalog, lambda table: None, "no_such_schema").count() == 0


def test_stream_export_tells_null_columns_apart(spark):
    base = new_run_dir(spark, "nulls")
    rows = [(1, "x", None), (1, None, "x"), (1, "x", None)]
    spark.createDataFrame(rows, "id long, a string, b string").write.parquet(f"{base}/in")
    stream = spark.readStream.schema("id long, a string, b string").parquet(f"{base}/in")
    stream_export(stream, "t", "id", f"{base}/out", f"{base}/checkpoint", ControlStore(spark, f"{base}/state"))
    got = spark.read.parquet(f"{base}/out").select("id", "a", "b").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted({repr(r) for r in rows})
