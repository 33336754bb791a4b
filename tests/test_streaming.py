"""Streams restarted on their checkpoint: rows land in several steps and results match the
batch jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbcourier.functions.cleanse import normalize_nulls
from dbcourier.operators.watermark import ControlStore
from dbcourier.plans import monitoring, workload
from dbcourier.sources.tables import read_stream_table, read_table
from dbcourier.streaming import jobs
from dbcourier.streaming.batch_log import BatchLog


def _land(df, folder, name, parts=1):
    """Land ``df`` in ``folder/<name>.parquet`` as ``parts`` files (appending)."""
    df.repartition(parts).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_many_batches_are_read_from_few_folders(spark):
    schema = T.StructType().add("k", "long").add("n", "long")
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    log = BatchLog(spark, tempfile.mkdtemp(), schema, "k", add_up, fan_in=4)
    for batch in range(45):
        log.merge(before=batch)
        assert len(log.runs()) <= 10 and log.read(before=batch).agg(F.sum("n")).first()[0] == (batch or None)
        for _ in range(1 + batch % 2):  # some batches run twice
            log.write(spark.createDataFrame([(batch % 3, 1)], schema).coalesce(1), batch)
    assert {tuple(r) for r in add_up(log.read()).collect()} == {(0, 15), (1, 15), (2, 15)}
    # A merge that was cut short does not count.
    os.remove(f"{log.folder}/2-0-15/_SUCCESS")
    assert log.read().agg(F.sum("n")).first()[0] == 45


def test_sparse_keys_make_no_more_folders(spark):
    land, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    df = spark.range(500).select((F.col("id") * 2 ** 53 + 1).alias("id"), F.lit("v").alias("v"))
    _land(df, land, "sales")
    _land(df, land, "sales")
    assert _export(spark, land, run, ControlStore(spark, f"{run}/state")).count() == 500
    assert len(os.listdir(f"{run}/cp/exported_rows")) == 2


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _export(spark, land, run, store):
    jobs.stream_export(read_stream_table(spark, land, "sales", 1), "sales", "id", f"{run}/out",
                       f"{run}/cp", store)
    return spark.read.parquet(f"{run}/out").drop("batch")


def test_stream_export_resumes_without_repeats(spark, sf0001):
    src = read_table(spark, sf0001, "sales_contract")
    land, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    store = ControlStore(spark, f"{run}/state")
    store.set_last_id("sales", 20)
    _land(src.filter(F.col("id") % 2 == 0), land, "sales", 2)
    _export(spark, land, run, store)
    after_first = store.last_id("sales")
    # The second landing repeats some rows of the first.
    _land(src.filter((F.col("id") % 2 == 1) | (F.col("id") % 10 == 0)), land, "sales", 2)
    got = _export(spark, land, run, store)
    assert _rows(got) == _rows(normalize_nulls(src.filter(F.col("id") > 20).distinct()))
    assert after_first <= store.last_id("sales") == src.agg(F.max("id")).collect()[0][0]


def test_rows_that_differ_in_which_column_is_null_are_both_exported(spark):
    land, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = [(1, "x", None), (1, None, "x")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    _land(df, land, "sales")
    _land(df, land, "sales")
    got = _export(spark, land, run, ControlStore(spark, f"{run}/state"))
    assert _rows(got) == sorted(rows, key=repr)


def test_server_histories_landed_one_after_the_other_lose_no_sample(spark):
    """Two servers with 60 days of scrapes each, and a restart between their landings."""
    land, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    days = [datetime(2026, 1, 1) + timedelta(days=d) for d in range(60)]
    for server in ("b", "a"):
        _land(spark.createDataFrame([(server, t) for t in days], "server string, scraped_at timestamp_ntz"),
              land, "global_status")
        waits = [(i if server == "a" else 1000 + i, server, t) for i, t in enumerate(days[::3])]
        _land(spark.createDataFrame(waits, "wait_id bigint, server string, scraped_at timestamp_ntz"),
              land, "lock_waits")
        waits, status = (read_stream_table(spark, land, t) for t in ("lock_waits", "global_status"))
        scrapes = jobs.scrapes_of(waits, status)
        jobs.stream_counts(scrapes, jobs.count_scrapes, "scraped_at", f"{run}/gauge", f"{run}/cp1")
        jobs.stream_counts(waits, jobs.count_windows, "window_end", f"{run}/windows", f"{run}/cp2")
    samples = jobs.lock_wait_samples(spark, f"{run}/gauge", jobs.count_scrapes(scrapes).schema).collect()
    assert sorted((r.server, r.scraped_at, r.value) for r in samples) == \
        [(s, t, int(i % 3 == 0)) for s in ("a", "b") for i, t in enumerate(days)]
    windows = jobs.lock_wait_windows(spark, f"{run}/windows", jobs.count_windows(waits).schema).collect()
    assert len(windows) == 40 and all(r.waits == 1 for r in windows)


def test_each_window_is_emitted_once_when_complete(spark, sf0001):
    waits = read_table(spark, sf0001, "lock_waits")
    land, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    cut = waits.agg(F.percentile_approx("scraped_at", 0.5)).collect()[0][0]
    for part in (F.col("scraped_at") < F.lit(cut), F.col("scraped_at") >= F.lit(cut)):
        _land(waits.filter(part), land, "lock_waits")
        stream = read_stream_table(spark, land, "lock_waits", 1)
        jobs.stream_counts(stream, jobs.count_windows, "window_end", f"{run}/out", f"{run}/cp")
    want = {(r.server, r.window_start): r.n for r in jobs.count_windows(waits).collect()}
    complete = spark.read.parquet(f"{run}/out/complete").collect()
    emitted = {(r.server, r.window_start): r.n for r in complete}
    assert 0 < len(complete) == len(emitted) < len(want)
    assert all(want[k] == n for k, n in emitted.items())
    total = jobs.lock_wait_windows(spark, f"{run}/out", jobs.count_windows(stream).schema)
    assert {(r.server, r.window_start): r.waits for r in total.collect()} == want


def test_gauge_matches_the_batch_report(spark, sf0001):
    got = jobs.stream_lock_wait_gauge_job(spark, sf0001)
    assert _rows(got) == _rows(monitoring.lock_wait_gauge_job(spark, sf0001))


def test_stream_digest_summary_counts_latest_copies_across_restarts(spark, odd):
    statements = read_table(spark, odd, "statements")
    land, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    cut = statements.agg(F.percentile_approx("captured_at", 0.5)).collect()[0][0]
    for part in (F.col("captured_at") >= F.lit(cut), F.col("captured_at") < F.lit(cut)):
        # Later captures land first, so older copies arrive late and must not win.
        _land(statements.filter(part), land, "statements", 2)
        stream = read_stream_table(spark, land, "statements", 1)
        jobs.stream_digest_summary(stream, f"{run}/events", f"{run}/cp")
    got = jobs.digest_summary(spark, f"{run}/events", jobs.latest_copies(stream).schema)
    assert _rows(got) == _rows(workload.summarize_digests(statements))
