"""Verdict boundaries, log-like names, and the physical plans of the reports."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dbcourier.plans import export, monitoring, storage_health, workload

MIB = 1024 * 1024


def _stats(spark, rows):
    return spark.createDataFrame(
        [("s1", datetime(2026, 12, 1), "app", name, "BASE TABLE", "InnoDB", 0, size, 0, free)
         for name, size, free in rows],
        "server string, measured_at timestamp_ntz, table_schema string, table_name string, "
        "table_type string, engine string, table_rows bigint, data_length bigint, "
        "index_length bigint, data_free bigint")


def test_verdict_boundaries(spark):
    cases = [("a", 1280, 128, "optimize_now"), ("b", 1280, 127, "keep"), ("c", 320, 32, "review"),
             ("d", 40, 4, "monitor"), ("e", 20, 4, "hold"), ("f", 21, 4, "keep"), ("g", 0, 4, "keep"),
             ("h", 1024, 128, "optimize_now"), ("i", 256, 32, "review")]
    df = _stats(spark, [(n, s * MIB, f * MIB) for n, s, f, _ in cases])
    got = {r.table_name: r.verdict for r in storage_health.classify(df).collect()}
    assert got == {n: v for n, _, _, v in cases}


def test_null_size_is_keep_and_summary_adds_up(spark):
    df = _stats(spark, [("a", None, 5 * MIB), ("b", 2048 * MIB, 300 * MIB), ("c", 10 * MIB, 0)])
    s = storage_health.fragmentation_summary(storage_health.classify(df)).collect()[0]
    assert s.tables == 3 and s.keep == 2 and s.optimize_now == 1
    assert s.optimize_now + s.review + s.monitor + s.hold + s.keep == s.tables


def test_log_like_names(spark):
    df = spark.createDataFrame([(n,) for n in ["a_h", "catalog", "user_session", "auth", "LOGIN", "x_H"]],
                               "n string")
    assert [r[0] for r in df.select(storage_health.log_like(F.col("n"))).collect()] == \
        [True, True, True, False, True, True]


def test_latest_measurement_per_server(spark):
    rows = [("s1", datetime(2026, 12, 1), "t", 1), ("s1", datetime(2026, 12, 8), "t", 2),
            ("s2", datetime(2026, 12, 1), "t", 3), ("s2", datetime(2026, 12, 1), "t", 3)]
    df = spark.createDataFrame(
        [(s, m, "app", n, "BASE TABLE", "InnoDB", 0, MIB * v, 0, 0) for s, m, n, v in rows],
        "server string, measured_at timestamp_ntz, table_schema string, table_name string, "
        "table_type string, engine string, table_rows bigint, data_length bigint, "
        "index_length bigint, data_free bigint")
    got = sorted((r.server, float(r.total_mb)) for r in storage_health.fragmentation(df).collect())
    assert got == [("s1", 2.0), ("s2", 3.0)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [storage_health.frag_report_job, storage_health.frag_candidates_job,
                                 workload.running_statements_job, workload.digest_summary_job,
                                 monitoring.lock_wait_gauge_job, monitoring.status_counter_deltas_job,
                                 export.export_lag_job, workload.top_digests_period_job])
def test_batch_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_filters_reach_the_scan(spark, sf0001):
    df = storage_health.frag_candidates_job(spark, sf0001)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("EqualTo(table_schema,app)" in p and "EqualTo(table_type,BASE TABLE)" in p
               and "EqualTo(engine,InnoDB)" in p for p in pushed), pushed


def test_top_k_is_limited_map_side(spark, sf0001):
    plan = _plan(workload.top_digests_job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_gauge_is_one_aggregate_over_scrapes_and_waits(spark, sf0001):
    plan = _plan(monitoring.lock_wait_gauge_job(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_trend_shuffles_once(spark, sf0001):
    plan = _plan(storage_health.frag_trend_job(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_series_positions_span_buckets(spark):
    from dbcourier.operators.series import preceding_stats, previous_row, series_positions

    rows = [("a", datetime(2026, 12, d, h), d * 100 + h) for d in (1, 2, 5) for h in (0, 7, 23)]
    rows += [("b", datetime(2026, 12, 3, 1), 1)]
    df = spark.createDataFrame(rows, "s string, ts timestamp_ntz, v long")
    pos = series_positions(df, ["s"], "ts")
    assert sorted((r.s, r.pos, r.v) for r in pos.collect()) == \
        [("a", i + 1, v) for i, (_, _, v) in enumerate(rows[:-1])] + [("b", 1, 1)]
    prev = {(r.s, r.v): r.prev_v for r in previous_row(pos, ["s"], ["v"]).collect()}
    assert prev[("a", 200)] == 123 and ("b", 1) not in prev
    stats = {(r.s, r.pos): (r.mean, r["count"]) for r in preceding_stats(pos, ["s"], "v", 2).collect()}
    assert stats[("a", 4)] == ((107 + 123) / 2, 2) and stats[("a", 2)] == (100.0, 1)


def test_counter_deltas_join_predecessors_by_position(spark, sf0001):
    """Rows are numbered inside day buckets (checkpointed) and meet their predecessor
    through a join on the position, so no window holds a whole series."""
    plan = _plan(monitoring.status_counter_deltas_job(spark, sf0001))
    assert "pos#" in plan and "Window" not in plan


def test_export_filters_reach_the_scan(spark, sf0001):
    from dbcourier.functions.cleanse import normalize_nulls
    from dbcourier.operators import extract as ex

    src = spark.read.parquet(f"{sf0001}/sales_contract.parquet")
    cases = [(ex.id_increment(src, "id", 10), "GreaterThan(id,10)"),
             (ex.year_snapshot(src, "issue_date", 2026, ex.YYYYMMDD_YEAR_RANGE),
              "LessThan(issue_date,20270101)"),
             (ex.recent_rows(src, "created_at", datetime(2027, 1, 4, 5)),
              "GreaterThanOrEqual(created_at,2027-01-03T05:00)")]
    for df, pushed in cases:
        out = normalize_nulls(df)
        plan = out._sc._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
        assert any(pushed in line for line in plan.split("\n") if "PushedFilters" in line), pushed
