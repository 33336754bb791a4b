"""Diagnostics and gauges on small hand-made captures."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from dbcourier.plans import monitoring, workload

T0, T1, T2 = datetime(2026, 12, 1, 0, 0), datetime(2026, 12, 1, 6, 0), datetime(2026, 12, 1, 12, 0)
SNAP = ("server string, scraped_at timestamp_ntz, schema_name string, digest string, "
        "digest_text string, count_star bigint, sum_timer_wait decimal(26,0), "
        "avg_timer_wait decimal(26,0), sum_rows_examined bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz")


def _snap(server, at, digest, count, time, rows=0, schema="app"):
    return (server, at, schema, digest, f"text {digest}", count, Decimal(time),
            Decimal(time // max(count, 1)), rows, T0, at)


def test_digest_increments_handle_resets_new_and_null_digests(spark):
    df = spark.createDataFrame([
        _snap("s", T0, "a", 10, 1000, 5), _snap("s", T0, None, 3, 30),
        _snap("s", T1, "a", 15, 1600, 9), _snap("s", T1, None, 4, 45), _snap("s", T1, "b", 2, 20),
        _snap("s", T2, "a", 1, 100, 1),  # the counters were reset
    ], SNAP)
    got = {(r.scraped_at, r.digest): (r.prev_scraped_at, r.calls, r.sum_timer_wait, r.sum_rows_examined)
           for r in workload.digest_increments(df).collect()}
    assert got == {(T1, "a"): (T0, 5, Decimal(600), 4), (T1, None): (T0, 1, Decimal(15), 0),
                   (T1, "b"): (T0, 2, Decimal(20), 0), (T2, "a"): (T1, 1, Decimal(100), 1)}


def test_top_digests_ties_go_to_the_smaller_digest_null_first(spark):
    df = spark.createDataFrame([_snap("s", T1, d, 1, 500) for d in ("b", None, "a")]
                               + [_snap("s", T0, "z", 1, 9999)], SNAP)
    got = [(r["rank"], r.digest) for r in workload.top_digests(df, k=2).orderBy("rank").collect()]
    assert got == [(1, None), (2, "a")]


def test_gauge_reads_zero_without_waits(spark):
    status = spark.createDataFrame([("s", T0, "Uptime", "1"), ("s", T1, "Uptime", "2"),
                                    ("s", T1, "Uptime", "2")],
                                   "server string, scraped_at timestamp_ntz, variable_name string, "
                                   "variable_value string")
    waits = spark.createDataFrame([(1, "s", T1, 7, 8, "t", "X", T0), (2, "s", T2, 7, 8, "t", "X", T1)],
                                  "wait_id bigint, server string, scraped_at timestamp_ntz, "
                                  "requesting_thread_id bigint, blocking_thread_id bigint, "
                                  "lock_table string, lock_mode string, wait_started timestamp_ntz")
    got = {r.scraped_at: r.value for r in monitoring.lock_wait_gauge(waits, status).collect()}
    assert got == {T0: 0, T1: 1, T2: 1}


def test_counter_deltas_survive_restarts_and_skip_text(spark):
    rows = [("s", T0, "Slow_queries", "10"), ("s", T1, "SLOW_QUERIES", " 14 "),
            ("s", T2, "Slow_queries", "3"), ("s", datetime(2026, 12, 2), "Slow_queries", "OFF"),
            ("s", datetime(2026, 12, 3), "Slow_queries", "5")]
    status = spark.createDataFrame(rows, "server string, scraped_at timestamp_ntz, "
                                         "variable_name string, variable_value string")
    got = [(r.scraped_at, r.variable_name, r.delta, r.seconds)
           for r in monitoring.counter_deltas(status).orderBy("scraped_at").collect()]
    assert got == [(T1, "Slow_queries", 4, 21600), (T2, "Slow_queries", 3, 21600),
                   (datetime(2026, 12, 3), "Slow_queries", 2, 129600)]


def _threads(spark, rows):
    return spark.createDataFrame(
        [("s", at, tid, "thread", "FOREGROUND", tid + 100, user, "h", "app", "Query", age, "x")
         for at, tid, user, age in rows],
        "server string, captured_at timestamp_ntz, thread_id bigint, name string, type string, "
        "processlist_id bigint, processlist_user string, processlist_host string, "
        "processlist_db string, processlist_command string, processlist_time bigint, "
        "processlist_state string")


LOCKS = ("server string, captured_at timestamp_ntz, object_type string, object_schema string, "
         "object_name string, lock_type string, lock_duration string, lock_status string, "
         "owner_thread_id bigint, owner_event_id bigint")


def test_lock_owners_keep_ownerless_locks(spark):
    locks = spark.createDataFrame([("s", T0, "TABLE", "app", "t", "SHARED_READ", "TRANSACTION", "GRANTED", 1, 1),
                                   ("s", T0, "TABLE", "app", "t", "EXCLUSIVE", "TRANSACTION", "PENDING", 9, 1)],
                                  LOCKS)
    got = {(r.owner_thread_id, r.processlist_user) for r in
           workload.lock_owners(locks, _threads(spark, [(T0, 1, "app_rw", 5)])).collect()}
    assert got == {(1, "app_rw"), (9, None)}


def test_pending_locks_group_null_objects_and_count_holders(spark):
    locks = spark.createDataFrame([
        ("s", T0, "GLOBAL", None, None, "SHARED", "STATEMENT", "GRANTED", 1, 1),
        ("s", T0, "GLOBAL", None, None, "SHARED", "STATEMENT", "GRANTED", 1, 1),
        ("s", T0, "GLOBAL", None, None, "SHARED", "STATEMENT", "GRANTED", 2, 1),
        ("s", T0, "GLOBAL", None, None, "EXCLUSIVE", "STATEMENT", "PENDING", 3, 1),
        ("s", T0, "TABLE", "app", "u", "SHARED", "TRANSACTION", "GRANTED", 1, 1),
    ], LOCKS)
    threads = _threads(spark, [(T0, 1, "a", 40), (T0, 3, "c", 2)])
    got = [tuple(r) for r in workload.pending_metadata_locks(locks, threads).collect()]
    assert got == [("s", T0, "GLOBAL", None, None, 1, 3, 2, 40)]


def test_incident_triage_collects_the_five_steps_of_one_capture(spark, sf001):
    from dbcourier.sources.tables import read_table

    t = {n: read_table(spark, sf001, n) for n in
         ("statements", "threads", "wait_events", "metadata_locks", "digest_snapshots")}
    server, at = workload.busiest_capture(t["statements"])
    report = workload.incident_triage(t["statements"], t["threads"], t["wait_events"],
                                      t["metadata_locks"], t["digest_snapshots"], server, at)
    counts = {r.step: r["count"] for r in report.groupBy("step").count().collect()}

    def at_capture(df):
        return df.filter((df.server == server) & (df.captured_at == at)).count()

    assert counts.get(1, 0) == at_capture(workload.running_statements(t["statements"], t["threads"])) > 0
    assert counts.get(2, 0) == at_capture(workload.current_waits(t["wait_events"], t["threads"]))
    assert counts.get(3, 0) == at_capture(workload.lock_owners(t["metadata_locks"], t["threads"]))
    assert counts.get(4, 0) == at_capture(workload.recent_statements(t["statements"]))
    assert 0 < counts.get(5, 0) <= 20
    assert report.filter(report.server != server).count() == 0


def test_slow_query_alerts_need_consecutive_fast_increments(spark):
    # Made-up counter readings one minute apart: increments 5, 5, 0, 5, 5, 5 slow queries.
    readings = [0, 5, 10, 10, 15, 20, 25]
    rows = [("s", datetime(2026, 12, 1, 0, i), "Slow_queries", str(v)) for i, v in enumerate(readings)]
    status = spark.createDataFrame(rows, "server string, scraped_at timestamp_ntz, "
                                         "variable_name string, variable_value string")
    got = [r.scraped_at.minute for r in
           monitoring.slow_query_alerts(status, per_minute=1.0, consecutive=3).orderBy("scraped_at").collect()]
    assert got == [6]
