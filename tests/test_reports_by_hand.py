"""Reports and gauges on small made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from dbcourier.operators import metrics, watermark
from dbcourier.plans import export, monitoring, storage_health, workload

T0 = datetime(2026, 12, 1)
MIB = 1024 * 1024
PICOS = 10 ** 12
STATS = ("server string, measured_at timestamp_ntz, table_schema string, table_name string, table_type string, engine string, "
         "table_rows long, data_length long, index_length long, data_free long")
STATUS = "server string, scraped_at timestamp_ntz, variable_name string, variable_value string"
THREADS = ("server string, captured_at timestamp_ntz, thread_id long, processlist_id long, processlist_user string, "
           "processlist_time long")
STATEMENTS = ("server string, captured_at timestamp_ntz, thread_id long, event_id long, end_event_id long, "
              "timer_wait decimal(20,0), sql_text string, digest string, digest_text string, rows_examined long")


def at(hours):
    return T0 + timedelta(hours=hours)


def table(name, data, index, free, when=T0, schema="app", kind="BASE TABLE", engine="InnoDB"):
    size = lambda mib: None if mib is None else round(mib * MIB)
    return ("s", when, schema, name, kind, engine, 1, size(data), size(index), size(free))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_only_large_fragmented_innodb_tables_are_candidates(spark):
    wanted = [table("exact", 200, 56, 32), table("big`name", 3000, 0, 600)]
    others = [table("small", 255, 0, 200), table("dense", 300, 0, 31), table("share", 3000, 0, 299), table("aria", 3000, 0, 600, engine="Aria"),
              table("other", 3000, 0, 600, schema="x"), table("view", 3000, 0, 600, kind="VIEW"), table("old", 3000, 0, 600, when=at(-1))]
    got = rows(storage_health.optimize_candidates(spark.createDataFrame(wanted + wanted[:1] + others, STATS)))
    assert got == [("s", "big`name", Decimal("3000.00"), Decimal("600.00"), Decimal("20.00"), "OPTIMIZE TABLE `app`.`big``name`;"),
                   ("s", "exact", Decimal("256.00"), Decimal("32.00"), Decimal("12.50"), "OPTIMIZE TABLE `app`.`exact`;")]


def test_log_tables_of_any_type_are_listed_by_free_space(spark):
    stats = [table("audit_h", 10, 0, 1), table("LOGIN", 3, 1, 2), table("orders", 9, 9, 9), table("v_history", None, None, None, kind="VIEW"),
             table("user_session", 4, 0, 1), table("log", 1, 1, 1, schema="x"), table("syslog", 1, 1, 1, when=at(-1))]
    got = rows(storage_health.churn_tables(spark.createDataFrame(stats, STATS)))
    assert [(r[1], r[2] and float(r[2]), r[4] and float(r[4])) for r in got] == [
        ("LOGIN", 4.0, 50.0), ("user_session", 4.0, 25.0), ("audit_h", 10.0, 10.0), ("v_history", None, None)]


def test_trend_compares_with_the_previous_measurement_of_the_table(spark):
    stats = [table("t", 1, 1, 1), table("t", 5, 1, 0.5, when=at(48)), table("t", 5, 1, 0.5, when=at(48)), table("t", 3, 1, None, when=at(72)),
             table("u", 2, 0, 0, when=at(48)), table("v", 2, 0, 0, kind="VIEW")]
    got = {(r[1], r[2]): tuple(None if v is None else float(v) for v in r[4:]) + (r[3],)
           for r in rows(storage_health.fragmentation_trend(spark.createDataFrame(stats, STATS)))}
    assert got == {("t", T0): (2, 1, None, None, None), ("t", at(48)): (6, 0.5, 4, -0.5, T0),
                   ("t", at(72)): (4, None, -2, None, at(48)), ("u", at(48)): (2, 0, None, None, None)}


def test_status_variable_is_read_as_a_number_in_any_case(spark):
    status = [("s", T0, "Slow_queries", "12"), ("s", T0, "SLOW_QUERIES", "9"), ("s", at(1), "slow_queries", "OFF"),
              ("s", at(2), "Slow_queries_x", "1"), ("t", T0, "Slow_queries", " 7 ")]
    out = metrics.status_metric(spark.createDataFrame(status, STATUS), "Slow_queries", "slow")
    assert sorted(rows(out)) == [("s", T0, "slow", 9), ("s", at(1), "slow", None), ("t", T0, "slow", 7)]


def test_every_value_column_becomes_a_gauge_row(spark):
    df = spark.createDataFrame([("s", 3, Decimal("1.50")), ("t", None, Decimal(0))], "server string, n long, mb decimal(9,2)")
    assert sorted(rows(metrics.to_metrics(df, ["server"], {"n": "tables", "mb": "size"})), key=lambda r: r[:2]) == [
        ("s", "size", 1.5), ("s", "tables", 3.0), ("t", "size", 0.0), ("t", "tables", None)]


def test_spikes_exceed_three_times_the_recent_mean(spark):
    values = [9, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 6, 4, 7]  # the first 9 is out of reach of the 6, twelve scrapes on
    gauge = spark.createDataFrame([("s", at(20 * i), v) for i, v in enumerate(values)] + [("t", T0, 50), ("u", T0, 1), ("u", at(1), 4)],
                                  "server string, scraped_at timestamp_ntz, value long")
    # 7 after (10 x 2 + 6 + 4) / 12 = 2.5 is no spike; the first scrape of a server never is, nor is a 4.
    assert rows(monitoring.spikes(gauge)) == [("s", at(20 * 13), 6, 2.0)]


def statement(thread, event, end, time, digest="d", when=T0, examined=1, sql="q"):
    return ("s", when, thread, event, end, None if time is None else Decimal(time), sql, digest, f"text {digest}", examined)


def threads(spark):
    return spark.createDataFrame([("s", T0, 1, 11, "a", 5), ("s", T0, 2, 12, "b", 60), ("s", at(1), 3, 13, "c", 1), ("s", T0, 4, None, None, None)], THREADS)


def test_running_statements_list_the_oldest_session_first(spark):
    log = [statement(1, 7, None, PICOS // 2, sql="x" * 501), statement(1, 7, None, PICOS // 2, sql="x" * 501), statement(2, 8, None, None),
           statement(1, 6, 6, PICOS), statement(3, 1, None, PICOS), statement(4, 1, None, 1_500_000)]
    got = rows(workload.running_statements(spark.createDataFrame(log, STATEMENTS), threads(spark)))
    assert got == [("s", T0, 2, 8, 12, "b", 60, None, "q"), ("s", T0, 1, 7, 11, "a", 5, Decimal("0.500000"), "x" * 500),
                   ("s", T0, 4, 1, None, None, None, Decimal("0.000002"), "q")]


def test_current_waits_leave_out_ended_ones_and_unknown_sessions(spark):
    waits = [("s", T0, 1, 1, None, "io", "app", "t", Decimal(PICOS)), ("s", T0, 2, 1, None, "lock", None, None, Decimal(3 * PICOS)),
             ("s", T0, 2, 2, 5, "io", None, None, Decimal(PICOS)), ("s", T0, 9, 1, None, "io", None, None, None), ("s", T0, 4, 3, None, "idle", None, None, None)]
    df = spark.createDataFrame(waits, "server string, captured_at timestamp_ntz, thread_id long, event_id long, end_event_id long, "
                                      "event_name string, object_schema string, object_name string, timer_wait decimal(20,0)")
    assert [(r[2], r[4], r[6], r[9] and float(r[9])) for r in rows(workload.current_waits(df, threads(spark)))] == [
        (2, 12, "lock", 3.0), (1, 11, "io", 1.0), (4, None, "idle", None)]


def test_recent_statements_keep_the_newest_of_each_thread_and_capture(spark):
    log = [statement(1, i, i, i) for i in range(15)] + [statement(1, 14, 14, 14), statement(2, 3, None, 1), statement(1, 2, 2, 2, when=at(1))]
    got = {r[:3]: [] for r in rows(workload.recent_statements(spark.createDataFrame(log, STATEMENTS)))}
    for r in sorted(rows(workload.recent_statements(spark.createDataFrame(log, STATEMENTS))), key=lambda r: r[4]):
        got[r[:3]].append(r[3])
    assert got == {("s", T0, 1): list(range(14, 4, -1)), ("s", T0, 2): [3], ("s", at(1), 1): [2]}


def test_digest_summary_counts_the_latest_copy_of_completed_events(spark):
    log = [statement(1, 1, None, 5 * PICOS), statement(1, 1, 1, 2 * PICOS, when=at(1), examined=4), statement(1, 1, 1, 3 * PICOS, when=at(2), examined=6),
           statement(2, 1, 1, PICOS // 2000), statement(2, 2, None, PICOS), statement(3, 1, 1, PICOS, digest=None, examined=None)]
    got = {r.digest: (r.calls, r.total_sec, r.avg_sec, r.sum_rows_examined)
           for r in workload.summarize_digests(spark.createDataFrame(log, STATEMENTS)).collect()}
    assert got == {"d": (2, Decimal("3.001"), Decimal("1.500250"), 7), None: (1, Decimal("1.000"), Decimal("1.000000"), None)}


def test_watermarks_advance_to_the_largest_number_and_are_replaced(spark):
    control = spark.createDataFrame([("a", 5), ("b", None), ("kept", 3)], "table_name string, last_id long")
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    advanced = export.watermark_advance(control, {"a": (keys(1, 9, 7), "id"), "b": (keys(-4, 0), "id"), "new": (keys(2), "id")})
    assert sorted(rows(advanced)) == [("a", 5, 9), ("b", 0, 0), ("new", 0, 2)]
    updates = spark.createDataFrame([("a", 2), ("b", 4), ("new", 1)], "table_name string, last_id long")
    assert sorted(rows(watermark.upsert_watermarks(control, updates))) == [("a", 2), ("b", 4), ("kept", 3), ("new", 1)]
