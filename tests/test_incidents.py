"""Incident periods and table load on small made-up captures."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from dbcourier.plans import incidents, workload

T0 = datetime(2026, 12, 1)


def at(hours):
    return T0 + timedelta(hours=hours)


def test_incidents_are_runs_of_troubled_scrapes(spark):
    status = [("s", at(h)) for h in range(60)] + [("calm", T0)]
    waits = [(h * 10 + i, "s", at(h)) for h, n in ((1, 4), (2, 5), (3, 7), (30, 5)) for i in range(n)]
    waits += [(900 + i, "t", at(5)) for i in range(6)]  # a scrape that only this table has
    replicas = [("s", at(4), "Yes", "no"), ("s", at(4), "Yes", "no"), ("s", at(5), "YES", "yes"), ("s", at(31), None, "Yes"),
                ("s", at(59), "Connecting", "Yes")]
    captures = [("s", at(h)) for h in (1, 3, 50)] + [("s", at(3)), ("calm", T0)]
    out = incidents.incident_periods(
        spark.createDataFrame(status, "server string, scraped_at timestamp_ntz"),
        spark.createDataFrame(waits + waits[:3], "wait_id long, server string, scraped_at timestamp_ntz"),
        spark.createDataFrame(replicas, "server string, scraped_at timestamp_ntz, io_state string, sql_state string"),
        spark.createDataFrame(captures, "server string, captured_at timestamp_ntz"))
    assert out.columns == ["server", "started_at", "last_at", "scrapes", "peak_lock_waits", "replica_down", "captured_at"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("s", at(2), at(4), 3, 7, 1, at(1)),  # 1 and 3 are equally near
        ("s", at(30), at(31), 2, 5, 1, at(50)),
        ("s", at(59), at(59), 1, 0, 1, at(50)),
        ("t", at(5), at(5), 1, 6, 0, None)]


def test_tables_are_found_by_clause(spark):
    cases = {
        "SELECT * FROM `App` . `T` JOIN `u` ON `t` . `from` = `u` . `id`": {("app", "t", False), ("cur", "u", False)},
        "update `t` SET `a` = ?": {("cur", "t", True)},
        "DELETE  from`app`.`t` WHERE `x` IN ( SELECT `x` FROM `app` . `t` )": {("app", "t", True)},
        "INSERT INTO `a` SELECT * FROM `b` ON DUPLICATE KEY UPDATE `c` = ?": {("cur", "a", True), ("cur", "b", False)},
        "SELECT `copied from ` , `x` FROM `odd``name` FOR UPDATE": {("cur", "odd`name", False)},
        "SELECT `from` `t`": set(), "TRUNCATE `t`": set(), "": set(), None: set(),
    }
    rows = [(i, text, "Cur") for i, text in enumerate(cases)] + [(99, "SELECT ? FROM `t` , `u`", None)]
    df = spark.createDataFrame(rows, "i long, text string, schema string")
    got = {r.i: r.t or [] for r in df.select("i", workload.tables_used(df.text, df["schema"]).alias("t")).collect()}
    assert [{tuple(t) for t in got[i]} for i in range(len(cases))] == list(cases.values())
    assert [tuple(t) for t in got[99]] == [(None, "t", False)]


def test_table_load_counts_each_event_once(spark):
    second = 10 ** 12
    read, write = "SELECT * FROM `a` . `t` JOIN `a` . `t`", "INSERT INTO `t` SELECT * FROM `u`"
    rows = [("s", T0, 1, 1, None, Decimal(9 * second), read, "a"), ("s", at(1), 1, 1, 1, Decimal(2 * second), read, "a"),
            ("s", at(1), 1, 1, 1, Decimal(2 * second), read, "a"), ("s", T0, 1, 2, None, None, read, "a"),
            ("s", T0, 2, 1, 1, Decimal(second // 2000), write, "A"), ("s", T0, 2, 2, 2, None, write, "a"), ("s", T0, 3, 1, 1, None, None, None)]
    out = workload.table_load(spark.createDataFrame(rows, "server string, captured_at timestamp_ntz, thread_id long, event_id long, "
                                                    "end_event_id long, timer_wait decimal(20,0), digest_text string, current_schema string"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("s", "a", "t", 1, 2, Decimal("2.001")), ("s", "a", "u", 2, 0, Decimal("0.001"))]
