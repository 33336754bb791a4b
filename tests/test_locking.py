"""Wait chains, statements as of a time, and calls ahead of lock waits, on small made-up captures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np

from dbcourier.plans import digest_times, locking, monitoring

T0 = datetime(2026, 12, 1)
WAITS = ("wait_id long, server string, scraped_at timestamp_ntz, requesting_thread_id long, blocking_thread_id long, "
         "wait_started timestamp_ntz")
STATEMENTS = ("server string, captured_at timestamp_ntz, thread_id long, event_id long, end_event_id long, "
              "started_at timestamp_ntz, timer_wait decimal(20,0), sql_text string, digest string")
PICOS = 10 ** 12


def at(**since):
    return T0 + timedelta(**since)


def waits(spark, pairs):
    return spark.createDataFrame([(i, "s", T0, a, b, T0) for i, (a, b) in enumerate(pairs)], WAITS)


def test_roots_of_chains_shared_waiters_and_circles(spark):
    chain = [(i, i + 1) for i in range(1, 12)]  # 12 holds up 1 to 11, one behind the other
    shared = [(20, 21), (20, 22), (23, 20)]  # 20 waits for two roots, 23 for 20
    circle = [(30, 31), (31, 30), (32, 30)]
    mixed = [(40, 41), (41, 40), (40, 42), (43, None), (44, 43), (45, 45)]  # 42 is a root; 43 waits for an unknown thread
    pairs = chain + shared + circle + mixed + shared
    sessions = spark.createDataFrame([("s", T0, 12, 7, "app"), ("s", at(hours=1), 21, 8, "late")],
                                     "server string, captured_at timestamp_ntz, thread_id long, processlist_id long, processlist_user string")
    statements = spark.createDataFrame([("s", T0, 12, 1, 2, T0, Decimal(1), "old", "d"), ("s", T0, 12, 9, None, T0, None, "x" * 600, "d"),
                                        ("s", T0, 21, 1, 1, T0, None, None, "d")], STATEMENTS)
    got = {r.root_thread_id: tuple(r)[3:] for r in locking.root_blockers(waits(spark, pairs), sessions, statements).collect()}
    assert got == {12: (1, 11, 7, "app", "x" * 500), 21: (1, 2, None, None, None), 22: (1, 2, None, None, None),
                   42: (1, 2, None, None, None)}
    assert locking.wait_chains(waits(spark, [(1, None)])).count() == 0


def test_statement_at_a_time_equals_a_plain_search(spark):
    pick = random.Random(4)
    events = []
    for thread in range(3):
        start = T0
        for event in range(60):
            start += timedelta(seconds=pick.choice([0, 1, 30, 4000, 90000]))
            copies = [(None, None), (event, Decimal(pick.randint(0, 90000) * PICOS))][:pick.randint(1, 2)]
            events += [("s", start + timedelta(days=i), thread, event, end, start, time, f"{thread}-{event}-{i}", "d")
                       for i, (end, time) in enumerate(copies)]
    asked = [(i, "s", T0, pick.randint(0, 3), pick.choice([None, 0, 1, 2]), at(seconds=pick.randint(0, 3_000_000))) for i in range(200)]
    asked += [(900, "s", T0, 0, 1, events[0][5]), (901, "s", T0, 0, 1, at(days=-1)), (902, "other", T0, 0, 1, at(days=9))]

    def search(server, thread, when):
        newest = {e[3]: e for e in events if e[2] == thread and e[0] == server}  # later copies replace earlier ones
        started = [e for e in newest.values() if e[5] <= when]
        return max(started, key=lambda e: (e[5], e[3]), default=None)

    want = {}
    for wait_id, server, _, waiting, blocking, when in asked:
        w, b = search(server, waiting, when), search(server, blocking, when)
        running = None if b is None or b[6] is None else b[5] + timedelta(seconds=int(b[6] / PICOS)) > when
        want[wait_id] = (w and w[7], b and b[7], b and b[5], running)
    out = locking.lock_wait_statements(spark.createDataFrame(asked, WAITS), spark.createDataFrame(events, STATEMENTS))
    assert {r.wait_id: (r.waiting_sql, r.blocking_sql, r.blocking_started, r.blocker_running) for r in out.collect()} == want


SNAPSHOTS = ("server string, scraped_at timestamp_ntz, schema_name string, digest string, digest_text string, count_star long, "
             "sum_timer_wait decimal(26,0), sum_rows_examined long")


def test_correlation_finds_a_planted_lag(spark):
    pick = np.random.RandomState(8)
    calls = {"ahead": pick.randint(0, 50, 41), "noise": pick.randint(0, 50, 41), "steady": np.full(41, 5)}
    held_up = np.concatenate([[0, 0], calls["ahead"][:-2] // 10])  # waits follow "ahead" by two intervals
    snapshots = [("s", at(hours=6 * i), None, d, "t", int(c[:i + 1].sum()), Decimal(0), 0) for d, c in calls.items() for i in range(41)]
    snapshots += [("s", T0, None, "gone", "t", 5, Decimal(0), 0), ("one", T0, None, "x", "t", 5, Decimal(0), 0)]
    scraped = [("s", at(hours=6 * i) - timedelta(minutes=m)) for i in range(1, 41) for m in range(held_up[i])]
    waited = spark.createDataFrame([(i, s, t, 1, 2, t) for i, (s, t) in enumerate(scraped)], WAITS)
    got = {(r.server, r.digest, r.lag): (r.pairs, r.correlation)
           for r in locking.wait_drivers(spark.createDataFrame(snapshots, SNAPSHOTS), waited).collect()}
    for lag in range(4):
        y = held_up[1 + lag:]
        for digest in ("ahead", "noise"):
            assert got["s", digest, lag] == (40 - lag, round(np.corrcoef(calls[digest][1:41 - lag], y)[0, 1], 4))
        assert got["s", "steady", lag] == got["s", "gone", lag] == (40 - lag, None)
        assert got["one", "x", lag] == (0, None)
    assert got["s", "ahead", 2][1] > 0.95 > 0.5 > abs(got["s", "noise", 2][1])


def test_percentiles_merge_from_stored_days(spark, tmp_path):
    pick = random.Random(6)
    rows = [("s", T0, 1, i, i, at(hours=i % 240), Decimal(pick.randint(1, 10 ** 6) * PICOS), "q", "d" if i % 3 else None) for i in range(9000)]
    rows += [("s", T0, 1, 0, None, T0, None, "q", None), ("s", at(days=1), 2, 1, 1, None, Decimal(1), "q", "d"), rows[5]]
    days = digest_times.store_days(spark.createDataFrame(rows, STATEMENTS), str(tmp_path / "days"))
    assert days.select("day").distinct().count() == 10
    first = days.filter("day < '2026-12-04'")
    for r in digest_times.percentiles(first, days.day.isNull(), "range").collect():
        times = sorted(float(x[6]) / PICOS for x in rows[:9000] if x[8] == r.digest and x[5] < at(days=3))
        assert r.calls == len(times)
        for share, found in ((0.5, r.p50_sec), (0.95, r.p95_sec), (0.99, r.p99_sec)):
            assert found in times and abs((times.index(found) + 1) / len(times) - share) <= 0.01


def test_daily_health_by_hand(spark):
    status = [("s", at(hours=h), name, value) for h, name, value in (
        (1, "Questions", "10"), (2, "QUESTIONS", " 15 "), (2, "Slow_queries", "1"), (23, "questions", "x"), (25, "Questions", "40"),
        (26, "Questions", "7"), (26, "Slow_queries", "4"), (26, "Slow_queries", "4"))]
    lock_waits = [(1, "s", at(hours=1), 1, 2, T0), (2, "s", at(hours=1), 3, 2, T0), (3, "s", at(hours=2), 3, 2, T0), (4, "t", T0, 3, 2, T0)]
    replicas = [("s", at(hours=1), 5, "Yes", "YES"), ("s", at(hours=2), None, "No", "Yes"), ("s", at(hours=2), None, "No", "Yes"),
                ("s", at(hours=3), 2, None, "Yes")]
    out = monitoring.daily_health(
        spark.createDataFrame(status, "server string, scraped_at timestamp_ntz, variable_name string, variable_value string"),
        spark.createDataFrame(lock_waits, WAITS),
        spark.createDataFrame(replicas, "server string, scraped_at timestamp_ntz, seconds_behind_source long, io_state string, sql_state string"))
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in out.collect()) == [
        ("s", 5, None, 2, 5, 2), ("s", 32, 3, 0, None, 0), ("t", None, None, 1, None, 0)]
