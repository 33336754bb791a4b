"""Workload diagnostics from landed Performance Schema snapshots of a server fleet.

Every capture is a ``(server, captured_at)`` pair and thread and event ids are only unique
within a server, so every join and window keys on server and capture as well. Duplicate
landings are removed with a hash ``distinct`` of the projected columns (rows equal on the
key columns are copies) that has a map-side partial step, before any join or window, so
hot copies never reach one task.
Top-n windows use ``row_number() <= n``, which Spark limits per group on the map side too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from dbcourier.functions.numeric import PICOS_PER_SECOND, picos_to_seconds, round_ratio
from dbcourier.sources.tables import read_table

CAPTURE = ["server", "captured_at"]
THREAD_KEY = CAPTURE + ["thread_id"]
EVENT_KEY = THREAD_KEY + ["event_id"]
SQL_TEXT_CHARS = 500
DIGEST_TEXT_CHARS = 200
GRANTED, PENDING = "GRANTED", "PENDING"


def _sessions(threads: DataFrame, *extra: str) -> DataFrame:
    return threads.select(*THREAD_KEY, "processlist_id", "processlist_user", *extra)


def running_statements(statements: DataFrame, threads: DataFrame) -> DataFrame:
    """Statements still running at each capture with their session: id, user, session
    age, seconds so far and the first 500 characters; per capture oldest session first."""
    running = (statements.filter(F.col("end_event_id").isNull())
               .select(*EVENT_KEY, "timer_wait", "sql_text")
               .distinct())
    joined = running.join(_sessions(threads, "processlist_time"), THREAD_KEY, "inner")
    return (joined.select(*EVENT_KEY, "processlist_id", "processlist_user", "processlist_time",
                          picos_to_seconds(F.col("timer_wait"), 6, 26).alias("wait_sec"),
                          F.substring("sql_text", 1, SQL_TEXT_CHARS).alias("sql_text"))
            .orderBy(*CAPTURE, F.desc_nulls_last("processlist_time"), "thread_id", "event_id"))


def current_waits(waits: DataFrame, threads: DataFrame) -> DataFrame:
    """What each session waits on at each capture, longest wait first."""
    current = waits.filter(F.col("end_event_id").isNull()).select(
        *EVENT_KEY, "event_name", "object_schema", "object_name", "timer_wait")
    joined = current.join(_sessions(threads), THREAD_KEY, "inner")
    return (joined.select(*EVENT_KEY, "processlist_id", "processlist_user", "event_name",
                          "object_schema", "object_name",
                          picos_to_seconds(F.col("timer_wait"), 6, 26).alias("wait_sec"))
            .orderBy(*CAPTURE, F.desc_nulls_last("wait_sec"), "thread_id", "event_id"))


def lock_owners(locks: DataFrame, threads: DataFrame) -> DataFrame:
    """Metadata locks with their owning session; locks whose owner is gone are kept."""
    owners = threads.select(*CAPTURE, F.col("thread_id").alias("owner_thread_id"),
                            "processlist_id", "processlist_user")
    joined = locks.join(owners, CAPTURE + ["owner_thread_id"], "left")
    return (joined.select(*CAPTURE, "object_schema", "object_name", "lock_type", "lock_status",
                          "owner_thread_id", "processlist_id", "processlist_user")
            .orderBy(*CAPTURE, "object_schema", "object_name", "lock_status"))


def recent_statements(statements: DataFrame, n: int = 10) -> DataFrame:
    """Each thread's last ``n`` statements per capture, newest first (rank 1 is the
    current or latest one)."""
    distinct = statements.select(*EVENT_KEY, "end_event_id", "digest", "timer_wait").distinct()
    w = Window.partitionBy(*THREAD_KEY).orderBy(F.desc("event_id"))
    ranked = distinct.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(*EVENT_KEY, F.col("rank").cast("int"), "end_event_id", "digest",
                         "timer_wait")


def latest_completed_events(statements: DataFrame, columns: tuple[str, ...] = (
        "digest", "digest_text", "timer_wait", "rows_examined")) -> DataFrame:
    """One row per completed event ``(server, thread_id, event_id)``: its copy with the
    latest capture. ``max_by`` is a partial aggregate, so copies merge map-side."""
    done = statements.filter(F.col("end_event_id").isNotNull())
    payload = F.struct(*columns)
    return (done.groupBy("server", "thread_id", "event_id")
            .agg(F.max_by(payload, F.col("captured_at")).alias("e"))
            .select("server", "thread_id", "event_id", "e.*"))


def summarize_events(events: DataFrame) -> DataFrame:
    """Per server and digest (a null digest is its own group): calls, total and mean
    time, and rows examined."""
    agg = events.groupBy("server", "digest").agg(
        F.min("digest_text").alias("digest_text"),
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.sum(F.col("timer_wait").cast("decimal(38,0)")).cast("decimal(38,0)")
        .alias("sum_timer_wait"),
        F.sum("rows_examined").cast("bigint").alias("sum_rows_examined"))
    return digest_totals(agg)


def digest_totals(agg: DataFrame) -> DataFrame:
    """Seconds columns of a per-digest total: total to 3 places, mean to 6."""
    calls_picos = F.col("calls").cast("decimal(38,0)") * F.lit(PICOS_PER_SECOND)
    return agg.select("server", "digest", "digest_text", "calls", "sum_timer_wait",
                      picos_to_seconds(F.col("sum_timer_wait"), 3, 38).alias("total_sec"),
                      round_ratio(F.col("sum_timer_wait"), calls_picos, 6, 38).alias("avg_sec"),
                      "sum_rows_examined")


def summarize_digests(statements: DataFrame) -> DataFrame:
    """Digest summary built from a statement log, counting each completed event once."""
    return summarize_events(latest_completed_events(statements))


_NAME = "`((?:[^`]|``)+)`"
_USE = r"(^\s*UPDATE|\b(?:DELETE\s+FROM|FROM|JOIN|INTO))\s*" + _NAME + r"(?:\s*\.\s*" + _NAME + ")?"


def tables_used(text: Column, schema: Column) -> Column:
    """The tables that a normalised statement names after FROM, JOIN, INTO or a leading UPDATE,
    as an array of ``(table_schema, table_name, written)``, each table once.

    Other quoted names are matched as well and then left out, so that a keyword inside one is
    not taken for a clause. Names without a schema belong to ``schema``.
    """
    part = lambda m, group: F.lower(F.replace(F.regexp_extract(m, "(?i)" + _USE, group), F.lit("``"), F.lit("`")))
    uses = F.filter(F.regexp_extract_all(text, F.lit(f"(?i){_USE}|{_NAME}"), F.lit(0)), lambda m: ~m.startswith("`"))
    named = F.transform(uses, lambda m: F.struct(
        F.when(part(m, 3) != "", part(m, 2)).otherwise(F.lower(schema)).alias("table_schema"),
        F.when(part(m, 3) != "", part(m, 3)).otherwise(part(m, 2)).alias("table_name"),
        m.rlike(r"(?i)^\s*(?:UPDATE|DELETE|INTO)").alias("written")))
    same = lambda a, b: a["table_schema"].eqNullSafe(b["table_schema"]) & (a["table_name"] == b["table_name"])
    return F.transform(F.array(F.array_distinct(named)), lambda all_: F.filter(
        all_, lambda a: a["written"] | ~F.exists(all_, lambda b: b["written"] & same(a, b))))[0]


def table_load(statements: DataFrame) -> DataFrame:
    """Per server and table, the completed statements that read and write it and their time.

    Statements are summed up by text first, so each text is searched for tables only once per
    server, and a busy table's statements never meet in one task.
    """
    time = F.coalesce(F.col("timer_wait"), F.lit(0)).cast("decimal(38,0)")
    texts = (latest_completed_events(statements, ("digest_text", "current_schema", "timer_wait"))
             .groupBy("server", "digest_text", "current_schema")
             .agg(F.count(F.lit(1)).alias("calls"), F.sum(time).cast("decimal(38,0)").alias("picos")))
    used = texts.select("server", "calls", "picos", F.explode(tables_used(F.col("digest_text"), F.col("current_schema"))).alias("t"))
    calls = lambda written: F.sum(F.when(F.col("t.written") == written, F.col("calls")).otherwise(0)).cast("bigint")
    return (used.groupBy("server", F.col("t.table_schema").alias("table_schema"), F.col("t.table_name").alias("table_name"))
            .agg(calls(False).alias("reads"), calls(True).alias("writes"), F.sum("picos").cast("decimal(38,0)").alias("picos"))
            .select("server", "table_schema", "table_name", "reads", "writes",
                    picos_to_seconds(F.col("picos"), 3, 38).alias("total_sec")))


def latest_snapshot(df: DataFrame, ts: str = "scraped_at") -> DataFrame:
    """Rows of each server's latest snapshot (a per-server maximum joined back)."""
    latest = df.groupBy("server").agg(F.max(ts).alias(ts))
    return df.join(latest, ["server", ts], "left_semi")


def _digest_order(time_col: str) -> list[Column]:
    return [F.desc(time_col), F.asc_nulls_first("digest")]


def top_digests(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """Per server, the ``k`` digests with most total time in its latest digest summary."""
    latest = latest_snapshot(snapshots)
    w = Window.partitionBy("server").orderBy(*_digest_order("sum_timer_wait"))
    ranked = latest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "server", F.col("rank").cast("int"), "digest",
        F.substring("digest_text", 1, DIGEST_TEXT_CHARS).alias("digest_text"), "count_star",
        picos_to_seconds(F.col("sum_timer_wait"), 3, 30).alias("total_sec"),
        picos_to_seconds(F.col("avg_timer_wait"), 6, 30).alias("avg_sec"),
        "sum_rows_examined")


def digest_increments(snapshots: DataFrame, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Per-digest increments between each server's successive snapshots.

    A digest absent from the previous snapshot, or whose call count fell (a counter
    reset), counts its current totals. With ``start``/``end`` only snapshots in
    ``[start, end)`` are compared (with their previous snapshot, which may be earlier).
    The snapshot list is a small distinct set, so the ``lag`` window over it is cheap; the
    rows meet their predecessors in a hash join on server, time, schema and digest.
    """
    times = snapshots.select("server", "scraped_at").distinct()
    w = Window.partitionBy("server").orderBy("scraped_at")
    pairs = times.select("server", "scraped_at",
                         F.lag("scraped_at").over(w).alias("prev_scraped_at")) \
        .filter(F.col("prev_scraped_at").isNotNull())
    cur = snapshots
    if start is not None:
        pairs = pairs.filter(F.col("scraped_at") >= F.lit(start))
        cur = cur.filter(F.col("scraped_at") >= F.lit(start))
    if end is not None:
        pairs = pairs.filter(F.col("scraped_at") < F.lit(end))
        cur = cur.filter(F.col("scraped_at") < F.lit(end))
    cur = cur.join(pairs, ["server", "scraped_at"], "inner")
    earlier = snapshots
    if start is not None:
        # One time for all servers, so the scan of predecessors skips older history.
        first = pairs.agg(F.min("prev_scraped_at")).collect()[0][0]
        earlier = earlier.filter(F.col("scraped_at") >= F.lit(first if first is not None else start))
    if end is not None:
        earlier = earlier.filter(F.col("scraped_at") < F.lit(end))
    prev = earlier.select(
        F.col("server").alias("p_server"), F.col("scraped_at").alias("p_scraped_at"),
        F.col("schema_name").alias("p_schema"), F.col("digest").alias("p_digest"),
        F.col("count_star").alias("p_count"), F.col("sum_timer_wait").alias("p_time"),
        F.col("sum_rows_examined").alias("p_rows"))
    cond = ((cur["server"] == prev["p_server"]) & (cur["prev_scraped_at"] == prev["p_scraped_at"])
            & cur["schema_name"].eqNullSafe(prev["p_schema"])
            & cur["digest"].eqNullSafe(prev["p_digest"]))
    j = cur.join(prev, cond, "left")
    reset = F.col("p_count").isNull() | (F.col("count_star") < F.col("p_count"))

    def inc(c: str, p: str) -> Column:
        return F.when(reset, F.col(c)).otherwise(F.col(c) - F.col(p))

    return j.select(
        "server", "scraped_at", "prev_scraped_at", "schema_name", "digest", "digest_text",
        inc("count_star", "p_count").cast("bigint").alias("calls"),
        inc("sum_timer_wait", "p_time").cast("decimal(26,0)").alias("sum_timer_wait"),
        inc("sum_rows_examined", "p_rows").cast("bigint").alias("sum_rows_examined"))


def top_digests_period(snapshots: DataFrame, start: datetime, end: datetime,
                       k: int = 20) -> DataFrame:
    """Per server, the ``k`` digests that used most time in ``[start, end)``, from
    snapshot increments (partial aggregation, then a map-side limited top-k window)."""
    inc = digest_increments(snapshots, start, end)
    agg = inc.groupBy("server", "digest").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum(F.col("sum_timer_wait").cast("decimal(38,0)")).cast("decimal(38,0)").alias("time"))
    w = Window.partitionBy("server").orderBy(*_digest_order("time"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    calls_picos = F.col("calls").cast("decimal(38,0)") * F.lit(PICOS_PER_SECOND)
    return ranked.select("server", F.col("rank").cast("int"), "digest", "calls",
                         picos_to_seconds(F.col("time"), 3, 38).alias("total_sec"),
                         round_ratio(F.col("time"), calls_picos, 6, 38).alias("avg_sec"))


def wait_profile(waits: DataFrame) -> DataFrame:
    """Per server and wait event: completed waits, total and longest seconds."""
    done = waits.filter(F.col("end_event_id").isNotNull() & F.col("timer_wait").isNotNull())
    agg = done.groupBy("server", "event_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("waits"),
        F.sum(F.col("timer_wait").cast("decimal(38,0)")).alias("_total"),
        F.max("timer_wait").alias("_max"))
    return agg.select("server", "event_name", "waits",
                      picos_to_seconds(F.col("_total"), 6, 38).alias("total_sec"),
                      picos_to_seconds(F.col("_max"), 6, 26).alias("max_sec"))


def lock_blockers(lock_waits: DataFrame, threads: DataFrame) -> DataFrame:
    """Per scrape, the threads blocking InnoDB lock waits, how many waits and requesters
    each blocks, and the blocking session (null when no capture matches)."""
    agg = (lock_waits.filter(F.col("blocking_thread_id").isNotNull())
           .groupBy("server", "scraped_at", "blocking_thread_id")
           .agg(F.count("wait_id").cast("bigint").alias("waits"),
                F.count_distinct("requesting_thread_id").cast("bigint").alias("requesters")))
    sessions = threads.select("server", F.col("captured_at").alias("scraped_at"),
                              F.col("thread_id").alias("blocking_thread_id"),
                              "processlist_id", "processlist_user", "processlist_time")
    return agg.join(sessions, ["server", "scraped_at", "blocking_thread_id"], "left").select(
        "server", "scraped_at", "blocking_thread_id", "waits", "requesters", "processlist_id",
        "processlist_user", "processlist_time")


def pending_metadata_locks(locks: DataFrame, threads: DataFrame) -> DataFrame:
    """Per capture, objects with sessions waiting for a metadata lock: waiting and
    granted locks, distinct holders and the longest-running holder session."""
    obj = ["object_type", "object_schema", "object_name"]
    sessions = threads.select(*CAPTURE, F.col("thread_id").alias("owner_thread_id"),
                              "processlist_time")
    granted = F.col("lock_status") == GRANTED
    joined = locks.select(*CAPTURE, *obj, "lock_status", "owner_thread_id") \
        .join(sessions, CAPTURE + ["owner_thread_id"], "left")
    agg = joined.groupBy(*CAPTURE, *obj).agg(
        F.count_if(F.col("lock_status") == PENDING).cast("bigint").alias("pending"),
        F.count_if(granted).cast("bigint").alias("granted"),
        F.count_distinct(F.when(granted, F.col("owner_thread_id"))).cast("bigint").alias("holders"),
        F.max(F.when(granted, F.col("processlist_time"))).alias("longest_hold_time"))
    return agg.filter(F.col("pending") > 0)


# Unified row of the incident report.
TRIAGE_COLUMNS = ["step", "step_name", "server", "captured_at", "item", "thread_id", "event_id",
                  "processlist_id", "processlist_user", "object", "seconds", "detail"]


def _triage_rows(df: DataFrame, step: int, name: str, order: list[Column], **cols: Column) -> DataFrame:
    w = Window.partitionBy("server", "captured_at").orderBy(*order)
    base = {
        "step": F.lit(step), "step_name": F.lit(name), "server": F.col("server"),
        "captured_at": F.col("captured_at"), "item": F.row_number().over(w),
        "thread_id": F.lit(None).cast("bigint"), "event_id": F.lit(None).cast("bigint"),
        "processlist_id": F.lit(None).cast("bigint"),
        "processlist_user": F.lit(None).cast("string"), "object": F.lit(None).cast("string"),
        "seconds": F.lit(None).cast("decimal(38,6)"), "detail": F.lit(None).cast("string"),
    }
    base.update(cols)
    return df.select(*[base[c].cast("int").alias(c) if c in ("step", "item")
                       else base[c].alias(c) for c in TRIAGE_COLUMNS])


def incident_triage(statements: DataFrame, threads: DataFrame, waits: DataFrame,
                    locks: DataFrame, snapshots: DataFrame, server: str,
                    captured_at: datetime, recent: int = 10, k: int = 20) -> DataFrame:
    """The five triage steps for one capture, as one report: running statements, current
    waits, metadata locks with owners, each thread's recent statements, and the heaviest
    digests of the server's latest digest summary at or before the capture.

    Every input is filtered to the capture first (pushed to the scans), so the report
    costs the capture's rows, not the history's.
    """
    at = (F.col("server") == server) & (F.col("captured_at") == F.lit(captured_at))
    st, th = statements.filter(at), threads.filter(at)
    run = running_statements(st, th)
    steps = [_triage_rows(
        run, 1, "running_statements", [F.desc_nulls_last("processlist_time"), "thread_id", "event_id"],
        thread_id=F.col("thread_id"), event_id=F.col("event_id"),
        processlist_id=F.col("processlist_id"), processlist_user=F.col("processlist_user"),
        seconds=F.col("wait_sec").cast("decimal(38,6)"), detail=F.col("sql_text"))]
    cw = current_waits(waits.filter(at), th)
    steps.append(_triage_rows(
        cw, 2, "current_waits", [F.desc_nulls_last("wait_sec"), "thread_id", "event_id"],
        thread_id=F.col("thread_id"), event_id=F.col("event_id"),
        processlist_id=F.col("processlist_id"), processlist_user=F.col("processlist_user"),
        object=F.concat_ws(".", "object_schema", "object_name"),
        seconds=F.col("wait_sec").cast("decimal(38,6)"), detail=F.col("event_name")))
    lo = lock_owners(locks.filter(at), th)
    steps.append(_triage_rows(
        lo, 3, "metadata_locks", [F.asc_nulls_first("object_schema"),
                                  F.asc_nulls_first("object_name"), "lock_status",
                                  "owner_thread_id", "lock_type"],
        thread_id=F.col("owner_thread_id"), processlist_id=F.col("processlist_id"),
        processlist_user=F.col("processlist_user"),
        object=F.concat_ws(".", "object_schema", "object_name"),
        detail=F.concat_ws(" ", "lock_type", "lock_status")))
    rs = recent_statements(st, recent)
    steps.append(_triage_rows(
        rs, 4, "recent_statements", ["thread_id", "rank"],
        thread_id=F.col("thread_id"), event_id=F.col("event_id"),
        seconds=picos_to_seconds(F.col("timer_wait"), 6, 38), detail=F.col("digest")))
    snaps = snapshots.filter((F.col("server") == server)
                             & (F.col("scraped_at") <= F.lit(captured_at)))
    td = top_digests(snaps, k).select(
        F.lit(server).alias("server"), F.lit(captured_at).cast("timestamp_ntz").alias("captured_at"),
        "rank", "digest_text", "total_sec")
    steps.append(_triage_rows(
        td, 5, "heaviest_digests", ["rank"],
        seconds=F.col("total_sec").cast("decimal(38,6)"), detail=F.col("digest_text")))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def busiest_capture(statements: DataFrame) -> tuple[str, datetime] | None:
    """The capture with the most running statements (latest first on ties), as the
    default subject of a triage report. One row reaches the driver."""
    rows = (statements.filter(F.col("end_event_id").isNull())
            .groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.desc("captured_at"), "server").limit(1).collect())
    return (rows[0]["server"], rows[0]["captured_at"]) if rows else None


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables.

PERIOD_START, PERIOD_END = datetime(2026, 12, 24), datetime(2026, 12, 31)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def running_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_statements(_t(spark, tables_dir, "statements"), _t(spark, tables_dir, "threads"))


def current_waits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_waits(_t(spark, tables_dir, "wait_events"), _t(spark, tables_dir, "threads"))


def metadata_lock_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lock_owners(_t(spark, tables_dir, "metadata_locks"), _t(spark, tables_dir, "threads"))


def recent_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_statements(_t(spark, tables_dir, "statements"))


def digest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_digests(_t(spark, tables_dir, "statements"))


def top_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_digests(_t(spark, tables_dir, "digest_snapshots"))


def digest_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digest_increments(_t(spark, tables_dir, "digest_snapshots"))


def top_digests_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_digests_period(_t(spark, tables_dir, "digest_snapshots"), PERIOD_START, PERIOD_END)


def wait_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wait_profile(_t(spark, tables_dir, "wait_events"))


def lock_blockers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lock_blockers(_t(spark, tables_dir, "lock_waits"), _t(spark, tables_dir, "threads"))


def pending_metadata_locks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_metadata_locks(_t(spark, tables_dir, "metadata_locks"),
                                  _t(spark, tables_dir, "threads"))


def incident_triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    statements = _t(spark, tables_dir, "statements")
    capture = busiest_capture(statements)
    if capture is None:
        return spark.createDataFrame([], incident_triage(
            statements, _t(spark, tables_dir, "threads"), _t(spark, tables_dir, "wait_events"),
            _t(spark, tables_dir, "metadata_locks"), _t(spark, tables_dir, "digest_snapshots"),
            "", datetime(1970, 1, 1)).schema)
    server, captured_at = capture
    return incident_triage(statements, _t(spark, tables_dir, "threads"),
                           _t(spark, tables_dir, "wait_events"),
                           _t(spark, tables_dir, "metadata_locks"),
                           _t(spark, tables_dir, "digest_snapshots"), server, captured_at)


def digest_regressions(snapshots: DataFrame, min_calls: int = 10, factor: int = 2) -> DataFrame:
    """Per server and ISO week (Monday 00:00), digests whose mean time per call is at least
    ``factor`` times the previous week's, both weeks having at least ``min_calls`` calls.

    Weekly totals are sums of snapshot increments (a partial aggregate); each week meets
    the week before through an equi-join on (server, digest, week), not a window, and the
    comparison is exact integer arithmetic.
    """
    inc = digest_increments(snapshots)
    week = F.date_trunc("week", F.col("scraped_at")).cast("timestamp_ntz")
    weekly = inc.groupBy("server", "digest", week.alias("week")).agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum(F.col("sum_timer_wait").cast("decimal(38,0)")).cast("decimal(38,0)").alias("time"))
    busy = weekly.filter(F.col("calls") >= min_calls)
    prev = busy.select(F.col("server").alias("p_server"), F.col("digest").alias("p_digest"),
                       (F.col("week") + F.expr("INTERVAL 7 DAYS")).alias("p_week"),
                       F.col("calls").alias("prev_calls"), F.col("time").alias("prev_time"))
    cond = ((busy["server"] == prev["p_server"]) & busy["digest"].eqNullSafe(prev["p_digest"])
            & (busy["week"] == prev["p_week"]))
    j = busy.join(prev, cond, "inner")
    grew = (F.col("time") * F.col("prev_calls").cast("decimal(38,0)")
            >= F.col("prev_time") * F.col("calls").cast("decimal(38,0)") * factor)
    picos = F.lit(PICOS_PER_SECOND)
    # A week without any measured time has no mean to compare with.
    return j.filter(grew & (F.col("prev_time") > 0)).select(
        "server", "digest", "week", "calls", "prev_calls",
        round_ratio(F.col("time"), F.col("calls").cast("decimal(38,0)") * picos, 6, 38).alias("mean_sec"),
        round_ratio(F.col("prev_time"), F.col("prev_calls").cast("decimal(38,0)") * picos, 6, 38)
        .alias("prev_mean_sec"))


def digest_regressions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digest_regressions(_t(spark, tables_dir, "digest_snapshots"))


def table_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_load(read_table(spark, tables_dir, "statements"))
