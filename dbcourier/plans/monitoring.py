"""Monitoring gauges from landed scrapes: lock waits, status counters and their rates.

A gauge must read 0 at a scrape with no lock waits, which an aggregate over the waits alone
cannot produce. ``global_status`` has rows at every scrape, so it doubles as the list of
scrapes: its rows enter the same aggregate as heartbeats with no wait id, and
``count(wait_id)`` is 0 for them. That is one shuffle with map-side partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.functions.numeric import parse_integer
from dbcourier.operators.metrics import status_metric, to_metrics
from dbcourier.operators.series import preceding_stats, previous_row, series_positions
from dbcourier.sources.tables import read_table

SCRAPE = ["server", "scraped_at"]
LOCK_WAITS_METRIC = "mysql_innodb_lock_waits_current"
SLOW_QUERIES_METRIC = "mysql_slow_queries_total"
# Cumulative status counters turned into per-interval increments, in canonical spelling.
COUNTERS = ("Questions", "Slow_queries", "Innodb_row_lock_waits", "Aborted_connects")


def lock_wait_counts(lock_waits: DataFrame, scrapes: DataFrame) -> DataFrame:
    """``(server, scraped_at, value)``: lock waits at every scrape found in either input,
    0 when there are none. Wait ids are unique, so counting them counts distinct waits."""
    beats = scrapes.select(*SCRAPE, F.lit(None).cast("bigint").alias("wait_id"))
    waits = lock_waits.select(*SCRAPE, F.col("wait_id").cast("bigint"))
    return (beats.unionByName(waits).groupBy(*SCRAPE)
            .agg(F.count("wait_id").cast("bigint").alias("value")))


def lock_wait_gauge(lock_waits: DataFrame, status: DataFrame) -> DataFrame:
    """The lock-wait gauge sampled at every scrape of every server."""
    return lock_wait_counts(lock_waits, status).select(
        *SCRAPE, F.lit(LOCK_WAITS_METRIC).alias("metric"), "value")


def slow_queries_metric(status: DataFrame) -> DataFrame:
    """The raw cumulative ``Slow_queries`` counter of every scrape that reports it."""
    return status_metric(status, "Slow_queries", SLOW_QUERIES_METRIC)


def counter_deltas(status: DataFrame, counters: tuple[str, ...] = COUNTERS) -> DataFrame:
    """Per server and counter, increments between successive samples and their rate.

    A value below its predecessor means the server restarted, so the increment is the
    value itself. Non-integer values are skipped; a scrape holding a counter twice keeps
    its smallest value. Predecessors are found by position in the series (see
    :mod:`dbcourier.operators.series`), so a busy server's series is never one task.
    """
    canonical = None
    for name in counters:
        cond = F.lower(F.col("variable_name")) == name.lower()
        canonical = F.when(cond, F.lit(name)) if canonical is None else canonical.when(cond, F.lit(name))
    samples = (status.filter(F.lower(F.col("variable_name")).isin(*[c.lower() for c in counters]))
               .select(*SCRAPE, canonical.alias("variable_name"),
                       parse_integer(F.col("variable_value")).alias("value"))
               .filter(F.col("value").isNotNull())
               .groupBy("server", "variable_name", "scraped_at")
               .agg(F.min("value").alias("value")))
    keys = ["server", "variable_name"]
    paired = previous_row(series_positions(samples, keys, "scraped_at"), keys,
                          ["value", "scraped_at"])
    delta = F.when(F.col("value") < F.col("prev_value"), F.col("value")) \
        .otherwise(F.col("value") - F.col("prev_value"))
    seconds = F.timestamp_diff("SECOND", F.col("prev_scraped_at"), F.col("scraped_at"))
    return paired.select(*SCRAPE, "variable_name", delta.cast("bigint").alias("delta"),
                         seconds.cast("bigint").alias("seconds"),
                         F.try_divide(delta.cast("double"), seconds.cast("double")).alias("rate"))


def spikes(gauge: DataFrame, min_value: int = 5, factor: float = 3.0, n: int = 12) -> DataFrame:
    """Scrapes whose value is at least ``min_value`` and ``factor`` times the mean of the
    server's up to ``n`` preceding scrapes (and that have a preceding scrape).

    The look-back mean is computed by position in each server's series, not by a window
    over the whole series, so one busy server spreads over all tasks.
    """
    positioned = series_positions(gauge.select(*SCRAPE, "value"), ["server"], "scraped_at")
    base = preceding_stats(positioned, ["server"], "value", n)
    joined = positioned.join(base, ["server", "pos"], "inner")
    return joined.filter((F.col("value") >= min_value)
                         & (F.col("value") >= F.lit(factor) * F.col("mean"))) \
        .select(*SCRAPE, "value", F.col("mean").alias("baseline"))


def daily_health(status: DataFrame, lock_waits: DataFrame, replicas: DataFrame) -> DataFrame:
    """Per server and day found in any input: statements and slow queries, the most lock waits
    at one scrape, the longest replication lag, and scrapes with stopped replication.

    A day without counter increments has null counts; an increment across midnight belongs
    to the later day.
    """
    key = ["server", F.to_date("scraped_at").alias("day")]
    deltas = counter_deltas(status, ("Questions", "Slow_queries"))
    counted = lambda name: F.sum(F.when(F.col("variable_name") == name, F.col("delta")))
    down = ~(F.coalesce(F.lower("io_state") == "yes", F.lit(False))
             & F.coalesce(F.lower("sql_state") == "yes", F.lit(False)))
    parts = [
        status.select(*key).distinct(),
        deltas.groupBy(*key).agg(counted("Questions").alias("questions"), counted("Slow_queries").alias("slow_queries")),
        lock_waits.groupBy(*SCRAPE).agg(F.count_distinct("wait_id").alias("n"))
        .groupBy(*key).agg(F.max("n").alias("peak_lock_waits")),
        replicas.groupBy(*key).agg(F.max("seconds_behind_source").alias("max_seconds_behind"),
                                   F.count_distinct(F.when(down, F.col("scraped_at"))).alias("replica_down")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    report = days.groupBy("server", "day").agg(*[F.max(c).alias(c) for c in (
        "questions", "slow_queries", "peak_lock_waits", "max_seconds_behind", "replica_down")])
    return report.fillna(0, ["peak_lock_waits", "replica_down"])


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables.

def lock_wait_gauge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lock_wait_gauge(read_table(spark, tables_dir, "lock_waits"),
                           read_table(spark, tables_dir, "global_status"))


def slow_queries_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slow_queries_metric(read_table(spark, tables_dir, "global_status"))


def status_counter_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_deltas(read_table(spark, tables_dir, "global_status"))


def lock_wait_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = lock_wait_counts(read_table(spark, tables_dir, "lock_waits"),
                              read_table(spark, tables_dir, "global_status"))
    return spikes(counts)


FRAGMENTATION_METRICS = {
    "tables": "dbcourier_fragmentation_tables",
    "total_mb": "dbcourier_fragmentation_total_mib",
    "free_mb": "dbcourier_fragmentation_free_mib",
    "optimize_now": "dbcourier_fragmentation_optimize_now_tables",
    "review": "dbcourier_fragmentation_review_tables",
    "monitor": "dbcourier_fragmentation_monitor_tables",
    "hold": "dbcourier_fragmentation_hold_tables",
    "keep": "dbcourier_fragmentation_keep_tables",
}


def metric_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-server fragmentation summary exposed as named gauge rows."""
    from dbcourier.plans.storage_health import classify, fragmentation_summary

    summary = fragmentation_summary(classify(read_table(spark, tables_dir, "table_stats")))
    return to_metrics(summary, ["server"], FRAGMENTATION_METRICS)


def lock_wait_hotspots(lock_waits: DataFrame) -> DataFrame:
    """Per server, locked table and UTC hour: lock waits, distinct blocking and requesting
    threads, and the longest wait seen (seconds from ``wait_started`` to the scrape)."""
    hour = F.date_trunc("hour", F.col("scraped_at")).cast("timestamp_ntz")
    waited = F.timestamp_diff("SECOND", F.col("wait_started"), F.col("scraped_at"))
    return (lock_waits.groupBy("server", "lock_table", hour.alias("hour"))
            .agg(F.count("wait_id").cast("bigint").alias("waits"),
                 F.count_distinct("blocking_thread_id").cast("bigint").alias("blockers"),
                 F.count_distinct("requesting_thread_id").cast("bigint").alias("requesters"),
                 F.max(waited).cast("bigint").alias("longest_wait_sec")))


def lock_wait_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lock_wait_hotspots(read_table(spark, tables_dir, "lock_waits"))


def slow_query_alerts(status: DataFrame, per_minute: float = 0.03, consecutive: int = 3) -> DataFrame:
    """Scrapes where the Slow_queries rate has exceeded ``per_minute`` for ``consecutive``
    increments in a row (this one included), to page on sustained slowness.

    Built on the counter increments; each exceeding increment is counted at its own
    position and the ``consecutive - 1`` positions after it, so the run length needs no
    window over a whole series.
    """
    deltas = counter_deltas(status, ("Slow_queries",)).select(
        "server", "scraped_at", (F.col("rate") * 60).alias("slow_per_minute"))
    positioned = series_positions(deltas, ["server"], "scraped_at")
    hot = positioned.filter(F.col("slow_per_minute") > per_minute)
    runs = (hot.select("server", F.explode(F.sequence(F.col("pos"), F.col("pos") + consecutive - 1))
                       .alias("pos"))
            .groupBy("server", "pos").agg(F.count(F.lit(1)).alias("_run")))
    return (positioned.join(runs, ["server", "pos"], "inner")
            .filter(F.col("_run") == consecutive)
            .select("server", "scraped_at", "slow_per_minute"))


def slow_query_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slow_query_alerts(read_table(spark, tables_dir, "global_status"))


def replication_lag(status: DataFrame) -> DataFrame:
    """Per replica, source and scrape: seconds behind the source and the change since the
    series' previous scrape. Unknown lag stays null and makes the change null.

    Series are numbered by position, so a long series is never one task.
    """
    series = ["server", "source_server"]
    rows = series_positions(status.distinct(), series, "scraped_at")
    earlier = rows.select(*series, (F.col("pos") + 1).alias("pos"), F.col("scraped_at").alias("prev_scraped_at"),
                          F.col("seconds_behind_source").alias("_before"))
    return rows.join(earlier, [*series, "pos"], "left").select(
        *series, "scraped_at", "prev_scraped_at", F.col("seconds_behind_source").cast("bigint").alias("seconds_behind"),
        (F.col("seconds_behind_source") - F.col("_before")).cast("bigint").alias("change_seconds"),
        "io_state", "sql_state")


def replication_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replication lag and its trend at every scrape, for both directions of each pair."""
    return replication_lag(read_table(spark, tables_dir, "replica_status"))


def replication_outages(status: DataFrame) -> DataFrame:
    """Each longest run of scrapes at which a replica's replication was not running, with
    the scrape at which it ran again and the lag left then (null while it is still down).

    A stopped scrape's position in its series less its position among the stopped ones is
    the same all through a run, so runs are found without a window over a whole series.
    """
    series = ["server", "source_server"]
    rows = series_positions(status.distinct(), series, "scraped_at")
    runs = (F.lower("io_state") == "yes") & (F.lower("sql_state") == "yes")
    down = rows.filter(~F.coalesce(runs, F.lit(False))).select(*series, "scraped_at", "pos")
    outages = (series_positions(down, series, "scraped_at", name="nth")
               .groupBy(*series, (F.col("pos") - F.col("nth")).alias("run"))
               .agg(F.min("scraped_at").alias("down_from"), F.count(F.lit(1)).alias("scrapes"),
                    (F.max("pos") + 1).alias("pos")))
    recovery = rows.select(*series, "pos", F.col("scraped_at").alias("recovered_at"),
                           F.col("seconds_behind_source").cast("bigint").alias("seconds_behind"))
    return outages.join(recovery, [*series, "pos"], "left").select(
        *series, "down_from", "scrapes", "recovered_at", "seconds_behind")


def replication_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of stopped replication, for every replica and source."""
    return replication_outages(read_table(spark, tables_dir, "replica_status"))


def daily_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_health(*(read_table(spark, tables_dir, t) for t in ("global_status", "lock_waits", "replica_status")))
