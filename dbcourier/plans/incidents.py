"""Incidents of the fleet: when a server was in trouble, and which capture shows it best."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbcourier.operators.series import series_positions
from dbcourier.sources.tables import read_table

SCRAPE = ["server", "scraped_at"]
MIN_WAITS = 5  # lock waits at one scrape that count as trouble


def scrape_troubles(status: DataFrame, lock_waits: DataFrame, replicas: DataFrame) -> DataFrame:
    """``(server, scraped_at, waits, down)`` for every scrape in any input: its lock waits, and
    whether replication had stopped. An unknown replication state counts as stopped."""
    runs = (F.lower("io_state") == "yes") & (F.lower("sql_state") == "yes")
    parts = [status.select(*SCRAPE), lock_waits.select(*SCRAPE, "wait_id"),
             replicas.select(*SCRAPE, (~F.coalesce(runs, F.lit(False))).alias("down"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*SCRAPE).agg(F.count_distinct("wait_id").alias("waits"),
                                     F.coalesce(F.max("down"), F.lit(False)).alias("down"))


def nearest_captures(events: DataFrame, at: str, captures: DataFrame) -> DataFrame:
    """``events`` with ``captured_at``: their server's capture nearest to the time ``at``, the
    earlier of two equally near ones, null without any.

    An event is compared with the captures of its own day and with the last one before and the
    first one after that day. The windows run over one row per server and day.
    """
    day = lambda c: F.to_date(c).alias("day")
    marks = (captures.select("server", day("captured_at"), "captured_at").distinct()
             .unionByName(events.select("server", day(at)).distinct(), allowMissingColumns=True)
             .groupBy("server", "day").agg(F.collect_set("captured_at").alias("own")))
    days = Window.partitionBy("server").orderBy("day")
    before = F.max(F.array_max("own")).over(days.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.array_min("own")).over(days.rowsBetween(1, Window.unboundedFollowing))
    near = marks.select("server", "day", F.concat("own", F.array_compact(F.array(before, after))).alias("near"))
    away = lambda c: F.struct(F.abs(F.timestamp_diff("MICROSECOND", F.col(at), c)).alias("away"), c.alias("captured_at"))
    return events.withColumn("day", F.to_date(at)).join(near, ["server", "day"], "left") \
        .withColumn("captured_at", F.array_min(F.transform("near", away))["captured_at"]).drop("day", "near")


def incident_periods(status: DataFrame, lock_waits: DataFrame, replicas: DataFrame, statements: DataFrame,
                     min_waits: int = MIN_WAITS) -> DataFrame:
    """Each longest run of a server's scrapes with many lock waits or stopped replication, with
    its extent, its peak and the diagnostic capture with which to look into it.

    A troubled scrape's position among all scrapes less its position among the troubled ones
    stays the same through a run, so no window spans a whole server.
    """
    scrapes = series_positions(scrape_troubles(status, lock_waits, replicas), ["server"], "scraped_at")
    troubled = series_positions(scrapes.filter((F.col("waits") >= min_waits) | F.col("down")), ["server"], "scraped_at", name="nth")
    incidents = troubled.groupBy("server", (F.col("pos") - F.col("nth")).alias("run")).agg(
        F.min("scraped_at").alias("started_at"), F.max("scraped_at").alias("last_at"), F.count(F.lit(1)).alias("scrapes"),
        F.max("waits").alias("peak_lock_waits"), F.count_if("down").alias("replica_down")).drop("run")
    return nearest_captures(incidents, "started_at", statements)


def incident_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_periods(*(read_table(spark, tables_dir, t)
                              for t in ("global_status", "lock_waits", "replica_status", "statements")))
