"""Percentiles of statement times per digest, from small summaries stored per day.

A summary is a quantile sketch. Sketches merge, so the percentiles of any range of days come
from the stored days alone, without reading the statements again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.functions.numeric import PICOS_PER_SECOND
from dbcourier.session import new_run_dir
from dbcourier.sources.tables import read_table

SKETCH_SIZE = 2000  # ranks are off by about 0.15 %; groups of fewer events are exact
PERCENTILES = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
EVENT = ["server", "thread_id", "event_id"]


def summarize_days(statements: DataFrame) -> DataFrame:
    """``(server, digest, day, calls, times)``: completed events by the day they started, each
    counted once, with a sketch of their seconds."""
    copy = F.struct("digest", "started_at", "timer_wait")
    events = (statements.filter("end_event_id is not null")
              .groupBy(*EVENT).agg(F.max_by(copy, "captured_at").alias("e"))
              .filter("e.started_at is not null and e.timer_wait is not null"))
    seconds = F.col("e.timer_wait").cast("double") / F.lit(float(PICOS_PER_SECOND))
    return events.groupBy("server", "e.digest", F.to_date("e.started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.kll_sketch_agg_double(seconds, SKETCH_SIZE).alias("times"))


def store_days(statements: DataFrame, path: str) -> DataFrame:
    """Write the summaries of all days in ``statements`` to ``path``, a folder per day, and
    return them as stored. Days that ``path`` already holds are replaced, others stay."""
    days = summarize_days(statements)
    days.hint("rebalance", "day").write.partitionBy("day").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(path)
    return days.sparkSession.read.schema(days.schema).parquet(path)


def percentiles(days: DataFrame, period: Column, name: str) -> DataFrame:
    """Calls and time percentiles per server, digest and ``period``, a column made of ``day``.
    A null digest is a group of its own."""
    merged = days.groupBy("server", "digest", period.alias(name)).agg(
        F.sum("calls").alias("calls"), F.kll_merge_agg_double("times", SKETCH_SIZE).alias("times"))
    return merged.select("server", "digest", name, "calls", *[
        F.kll_sketch_get_quantile_double("times", F.lit(q)).alias(p) for p, q in PERCENTILES.items()])


def digest_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly percentiles (weeks begin on Monday), from days stored in the shared folder."""
    days = store_days(read_table(spark, tables_dir, "statements"), f"{new_run_dir(spark, 'digest-times')}/days")
    return percentiles(days, F.trunc("day", "week"), "week")
