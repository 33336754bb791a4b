"""Streaming forms of the polling jobs.

Each micro-batch writes its result to its own folder ``<sink>/batch=<id>`` with overwrite,
so a batch that Spark replays after a failure rewrites the same folder: together with the
checkpointed source offsets this gives exactly-once output. What must be known across
batches is kept in a :class:`BatchLog`, not in Spark's state store. Hence neither memory nor
the folders that a batch reads grow with the history, and late rows count however late they land.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbcourier import fs
from dbcourier.functions.cleanse import normalize_nulls
from dbcourier.operators.extract import row_digest
from dbcourier.operators.watermark import ControlStore, VersionedTable, numeric_key
from dbcourier.plans.monitoring import LOCK_WAITS_METRIC
from dbcourier.plans.workload import summarize_digests
from dbcourier.session import new_run_dir
from dbcourier.sources.tables import read_stream_table, read_table
from dbcourier.streaming.batch_log import BatchLog

BATCH_COL = "batch"
FILES_PER_BATCH = 1000  # a long backlog is read in several micro-batches


def run_batches(stream: DataFrame, write_batch, checkpoint: str, every: str | None = None):
    """Pass each micro-batch to ``write_batch(batch, batch_id)``.

    By default the query processes what has landed and stops (a rerun resumes from the
    checkpoint); with ``every``, such as ``1 minute``, it keeps running and is returned.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if not every:
        query.awaitTermination()
    return query


def landed(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch in ``sink``, with their batch id; none before the first."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    if not fs.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


# ---------------------------------------------------------------------------------------
# Key-incremental export of newly landed rows.

def stream_export(stream: DataFrame, table: str, key: str, sink: str, checkpoint: str,
                  store: ControlStore, every: str | None = None):
    """Export newly landed rows of ``table``: rows above the start watermark, each distinct
    raw row once across all micro-batches, cleansed and written batch by batch to its own
    folder; only then is the watermark advanced to the largest key exported so far.

    The start watermark is recorded beside the checkpoint on the first run, so a restart
    filters exactly as the first run did while the source's checkpointed offsets make it
    neither repeat nor skip files. Copies of a row may land in different batches: the digests
    of exported rows are kept in key order, and a batch is compared with the range of its own
    keys only.
    """
    spark = stream.sparkSession
    start = VersionedTable(spark, f"{checkpoint}/_start_watermark", "last_id bigint")
    if start.current_version() == 0:
        start.publish(spark.createDataFrame([(store.last_id(table),)], "last_id bigint"))
    low = int(start.read().collect()[0][0])
    columns = stream.columns
    identity = T.StructType().add("key", "long").add("digest", "string")

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        exported = BatchLog(batch.sparkSession, f"{checkpoint}/exported_rows", identity, "key")
        exported.merge(before=batch_id)
        number = numeric_key(F.col(key)).cast("bigint")
        rows = batch.select(F.struct(*columns).alias("row"), number.alias("key"),
                            row_digest(batch).alias("digest")).dropDuplicates(["key", "digest"])
        first, last = batch.agg(F.min(number), F.max(number)).first()
        before = exported.read(before=batch_id).filter(F.col("key").between(first, last))
        fresh = rows.join(before, ["key", "digest"], "left_anti").persist()
        exported.write(fresh.select("key", "digest"), batch_id)
        (normalize_nulls(fresh.select("row.*")).write.mode("overwrite")
         .parquet(f"{sink}/{BATCH_COL}={batch_id}"))
        high = fresh.agg(F.max(numeric_key(F.col("row")[key]))).collect()[0][0]
        if high is not None:
            store.raise_last_id(table, high)
        fresh.unpersist()

    return run_batches(stream.filter(F.col(key) > F.lit(low)), export_batch, checkpoint, every)


# ---------------------------------------------------------------------------------------
# Lock waits per server and tumbling window, and per scrape.

def count_windows(waits: DataFrame, window: str = "1 hour") -> DataFrame:
    """Lock waits per server and tumbling ``window`` of ``scraped_at``, with the newest
    scrape seen. Wait ids are unique, so counts of separate batches add up."""
    return (waits.groupBy("server", F.window("scraped_at", window).alias("w"))
            .agg(F.count("wait_id").alias("n"), F.max("scraped_at").alias("newest"))
            .select("server", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n", "newest"))


def count_scrapes(scrapes: DataFrame) -> DataFrame:
    """Lock waits per server and scrape. Rows without a wait id are the heartbeat of a
    scrape: they make it known, so a scrape without waits counts 0."""
    return (scrapes.groupBy("server", "scraped_at")
            .agg(F.count("wait_id").alias("n"), F.max("scraped_at").alias("newest")))


def scrapes_of(lock_waits: DataFrame, status: DataFrame) -> DataFrame:
    """Lock waits together with the heartbeats that the status rows give every scrape."""
    return lock_waits.select("server", "scraped_at", F.col("wait_id").cast("bigint")).unionByName(
        status.select("server", "scraped_at", F.lit(None).cast("bigint").alias("wait_id")))


def total_counts(parts: DataFrame) -> DataFrame:
    """The sums of the batches' counts, per group, with the newest scrape of each."""
    keys = [c for c in parts.columns if c not in ("n", "newest")]
    return parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))


def counts_log(spark: SparkSession, sink: str, schema: T.StructType) -> BatchLog:
    """The counts in a sink of :func:`stream_counts`, in the order of their time."""
    time = next(f.name for f in schema if f.name in ("window_end", "scraped_at"))
    return BatchLog(spark, f"{sink}/counts", schema, time, total_counts)


def stream_counts(stream: DataFrame, count, closes: str, sink: str, checkpoint: str,
                  delay: timedelta = timedelta(hours=2), every: str | None = None):
    """Count landed rows by group, with ``count`` (such as :func:`count_windows`).

    Each batch's counts go to ``<sink>/counts``; :func:`total_counts` over them is the result
    at any time, late rows included. A group is complete once a scrape ``delay`` after its
    time ``closes`` has landed; its total is then written once to ``<sink>/complete``. Rows
    that land later still correct the totals. A batch reads only the groups that it completes.
    """
    schema = count(stream).schema
    newest_only = T.StructType([schema["newest"]])

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = counts_log(spark, sink, schema)
        progress = BatchLog(spark, f"{sink}/progress", newest_only, "newest", lambda rows: rows.agg(F.max("newest").alias("newest")))
        for log in (counts, progress):
            log.merge(before=batch_id)
        counts.write(count(batch), batch_id)
        newest_before = progress.read(before=batch_id).agg(F.max("newest")).first()[0]
        newest = max(filter(None, (newest_before, batch.agg(F.max("scraped_at")).first()[0])), default=None)
        progress.write(spark.createDataFrame([(newest,)], newest_only), batch_id)
        parts = counts.read(before=batch_id + 1)
        complete = F.lit(False) if newest is None else F.col(closes) <= F.lit(newest - delay)
        if newest_before is not None:
            complete &= F.col(closes) > F.lit(newest_before - delay)
        (total_counts(parts.filter(complete)).drop("newest").write.mode("overwrite")
         .parquet(f"{sink}/complete/{BATCH_COL}={batch_id}"))

    return run_batches(stream, count_batch, checkpoint, every)


def lock_wait_windows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Waits per server and window so far, from a sink of :func:`stream_counts`."""
    return total_counts(counts_log(spark, sink, schema).read()).select(
        "server", "window_start", "window_end", F.col("n").alias("waits"))


def lock_wait_samples(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """One gauge sample per scrape so far, from a sink of :func:`stream_counts`."""
    return total_counts(counts_log(spark, sink, schema).read()).select(
        "server", "scraped_at", F.lit(LOCK_WAITS_METRIC).alias("metric"), F.col("n").alias("value"))


# ---------------------------------------------------------------------------------------
# Statement digests.

EVENT_KEY = ["server", "thread_id", "event_id"]
EVENT_VALUES = ["end_event_id", "captured_at", "digest", "digest_text", "timer_wait", "rows_examined"]


def latest_copies(statements: DataFrame) -> DataFrame:
    """The latest captured copy of each completed event."""
    return (statements.filter(F.col("end_event_id").isNotNull()).groupBy(*EVENT_KEY)
            .agg(F.max_by(F.struct(*EVENT_VALUES), F.col("captured_at")).alias("e"))
            .select(*EVENT_KEY, "e.*"))


def stream_digest_summary(statements: DataFrame, sink: str, checkpoint: str, every: str | None = None):
    """Keep the latest copy of each event of every batch in ``sink`` while events land.

    :func:`digest_summary` totals the newest copy of each event over all batches, so a copy
    that lands late or again changes nothing that it should not.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_copies(batch).write.mode("overwrite").parquet(f"{sink}/{BATCH_COL}={batch_id}")

    return run_batches(statements, write_batch, checkpoint, every)


def digest_summary(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Per server and digest: calls, total and mean time and rows examined so far."""
    return summarize_digests(landed(spark, sink, schema))


# ---------------------------------------------------------------------------------------
# Registered jobs: each streams a table of a folder to completion into a new run folder
# below the shared folder and returns the final result read back from the sink.

def _stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_stream_table(spark, tables_dir, table, FILES_PER_BATCH)


def stream_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-export")
    store = ControlStore(spark, f"{run}/state")
    store.seed(read_table(spark, tables_dir, "export_control"))
    stream = _stream(spark, tables_dir, "sales_contract")
    stream_export(stream, "sales_contract", "id", f"{run}/out", f"{run}/checkpoint", store)
    return landed(spark, f"{run}/out", stream.schema).drop(BATCH_COL)


def stream_lock_waits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-lock-waits")
    stream = _stream(spark, tables_dir, "lock_waits")
    stream_counts(stream, count_windows, "window_end", f"{run}/out", f"{run}/checkpoint")
    return lock_wait_windows(spark, f"{run}/out", count_windows(stream).schema)


def stream_lock_wait_gauge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-lock-gauge")
    stream = scrapes_of(_stream(spark, tables_dir, "lock_waits"), _stream(spark, tables_dir, "global_status"))
    stream_counts(stream, count_scrapes, "scraped_at", f"{run}/out", f"{run}/checkpoint")
    return lock_wait_samples(spark, f"{run}/out", count_scrapes(stream).schema)


def stream_digest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-digests")
    stream = _stream(spark, tables_dir, "statements")
    stream_digest_summary(stream, f"{run}/events", f"{run}/checkpoint")
    return digest_summary(spark, f"{run}/events", latest_copies(stream).schema)
