"""Storage health: fragmentation metrics, maintenance verdicts and candidates per table.

Input is a fleet's table-size measurements (``information_schema.tables`` snapshots with
``server`` and ``measured_at``). One server's catalog is small; the volume comes from many
servers and a long history, so every report groups by server and never ranks a whole
server's history in one task: the latest measurement per server is a tiny aggregate joined
back (broadcast by adaptive execution once its size is measured).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from dbcourier.functions.numeric import BYTES_PER_MIB, bytes_to_mib, round_ratio
from dbcourier.sources.tables import read_table

MEASURE_KEYS = ["server", "measured_at", "table_schema", "table_name"]


@dataclass(frozen=True)
class Tier:
    """A verdict reached when size, free bytes and free ratio all reach the minimums."""

    verdict: str
    min_size: int
    min_free: int
    min_ratio_pct: int


MIB = BYTES_PER_MIB
# Verdict tiers, first match wins; anything else is "keep".
TIERS = (
    Tier("optimize_now", 1024 * MIB, 128 * MIB, 10),
    Tier("review", 256 * MIB, 32 * MIB, 10),
    Tier("monitor", 40 * MIB, 4 * MIB, 10),
    Tier("hold", 1, 4 * MIB, 20),
)
KEEP = "keep"
VERDICTS = tuple(t.verdict for t in TIERS) + (KEEP,)

# Candidates for OPTIMIZE TABLE: InnoDB tables of at least 256 MiB with 32 MiB and 10% free.
CANDIDATE_ENGINE = "InnoDB"
CANDIDATE_MIN_SIZE = 256 * MIB
CANDIDATE_MIN_FREE = 32 * MIB
CANDIDATE_MIN_RATIO_PCT = 10

# Name fragments of tables that keep free pages by nature (log, session and history
# tables), plus the suffix of history tables.
CHURN_FRAGMENTS = ("log", "session", "history")
CHURN_SUFFIX = "_h"


def size_bytes() -> Column:
    return F.col("data_length") + F.col("index_length")


def ratio_at_least(free: Column, size: Column, pct: int) -> Column:
    """``free / size >= pct / 100`` in exact integer arithmetic."""
    return free.cast("decimal(38,0)") * 100 >= size.cast("decimal(38,0)") * pct


def log_like(name: Column) -> Column:
    """Whether a table name looks like a log, session or history table, ignoring case."""
    lower = F.lower(name)
    cond = lower.endswith(CHURN_SUFFIX)
    for frag in CHURN_FRAGMENTS:
        cond = cond | lower.contains(frag)
    return cond


STAT_COLUMNS = MEASURE_KEYS + ["table_type", "engine", "data_length", "index_length", "data_free"]


def latest_measurement(rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """``rows`` of each server's latest ``measured_at`` in ``stats`` (default ``rows``),
    each measured table once.

    Filters written on ``rows`` before this call reach the Parquet scan. Rows equal on
    the measurement key are copies, so a hash ``distinct`` of the projected columns
    removes them (with a map-side partial step).
    """
    stats = rows if stats is None else stats
    latest = stats.groupBy("server").agg(F.max("measured_at").alias("measured_at"))
    return rows.select(*STAT_COLUMNS).join(latest, ["server", "measured_at"], "left_semi").distinct()


def scope(schema: str = "app", base_only: bool = True) -> Column:
    cond = F.col("table_schema") == schema
    if base_only:
        cond = cond & (F.col("table_type") == "BASE TABLE")
    return cond


def base_tables(stats: DataFrame, schema: str = "app") -> DataFrame:
    return stats.filter(scope(schema))


def _metrics(df: DataFrame) -> DataFrame:
    size = size_bytes()
    return df.select(
        "*",
        bytes_to_mib(size).alias("total_mb"),
        bytes_to_mib(F.col("data_free")).alias("free_mb"),
        round_ratio(F.col("data_free").cast("decimal(38,0)") * 100, size, 2, 20).alias("free_pct"))


def fragmentation(stats: DataFrame, schema: str = "app") -> DataFrame:
    """``total_mb``, ``free_mb``, ``free_pct`` and engine per base table of each server's
    latest measurement, largest free space first."""
    latest = latest_measurement(stats.filter(scope(schema)), stats)
    return (_metrics(latest)
            .select("server", "table_schema", "table_name", "total_mb", "free_mb", "free_pct",
                    "engine")
            .orderBy(F.desc_nulls_last("free_mb"), F.desc_nulls_last("free_pct"), "server",
                     "table_name"))


def optimize_candidates(stats: DataFrame, schema: str = "app") -> DataFrame:
    """Large fragmented InnoDB tables worth rebuilding, each with its statement."""
    size, free = size_bytes(), F.col("data_free")
    wanted = scope(schema) & (F.col("engine") == CANDIDATE_ENGINE) & (size >= CANDIDATE_MIN_SIZE) \
        & (free >= CANDIDATE_MIN_FREE) & ratio_at_least(free, size, CANDIDATE_MIN_RATIO_PCT)
    cand = latest_measurement(stats.filter(wanted), stats)
    name = lambda c: F.replace(F.col(c), F.lit("`"), F.lit("``"))  # a backquote in a name is doubled
    sql = F.concat(F.lit("OPTIMIZE TABLE `"), name("table_schema"), F.lit("`.`"), name("table_name"), F.lit("`;"))
    return (_metrics(cand)
            .select("server", "table_name", "total_mb", "free_mb", "free_pct",
                    sql.alias("optimize_sql"))
            .orderBy(F.desc_nulls_last("free_mb"), F.desc_nulls_last("total_mb"), "server",
                     "table_name"))


def churn_tables(stats: DataFrame, schema: str = "app") -> DataFrame:
    """Size and free space of log-like tables of any type (views have null metrics)."""
    latest = latest_measurement(
        stats.filter(scope(schema, base_only=False) & log_like(F.col("table_name"))), stats)
    return (_metrics(latest)
            .select("server", "table_name", "total_mb", "free_mb", "free_pct")
            .orderBy(F.desc_nulls_last("free_mb"), F.desc_nulls_last("free_pct"), "server",
                     "table_name"))


def verdict(size: Column, free: Column, tiers: tuple[Tier, ...] = TIERS) -> Column:
    """The first tier whose minimums are all met, else ``keep`` (also for a null size)."""
    out = None
    for t in tiers:
        cond = (size >= t.min_size) & (free >= t.min_free) & ratio_at_least(free, size,
                                                                             t.min_ratio_pct)
        out = F.when(cond, F.lit(t.verdict)) if out is None else out.when(cond,
                                                                          F.lit(t.verdict))
    return out.otherwise(F.lit(KEEP))


def classify(stats: DataFrame, schema: str = "app", tiers: tuple[Tier, ...] = TIERS,
             hold_churn: bool = False) -> DataFrame:
    """Verdict per base table of each server's latest measurement.

    With ``hold_churn``, log-like tables that would need maintenance are put on hold.
    """
    latest = latest_measurement(stats.filter(scope(schema)), stats)
    size, free = size_bytes(), F.col("data_free")
    v = verdict(size, free, tiers)
    churn = log_like(F.col("table_name"))
    if hold_churn:
        v = F.when(churn & (v != F.lit(KEEP)), F.lit("hold")).otherwise(v)
    return latest.select("server", "table_name", "engine", size.cast("bigint").alias("size_bytes"),
                         free.cast("bigint").alias("free_bytes"), v.alias("verdict"),
                         churn.alias("log_like"))


def fragmentation_summary(classified: DataFrame) -> DataFrame:
    """Per server: tables, total and free MiB, and tables per verdict (map-side partial
    aggregation, so a server with a huge catalog is no hot spot)."""
    counts = [F.count_if(F.col("verdict") == v).cast("bigint").alias(v) for v in VERDICTS]
    agg = classified.groupBy("server").agg(
        F.count(F.lit(1)).cast("bigint").alias("tables"),
        F.sum(F.col("size_bytes").cast("decimal(38,0)")).alias("_size"),
        F.sum(F.col("free_bytes").cast("decimal(38,0)")).alias("_free"),
        *counts)
    return agg.select("server", "tables",
                      round_ratio(F.col("_size"), BYTES_PER_MIB, 2, 24).alias("total_mb"),
                      round_ratio(F.col("_free"), BYTES_PER_MIB, 2, 24).alias("free_mb"),
                      *VERDICTS)


def fragmentation_trend(stats: DataFrame, schema: str = "app") -> DataFrame:
    """Size and free space of each base table per measurement, with the change since the
    table's previous measurement on the same server.

    The rows are hash-partitioned once by ``(server, table_name)``; both the duplicate
    removal and the ``lag`` window reuse that partitioning.
    """
    scoped = base_tables(stats, schema).select(
        "server", "table_schema", "table_name", "measured_at", "data_length", "index_length",
        "data_free")
    deduped = scoped.repartition("server", "table_name").distinct()
    w = Window.partitionBy("server", "table_name").orderBy("measured_at")
    size = size_bytes().cast("decimal(38,0)")
    free = F.col("data_free").cast("decimal(38,0)")
    with_prev = deduped.select(
        "server", "table_name", "measured_at",
        F.lag("measured_at").over(w).alias("prev_measured_at"),
        size.alias("_size"), free.alias("_free"),
        F.lag(size).over(w).alias("_psize"), F.lag(free).over(w).alias("_pfree"))
    return with_prev.select(
        "server", "table_name", "measured_at", "prev_measured_at",
        round_ratio(F.col("_size"), BYTES_PER_MIB, 2, 20).alias("total_mb"),
        round_ratio(F.col("_free"), BYTES_PER_MIB, 2, 20).alias("free_mb"),
        round_ratio(F.col("_size") - F.col("_psize"), BYTES_PER_MIB, 2, 20).alias("total_change_mb"),
        round_ratio(F.col("_free") - F.col("_pfree"), BYTES_PER_MIB, 2, 20).alias("free_change_mb"))


def table_growth(stats: DataFrame, schema: str = "app",
                 limit_bytes: int = TIERS[0].min_size) -> DataFrame:
    """Per base table and measurement after its first: growth in MiB per day since the
    previous measurement, and whole days until it reaches ``limit_bytes`` (by default the
    size of the optimize-now tier) at that pace; null when it is not growing or already
    there. Exact integer arithmetic; one shuffle by ``(server, table_name)``.
    """
    scoped = base_tables(stats, schema).select(
        "server", "table_schema", "table_name", "measured_at", "data_length", "index_length",
        "data_free")
    deduped = scoped.repartition("server", "table_name").distinct()
    w = Window.partitionBy("server", "table_name").orderBy("measured_at")
    size = size_bytes().cast("decimal(38,0)")
    steps = deduped.select(
        "server", "table_name", "measured_at",
        F.lag("measured_at").over(w).alias("prev_measured_at"),
        size.alias("_size"), F.lag(size).over(w).alias("_psize")) \
        .filter(F.col("prev_measured_at").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("prev_measured_at"), F.col("measured_at")) \
        .cast("decimal(38,0)")
    grown = F.col("_size") - F.col("_psize")
    per_day = round_ratio(grown * 86400, F.lit(BYTES_PER_MIB).cast("decimal(38,0)") * seconds, 2, 20)
    remaining = F.lit(limit_bytes).cast("decimal(38,0)") - F.col("_size")
    # ceil(remaining * seconds / (grown * 86400)) for a growing table below the limit.
    num, den = remaining * seconds, grown * 86400
    days = F.when((grown > 0) & (remaining > 0) & (seconds > 0),
                  ((num + den - 1 - (num + den - 1) % den) / den).cast("bigint"))
    return steps.select("server", "table_name", "measured_at", "prev_measured_at",
                        bytes_to_mib(F.col("_size")).alias("total_mb"),
                        per_day.alias("growth_mb_per_day"), days.alias("days_to_limit"))


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables.

def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_stats")


def frag_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fragmentation(_stats(spark, tables_dir))


def frag_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return optimize_candidates(_stats(spark, tables_dir))


def frag_log_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_tables(_stats(spark, tables_dir))


def frag_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(_stats(spark, tables_dir))


def frag_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fragmentation_summary(classify(_stats(spark, tables_dir)))


def verdict_changes(stats: DataFrame, schema: str = "app") -> DataFrame:
    """Measurements at which a base table's verdict differs from its previous one.

    Each measurement is compared with the latest earlier one of the same server and table,
    even if the table was missing in between. A first measurement gives no row.
    """
    seen = base_tables(stats, schema).select(
        "server", "table_name", "measured_at",
        verdict(size_bytes(), F.col("data_free")).alias("verdict")).distinct()
    w = Window.partitionBy("server", "table_name").orderBy("measured_at")
    return seen.withColumn("prev_measured_at", F.lag("measured_at").over(w)) \
        .withColumn("prev_verdict", F.lag("verdict").over(w)) \
        .filter(F.col("prev_verdict") != F.col("verdict")) \
        .select("server", "table_name", "measured_at", "prev_measured_at", "prev_verdict", "verdict")


def frag_verdict_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables whose maintenance verdict changed between measurements."""
    return verdict_changes(read_table(spark, tables_dir, "table_stats"))


def frag_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fragmentation_trend(_stats(spark, tables_dir))


def table_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_growth(_stats(spark, tables_dir))
