"""Who causes InnoDB lock waits: roots of wait chains, their statements, and suspect digests.

Wait chains are followed by frontier joins, statements are found by an as-of join over time
buckets, and digests are compared with waits through sums. None of them needs a window over
a whole server or thread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbcourier.plans.workload import SQL_TEXT_CHARS, digest_increments
from dbcourier.session import shared_dir
from dbcourier.sources.tables import read_table

SCRAPE = ["server", "scraped_at"]
BUCKET = "HOUR"  # width of the time buckets in which statements and waits meet
LAGS = range(4)  # intervals by which calls may run ahead of lock waits
MIN_PAIRS = 3


def wait_chains(lock_waits: DataFrame) -> DataFrame:
    """``(server, scraped_at, root_thread_id, thread_id, direct)``: every thread that waits for
    a root, directly or through other waiting threads.

    A root blocks a thread and does not wait itself. Each step joins the threads found last
    with those that wait for them, until no new one is found; circles end there as well.
    """
    spark = lock_waits.sparkSession
    shared_dir(spark)
    waits = lock_waits.select(*SCRAPE, F.col("requesting_thread_id").alias("thread_id"),
                              F.col("blocking_thread_id").alias("blocker")).distinct().checkpoint()
    waiting = waits.select(*SCRAPE, F.col("thread_id").alias("blocker"))
    steps = [waits.filter("blocker is not null").join(waiting, [*SCRAPE, "blocker"], "left_anti")
             .select(*SCRAPE, F.col("blocker").alias("root_thread_id"), "thread_id", F.lit(True).alias("direct"))
             .checkpoint()]
    while not steps[-1].isEmpty():
        known = reduce(DataFrame.unionAll, steps)
        last = steps[-1].select(*SCRAPE, "root_thread_id", F.col("thread_id").alias("blocker"))
        found = last.join(waits, [*SCRAPE, "blocker"]).select(*SCRAPE, "root_thread_id", "thread_id").distinct()
        steps.append(found.join(known, [*SCRAPE, "root_thread_id", "thread_id"], "left_anti")
                     .withColumn("direct", F.lit(False)).checkpoint())
    return reduce(DataFrame.unionAll, steps)


def root_blockers(lock_waits: DataFrame, threads: DataFrame, statements: DataFrame) -> DataFrame:
    """Per scrape, the sessions at the root of lock-wait chains: how many threads they hold up,
    and their session and latest statement if a capture was taken at that time."""
    roots = wait_chains(lock_waits).groupBy(*SCRAPE, "root_thread_id").agg(
        F.count_if("direct").alias("direct"), F.count(F.lit(1)).alias("blocked"))
    here = [F.col("captured_at").alias("scraped_at"), F.col("thread_id").alias("root_thread_id")]
    key = [*SCRAPE, "root_thread_id"]
    sessions = threads.select("server", *here, "processlist_id", "processlist_user")
    latest = (statements.select("server", *here, "event_id", F.substring("sql_text", 1, SQL_TEXT_CHARS).alias("sql_text"))
              .join(roots.select(*key), key, "left_semi")
              .groupBy(*key).agg(F.max_by("sql_text", "event_id").alias("sql_text")))
    return roots.join(sessions, key, "left").join(latest, key, "left").select(
        *key, "direct", "blocked", "processlist_id", "processlist_user", "sql_text")


def statements_as_of(lookups: DataFrame, statements: DataFrame) -> DataFrame:
    """``lookups`` (id, server, thread_id, at) that have one, with the thread's ``statement`` at
    that time: the last one started by then.

    Statements meet the lookups in the bucket of their start. Where a bucket has no earlier
    statement, the last one of the nearest earlier bucket counts; those are few per thread.
    """
    thread = ["server", "thread_id"]
    bucket = lambda c: F.date_trunc(BUCKET, c).cast("timestamp_ntz")
    payload = F.struct("started_at", "event_id", "end_event_id", "timer_wait", "digest",
                       F.substring("sql_text", 1, SQL_TEXT_CHARS).alias("sql_text"))
    # Copies of an event are merged before the join; the newest capture knows most.
    events = (statements.join(lookups.select(*thread).distinct(), thread, "left_semi")
              .groupBy(*thread, "event_id").agg(F.max_by(payload, "captured_at").alias("s"))
              .filter("s.started_at is not null").select(*thread, bucket(F.col("s.started_at")).alias("bucket"), "s"))
    order = F.struct("s.started_at", "s.event_id")
    asked = lookups.withColumn("bucket", bucket(F.col("at")))
    within = (asked.join(events, [*thread, "bucket"]).filter(F.col("s.started_at") <= F.col("at"))
              .groupBy("id").agg(F.max_by("s", order).alias("within")))

    last = events.groupBy(*thread, "bucket").agg(F.max_by("s", order).alias("s"))
    marks = last.unionByName(asked.select(*thread, "bucket").distinct(), allowMissingColumns=True) \
        .groupBy(*thread, "bucket").agg(F.any_value("s", True).alias("s"))
    earlier = Window.partitionBy(*thread).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = marks.select(*thread, "bucket", F.last("s", True).over(earlier).alias("before"))
    return (asked.join(within, "id", "left").join(before, [*thread, "bucket"], "left")
            .select("id", F.coalesce("within", "before").alias("statement")).filter("statement is not null"))


def lock_wait_statements(lock_waits: DataFrame, statements: DataFrame) -> DataFrame:
    """For every lock wait, the statement that waited and the one its blocker had last started,
    and whether that one still ran. An idle transaction holds locks after its last statement."""
    sides = F.array(F.struct(F.lit("waiting").alias("side"), F.col("requesting_thread_id").alias("thread_id")),
                    F.struct(F.lit("blocking").alias("side"), F.col("blocking_thread_id").alias("thread_id")))
    lookups = (lock_waits.select("wait_id", "server", F.col("wait_started").alias("at"), F.explode(sides).alias("x"))
               .filter("x.thread_id is not null")
               .select(F.struct("wait_id", "x.side").alias("id"), "server", "x.thread_id", "at"))
    found = statements_as_of(lookups, statements).select("id.wait_id", "id.side", "statement")
    of = lambda side: F.any_value(F.when(F.col("side") == side, F.col("statement")), True).alias(side)
    both = found.groupBy("wait_id").agg(of("waiting"), of("blocking"))
    b = F.col("blocking")
    since = F.timestamp_diff("MICROSECOND", b["started_at"], F.col("wait_started")).cast("decimal(20,0)")
    running = F.when(b["timer_wait"] > since * 1_000_000, True) \
        .when(b.isNotNull() & b["end_event_id"].isNotNull() & b["timer_wait"].isNotNull(), False)
    return lock_waits.join(both, "wait_id", "left").select(
        "wait_id", "server", "wait_started", F.col("waiting.sql_text").alias("waiting_sql"),
        b["sql_text"].alias("blocking_sql"), b["digest"].alias("blocking_digest"),
        b["started_at"].alias("blocking_started"), running.alias("blocker_running"))


def waits_per_interval(snapshots: DataFrame, lock_waits: DataFrame) -> DataFrame:
    """``(server, scraped_at, waits)`` for each interval between a server's successive
    snapshots, named by its end; the start is not part of it."""
    times = snapshots.select(*SCRAPE).distinct()
    previous = F.lag("scraped_at").over(Window.partitionBy("server").orderBy("scraped_at"))
    intervals = times.withColumn("start", previous).filter("start is not null")
    day = lambda c: F.to_date(c)
    covered = intervals.withColumn("day", F.explode(F.sequence(day("start"), day("scraped_at"))))
    counts = lock_waits.groupBy("server", F.col("scraped_at").alias("at")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("day", day("at"))
    inside = (covered.join(counts, ["server", "day"]).filter("at > start and at <= scraped_at")
              .groupBy(*SCRAPE).agg(F.sum("n").alias("waits")))
    return intervals.join(inside, SCRAPE, "left").select(*SCRAPE, F.coalesce("waits", F.lit(0)).alias("waits"))


def wait_drivers(snapshots: DataFrame, lock_waits: DataFrame) -> DataFrame:
    """Per server, digest and lag, the correlation between the digest's calls in an interval
    and the server's lock waits ``lag`` intervals later.

    Each interval carries the waits of the next ones, so a single aggregate sums up all lags.
    Intervals without calls add nothing to the sums of a digest and need no rows. Sums are
    exact, so a series that never changes has exactly no variance.
    """
    exact = lambda c: c.cast("decimal(38,0)")
    total = lambda c: exact(F.coalesce(F.sum(exact(c)), F.lit(0)))
    series = Window.partitionBy("server").orderBy("scraped_at")
    later = waits_per_interval(snapshots, lock_waits).select(
        *SCRAPE, *[F.lead("waits", lag).over(series).alias(f"w{lag}") for lag in LAGS])
    servers = later.groupBy("server").agg(*[F.struct(
        F.count(f"w{lag}").alias("n"), total(F.col(f"w{lag}")).alias("y"),
        total(exact(F.col(f"w{lag}")) * F.col(f"w{lag}")).alias("yy")).alias(f"s{lag}") for lag in LAGS])
    calls = digest_increments(snapshots).filter("digest is not null") \
        .groupBy(*SCRAPE, "digest").agg(F.sum("calls").alias("x"))
    x = lambda lag: F.when(F.col(f"w{lag}").isNotNull(), exact(F.col("x")))
    digests = calls.join(later, SCRAPE).groupBy("server", "digest").agg(*[F.struct(
        total(x(lag)).alias("x"), total(x(lag) * F.col("x")).alias("xx"),
        total(x(lag) * F.col(f"w{lag}")).alias("xy")).alias(f"d{lag}") for lag in LAGS])
    per_lag = F.explode(F.array(*[F.struct(F.lit(lag).alias("lag"), F.col(f"s{lag}").alias("s"), F.col(f"d{lag}").alias("d"))
                                  for lag in LAGS])).alias("p")
    seen = snapshots.filter("digest is not null").select("server", "digest").distinct()
    rows = seen.join(servers, "server", "left").join(digests, ["server", "digest"], "left").select("server", "digest", per_lag)
    return rows.select("server", "digest", "p.lag", F.coalesce("p.s.n", F.lit(0)).alias("pairs"), _pearson("p").alias("correlation"))


def _pearson(p: str) -> Column:
    """The coefficient from n, and sums of x, y, their squares and their products."""
    sums = {name: F.col(f"{p}.{name}") for name in ("s.n", "s.y", "s.yy", "d.x", "d.xx", "d.xy")}
    n, y, yy, x, xx, xy = (c.cast("decimal(38,0)") for c in sums.values())
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    r = (n * xy - x * y).cast("double") / (F.sqrt(spread_x.cast("double")) * F.sqrt(spread_y.cast("double")))
    return F.when((n >= MIN_PAIRS) & (spread_x > 0) & (spread_y > 0), F.round(r, 4))


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables.

def lock_root_blockers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_blockers(*(read_table(spark, tables_dir, t) for t in ("lock_waits", "threads", "statements")))


def lock_wait_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lock_wait_statements(*(read_table(spark, tables_dir, t) for t in ("lock_waits", "statements")))


def lock_wait_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wait_drivers(*(read_table(spark, tables_dir, t) for t in ("digest_snapshots", "lock_waits")))
