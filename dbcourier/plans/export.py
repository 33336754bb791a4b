"""Daily table exports: strategies, cleansing, dated CSV folders, watermarks and a manifest.

One export scans its source once: the selected distinct rows are staged with their exact
types below the shared folder, and both the CSV files and the returned rows come from that
copy. Only row counts and largest keys return to the driver. Key-incremental tables keep a
ledger of each day's key range, so a stopped or repeated run yields the files and the
watermark of one clean run.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dbcourier.functions.calendar import (SEOUL, day_prefix, day_window, iso_week_label,
                                          local_time, logical_year)
from dbcourier.functions.cleanse import clean_text, normalize_nulls, strip_whitespace
from dbcourier.operators import extract as ex
from dbcourier.operators.types import narrow_types
from dbcourier.operators.watermark import (COMMITTED, PENDING, ControlStore, VersionedTable,
                                           last_ids, numeric_key, upsert_watermarks)
from dbcourier.sinks.csv import daily_path, write_csv, write_weekly
from dbcourier.sources.tables import read_table
from dbcourier.session import new_run_dir

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "table string, mode string, rows bigint, location string, new_last_id bigint"


@dataclass
class ExportResult:
    table: str
    mode: str
    rows: int | None
    location: str | None
    new_last_id: int | None = None
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.table, self.mode, self.rows, self.location, self.new_last_id)


def _write_rows(raw: DataFrame, spec: ex.TableSpec, path: str) -> DataFrame:
    """Stage ``raw`` once, write its cleansed CSV to ``path`` and return the cleansed rows
    as read back from the staged copy."""
    folder = new_run_dir(raw.sparkSession, f"export-{spec.name}")
    raw.write.parquet(folder)
    staged = raw.sparkSession.read.schema(raw.schema).parquet(folder)
    write_csv(normalize_nulls(ex.in_file_order(staged, spec)), path)
    return normalize_nulls(staged)


def _write_increment(selected: DataFrame, spec: ex.TableSpec, path: str) -> DataFrame:
    """As :func:`_write_rows`, for selected rows that may hold copies. The distinct rows are
    shuffled once, in file order, and kept until both copies are written."""
    folder = new_run_dir(selected.sparkSession, f"export-{spec.name}")
    rows = ex.in_file_order(selected, spec).persist()
    try:
        rows.write.parquet(folder)
        write_csv(normalize_nulls(rows), path)
    finally:
        rows.unpersist()
    return normalize_nulls(selected.sparkSession.read.schema(selected.schema).parquet(folder))


def export_table(source: DataFrame, spec: ex.TableSpec, run_at: datetime, base: str,
                 store: ControlStore | None = None, as_of: datetime | None = None,
                 tz: str = SEOUL) -> tuple[ExportResult, DataFrame]:
    """Export one table for the run at ``run_at`` and return its manifest entry and the
    exported (cleansed) rows, unsorted.

    ``as_of`` (recent strategy) is a wall-clock time on the table's own clock; it
    defaults to ``run_at`` in ``tz``. A key-incremental table with a ``store`` may be
    exported again for the same day (see :func:`export_increment_rerunnable`).
    """
    path = daily_path(base, spec.name, run_at, tz)
    new_last = None
    if spec.strategy == ex.KEY and store is not None:
        entry, rows = export_increment_rerunnable(source, spec.name, spec.key, run_at, base,
                                                  store, tz)
        new_last = entry["low"] if entry["high"] is None else entry["high"]
    else:
        if as_of is None:
            as_of = local_time(run_at, tz).replace(tzinfo=None)
        rows = _write_rows(ex.extract(source, spec, logical_year(run_at, tz), as_of), spec, path)
        if spec.strategy == ex.KEY:
            new_last = rows.agg(F.max(numeric_key(F.col(spec.key)))).collect()[0][0] or 0
    return ExportResult(spec.name, spec.mode, rows.count(), path, new_last), rows


def export_tables(sources: dict[str, DataFrame], specs: list[ex.TableSpec], run_at: datetime,
                  base: str, store: ControlStore | None, max_parallel: int = 4,
                  tz: str = SEOUL) -> list[ExportResult]:
    """Export every configured table by its own strategy.

    Tables run as concurrent Spark jobs; a failing table is reported in its manifest
    entry (rows and location null) and does not stop the others. Running the day again
    exports the failed tables and rewrites the others with the same rows.
    """
    def run(spec: ex.TableSpec) -> ExportResult:
        try:
            result, _ = export_table(sources[spec.name], spec, run_at, base, store, tz=tz)
            return result
        except Exception as exc:  # one table's failure is reported, not propagated
            log.exception("export of %s failed", spec.name)
            return ExportResult(spec.name, spec.mode, None, None, None, error=str(exc))

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        return list(pool.map(run, specs))


def manifest(spark: SparkSession, results: list[ExportResult]) -> DataFrame:
    """One manifest row per export (a handful of rows, built on the driver)."""
    return spark.createDataFrame([r.as_row() for r in results], MANIFEST_SCHEMA)


def _open_day(source: DataFrame, table: str, key: str, day: str, store: ControlStore) -> dict:
    """Fix the key range ``(low, high]`` of a new day and record it as pending."""
    low = store.last_id(table)
    high = (source.filter(F.col(key) > F.lit(low)).agg(F.max(numeric_key(F.col(key))))
            .collect()[0][0])
    store.record(table, day, low, high, PENDING)
    return store.ledger_entry(table, day)


def export_increment_rerunnable(source: DataFrame, table: str, key: str, run_at: datetime,
                                base: str, store: ControlStore, tz: str = SEOUL,
                                stop_before_commit: bool = False
                                ) -> tuple[dict, DataFrame | None]:
    """Key-incremental export that a stopped or repeated run of the day cannot corrupt.

    The day's key range ``(low, high]`` is fixed and recorded as pending before any file
    is written. A rerun of a pending day reuses that range; a rerun of a committed day
    rewrites the files from the same range and leaves the watermark alone. Other days left
    pending are exported and committed first, so no two days overlap and the watermark
    never falls. The fixed upper bound also stops parallel reads from chasing rows that
    land during the run. ``stop_before_commit`` ends the run after the write, as a crash
    there would.
    """
    spec = ex.TableSpec(table, key=key)

    def write(entry: dict) -> DataFrame:
        low, high = entry["low"], entry["high"]
        # Without a high mark nothing is above the watermark: a header-only file.
        raw = source.limit(0) if high is None else ex.key_range(source, key, low, high)
        return _write_increment(raw, spec, f"{base.rstrip('/')}/{entry['day']}/{table}")

    def commit(entry: dict) -> None:
        if entry["high"] is not None:
            store.raise_last_id(table, entry["high"])
        store.record(table, entry["day"], entry["low"], entry["high"], COMMITTED)

    day = day_prefix(run_at, tz)
    for other in store.pending_days(table):
        if other["day"] != day:
            write(other)
            commit(other)
    entry = store.ledger_entry(table, day) or _open_day(source, table, key, day, store)
    rows = write(entry)
    if stop_before_commit:
        return entry, None
    if entry["state"] != COMMITTED:
        commit(entry)
    return {**entry, "state": COMMITTED}, rows


def backfill_rows(source: DataFrame, col: str, first_day: date, last_day: date,
                  cutoff_hour: int = 5) -> DataFrame:
    """All rows a day-by-day backfill exports, with their ``day`` (one pass, one shuffle).

    Day ``D`` holds ``[D-1 cutoff, D cutoff)`` on the column's own clock.
    """
    start, _ = day_window(first_day, cutoff_hour)
    _, end = day_window(last_day, cutoff_hour)
    raw = ex.window_rows(source, col, start, end)
    day = (F.to_date(F.col(col) - F.expr(f"INTERVAL {cutoff_hour} HOURS"))
           + F.expr("INTERVAL 1 DAY")).cast("date")
    cleaned = normalize_nulls(raw)
    return cleaned.select(day.alias("day"), *cleaned.columns)


def export_day(source: DataFrame, table: str, col: str, day: date, base: str,
               cutoff_hour: int = 5) -> str:
    """Export one backfill day to its own day folder; it can be rerun alone."""
    start, end = day_window(day, cutoff_hour)
    path = f"{base.rstrip('/')}/{day:%Y/%m/%d}/{table}"
    write_csv(normalize_nulls(ex.window_rows(source, col, start, end)), path)
    return path


def export_backfill(source: DataFrame, table: str, col: str, first_day: date, last_day: date,
                    base: str, cutoff_hour: int = 5, max_parallel: int = 8,
                    staging: str | None = None) -> dict[date, str]:
    """Re-export every day from ``first_day`` to ``last_day``, one CSV folder per day.

    One pass reads the source once (the whole range is a literal filter pushed to the
    scan), removes duplicates and cleanses, and stages the rows as Parquet partitioned by
    day in ``staging`` (a new folder below the shared folder by default). Each day's CSV is
    then written from its own staged partition, days running concurrently; a day that
    fails can be rerun alone with :func:`export_day`. Failures raise after the other days
    have finished.
    """
    if staging is None:
        staging = new_run_dir(source.sparkSession, f"backfill-{table}")
    rows = backfill_rows(source, col, first_day, last_day, cutoff_hour)
    # Ranges of day and row hash: a day has few files, and a busy day still splits.
    (rows.repartitionByRange("day", ex.row_hash(rows))
     .write.mode("overwrite").partitionBy("day").parquet(staging))
    staged = source.sparkSession.read.parquet(staging)
    days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    columns = source.columns

    def write_day(day: date) -> str:
        path = f"{base.rstrip('/')}/{day:%Y/%m/%d}/{table}"
        write_csv(staged.filter(F.col("day") == F.lit(day)).select(*columns), path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = {d: pool.submit(write_day, d) for d in days}
    return {d: f.result() for d, f in futures.items()}


def export_lag(control: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per key-exported table: saved watermark, largest key and distinct rows still above it.

    ``tables`` maps a table name to its frame and key column. The largest key is read from
    the key column alone; only rows above the watermark, a literal pushed to the scan, are
    compared whole.
    """
    names = control.sparkSession.createDataFrame([(n,) for n in tables], "table_name string")
    marks = {r["table_name"]: r["last_id"] for r in last_ids(control, names).collect()}
    parts = []
    for name, (df, key) in tables.items():
        mark = F.lit(int(marks[name])).cast("bigint")
        head = [F.lit(name).alias("table_name"), mark.alias("last_id")]
        parts.append(df.agg(F.max(key).cast("bigint").alias("max_id"))
                     .select(*head, "max_id", F.lit(0).cast("bigint").alias("pending_rows")))
        parts.append(ex.id_increment(df, key, int(marks[name])).agg(F.count(F.lit(1)).alias("n"))
                     .select(*head, F.lit(None).cast("bigint").alias("max_id"),
                             F.col("n").alias("pending_rows")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "last_id")
            .agg(F.max("max_id").alias("max_id"), F.max("pending_rows").alias("pending_rows")))


def weekly_rows(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows as exported weekly: every row unchanged, with its ISO week label first."""
    return df.select(iso_week_label(F.col(ts_col)).alias("iso_week"), *df.columns)


def weekly_export(df: DataFrame, base: str, name: str, ts_col: str,
                  staging: str | None = None) -> dict[str, str]:
    """Write ``df`` as one CSV export per ISO week of ``ts_col``, named ``<name>_<YYYY_WW>``."""
    if staging is None:
        staging = new_run_dir(df.sparkSession, f"weekly-{name}")
    return {week: path for week, path, _ in write_weekly(df, base, name, ts_col, staging)}


def weekly_datasets(datasets: dict[str, tuple[DataFrame, str]], base: str) -> tuple[list[tuple], dict[str, str]]:
    """Write several datasets (name: frame and time column) as weekly CSV exports.

    Returns ``(dataset, iso_week, export_name, rows)`` for every export written, and the
    error of each dataset that failed; a failure does not stop the others.
    """
    written, failed = [], {}
    for name, (df, ts_col) in datasets.items():
        try:
            weeks = write_weekly(df, base, name, ts_col, new_run_dir(df.sparkSession, f"weekly-{name}"))
            written += [(name, week, f"{name}_{week}", rows) for week, _, rows in weeks]
        except Exception as exc:  # reported, not propagated
            log.exception("weekly export of %s failed", name)
            failed[name] = str(exc)
    return written, failed


def merge_exports(state: VersionedTable, rows: DataFrame, key: str, updated: str, created: str) -> DataFrame:
    """Merge exported ``rows`` into ``state``, which holds one cleansed row per key, and
    return the new state. Readers see the old one until the new one is complete.

    The row with the latest ``updated`` time wins, or ``created`` where that is null; among
    equal times the greatest row, columns compared in order. Merging again changes nothing.
    """
    known = state.read().unionByName(normalize_nulls(rows))
    newest = F.max(F.struct(F.coalesce(updated, created).alias("_version"), *known.columns))
    state.publish(known.groupBy(F.col(key).alias("_key")).agg(newest.alias("_row")).select("_row.*").drop("_version"), single_file=False)
    return state.read()


def cleanse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values that cleansing turns into null, per table and column, with the number of
    distinct rows that hold each and their share of the column's non-null values."""
    def lost_values(name: str, df: DataFrame) -> DataFrame:
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        cells = ex.dedup(df).select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in texts])).alias("c"))
        cells = cells.select("c.*").filter("raw is not null")
        lost = F.when(clean_text(F.col("raw")).isNull(), strip_whitespace(F.col("raw")))
        # Few spellings count as missing, so a column has few groups.
        counts = cells.groupBy("column_name", lost.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        total = F.sum("rows").over(Window.partitionBy("column_name"))
        return counts.select(F.lit(name).alias("table_name"), "column_name", "value", "rows",
                             (F.col("rows") / total).alias("share")).filter("value is not null")

    return reduce(DataFrame.unionByName, [lost_values(n, df) for n, df in tables.items()])


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables. They export into a new folder below the
# session's shared folder and return the rows they exported.

LOGICAL_DATE = datetime(2026, 6, 30, 20, 0, tzinfo=timezone.utc)  # 2026-07-01 05:00 in Seoul
RECENT_AS_OF = datetime(2027, 1, 4, 5, 0)  # on created_at's wall clock
BACKFILL_FIRST, BACKFILL_LAST = date(2026, 12, 2), date(2027, 1, 5)

SALES_KEY = ex.TableSpec("sales_contract", key="id")
SALES_YEAR_EQ = ex.TableSpec("sales_contract", key="id", year_rule=(ex.YEAR_EQ, "fiscal_year"))
SALES_YEAR_RANGE = ex.TableSpec("sales_contract", key="id",
                                year_rule=(ex.YYYYMMDD_YEAR_RANGE, "issue_date"))
SALES_RECENT = ex.TableSpec("sales_contract", key="id", recent_col="created_at")
SALES_FULL = ex.TableSpec("sales_contract", full=True)
SALES_COLLATED = ex.TableSpec("sales_contract", full=True, collated=True)
# The daily run's configuration: precedence makes sales_contract a year snapshot.
DAILY_SPECS = [SALES_YEAR_RANGE, ex.TableSpec("all_types", key="id")]


def _store(spark: SparkSession, tables_dir: str, run_dir: str) -> ControlStore:
    store = ControlStore(spark, f"{run_dir}/state")
    store.seed(read_table(spark, tables_dir, "export_control"))
    return store


def _single(spark: SparkSession, tables_dir: str, spec: ex.TableSpec, label: str,
            as_of: datetime | None = None, run_at: datetime = LOGICAL_DATE) -> DataFrame:
    run_dir = new_run_dir(spark, label)
    source = read_table(spark, tables_dir, spec.name)
    store = _store(spark, tables_dir, run_dir) if spec.strategy == ex.KEY else None
    _, rows = export_table(source, spec, run_at, f"{run_dir}/out", store, as_of=as_of)
    return rows


def export_full_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, SALES_FULL, "export-full")


def export_year_eq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, SALES_YEAR_EQ, "export-year-eq")


def export_year_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, SALES_YEAR_RANGE, "export-year-range")


def export_recent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_at = datetime(2027, 1, 3, 20, 0, tzinfo=timezone.utc)  # 2027-01-04 05:00 in Seoul
    return _single(spark, tables_dir, SALES_RECENT, "export-recent", as_of=RECENT_AS_OF,
                   run_at=run_at)


def export_increment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single(spark, tables_dir, SALES_KEY, "export-increment")


def export_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "export-tables")
    store = _store(spark, tables_dir, run_dir)
    sources = {s.name: read_table(spark, tables_dir, s.name) for s in DAILY_SPECS}
    results = export_tables(sources, DAILY_SPECS, LOGICAL_DATE, f"{run_dir}/out", store)
    return manifest(spark, results)


def export_rerun_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped before its commit, a rerun, and a rerun after the commit."""
    run_dir = new_run_dir(spark, "export-rerun")
    store = _store(spark, tables_dir, run_dir)
    source = read_table(spark, tables_dir, "sales_contract")
    base = f"{run_dir}/out"
    export_increment_rerunnable(source, "sales_contract", "id", LOGICAL_DATE, base, store,
                                stop_before_commit=True)
    export_increment_rerunnable(source, "sales_contract", "id", LOGICAL_DATE, base, store)
    _, rows = export_increment_rerunnable(source, "sales_contract", "id", LOGICAL_DATE, base,
                                          store)
    return rows


def export_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the configured days and return the exported rows as staged (exact types,
    nulls kept), read back from the day-partitioned staging table."""
    run_dir = new_run_dir(spark, "export-backfill")
    source = read_table(spark, tables_dir, "sales_contract")
    staging = f"{run_dir}/staging"
    export_backfill(source, "sales_contract", "created_at", BACKFILL_FIRST, BACKFILL_LAST,
                    f"{run_dir}/out", staging=staging)
    staged = spark.read.parquet(staging)
    return staged.select(F.col("day").cast("date"), *source.columns)


def export_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    control = read_table(spark, tables_dir, "export_control")
    tables = {n: (read_table(spark, tables_dir, n), "id") for n in ("sales_contract", "all_types")}
    return export_lag(control, tables)


def weekly_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "weekly-export")
    source = read_table(spark, tables_dir, "sales_contract")
    weekly_export(source, f"{run_dir}/out", "sales_contract", "created_at")
    return weekly_rows(source, "created_at")


def export_collated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full export without the duplicates that the source's own collation sees."""
    return _single(spark, tables_dir, SALES_COLLATED, "export-collated")


def weekly_datasets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's exports of contracts, statements and lock waits, one row per file set."""
    times = {"sales_contract": "created_at", "statements": "captured_at", "lock_waits": "scraped_at"}
    datasets = {name: (read_table(spark, tables_dir, name), ts) for name, ts in times.items()}
    written, failed = weekly_datasets(datasets, f"{new_run_dir(spark, 'weekly-datasets')}/out")
    if failed:
        raise RuntimeError(f"weekly exports failed: {failed}")
    return spark.createDataFrame(written, "dataset string, iso_week string, export_name string, rows bigint")


def merge_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of the sales contracts after merging every exported row."""
    source = read_table(spark, tables_dir, "sales_contract")
    state = VersionedTable(spark, f"{new_run_dir(spark, 'merged-exports')}/state", source.schema)
    return merge_exports(state, source, "id", "updated_at", "created_at")


def cleanse_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleansing nulls in the exported tables, to find columns where it hurts."""
    return cleanse_audit({t: read_table(spark, tables_dir, t) for t in KEY_TABLES})


def narrow_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opt-in type narrowing applied to the type-coverage table."""
    return narrow_types(read_table(spark, tables_dir, "all_types"))


KEY_TABLES = ("sales_contract", "all_types")


def dedup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows of the sales contract table."""
    return ex.dedup(read_table(spark, tables_dir, "sales_contract"))


def normalize_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales contract row with its text cleansed (no filter, no duplicate removal)."""
    return normalize_nulls(read_table(spark, tables_dir, "sales_contract"))


def watermark_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved watermark of each key-exported table, 0 when missing or null."""
    control = read_table(spark, tables_dir, "export_control")
    names = spark.createDataFrame([(t,) for t in KEY_TABLES], "table_name string")
    return last_ids(control, names)


def watermark_advance(control: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per key-exported table: its watermark and the one an export would commit next, the
    largest numeric key above it (or the same watermark when there is none)."""
    names = control.sparkSession.createDataFrame([(n,) for n in tables], "table_name string")
    marks = {r["table_name"]: int(r["last_id"]) for r in last_ids(control, names).collect()}
    parts = []
    for name, (df, key) in tables.items():
        w = marks[name]
        parts.append(df.filter(F.col(key) > F.lit(w)).agg(
            F.coalesce(F.max(numeric_key(F.col(key))), F.lit(w)).alias("new_last_id"))
            .select(F.lit(name).alias("table_name"), F.lit(w).cast("bigint").alias("last_id"),
                    F.col("new_last_id").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watermark_advance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    control = read_table(spark, tables_dir, "export_control")
    return watermark_advance(control, {t: (read_table(spark, tables_dir, t), "id") for t in KEY_TABLES})


def watermark_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control table after both key tables' watermarks advance (insert or replace)."""
    control = read_table(spark, tables_dir, "export_control")
    advanced = watermark_advance_job(spark, tables_dir).select(
        "table_name", F.col("new_last_id").alias("last_id"))
    return upsert_watermarks(control, advanced)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export folder read back as text columns (header, quoted multi-line values)."""
    return (spark.read.option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8").csv(path))


def export_reconcile(spark: SparkSession, sources: dict[str, DataFrame], specs: list[ex.TableSpec],
                     run_at: datetime, base: str, store: ControlStore, tz: str = SEOUL) -> DataFrame:
    """Run the daily export and check it: per table, the rows its strategy selects from
    the source (counted independently, before the run moves any watermark), the rows in
    its manifest entry and the rows read back from its CSV files, and whether all agree.
    """
    year = logical_year(run_at, tz)
    as_of = local_time(run_at, tz).replace(tzinfo=None)

    def selected(spec: ex.TableSpec) -> DataFrame:
        low, high = 0, None
        if spec.strategy == ex.KEY:
            day = store.ledger_entry(spec.name, day_prefix(run_at, tz))
            low, high = (day["low"], day["high"]) if day else (store.last_id(spec.name), None)
        return ex.extract(sources[spec.name], spec, year, as_of, low, high)

    expected = [selected(s).agg(F.count(F.lit(1)).alias("expected_rows"))
                .select(F.lit(s.name).alias("table"), "expected_rows") for s in specs]
    results = export_tables(sources, specs, run_at, base, store, tz=tz)
    files = [read_export(spark, r.location).agg(F.count(F.lit(1)).alias("file_rows"))
             .select(F.lit(r.table).alias("table"), "file_rows") for r in results if r.location]
    out = manifest(spark, results).select("table", "mode", F.col("rows").alias("manifest_rows"))

    out = out.join(reduce(DataFrame.unionByName, expected), "table", "left")
    if files:
        out = out.join(reduce(DataFrame.unionByName, files), "table", "left")
    else:
        out = out.withColumn("file_rows", F.lit(None).cast("bigint"))
    ok = (F.col("expected_rows") == F.col("manifest_rows")) & (F.col("manifest_rows") == F.col("file_rows"))
    return out.select("table", "mode", F.col("expected_rows").cast("bigint"),
                      F.col("manifest_rows").cast("bigint"), F.col("file_rows").cast("bigint"),
                      F.coalesce(ok, F.lit(False)).alias("ok"))


def export_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "export-reconcile")
    store = _store(spark, tables_dir, run_dir)
    sources = {s.name: read_table(spark, tables_dir, s.name) for s in DAILY_SPECS}
    return export_reconcile(spark, sources, DAILY_SPECS, LOGICAL_DATE, f"{run_dir}/out", store)
