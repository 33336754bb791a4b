"""Key watermarks and the export run ledger, kept as small versioned Parquet tables.

The control table ``(table_name, last_id)`` records the highest key each table has
exported. It lives beside the exports, not in the source database, so data and watermark
are committed in a fixed order: write the data, then publish a new control version.
Readers take the newest version whose write completed (Spark's ``_SUCCESS`` marker), so a
crashed publish is invisible. One writer per store is assumed.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dbcourier import fs

CONTROL_SCHEMA = "table_name string, last_id bigint"
LEDGER_SCHEMA = "table_name string, day string, low bigint, high bigint, state string"
PENDING = "pending"
COMMITTED = "committed"


class VersionedTable:
    """A table stored as numbered Parquet versions ``v000001``, ``v000002``, ...

    Each write publishes a whole new version; nothing is updated in place, so a failed
    write leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = spark.createDataFrame([], schema).columns
        self._rows: dict[int, list] = {}

    def _complete_versions(self) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit() and \
                    fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
        return sorted(out)

    def current_version(self) -> int:
        versions = self._complete_versions()
        return versions[-1] if versions else 0

    def read(self) -> DataFrame:
        version = self.current_version()
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{version:06d}")

    def rows(self) -> list:
        """The current version's rows. Versions never change once complete, so each is
        fetched once; the tables are small by construction (one row per table or day)."""
        version = self.current_version()
        if version == 0:
            return []
        if version not in self._rows:
            self._rows[version] = self.read().collect()
        return self._rows[version]

    def publish(self, df: DataFrame, single_file: bool = True) -> int:
        """Write ``df`` as the next version and return its number. Control data has one row
        per table or day and fits a single file; larger tables keep their partitions."""
        version = max([self.current_version()] + [
            int(n[1:]) for n in fs.list_dirs(self.spark, self.root)
            if n.startswith("v") and n[1:].isdigit()]) + 1
        rows = df.select(*self.columns)
        (rows.coalesce(1) if single_file else rows).write.mode("overwrite") \
            .parquet(f"{self.root}/v{version:06d}")
        return version


def last_ids(control: DataFrame, tables: DataFrame, initial: int = 0) -> DataFrame:
    """``(table_name, last_id)`` for every table in ``tables``: the saved watermark, or
    ``initial`` when the control row is missing or its value is null."""
    saved = control.select("table_name", F.col("last_id").alias("_saved"))
    return (tables.select("table_name").join(saved, "table_name", "left")
            .select("table_name", F.coalesce("_saved", F.lit(initial)).cast("bigint")
                    .alias("last_id")))


def numeric_key(c: Column) -> Column:
    """A key as a 64-bit number: integers as they are, text through a decimal (so
    ``12.7`` counts as 12) and unparsable text as null."""
    return c.try_cast("decimal(38,6)").try_cast("bigint")


def upsert_watermarks(control: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or replace each updated table's watermark (replace, not the larger)."""
    new = updates.select("table_name", F.col("last_id").alias("_new"))
    return (control.join(new, "table_name", "full_outer")
            .select("table_name",
                    F.when(F.col("_new").isNotNull() | F.col("last_id").isNull(), F.col("_new"))
                    .otherwise(F.col("last_id")).alias("last_id")))


class ControlStore:
    """Watermarks of key-incremental exports, with the run ledger beside them.

    Tables may be exported by several threads of one process: each update reads and
    publishes a version under one lock.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.control = VersionedTable(spark, f"{root.rstrip('/')}/control", CONTROL_SCHEMA)
        self.ledger = VersionedTable(spark, f"{root.rstrip('/')}/ledger", LEDGER_SCHEMA)
        self._lock = threading.Lock()

    def seed(self, control: DataFrame) -> None:
        """Publish ``control`` as the first version (for example copied from a database)."""
        self.control.publish(control.select("table_name", F.col("last_id").cast("bigint")))

    def read(self) -> DataFrame:
        return self.control.read()

    def last_id(self, table: str, initial: int = 0) -> int:
        for r in self.control.rows():
            if r["table_name"] == table:
                return initial if r["last_id"] is None else int(r["last_id"])
        return initial

    def set_last_id(self, table: str, value: int) -> None:
        """Insert or replace one table's watermark as a new control version. The control
        rows are few (one per table), so the next version is built from the current one's
        rows without a shuffle."""
        with self._lock:
            rows = [(r["table_name"], r["last_id"]) for r in self.control.rows()
                    if r["table_name"] != table] + [(table, int(value))]
            self.control.publish(self.spark.createDataFrame(rows, CONTROL_SCHEMA))

    def raise_last_id(self, table: str, value: int) -> None:
        """Move one table's watermark up to ``value``; never down."""
        if value > self.last_id(table):
            self.set_last_id(table, value)

    def ledger_entry(self, table: str, day: str) -> dict | None:
        for r in self.ledger.rows():
            if r["table_name"] == table and r["day"] == day:
                return r.asDict()
        return None

    def pending_days(self, table: str) -> list[dict]:
        """Days of ``table`` whose range is recorded but not committed, lowest keys first."""
        return sorted((r.asDict() for r in self.ledger.rows()
                       if r["table_name"] == table and r["state"] == PENDING),
                      key=lambda entry: (entry["low"], entry["day"]))

    def record(self, table: str, day: str, low: int, high: int | None, state: str) -> None:
        """Insert or replace the ledger row of ``(table, day)`` (one row per table and day)."""
        with self._lock:
            rows = [tuple(r) for r in self.ledger.rows()
                    if not (r["table_name"] == table and r["day"] == day)]
            rows.append((table, day, low, high, state))
            self.ledger.publish(self.spark.createDataFrame(rows, LEDGER_SCHEMA))
