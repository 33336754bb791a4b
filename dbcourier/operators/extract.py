"""Extraction strategies: which rows of a source table one export run takes.

Every strategy is a filter and a whole-row ``DISTINCT`` on raw values. Files are sorted on
the strategy's column (``in_file_order``). Cleansing comes last, so rows that only become
equal after cleansing are all kept, and filters see raw values.

Scale notes: the filter is a literal comparison, so it reaches the Parquet or JDBC scan.
``DISTINCT`` alone is a hash aggregate with a map-side partial step, so copies of one row are
merged before the shuffle. Sorted files range-partition on the strategy column and a 64-bit
hash of the row: copies meet in one range, so the same shuffle serves ``DISTINCT`` too, a hot
key value still spreads over partitions, and the bounds that Spark samples stay small however
wide the rows are.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbcourier.operators.watermark import numeric_key

FULL = "full"
YEAR = "year"
RECENT = "recent"
KEY = "key"

# Year rules: an integer year column, or a yyyyMMdd text date compared as a text range.
YEAR_EQ = "year_eq"
YYYYMMDD_YEAR_RANGE = "yyyymmdd_year_range"


@dataclass(frozen=True)
class TableSpec:
    """How one table is exported. Strategy precedence is full, year, recent, key."""

    name: str
    key: str | None = None
    year_rule: tuple[str, str] | None = None  # (rule, column)
    recent_col: str | None = None
    full: bool = False
    collated: bool = False  # remove duplicates as a case-insensitive source database does

    @property
    def strategy(self) -> str:
        if self.full:
            return FULL
        if self.year_rule:
            return YEAR
        if self.recent_col:
            return RECENT
        if self.key:
            return KEY
        raise ValueError(f"table {self.name} has no export strategy")

    @property
    def mode(self) -> str:
        """The mode label recorded in the manifest."""
        s = self.strategy
        if s == FULL:
            return "full_snapshot"
        if s == YEAR:
            return f"year_snapshot({self.year_rule[1]})"
        if s == RECENT:
            return "created_at_last_1day"
        return f"id({self.key})"


def dedup(df: DataFrame) -> DataFrame:
    """Whole-row duplicate removal (partial and final hash aggregate)."""
    return df.distinct()


def dedup_collated(df: DataFrame) -> DataFrame:
    """One row of each group that a case-insensitive, space-padding collation calls equal:
    text compares in lower case and without trailing spaces, other columns as they are."""
    folded = {f"_folded_{i}": F.rtrim(F.lower(df[f.name])) for i, f in enumerate(df.schema.fields)
              if isinstance(f.dataType, T.StringType)}
    others = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    return df.withColumns(folded).dropDuplicates([*folded, *others]).select(*df.columns)


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a row, to spread and order rows that tie on a sort key."""
    return F.xxhash64(*[df[f.name] for f in df.schema.fields
                        if not isinstance(f.dataType, (T.MapType, T.VariantType))])


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row. Each value goes in with its length and each null with a mark of its
    own, so rows that differ only in which column is null differ in their digest."""
    def part(field: T.StructField) -> Column:
        value = df[field.name]
        text = F.hex(value) if isinstance(field.dataType, T.BinaryType) else value.cast("string")
        return F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat_ws(",", *[part(f) for f in df.schema.fields]), 256)


def year_filter(col: Column, year: int, rule: str) -> Column:
    if rule == YEAR_EQ:
        return col == F.lit(year)
    if rule == YYYYMMDD_YEAR_RANGE:
        # A range on the raw text, not year(parse(col)): it is pushed to the scan.
        return (col >= F.lit(f"{year}0101")) & (col < F.lit(f"{year + 1}0101"))
    raise ValueError(f"unknown year rule: {rule}")


def year_snapshot(df: DataFrame, col: str, year: int, rule: str) -> DataFrame:
    """Distinct rows of one year."""
    return dedup(df.filter(year_filter(F.col(col), year, rule)))


def recent_rows(df: DataFrame, col: str, as_of: datetime,
                lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """Distinct rows with ``col >= as_of - lookback``. ``as_of`` is on the same wall clock
    as ``col``; there is no upper bound."""
    return dedup(df.filter(F.col(col) >= F.lit(as_of - lookback)))


def window_rows(df: DataFrame, col: str, start: datetime, end: datetime) -> DataFrame:
    """Distinct rows with ``start <= col < end``."""
    return dedup(df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))))


def key_range(df: DataFrame, key: str, last_id: int, high: int | None = None) -> DataFrame:
    """Rows whose key is strictly above ``last_id`` (and at most ``high``), copies included."""
    cond = F.col(key) > F.lit(last_id)
    if high is not None:
        whole = isinstance(df.schema[key].dataType, T.IntegralType)
        cond = cond & ((F.col(key) if whole else numeric_key(F.col(key))) <= F.lit(high))
    return df.filter(cond)


def id_increment(df: DataFrame, key: str, last_id: int, high: int | None = None) -> DataFrame:
    """Distinct rows whose key is strictly above ``last_id`` (and at most ``high``)."""
    return dedup(key_range(df, key, last_id, high))


def extract(df: DataFrame, spec: TableSpec, run_year: int | None = None,
            as_of: datetime | None = None, last_id: int = 0,
            high: int | None = None) -> DataFrame:
    """The distinct raw rows ``spec`` exports (before cleansing), in no order."""
    if spec.collated:
        return dedup_collated(extract(df, replace(spec, collated=False), run_year, as_of, last_id, high))
    s = spec.strategy
    if s == FULL:
        return dedup(df)
    if s == YEAR:
        rule, col = spec.year_rule
        return year_snapshot(df, col, run_year, rule)
    if s == RECENT:
        return recent_rows(df, spec.recent_col, as_of)
    return id_increment(df, spec.key, last_id, high)


def in_file_order(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct ``rows``, ascending on the strategy's column, with one shuffle. A full
    snapshot has no order, and the rows of an integer year are all equal in it."""
    s = spec.strategy
    if s == FULL or (s == YEAR and spec.year_rule[0] == YEAR_EQ):
        return rows
    col = {YEAR: spec.year_rule and spec.year_rule[1], RECENT: spec.recent_col, KEY: spec.key}[s]
    spread = "_row_hash"
    while spread in rows.columns:
        spread += "_"
    return (rows.withColumn(spread, row_hash(rows)).repartitionByRange(col, spread).distinct()
            .sortWithinPartitions(col, spread).drop(spread))
