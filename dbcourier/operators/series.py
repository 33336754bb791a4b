"""Positions and look-back windows over long time series, without one task per series.

A ``lag`` or ``ROWS BETWEEN n PRECEDING`` window partitioned by a series puts the whole
series in one task; a server that holds a third of all scrapes would make that task hold a
third of the data. Here each sample gets its 1-based position in its series from a row
number inside a time bucket (a day by default) plus the number of samples in the series'
earlier buckets, which come from a small per-bucket count table. Predecessors are then
found by equi-joins on the position, which hash-partition on (series, position) and so
spread every series over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbcourier.session import shared_dir


def series_positions(df: DataFrame, keys: list[str], ts: str, bucket: Column | None = None,
                     name: str = "pos", checkpoint: bool = True) -> DataFrame:
    """Add ``name``: each row's 1-based position within its series ``keys`` ordered by
    ``ts`` (values of ``ts`` are unique within a series).

    With ``checkpoint`` the numbered rows are written once to the shared checkpoint
    folder, so the joins that follow read them instead of recomputing the input."""
    b = bucket if bucket is not None else F.date_trunc("day", F.col(ts))
    within = df.withColumn("_bucket", b).withColumn(
        "_within", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(ts)))
    # Counted from the numbered rows, so both branches share one shuffle of the input.
    counts = within.groupBy(*keys, "_bucket").agg(F.max("_within").alias("_n"))
    # One row per series and bucket: small, so a running sum per series is cheap.
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    out = (within.join(offsets, [*keys, "_bucket"], "inner")
           .withColumn(name, (F.col("_offset") + F.col("_within")).cast("bigint"))
           .drop("_bucket", "_within", "_offset"))
    if checkpoint:
        shared_dir(df.sparkSession)
        out = out.checkpoint(eager=True)
    return out


def previous_row(positioned: DataFrame, keys: list[str], cols: list[str],
                 pos: str = "pos", prefix: str = "prev_") -> DataFrame:
    """Join each row with its series predecessor's ``cols`` (as ``prefix + col``); the
    first row of a series has none and is dropped."""
    prev = positioned.select(*keys, (F.col(pos) + 1).alias(pos),
                             *[F.col(c).alias(prefix + c) for c in cols])
    return positioned.join(prev, [*keys, pos], "inner")


def preceding_stats(positioned: DataFrame, keys: list[str], value: str, n: int,
                    pos: str = "pos") -> DataFrame:
    """``(keys, pos, mean, count)`` over the up to ``n`` rows before each row.

    Each row is sent to the ``n`` positions after it and averaged there: ``n`` copies of a
    three-column projection, aggregated with a map-side partial step.
    """
    spread = positioned.select(*keys, F.explode(F.sequence(F.col(pos) + 1, F.col(pos) + n))
                               .alias(pos), F.col(value).cast("double").alias("_v"))
    return spread.groupBy(*keys, pos).agg(F.avg("_v").alias("mean"),
                                          F.count(F.lit(1)).alias("count"))
