"""Global row numbers and fixed-size statement batches without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to one task. Here
rows are range-partitioned and sorted, each row gets its position inside its partition,
and a per-partition count (one small row per partition) gives each partition its offset.
The sorted rows are checkpointed to the shared folder first, so the counts and the final
numbers come from one fixed materialisation, and a lost executor recomputes nothing.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbcourier.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no",
                range_by: list[Column | str] | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in the global ``order``.

    ``order`` should be a total order (add tie breakers), or equal rows are numbered in
    an arbitrary but fixed order. ``range_by`` splits the rows into partitions; it defaults
    to ``order`` and must never decrease along it, such as a prefix of a long text. Spark
    samples its values for the partition bounds, so it should be narrow.
    """
    spark = df.sparkSession
    shared_dir(spark)
    staged = (df.repartitionByRange(*(range_by or order)).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_part", F.shiftright("_mid", _ROW_BITS)))
    counts = sorted(staged.groupBy("_part").count().collect())
    before = [0, *accumulate(n for _, n in counts)]
    offsets = spark.createDataFrame([(p, n) for (p, _), n in zip(counts, before)],
                                    "_part bigint, _offset bigint")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One small row for each partition, so the broadcast does not grow with the rows.
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1).drop("_mid", "_part", "_offset"))


def batch_of(row_no: Column, batch_size: int) -> Column:
    """1-based batch number of a 1-based row number."""
    return (F.floor((row_no - 1) / F.lit(batch_size)) + 1).cast("int")


def insert_all(lines: DataFrame, batch_size: int = 500, row_col: str = "row_no",
               line_col: str = "line", group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pack numbered value lines into ``INSERT ALL ... SELECT 1 FROM DUAL;`` statements of
    at most ``batch_size`` lines. Each group holds at most ``batch_size`` lines, so no task
    gathers more than one statement's worth of rows per group."""
    batched = lines.withColumn("batch_no", batch_of(F.col(row_col), batch_size))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(row_col).alias("n"),
                                                   F.col(line_col).alias("l"))))
    body = F.array_join(F.transform(ordered, lambda x: x["l"]), "\n")
    return (batched.groupBy(*group_cols, "batch_no")
            .agg(F.concat(F.lit("INSERT ALL\n"), body, F.lit("\nSELECT 1 FROM DUAL;\n"))
                 .alias("statement")))
