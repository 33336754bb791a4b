"""What differs between two states of a table: changes since the last export, and copies gone wrong.

Successive exports are compared by a small snapshot of keys and row digests. A migrated table is
compared with its source by digests of ever smaller parts: key ranges, blocks of keys, keys,
and columns. Only the parts that differ are read at the next level.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbcourier.functions.calendar import SEOUL
from dbcourier.operators.extract import row_digest
from dbcourier.session import new_run_dir
from dbcourier.sinks.csv import daily_path, write_csv

INSERT, UPDATE, DELETE = "insert", "update", "delete"
SNAPSHOT_BUCKETS = 64
RANGES = 64  # key ranges at the first level of a comparison
BLOCK = 1024  # consecutive keys that share a digest at the second level
HASH_BITS = 40  # of each half of a digest, so that sums of many rows stay in 64 bits


def newest_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the greatest, comparing columns in table order, nulls lowest."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*df.columns)).alias("row")).select("row.*")


def write_snapshot(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write the key and digest of every row to ``path``, split by key, and return them.

    This is all that the next comparison needs to know of an export.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(SNAPSHOT_BUCKETS)).cast("int").alias("bucket")
    rows.select(bucket, F.col(key), row_digest(rows).alias("digest")).hint("rebalance", "bucket") \
        .write.partitionBy("bucket").parquet(path)
    schema = T.StructType([rows.schema[key], T.StructField("digest", T.StringType()), T.StructField("bucket", T.IntegerType())])
    return rows.sparkSession.read.schema(schema).parquet(path).drop("bucket")


def changed_rows(snapshot: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``rows`` that are new or changed since ``snapshot``, and the keys that it alone holds.

    The first columns are the key and ``change``. A deleted row has its key only. Keys must be
    unique on both sides.
    """
    before = snapshot.select(F.col(key).alias("_key"), F.col("digest").alias("_old"))
    marked = rows.withColumn("_new", row_digest(rows))
    both = marked.join(before, marked[key].eqNullSafe(before["_key"]), "full")
    change = F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), DELETE) \
        .when(F.col("_old") != F.col("_new"), UPDATE)
    kept = [c for c in rows.columns if c != key]
    return both.withColumn("change", change).filter("change is not null").select(
        F.coalesce(key, "_key").alias(key), "change", *kept)


def apply_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``rows`` with the changes applied: the state that they lead to."""
    gone = changes.select(F.col(key).alias("_key"))
    stay = rows.join(gone, rows[key].eqNullSafe(gone["_key"]), "left_anti")
    return stay.unionByName(changes.filter(F.col("change") != DELETE).select(*rows.columns))


def export_changes(previous: DataFrame, current: DataFrame, key: str, name: str, run_at: datetime, base: str,
                   tz: str = SEOUL) -> DataFrame:
    """Write the changes from one full export to the next as the day's CSV export ``name``.

    Unlike an increment by key, this finds updates and deletes. Returns the changes as read
    back from a stored copy.
    """
    spark = current.sparkSession
    folder = new_run_dir(spark, f"changes-{name}")
    snapshot = write_snapshot(newest_rows(previous, key), key, f"{folder}/snapshot")
    found = changed_rows(snapshot, newest_rows(current, key), key)
    found.write.parquet(f"{folder}/rows")
    stored = spark.read.schema(found.schema).parquet(f"{folder}/rows")
    write_csv(stored, daily_path(base, name, run_at, tz))
    return stored


def _digest_sums(columns: list[Column], sign: str = "_sign") -> list[Column]:
    """Two sums that are zero if both sides hold the same values, repeats counted.

    A null is told from other values by a flag, as hashes skip nulls.
    """
    parts = [x for c in columns for x in (c, c.isNull())]
    return [F.sum(F.col(sign) * F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 64 - HASH_BITS)) for seed in (1, 2)]


def _differs(names: list[str]) -> Column:
    return reduce(Column.__or__, [F.col(n) != 0 for n in names])


def compare_tables(source: DataFrame, target: DataFrame, key: str, ranges: int = RANGES, block: int = BLOCK) -> DataFrame:
    """Keys whose rows, repeats counted, are not the same in both tables.

    Columns: the key, source_rows, target_rows, and ``differing``, the columns with different
    values in table order, joined by commas. The key must be an integer column; rows without a
    key are compared as one group. Both tables need the same columns.
    """
    columns = source.columns

    def both(condition: Column | None = None) -> DataFrame:
        sides = [df.select(*columns) if condition is None else df.select(*columns).filter(condition) for df in (source, target)]
        return sides[0].withColumn("_sign", F.lit(1)).unionAll(sides[1].withColumn("_sign", F.lit(-1)))

    block_of = F.floor(F.col(key) / F.lit(block))
    names = ["_a", "_b"]
    whole_row = [c.alias(n) for c, n in zip(_digest_sums([F.col(f"`{c}`") for c in columns]), names)]
    # One pass digests all blocks. Neighbouring blocks that differ make up at most ``ranges``
    # ranges, whose bounds are pushed into the second scan of the tables.
    blocks = both().groupBy(block_of.alias("_block")).agg(*whole_row, F.sum("_sign").alias("_n"))
    folder = new_run_dir(source.sparkSession, "differing-blocks")
    blocks.filter(_differs([*names, "_n"])).select("_block").write.parquet(folder)
    differing = source.sparkSession.read.schema("_block long").parquet(folder)
    low, high = differing.agg(F.min("_block"), F.max("_block")).first()
    condition = F.col(key).isNull()
    if low is not None:
        width = (high - low) // ranges + 1
        found = differing.groupBy(F.floor((F.col("_block") - low) / width)).agg(F.min("_block"), F.max("_block")).collect()
        for _, first, last in found:
            if first is not None:
                condition |= (F.col(key) >= first * block) & (F.col(key) < (last + 1) * block)
    suspects = both(condition).withColumn("_block", block_of)
    marked = differing.withColumnRenamed("_block", "_found")
    suspects = suspects.join(marked, suspects["_block"].eqNullSafe(marked["_found"]), "left_semi")

    sums = {f"_{i}{n}": s for i, c in enumerate(columns) for n, s in zip("ab", _digest_sums([F.col(f"`{c}`")]))}
    keys = suspects.groupBy(F.col(key).alias("_key")).agg(
        F.count_if(F.col("_sign") == 1).alias("source_rows"), F.count_if(F.col("_sign") == -1).alias("target_rows"),
        *whole_row, *[s.alias(n) for n, s in sums.items()])
    uneven = F.col("source_rows") != F.col("target_rows")
    names_of = [F.when(uneven | _differs([f"_{i}a", f"_{i}b"]), c) for i, c in enumerate(columns)]
    return keys.filter(uneven | _differs(names)).select(
        F.col("_key").alias(key), "source_rows", "target_rows", F.concat_ws(",", *names_of).alias("differing"))
