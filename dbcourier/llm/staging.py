"""Intermediate tables in the shared work folder, bounded samples, and free column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbcourier.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, and steps that use the table
    more than once compute it once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sample_by(rows: DataFrame, group: Column, key: Column, size: int, copies: bool = False) -> DataFrame:
    """About ``size`` rows of each group (all, if fewer), chosen by a hash of ``key``.

    The groups are counted first and a share of the hash range is kept, so no task ever
    gathers or sorts a group. There must be few groups. With ``copies``, rows may share a key:
    ``size`` then counts different keys, and all rows of a chosen key are returned.
    """
    counted = rows.select(group.alias("g"), F.xxhash64(key).alias("k")).distinct() if copies else rows.select(group.alias("g"))
    counts = counted.groupBy("g").count().where("g is not null").collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(group == F.lit(row["g"]), min(1.0, size / row["count"])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(2 ** 30)) < share * 2 ** 30)
