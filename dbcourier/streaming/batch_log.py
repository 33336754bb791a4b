"""What micro-batches leave for later ones, in folders that are merged as their number grows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dbcourier import fs

FAN_IN = 16


class BatchLog:
    """Rows written by micro-batches, read back by later ones.

    Folders are named ``<level>-<first batch>-<last batch>``. Once a level has ``fan_in`` of
    them, they are merged into one of the next level, so a batch reads few folders however many
    batches ran. ``combine`` may shrink the rows of a merged folder. Merged folders stay on disk
    but are not read again. A batch that runs again overwrites its own folder and sees what it
    saw the first time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, sort: str,
                 combine: Callable[[DataFrame], DataFrame] = lambda rows: rows, fan_in: int = FAN_IN):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.sort, self.combine, self.fan_in = sort, combine, fan_in

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, (0, batch_id, batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before batch ``before``."""
        return self._read(self.runs(before))

    def merge(self, before: int) -> None:
        """Merge full levels among the batches before ``before``; all of these must be complete."""
        level = 0
        while runs := self.runs(before):
            full = [run for run in runs if run[0] == level]
            if len(full) >= self.fan_in:
                self._write(self.combine(self._read(full)), (level + 1, full[0][1], full[-1][2]))
            elif level >= runs[0][0]:
                return
            level += 1

    def runs(self, before: int | None = None) -> list[tuple[int, int, int]]:
        """(level, first, last) of the folders to read, oldest first."""
        found = sorted((tuple(map(int, name.split("-"))) for name in fs.list_dirs(self.spark, self.folder)), reverse=True)
        chosen: list[tuple[int, int, int]] = []
        for level, first, last in found:  # merged folders come before those that they replace
            if (before is None or last < before) and not any(f <= first and last <= t for _, f, t in chosen) \
                    and fs.exists(self.spark, f"{self._path((level, first, last))}/_SUCCESS"):
                chosen.append((level, first, last))
        return sorted(chosen, key=lambda run: run[1])

    def _path(self, run: tuple[int, int, int]) -> str:
        return f"{self.folder}/{'-'.join(map(str, run))}"

    def _read(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, runs))

    def _write(self, rows: DataFrame, run: tuple[int, int, int]) -> None:
        # Sorted files let a later scan skip what lies outside its range.
        rows.sort(self.sort).write.mode("overwrite").parquet(self._path(run))
