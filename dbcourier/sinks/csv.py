"""CSV exports: dated daily folders and ISO-week exports.

Files follow RFC 4180: a header first, UTF-8 with a byte order mark, empty fields for null
and empty text, quotes doubled, white space kept. Spark writes a folder of part files,
each a complete CSV with its own header, so no single task ever holds a whole export.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbcourier.functions.calendar import SEOUL, day_prefix, iso_week_label
from dbcourier.fs import exists, move

BOM = "﻿"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def csv_ready(df: DataFrame, bom: bool = True) -> DataFrame:
    """Columns CSV cannot hold become text (bytes as upper-case hex, nested values as
    JSON); with ``bom`` the first header name starts with U+FEFF."""
    cols = []
    for i, f in enumerate(df.schema.fields):
        c = df[f.name]
        if isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        name = (BOM + f.name) if (bom and i == 0) else f.name
        cols.append(c.alias(name))
    return df.select(*cols)


def csv_options(df: DataFrame) -> dict[str, str]:
    """The CSV options for ``df``. A lone empty field is quoted, as a blank line is no row."""
    return {**CSV_OPTIONS, "nullValue": '""', "emptyValue": '""'} if len(df.columns) == 1 else CSV_OPTIONS


def write_csv(df: DataFrame, path: str, bom: bool = True, mode: str = "overwrite",
              single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path``; an empty frame gives a header-only file.

    ``single_file`` writes one part file through one task: only for outputs known to be
    small.
    """
    ready = csv_ready(df.coalesce(1) if single_file else df, bom)
    ready.write.mode(mode).options(**csv_options(df)).csv(path)


def daily_path(base: str, table: str, run_at: datetime, tz: str = SEOUL) -> str:
    """``<base>/YYYY/MM/DD/<table>``: the day folder of a run in ``tz``."""
    return f"{base.rstrip('/')}/{day_prefix(run_at, tz)}/{table}"


def write_weekly(df: DataFrame, base: str, name: str, ts_col: str, staging: str) -> list[tuple[str, str, int]]:
    """Write one CSV export per ISO week of ``ts_col``, each in ``<base>/<name>_<YYYY_WW>``,
    and return the week, folder and number of rows of each. Rows without a time go to the
    week ``undated``.

    One job writes all weeks to ``staging``, a new folder on the file system of ``base``; busy
    weeks are split over several files. Each week is then moved to its place. An older export
    of the same week moves to ``<staging>/replaced``.
    """
    spark = df.sparkSession
    week = F.coalesce(iso_week_label(F.col(ts_col)), F.lit("undated")).alias("_week")
    weeks = df.groupBy(week).count().orderBy("_week").collect()
    ready = csv_ready(df.select("*", week))
    (ready.hint("rebalance", "_week").write.mode("errorifexists").partitionBy("_week")
     .options(**csv_options(df)).csv(f"{staging}/weeks"))
    out = []
    for label, rows in weeks:
        path = f"{base.rstrip('/')}/{name}_{label}"
        if exists(spark, path):
            move(spark, path, f"{staging}/replaced/{name}_{label}")
        move(spark, f"{staging}/weeks/_week={label}", path)
        out.append((label, path, rows))
    return out
