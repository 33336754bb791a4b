"""Calendar helpers: logical run dates, day prefixes and ISO week labels.

Run parameters (logical date, cut-off hours) are computed once on the driver and enter
the plan as literals, so filters on them are pushed to the source.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = "Asia/Seoul"


def as_utc(run_at: datetime) -> datetime:
    """A zone-aware instant; naive datetimes are taken as UTC."""
    return run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc)


def local_time(run_at: datetime, tz: str = SEOUL) -> datetime:
    """The wall-clock time of ``run_at`` in ``tz``."""
    return as_utc(run_at).astimezone(ZoneInfo(tz))


def day_prefix(run_at: datetime, tz: str = SEOUL) -> str:
    """``YYYY/MM/DD`` of the day ``run_at`` falls on in ``tz``."""
    return local_time(run_at, tz).strftime("%Y/%m/%d")


def logical_year(run_at: datetime, tz: str = SEOUL) -> int:
    return local_time(run_at, tz).year


def day_prefix_col(ts: Column, tz: str = SEOUL, source_tz: str = "UTC") -> Column:
    """Column form of :func:`day_prefix` for a TIMESTAMP_NTZ wall clock in ``source_tz``."""
    return F.date_format(F.convert_timezone(F.lit(source_tz), F.lit(tz), ts), "yyyy/MM/dd")


def iso_week_label(c: Column) -> Column:
    """ISO week-numbering year, ``_`` and the two-digit ISO week of a date or timestamp.

    2026-04-06 is 2026_15, 2024-12-30 is 2025_01 and 2027-01-01 is 2026_53.
    """
    d = F.to_date(c)
    return F.format_string("%d_%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def day_window(day: date, cutoff_hour: int = 5) -> tuple[datetime, datetime]:
    """``[day - 1 at cutoff, day at cutoff)``: the rows a daily run at the cut-off covers."""
    end = datetime.combine(day, datetime.min.time()) + timedelta(hours=cutoff_hour)
    return end - timedelta(days=1), end


def ntz_to_instant(c: Column) -> Column:
    """Read a TIMESTAMP_NTZ as a UTC wall clock and return the matching TIMESTAMP."""
    return F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())


def instant_to_ntz(c: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`: the UTC wall clock of a TIMESTAMP."""
    return F.from_utc_timestamp(c, F.current_timezone()).cast("timestamp_ntz")
