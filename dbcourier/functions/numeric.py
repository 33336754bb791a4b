"""Exact decimal arithmetic for reports.

Spark's decimal division keeps a limited scale, so rounding its result again can round
twice (0.0004995 becomes 0.000500 and then 0.001). These helpers divide integers exactly
with a remainder and round once, half away from zero, as MySQL's ROUND does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICOS_PER_SECOND = 10 ** 12
BYTES_PER_MIB = 1024 * 1024


def _dec(c: Column | int) -> Column:
    if isinstance(c, int):
        return F.lit(c).cast("decimal(38,0)")
    return c.cast("decimal(38,0)")


def round_ratio(num: Column | int, den: Column | int, places: int,
                precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals (0 to 6), exactly.

    ``num`` and ``den`` are integral (integer or scale-0 decimal) columns or Python ints.
    The result is ``DECIMAL(precision, places)``; it is null when either side is null or
    ``den`` is 0.
    """
    if not 0 <= places <= 6:
        raise ValueError("places must be between 0 and 6")
    n, d = _dec(num), _dec(den)
    unit = F.lit(10 ** places).cast("decimal(38,0)")
    a = F.abs(n) * unit
    b = F.when(d != 0, F.abs(d))
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    rounded = F.when((a % b) * 2 >= b, whole + 1).otherwise(whole)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return (signed / unit).cast(f"decimal({precision},{places})")


def picos_to_seconds(c: Column, places: int, precision: int = 38) -> Column:
    """Picoseconds (Performance Schema timers) to seconds, rounded to ``places``."""
    return round_ratio(c, PICOS_PER_SECOND, places, precision)


def bytes_to_mib(c: Column, places: int = 2, precision: int = 20) -> Column:
    """Bytes to MiB, rounded to ``places``."""
    return round_ratio(c, BYTES_PER_MIB, places, precision)


def parse_integer(c: Column) -> Column:
    """A base-10 integer read from text after trimming white space, else null.

    Text such as ``1.0``, ``OFF`` or a value beyond the 64-bit range gives null.
    """
    from dbcourier.functions.cleanse import strip_whitespace

    t = strip_whitespace(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
