"""Null cleansing applied to exported text.

Exports write back the trimmed value and null the common spellings of a missing value and
of MySQL zero dates. Everything is a JVM-side column expression, so it stays inside whole
stage code generation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python's str.strip() removes by default: ASCII white space, the
# information separators U+001C to U+001F, NEL, no-break space and the Unicode space,
# line and paragraph separators.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Lower-case spellings of a missing value.
NULL_TOKENS = ("null", "none", "nan")

# MySQL zero dates, which no date type can hold.
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00", "00000000")


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces, as ``trim`` does)."""
    return F.btrim(c, F.lit(WHITESPACE))


def null_tokens(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null a value whose lower-case form is one of ``tokens``; keep it otherwise."""
    return F.when(~F.lower(c).isin(*tokens), c)


def null_zero_dates(c: Column, tokens: Iterable[str] = ZERO_DATES) -> Column:
    """Null a value equal to a zero date."""
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column) -> Column:
    """Trim, then null the null spellings and zero dates. Case, inner white space and the
    empty string are kept."""
    trimmed = strip_whitespace(c)
    is_null_like = F.lower(trimmed).isin(*NULL_TOKENS) | trimmed.isin(*ZERO_DATES)
    return F.when(~is_null_like, trimmed)


def normalize_nulls(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Apply :func:`clean_text` to every text column in one projection."""
    skip = set(exclude)
    return df.select(*[
        clean_text(df[f.name]).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in skip else df[f.name]
        for f in df.schema.fields
    ])
