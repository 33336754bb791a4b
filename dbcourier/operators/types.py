"""Opt-in type narrowing: floating columns that hold only whole numbers become BIGINT."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Doubles in [-2^63, 2^63) convert to a 64-bit integer without overflow.
_LOW = -(2.0 ** 63)
_HIGH = 2.0 ** 63


def narrow_types(df: DataFrame) -> DataFrame:
    """Cast each FLOAT or DOUBLE column to BIGINT when it has a non-null value and every
    non-null value is a whole number in the signed 64-bit range.

    One aggregate pass (partial per partition, a single row in the end) decides all
    columns at once; rows are never dropped or reordered.
    """
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floats:
        return df
    checks = []
    for name in floats:
        d = df[name].cast("double")
        ok = ~F.isnan(d) & (d >= F.lit(_LOW)) & (d < F.lit(_HIGH)) & (d == F.floor(d))
        checks.append(F.count(d).alias(f"n_{len(checks)}"))
        checks.append(F.coalesce(F.bool_and(F.when(d.isNotNull(), ok)), F.lit(False))
                      .alias(f"w_{len(checks) - 1}"))
    row = df.agg(*checks).collect()[0]
    narrow = {name for i, name in enumerate(floats) if row[2 * i] > 0 and row[2 * i + 1]}
    if not narrow:
        return df
    return df.select(*[df[f.name].cast("bigint").alias(f.name) if f.name in narrow
                       else df[f.name] for f in df.schema.fields])
