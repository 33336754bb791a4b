"""Gauge rows: named metric samples taken from result columns or status counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbcourier.functions.numeric import parse_integer


def to_metrics(df: DataFrame, labels: list[str], values: dict[str, str]) -> DataFrame:
    """One ``(labels..., metric, value)`` row per input row and value column.

    ``values`` maps a result column to the metric name it is exposed as.
    """
    renamed = df.select(*labels, *[F.col(c).cast("double").alias(m) for c, m in values.items()])
    return renamed.unpivot(labels, list(values.values()), "metric", "value")


def status_metric(status: DataFrame, variable: str, metric: str) -> DataFrame:
    """Samples of one status variable, matched ignoring case, per server and scrape.

    The value is the variable read as a base-10 integer (null when it is not one); if a
    scrape holds the variable more than once, its smallest value is kept.
    """
    return (status.filter(F.lower(F.col("variable_name")) == variable.lower())
            .groupBy("server", "scraped_at")
            .agg(F.min(parse_integer(F.col("variable_value"))).alias("value"))
            .select("server", "scraped_at", F.lit(metric).alias("metric"), "value"))
