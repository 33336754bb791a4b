"""Table and catalog readers.

A source is a Parquet folder (or any Spark file format) or a JDBC database. Reads are lazy,
so filters and projections written later are pushed into the scan: Parquet row-group
statistics and column pruning, or a ``WHERE`` clause and select list on the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Source:
    """Where the tables of one schema live.

    ``location`` is a folder holding ``<table>.parquet`` (``fmt`` other than ``jdbc``) or a
    JDBC URL. ``jdbc_options`` carries driver, user and password; ``partitioning`` maps a
    table to ``(column, lower, upper, partitions)`` for parallel range reads.
    """

    location: str
    fmt: str = "parquet"
    jdbc_options: dict[str, str] = field(default_factory=dict)
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.{self.fmt}"


def read_table(spark: SparkSession, source: Source | str, table: str) -> DataFrame:
    """Read one table. A plain string is a folder of Parquet tables."""
    if isinstance(source, str):
        source = Source(source)
    if source.fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source.location) \
            .option("dbtable", table).options(**source.jdbc_options)
        if table in source.partitioning:
            column, lower, upper, parts = source.partitioning[table]
            reader = reader.option("partitionColumn", column).option("lowerBound", lower) \
                .option("upperBound", upper).option("numPartitions", parts)
        return reader.load()
    return spark.read.format(source.fmt).load(source.path(table))


def read_stream_table(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` (a file or a folder of files) as a file stream.

    The schema is taken from the table as it is now, as a stream needs a fixed schema.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob lets the stream source accept a single file as well as a folder.
    return reader.parquet(path + "*")


def empty_like(df: DataFrame) -> DataFrame:
    """The columns of ``df`` with no rows (``LIMIT 0``)."""
    return df.limit(0)


def list_tables(catalog: DataFrame, schema: str, table_type: str = "BASE TABLE") -> DataFrame:
    """Base tables of one schema, by name (views and other schemas left out).

    ``catalog`` is an ``information_schema.columns``-like frame with ``table_schema``,
    ``table_name`` and ``table_type``.
    """
    return (catalog.filter((F.col("table_schema") == schema)
                           & (F.col("table_type") == table_type))
            .select("table_name").distinct().orderBy("table_name"))


def list_columns(catalog: DataFrame, schema: str, table: str | Column | None = None) -> DataFrame:
    """Column names and data types in ordinal order, for one table or all of a schema."""
    cond = F.col("table_schema") == schema
    if table is not None:
        cond = cond & (F.col("table_name") == table)
    return (catalog.filter(cond)
            .select("table_name", "column_name", "ordinal_position", "data_type")
            .dropDuplicates(["table_name", "column_name"])
            .orderBy("table_name", "ordinal_position"))


def spark_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """Base tables of a database registered in the Spark catalog, by name."""
    rows = [(t.name, t.tableType) for t in spark.catalog.listTables(database)
            if t.tableType != "VIEW" and not t.isTemporary]
    return spark.createDataFrame(rows, "table_name string, table_type string") \
        .select("table_name").orderBy("table_name")
