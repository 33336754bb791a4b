"""Source scans and catalog listings as jobs: what a migration or export sees first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbcourier.sources.tables import empty_like, list_columns, list_tables, read_table

SCHEMA = "app"


def scan_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales contract table exactly as read from the source."""
    return read_table(spark, tables_dir, "sales_contract")


def scan_schema_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales contract table's columns with no rows, as a header-only export needs."""
    return empty_like(read_table(spark, tables_dir, "sales_contract"))


def catalog_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tables of the application schema, by name."""
    return list_tables(read_table(spark, tables_dir, "catalog_columns"), SCHEMA)


def catalog_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the application schema's base tables in ordinal order."""
    catalog = read_table(spark, tables_dir, "catalog_columns")
    base = catalog.filter("table_type = 'BASE TABLE'")
    return list_columns(base, SCHEMA)
