"""Source readers: Parquet folders, file streams and catalog listings."""

from __future__ import annotations

import tempfile

from dbcourier.sources.tables import (Source, empty_like, list_columns, list_tables,
                                      read_stream_table, read_table)


def test_read_table_from_a_folder_of_files(spark, sf0001):
    folder = tempfile.mkdtemp()
    src = read_table(spark, sf0001, "orders")
    src.repartition(3).write.parquet(f"{folder}/orders.parquet")
    again = read_table(spark, Source(folder), "orders")
    assert again.count() == src.count() and again.schema == src.schema
    assert empty_like(again).count() == 0 and empty_like(again).schema == src.schema


def test_stream_reads_a_single_file_table(spark, sf0001):
    stream = read_stream_table(spark, sf0001, "lock_waits")
    assert stream.isStreaming
    assert stream.schema == read_table(spark, sf0001, "lock_waits").schema


def test_catalog_listings(spark):
    catalog = spark.createDataFrame(
        [("app", "b", "BASE TABLE", "y", 2, "int"), ("app", "b", "BASE TABLE", "x", 1, "int"),
         ("app", "b", "BASE TABLE", "x", 1, "int"), ("app", "a", "BASE TABLE", "z", 1, "text"),
         ("app", "v", "VIEW", "q", 1, "int"), ("ops", "c", "BASE TABLE", "w", 1, "int")],
        "table_schema string, table_name string, table_type string, column_name string, "
        "ordinal_position int, data_type string")
    assert [r.table_name for r in list_tables(catalog, "app").collect()] == ["a", "b"]
    cols = [(r.table_name, r.column_name) for r in list_columns(catalog, "app", "b").collect()]
    assert cols == [("b", "x"), ("b", "y")]
