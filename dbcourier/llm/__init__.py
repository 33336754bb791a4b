"""Operators that turn a corpus of documents into training data.

Every operator is a function over DataFrames and keeps whole texts and all rows. Each module
also has a ``*_job(spark, tables_dir)`` form that applies it to a folder of Parquet tables.
"""
