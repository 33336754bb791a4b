"""Schema migration to Oracle: batched ``INSERT ALL`` load scripts, JDBC loads and checks.

The catalog (``information_schema.columns``) decides the tables (base tables of one
schema, in name order), their columns (ordinal order) and each column's literal form.
Rendering is one projection of column expressions per table; rows are numbered in a
global order without a single-partition window and packed into statements of at most
``batch_size`` rows. The script is written as text parts that concatenate in name order.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.functions.oracle import as_text, into_row, is_text_type, literal, strip_control
from dbcourier.operators.batches import insert_all, number_rows
from dbcourier.session import new_run_dir
from dbcourier.sources.tables import read_table

BATCH_SIZE = 500
ORACLE_LITERAL_MAX_BYTES = 4000

# Session settings at the top of a load script.
SCRIPT_PREAMBLE = (
    "SET DEFINE OFF;\n"
    "WHENEVER SQLERROR EXIT SQL.SQLCODE;\n"
    "ALTER SESSION SET NLS_DATE_FORMAT='YYYY-MM-DD';\n"
    "ALTER SESSION SET NLS_TIMESTAMP_FORMAT='YYYY-MM-DD HH24:MI:SS';\n"
)
BANNER_RULE = "-- " + "=" * 68
SCRIPT_END = "COMMIT;"
RANGE_CHARS = 80

TableReader = Callable[[str], DataFrame]


def schema_tables(catalog: DataFrame, schema: str) -> dict[str, list[tuple[str, str]]]:
    """``{table: [(column, data_type), ...]}`` for the base tables of ``schema``, tables in
    name order and columns in ordinal order. Catalog metadata is small (one row per
    column of one schema), so it is fetched to the driver to build the select lists."""
    rows = (catalog.filter((F.col("table_schema") == schema)
                           & (F.col("table_type") == "BASE TABLE"))
            .select("table_name", "column_name", "ordinal_position", "data_type")
            .dropDuplicates(["table_name", "column_name"]).collect())
    out: dict[str, list[tuple[int, str, str]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append(
            (r["ordinal_position"], r["column_name"], r["data_type"]))
    return {t: [(c, d) for _, c, d in sorted(cols)] for t, cols in sorted(out.items())}


def _checked(df: DataFrame, table: str, columns: list[tuple[str, str]]) -> None:
    missing = [c for c, _ in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table} lacks catalog columns {missing}")


def value_lines(df: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """``(_key, line)``: each row's ``  INTO t (cols) VALUES (...)`` line and its first
    column, which orders the rows."""
    _checked(df, table, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    lits = [literal(df[c], dt, types[c]) for c, dt in columns]
    first = columns[0][0]
    return df.select(df[first].alias("_key"),
                     into_row(table, [c for c, _ in columns], lits).alias("line"))


def insert_statements(df: DataFrame, table: str, columns: list[tuple[str, str]],
                      batch_size: int = BATCH_SIZE) -> DataFrame:
    """``(table_name, batch_no, statement)`` for one table; none for an empty table.

    Rows go in ascending first-column order, ties broken by the rendered line.
    """
    lines = value_lines(df, table, columns)
    key = F.col("_key").asc_nulls_first()
    # All lines of a table agree up to their values; the start of those splits hot keys.
    values = F.substring(F.col("line"), F.locate(" VALUES (", F.col("line")), F.lit(RANGE_CHARS))
    numbered = number_rows(lines, [key, F.col("line")], range_by=[key, values])
    return insert_all(numbered, batch_size).select(
        F.lit(table).alias("table_name"), "batch_no", "statement")


def migrate_schema(catalog: DataFrame, read: TableReader, schema: str,
                   batch_size: int = BATCH_SIZE, max_parallel: int = 4) -> DataFrame:
    """Statements of every base table of ``schema``. Tables are numbered as concurrent
    Spark jobs; a failed read fails the job."""
    tables = schema_tables(catalog, schema)
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        parts = list(pool.map(lambda item: insert_statements(read(item[0]), item[0], item[1],
                                                             batch_size), tables.items()))
    if not parts:
        return catalog.sparkSession.createDataFrame(
            [], "table_name string, batch_no int, statement string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_script(statements: DataFrame, tables: list[str], path: str) -> str:
    """Write the load script as text parts that concatenate, in name order, to:
    preamble, per table a banner and its statements (each followed by a blank line),
    and one final ``COMMIT;``."""
    spark = statements.sparkSession
    order = F.array_position(F.array(*[F.lit(t) for t in tables]), F.col("table_name"))
    head = spark.createDataFrame([(0, 0, 0, SCRIPT_PREAMBLE)], "g int, t long, b int, text string")
    banners = spark.createDataFrame(
        [(1, i + 1, 0, f"{BANNER_RULE}\n-- TABLE: {t}\n{BANNER_RULE}\n") for i, t in enumerate(tables)],
        "g int, t long, b int, text string")
    body = statements.select(F.lit(1).alias("g"), order.alias("t"), F.col("batch_no").alias("b"),
                             F.col("statement").alias("text"))
    tail = spark.createDataFrame([(2, 0, 0, SCRIPT_END)], "g int, t long, b int, text string")
    (head.unionByName(banners).unionByName(body).unionByName(tail)
     .orderBy("g", "t", "b").select("text").write.mode("overwrite").option("lineSep", "\n")
     .text(path))
    return path


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """The script's lines (parts read in name order)."""
    return spark.read.option("lineSep", "\n").text(path)


def script_value_lines(script: DataFrame) -> DataFrame:
    """``(table_name, value_lines)``: value lines per table in a script's text lines."""
    lines = script.filter(F.col("value").startswith("  INTO "))
    name = r'^  INTO (?:"([^"]+)"|(\S+)) \('
    return (lines.select(F.concat(F.regexp_extract("value", name, 1), F.regexp_extract("value", name, 2)).alias("table_name"))
            .groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("value_lines")))


def reconcile(catalog: DataFrame, read: TableReader, schema: str,
              batch_size: int = BATCH_SIZE, script: DataFrame | None = None) -> DataFrame:
    """Per base table: source rows (repeats included), catalog columns and the number of
    statements its script must hold. A table without data or missing a catalog column
    fails the job; with ``script`` (its text lines), a table whose value lines differ from
    its source rows fails the job when the result is computed."""
    tables = schema_tables(catalog, schema)
    parts = []
    for t, cols in tables.items():
        df = read(t)
        _checked(df, t, cols)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("source_rows")).select(
            F.lit(t).alias("table_name"), "source_rows", F.lit(len(cols)).cast("int").alias("columns"),
            F.ceil(F.col("source_rows") / F.lit(batch_size)).cast("bigint").alias("statements")))
    out = catalog.sparkSession.createDataFrame(
        [], "table_name string, source_rows bigint, columns int, statements bigint")
    for p in parts:
        out = out.unionByName(p)
    if script is None:
        return out
    counted = script_value_lines(script)
    mismatch = F.coalesce("value_lines", F.lit(0)) != F.col("source_rows")
    error = F.raise_error(F.concat(F.lit("script value lines differ from source rows for "),
                                   F.col("table_name")))
    # The check is part of an output column, so computing the result evaluates it.
    rows = F.when(mismatch, error.cast("bigint")).otherwise(F.col("source_rows"))
    return out.join(counted, "table_name", "left").select(
        "table_name", rows.alias("source_rows"), "columns", "statements")


def oversize_values(catalog: DataFrame, read: TableReader, schema: str,
                    limit_bytes: int = ORACLE_LITERAL_MAX_BYTES) -> DataFrame:
    """Text values whose sanitised UTF-8 form exceeds ``limit_bytes`` (too long for one
    Oracle literal): ``(table_name, column_name, row_key, bytes)``, one row per source row
    and column. Only lengths are unpivoted, never the values."""
    parts = []
    for t, cols in schema_tables(catalog, schema).items():
        df = read(t)
        _checked(df, t, cols)
        types = {f.name: f.dataType for f in df.schema.fields}
        text_cols = [c for c, dt in cols if is_text_type(dt)]
        if not text_cols:
            continue
        key = cols[0][0]
        lengths = df.select(as_text(df[key], types[key]).alias("row_key"), *[
            F.octet_length(strip_control(as_text(df[c], types[c]))).cast("bigint").alias(c)
            for c in text_cols])
        long_ = (lengths.unpivot(["row_key"], text_cols, "column_name", "bytes")
                 .filter(F.col("bytes") > limit_bytes))
        parts.append(long_.select(F.lit(t).alias("table_name"), "column_name", "row_key", "bytes"))
    if not parts:
        return catalog.sparkSession.createDataFrame(
            [], "table_name string, column_name string, row_key string, bytes bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = BATCH_SIZE, partitions: int | None = None) -> None:
    """Append rows to an existing target table over JDBC, ``batch_size`` rows per batch.

    Each partition commits on its own, so a retried task can repeat rows; load into a
    staging table when the load must be all or nothing. ``partitions`` bounds the number
    of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def load_schema(catalog: DataFrame, read: TableReader, schema: str, url: str,
                properties: dict[str, str], batch_size: int = BATCH_SIZE,
                partitions: int | None = None) -> dict[str, str]:
    """Load every base table of ``schema`` (catalog columns, in ordinal order) into
    existing target tables of the same names. Returns each table's outcome; a failed
    table does not stop the others."""
    outcome = {}
    for t, cols in schema_tables(catalog, schema).items():
        try:
            df = read(t)
            _checked(df, t, cols)
            load_table(df.select(*[c for c, _ in cols]), url, t, properties, batch_size, partitions)
            outcome[t] = "loaded"
        except Exception as exc:  # reported per table
            outcome[t] = f"failed: {exc}"
    return outcome


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables.

SCHEMA = "app"


def _reader(spark: SparkSession, tables_dir: str) -> TableReader:
    return lambda name: read_table(spark, tables_dir, name)


def migrate_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_table(spark, tables_dir, "catalog_columns")
    statements = migrate_schema(catalog, _reader(spark, tables_dir), SCHEMA)
    write_script(statements, list(schema_tables(catalog, SCHEMA)),
                 f"{new_run_dir(spark, 'migrate-schema')}/script")
    return statements


def migrate_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_table(spark, tables_dir, "catalog_columns")
    read = _reader(spark, tables_dir)
    path = write_script(migrate_schema(catalog, read, SCHEMA), list(schema_tables(catalog, SCHEMA)),
                        f"{new_run_dir(spark, 'migrate-reconcile')}/script")
    return reconcile(catalog, read, SCHEMA, script=read_script(spark, path))


def oversize_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_table(spark, tables_dir, "catalog_columns")
    return oversize_values(catalog, _reader(spark, tables_dir), SCHEMA)


def value_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row of the application schema's base tables as its load-script line:
    ``(table_name, row_key, line)``, the row key being the first column as text."""
    catalog = read_table(spark, tables_dir, "catalog_columns")
    read = _reader(spark, tables_dir)
    parts = []
    for t, cols in schema_tables(catalog, SCHEMA).items():
        df = read(t)
        key_type = df.schema[cols[0][0]].dataType
        lines = value_lines(df, t, cols)
        parts.append(lines.select(F.lit(t).alias("table_name"),
                                  as_text(F.col("_key"), key_type).alias("row_key"), "line"))
    out = spark.createDataFrame([], "table_name string, row_key string, line string")
    for p in parts:
        out = out.unionByName(p)
    return out
