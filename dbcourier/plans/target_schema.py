"""What a migration's target needs: columns that fit every value, and an order to load tables in.

Column types come from the catalog and one profiling pass over each table. References between
tables come from the values themselves, as sources often declare no foreign keys.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.functions.oracle import as_text, identifier, is_text_type, strip_control
from dbcourier.plans.migrate import ORACLE_LITERAL_MAX_BYTES, SCHEMA, schema_tables
from dbcourier.session import new_run_dir, shared_dir
from dbcourier.sources.tables import read_table

NUMBER_TYPES = ("tinyint", "smallint", "mediumint", "int", "bigint", "bit")
FIXED_TYPES = {"float": "BINARY_DOUBLE", "double": "BINARY_DOUBLE", "date": "DATE", "datetime": "TIMESTAMP",
               "timestamp": "TIMESTAMP", "blob": "BLOB", **dict.fromkeys(NUMBER_TYPES, "NUMBER")}


def profile_columns(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``(column_name, max_bytes, null_rows)`` of the given (name, data type) columns, from one
    aggregate over the table. Text counts as it is loaded: sanitised, and null if empty."""
    profiles = []
    for name, data_type in columns:
        if is_text_type(data_type):
            loaded = strip_control(as_text(df[name], df.schema[name].dataType))
            longest, missing = F.max(F.octet_length(loaded)).cast("long"), loaded.isNull() | (loaded == "")
        else:
            longest, missing = F.lit(None).cast("long"), df[name].isNull()
        profiles.append(F.struct(F.lit(name).alias("column_name"), longest.alias("max_bytes"),
                                 F.count_if(missing).alias("null_rows")))
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def target_type(data_type: Column, column_type: Column, max_bytes: Column) -> Column:
    """The Oracle type of a column. Text longer than a VARCHAR2 can hold becomes a CLOB."""
    known = F.create_map(*[F.lit(x) for pair in FIXED_TYPES.items() for x in pair])
    digits = [F.regexp_extract(column_type, r"\(\s*(\d+)\s*(?:,\s*(\d+))?", i) for i in (1, 2)]
    number = F.concat(F.lit("NUMBER("), digits[0], F.lit(","), F.when(digits[1] == "", "0").otherwise(digits[1]), F.lit(")"))
    size = F.greatest(max_bytes, F.lit(1))
    text = F.when(max_bytes > ORACLE_LITERAL_MAX_BYTES, "CLOB").otherwise(F.format_string("VARCHAR2(%d BYTE)", size))
    kind = F.lower(data_type)
    return F.when(kind.isin("decimal", "numeric"), number).otherwise(F.coalesce(known[kind], text))


def target_columns(catalog: DataFrame, read: Callable[[str], DataFrame], schema: str) -> DataFrame:
    """The columns that the target tables of a schema need, with the profile behind each."""
    spark = catalog.sparkSession
    tables = schema_tables(catalog, schema)
    profiles = [profile_columns(read(t), columns).select(F.lit(t).alias("table_name"), "*") for t, columns in tables.items()]
    found = reduce(DataFrame.unionByName, profiles,
                   spark.createDataFrame([], "table_name string, column_name string, max_bytes long, null_rows long"))
    names = spark.createDataFrame([(t, c, identifier(c)) for t, columns in tables.items() for c, _ in columns],
                                  "table_name string, column_name string, target_name string")
    listed = catalog.filter((F.col("table_schema") == schema) & (F.col("table_type") == "BASE TABLE")) \
        .dropDuplicates(["table_name", "column_name"])
    key = ["table_name", "column_name"]
    return listed.join(names, key).join(found, key).select(
        "table_name", "ordinal_position", "target_name",
        target_type(F.col("data_type"), F.col("column_type"), F.col("max_bytes")).alias("target_type"),
        "max_bytes", "null_rows")


def write_create_script(columns: DataFrame, path: str) -> str:
    """Write one CREATE TABLE statement per table of ``columns``, tables in name order."""
    spark = columns.sparkSession
    names = [(r.table_name, identifier(r.table_name)) for r in columns.select("table_name").distinct().collect()]
    lines = F.transform(F.array_sort(F.collect_list(F.struct("ordinal_position", "target_name", "target_type"))),
                        lambda c: F.concat(F.lit("  "), c["target_name"], F.lit(" "), c["target_type"]))
    statement = F.concat(F.lit("CREATE TABLE "), "name", F.lit(" (\n"), F.array_join("lines", ",\n"), F.lit("\n);\n"))
    (columns.groupBy("table_name").agg(lines.alias("lines"))
     .join(spark.createDataFrame(names, "table_name string, name string"), "table_name")
     .orderBy("table_name").select(statement.alias("value")).coalesce(1).write.option("lineSep", "\n").text(path))
    return path


def _unique(df: DataFrame, column: str) -> bool:
    return df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1").isEmpty()


def _check_reference(child: Column, rows: DataFrame, keys: DataFrame) -> tuple[bool, bool]:
    """Whether a column has values, and whether the key lacks one of them."""
    values = rows.select(child.alias("v")).filter("v is not null").distinct()
    marked = values.join(keys.withColumn("known", F.lit(True)), "v", "left")
    total, lacking = marked.agg(F.count(F.lit(1)), F.count_if(F.col("known").isNull())).first()
    return total > 0, lacking > 0


def load_order(tables: dict[str, DataFrame], max_parallel: int = 4) -> DataFrame:
    """One row per table: the tables it refers to, its broken references, and its load step.

    A table's key is its first column, if no value repeats there. A column refers to the key of
    another table if their names agree after the first underscore and the key holds all its
    values. A column that matches a key but has other values as well is a broken reference.
    Tables in a circle of references, and those that need them, have no load step. Only names
    and counts reach the caller; values are compared by joins on distinct values.
    """
    spark = next(iter(tables.values())).sparkSession
    suffix = lambda column: column.split("_", 1)[-1]
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        firsts = {t: df.columns[0] for t, df in tables.items()}
        unique = pool.map(lambda t: _unique(tables[t], firsts[t]), tables)
        keys = {t: firsts[t] for t, is_key in zip(tables, unique) if is_key}
        matches = [(t, c, parent) for t, df in tables.items() for c in df.columns for parent, key in keys.items()
                   if parent != t and suffix(c) == suffix(key)]

        def check(match: tuple[str, str, str]) -> tuple[bool, bool]:
            table, column, parent = match
            values = lambda t, c: tables[t][c].cast("string")  # integers compare whatever their width
            return _check_reference(values(table, column), tables[table],
                                    tables[parent].select(values(parent, keys[parent]).alias("v")).filter("v is not null"))

        checked = list(zip(matches, pool.map(check, matches)))
    parents: dict[str, set[str]] = {t: {p for (child, _, p), (some, lacking) in checked if child == t and some and not lacking}
                                    for t in tables}
    broken = {t: {c for (child, c, _), (_, lacking) in checked if child == t and lacking and c != keys.get(t)} for t in tables}
    steps = load_steps(parents)
    return spark.createDataFrame([(t, ",".join(sorted(parents[t])), ",".join(sorted(broken[t])), steps.get(t)) for t in tables],
                                 "table_name string, parents string, broken string, load_step int")


def load_steps(parents: dict[str, set[str]]) -> dict[str, int]:
    """1 for tables without parents, else one more than the highest parent; circles get none."""
    steps: dict[str, int] = {}
    while ready := [t for t in parents if t not in steps and parents[t] <= steps.keys()]:
        steps |= {t: 1 + max((steps[p] for p in parents[t]), default=0) for t in ready}
    return steps


# ---------------------------------------------------------------------------------------
# Registered jobs over a folder of tables.

SALES_SCHEMA = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def migrate_target_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application schema's target columns; their CREATE TABLE script is written as well."""
    shared_dir(spark)
    columns = target_columns(read_table(spark, tables_dir, "catalog_columns"), lambda t: read_table(spark, tables_dir, t),
                             SCHEMA).checkpoint()
    write_create_script(columns, f"{new_run_dir(spark, 'target-columns')}/script")
    return columns


def migrate_load_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load order of the order-processing tables, whose source declares no foreign keys."""
    return load_order({t: read_table(spark, tables_dir, t) for t in SALES_SCHEMA})
