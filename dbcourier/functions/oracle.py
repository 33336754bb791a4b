"""Oracle literals for a load script, chosen by the source column's MySQL data type.

Each literal is a text column that is never null (a missing value renders as ``NULL``),
so the literals of a row can be joined without shifting columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# MySQL data types rendered as bare base-10 numbers.
INTEGER_TYPES = ("tinyint", "smallint", "mediumint", "int", "integer", "bigint")
DECIMAL_TYPES = ("decimal", "numeric")
FLOAT_TYPES = ("float", "double", "real")
BIT_TYPES = ("bit",)
# MySQL data types rendered as dates and timestamps.
DATE_TYPES = ("date",)
DATETIME_TYPES = ("datetime", "timestamp")
# MySQL data types rendered as raw bytes.
BLOB_TYPES = ("blob", "tinyblob", "mediumblob", "longblob", "binary", "varbinary")

# Data types whose values are not text (numbers, bits, dates, timestamps, blobs); every
# other data type holds text, sanitised and quoted in a load script.
NON_TEXT_TYPES = ("tinyint", "smallint", "mediumint", "int", "bigint", "decimal", "numeric",
                  "float", "double", "bit", "date", "datetime", "timestamp", "blob")

NULL_TEXT = "NULL"

# Oracle's reserved words: names like these need double quotes.
RESERVED_WORDS = frozenset("""
    ACCESS ADD ALL ALTER AND ANY AS ASC AUDIT BETWEEN BY CHAR CHECK CLUSTER COLUMN COLUMN_VALUE COMMENT COMPRESS
    CONNECT CREATE CURRENT DATE DECIMAL DEFAULT DELETE DESC DISTINCT DROP ELSE EXCLUSIVE EXISTS FILE FLOAT FOR FROM
    GRANT GROUP HAVING IDENTIFIED IMMEDIATE IN INCREMENT INDEX INITIAL INSERT INTEGER INTERSECT INTO IS LEVEL LIKE
    LOCK LONG MAXEXTENTS MINUS MLSLABEL MODE MODIFY NESTED_TABLE_ID NOAUDIT NOCOMPRESS NOT NOWAIT NULL NUMBER OF
    OFFLINE ON ONLINE OPTION OR ORDER PCTFREE PRIOR PUBLIC RAW RENAME RESOURCE REVOKE ROW ROWID ROWNUM ROWS SELECT
    SESSION SET SHARE SIZE SMALLINT START SUCCESSFUL SYNONYM SYSDATE TABLE THEN TO TRIGGER UID UNION UNIQUE UPDATE
    USER VALIDATE VALUES VARCHAR VARCHAR2 VIEW WHENEVER WHERE WITH
""".split())


def identifier(name: str) -> str:
    """A table or column name as a script writes it: quoted only where Oracle requires it."""
    if re.fullmatch("[A-Za-z][A-Za-z0-9_$#]*", name) and name.upper() not in RESERVED_WORDS:
        return name
    return f'"{name}"'


def is_text_type(data_type: str) -> bool:
    return data_type.lower() not in NON_TEXT_TYPES


def strip_control(c: Column) -> Column:
    """Delete NUL and CR; turn LF and TAB into a space."""
    return F.translate(c, "\n\t\x00\r", "  ")


def quote(c: Column) -> Column:
    """``'text'`` with single quotes doubled."""
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def as_text(c: Column, spark_type: T.DataType) -> Column:
    """Text form of any value, as the source database would cast it to CHAR."""
    if isinstance(spark_type, T.BinaryType):
        return c.cast("string")
    if isinstance(spark_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(spark_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(spark_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def text_literal(c: Column, spark_type: T.DataType) -> Column:
    """Sanitised, quoted text; empty text after sanitising is ``NULL``."""
    s = strip_control(as_text(c, spark_type))
    return F.when(s.isNull() | (s == ""), F.lit(NULL_TEXT)).otherwise(quote(s))


def _float_text(c: Column, spark_type: T.DataType) -> Column:
    # A float goes through double: the shortest double text of a float value reads back
    # equal as both a float and a double.
    d = c.cast("double")
    return (F.when(F.isnan(d), F.lit("BINARY_DOUBLE_NAN"))
            .when(d == float("inf"), F.lit("BINARY_DOUBLE_INFINITY"))
            .when(d == float("-inf"), F.lit("-BINARY_DOUBLE_INFINITY"))
            .otherwise(d.cast("string")))


def literal(c: Column, data_type: str, spark_type: T.DataType) -> Column:
    """The Oracle literal of column ``c`` whose catalog type is ``data_type``."""
    dt = data_type.lower()
    if dt in INTEGER_TYPES or dt in DECIMAL_TYPES:
        if isinstance(spark_type, T.BinaryType):
            value = F.conv(F.hex(c), 16, 10)
        elif isinstance(spark_type, T.BooleanType):
            value = c.cast("int").cast("string")
        elif isinstance(spark_type, (T.FloatType, T.DoubleType)):
            value = _float_text(c, spark_type)
        else:
            value = c.cast("string")
    elif dt in FLOAT_TYPES:
        value = _float_text(c, spark_type) if isinstance(
            spark_type, (T.FloatType, T.DoubleType)) else c.cast("string")
    elif dt in BIT_TYPES:
        if isinstance(spark_type, T.BinaryType):
            value = F.conv(F.hex(c), 16, 10)
        else:
            value = c.cast("long").cast("string")
    elif dt in DATE_TYPES:
        if isinstance(spark_type, T.StringType):
            d = F.try_to_date(c, F.lit("yyyy-MM-dd"))
        else:
            d = c.cast("date")
        value = F.concat(F.lit("TO_DATE('"), F.date_format(d, "yyyy-MM-dd"),
                         F.lit("', 'YYYY-MM-DD')"))
    elif dt in DATETIME_TYPES:
        if isinstance(spark_type, T.StringType):
            ts = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
        else:
            ts = c
        value = F.concat(F.lit("TO_TIMESTAMP('"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                         F.lit("', 'YYYY-MM-DD HH24:MI:SS')"))
    elif dt in BLOB_TYPES and isinstance(spark_type, T.BinaryType):
        value = F.concat(F.lit("HEXTORAW('"), F.hex(c), F.lit("')"))
    else:
        return text_literal(c, spark_type)
    return F.coalesce(value, F.lit(NULL_TEXT))


def into_row(table: str, columns: list[str], literals: list[Column]) -> Column:
    """``  INTO t (a,b) VALUES (x,y)``: one value line of an ``INSERT ALL`` statement."""
    head = f"  INTO {identifier(table)} ({','.join(map(identifier, columns))}) VALUES ("
    return F.concat(F.lit(head), F.concat_ws(",", *literals), F.lit(")"))


def render_text(df: DataFrame, source_types: dict[str, str] | None = None) -> DataFrame:
    """Every column as its canonical text by type (``NULL`` stays null): dates
    ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``, bit columns (``source_types`` maps a
    column to its source data type) as base-10 numbers, binary as UTF-8 text."""
    types = source_types or {}
    out = []
    for f in df.schema.fields:
        c = df[f.name]
        if types.get(f.name, "").lower() == "bit" and isinstance(f.dataType, T.BinaryType):
            out.append(F.conv(F.hex(c), 16, 10).alias(f.name))
        else:
            out.append(as_text(c, f.dataType).alias(f.name))
    return df.select(*out)


def oracle_literals(df: DataFrame, source_types: dict[str, str]) -> DataFrame:
    """Every column as its Oracle literal text, by the column's source data type."""
    return df.select(*[literal(df[f.name], source_types.get(f.name, "text"), f.dataType)
                       .alias(f.name) for f in df.schema.fields])
