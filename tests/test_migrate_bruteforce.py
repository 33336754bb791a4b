"""The load-script statements of whole tables against a plain-Python rendering."""

from __future__ import annotations

import struct
from pathlib import Path

import pyarrow.parquet as pq

from dbcourier.plans import migrate

BATCH = 500
NUMERIC = {"tinyint", "smallint", "mediumint", "int", "bigint", "decimal", "numeric"}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _expected(value, data_type: str):
    """``(kind, literal)``; floats are compared by value, everything else as text."""
    if value is None:
        return ("text", "NULL")
    if data_type in NUMERIC:
        return ("text", str(value))
    if data_type in ("float", "double"):
        return ("float" if data_type == "float" else "double", value)
    if data_type == "bit":
        return ("text", str(int.from_bytes(value, "big")))
    if data_type == "date":
        return ("text", f"TO_DATE('{value:%Y-%m-%d}', 'YYYY-MM-DD')")
    if data_type in ("datetime", "timestamp"):
        return ("text", f"TO_TIMESTAMP('{value:%Y-%m-%d %H:%M:%S}', 'YYYY-MM-DD HH24:MI:SS')")
    if data_type == "blob":
        return ("text", f"HEXTORAW('{value.hex().upper()}')")
    text = value.decode("utf-8", "replace") if isinstance(value, bytes) else str(value)
    text = text.replace("\x00", "").replace("\r", "").replace("\n", " ").replace("\t", " ")
    return ("text", "NULL" if text == "" else _quote(text))


def _split_values(line: str) -> list[str]:
    """Literals of ``  INTO t (cols) VALUES (a,b,...)``, honouring quotes and parentheses."""
    body = line[line.index(") VALUES (") + len(") VALUES ("):-1]
    out, cur, depth, quoted, i = [], "", 0, False, 0
    while i < len(body):
        ch = body[i]
        if quoted:
            cur += ch
            if ch == "'":
                if i + 1 < len(body) and body[i + 1] == "'":
                    cur += "'"
                    i += 1
                else:
                    quoted = False
        elif ch == "'":
            quoted, cur = True, cur + ch
        elif ch == "(":
            depth, cur = depth + 1, cur + ch
        elif ch == ")":
            depth, cur = depth - 1, cur + ch
        elif ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    out.append(cur)
    return out


def _same(kind, want, got: str) -> bool:
    if kind == "text":
        return want == got
    if kind == "float":
        return struct.unpack("f", struct.pack("f", float(got)))[0] == want
    return float(got) == want


def _key(values: list[str], kinds: list[str]) -> tuple:
    """A comparison key of one row's literals; float literals as their numeric value."""
    return tuple(float(v) if k in ("float", "double") and v != "NULL" else v
                 for k, v in zip(kinds, values))


def test_statements_match_python_rendering(spark, sf0001):
    catalog = spark.read.parquet(f"{sf0001}/catalog_columns.parquet")
    tables = migrate.schema_tables(catalog, "app")
    got = {(r.table_name, r.batch_no): r.statement for r in migrate.migrate_schema(
        catalog, lambda t: spark.read.parquet(f"{sf0001}/{t}.parquet"), "app").collect()}
    for table, cols in tables.items():
        rows = pq.read_table(Path(sf0001) / f"{table}.parquet").to_pylist()
        expected = [[_expected(r[c], dt) for c, dt in cols] for r in rows]
        kinds = [k for k, _ in expected[0]] if expected else []
        n_batches = (len(rows) + BATCH - 1) // BATCH
        assert sorted(k[1] for k in got if k[0] == table) == list(range(1, n_batches + 1))
        head = f"  INTO {table} ({','.join(c for c, _ in cols)}) VALUES ("
        lines = []
        for n in range(1, n_batches + 1):
            statement = got[(table, n)]
            assert statement.startswith("INSERT ALL\n") and statement.endswith("\nSELECT 1 FROM DUAL;\n")
            body = statement.split("\n")[1:-2]
            assert len(body) == (BATCH if n < n_batches else len(rows) - BATCH * (n_batches - 1))
            assert all(line.startswith(head) for line in body)
            lines += [_split_values(line) for line in body]
        # Every row once, each literal as the plain-Python rendering (floats by value).
        for values, want in zip(sorted(lines, key=lambda v: repr(_key(v, kinds))),
                                sorted(expected, key=lambda e: repr(_key(
                                    [str(x) if k == "text" else repr(float(x)) for k, x in e], kinds)))):
            for (kind, w), v in zip(want, values):
                assert _same(kind, w, v), (table, w, v)
        # Rows follow the first column across the whole script.
        firsts = [_expected_key(v[0], cols[0][1]) for v in lines]
        assert firsts == sorted(firsts, key=lambda x: (x is not None, x))


def _expected_key(literal: str, data_type: str):
    if literal == "NULL":
        return None
    if data_type in NUMERIC:
        return int(literal)
    return literal.strip("'").replace("''", "'")
