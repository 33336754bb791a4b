"""Column functions: cleansing, exact rounding, calendars and Oracle literals."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dbcourier.functions import calendar, cleanse, numeric, oracle


def _python_clean(v):
    if v is None:
        return None
    t = v.strip()
    if t.lower() in ("null", "none", "nan") or t in ("0000-00-00", "0000-00-00 00:00:00", "00000000"):
        return None
    return t


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(cleanse.clean_text(F.col("s"))).collect()]


def test_clean_text_edge_cases(spark):
    values = [" NULL ", "None", "nAn", "0000-00-00", " 00000000", "0000-00-00 00:00:00",
              "\t Abc\n", "  ", "nullable", "0000-00-01", "", None, "\x1c x \x1f", "　y ",
              "a  b", "Nan "]
    assert _clean(spark, values) == [None, None, None, None, None, None, "Abc", "", "nullable",
                                     "0000-00-01", "", None, "x", "y", "a  b", None]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(
    list(" \t\n\r\x0b\x0c\x1c\x1f\xa0\u3000aBnNuUlLoe0-:") + ["null", "None", "nan"]),
    max_size=6).map("".join)), min_size=1, max_size=40))
def test_clean_text_matches_python_strip_and_is_idempotent(spark, values):
    once = _clean(spark, values)
    assert once == [_python_clean(v) for v in values]
    assert _clean(spark, once) == once


def test_normalize_nulls_touches_only_text_columns(spark):
    df = spark.createDataFrame([(1, " none ", 2.5, " x ")], "a int, b string, c double, d string")
    out = cleanse.normalize_nulls(df, exclude=["d"]).collect()[0]
    assert tuple(out) == (1, None, 2.5, " x ")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 20, 10 ** 20), st.integers(-10 ** 15, 10 ** 15)),
                min_size=1, max_size=30), st.integers(0, 6))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string")
    got = [r[0] for r in df.select(numeric.round_ratio(
        F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)"), places)).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
            continue
        q = Fraction(a, b)
        scaled = abs(q) * 10 ** places
        whole = int(scaled)
        if scaled - whole >= Fraction(1, 2):
            whole += 1
        want = Decimal(whole if q >= 0 else -whole).scaleb(-places)
        assert g == want, (a, b, places, g, want)


def test_seconds_and_mib_rounding(spark):
    df = spark.createDataFrame([(1234500000, 499500000, 3 * 1048576 // 2)], "p long, q long, b long")
    r = df.select(numeric.picos_to_seconds(F.col("p"), 6, 26), numeric.picos_to_seconds(F.col("q"), 3, 30),
                  numeric.bytes_to_mib(F.col("b"))).collect()[0]
    assert r[0] == Decimal("0.001235")
    assert r[1] == Decimal("0.000")  # 0.0004995 s: one rounding, not two
    assert r[2] == Decimal("1.50")


def test_parse_integer(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("OFF",), ("-3",), ("99999999999999999999",),
                                (None,)], "v string")
    assert [r[0] for r in df.select(numeric.parse_integer(F.col("v"))).collect()] == \
        [12, None, None, -3, None, None]


def test_day_prefix_and_week_labels(spark):
    assert calendar.day_prefix(datetime(2026, 12, 31, 20, 0, tzinfo=timezone.utc)) == "2027/01/01"
    assert calendar.day_prefix(datetime(2026, 6, 30, 20, 0, tzinfo=timezone.utc)) == "2026/07/01"
    df = spark.createDataFrame([(date(2026, 4, 6),), (date(2024, 12, 30),), (date(2027, 1, 1),)], "d date")
    assert [r[0] for r in df.select(calendar.iso_week_label(F.col("d"))).collect()] == \
        ["2026_15", "2025_01", "2026_53"]
    ts = spark.createDataFrame([(datetime(2026, 12, 31, 20, 0),)], "t timestamp_ntz")
    assert ts.select(calendar.day_prefix_col(F.col("t"))).collect()[0][0] == "2027/01/01"


def test_control_characters_and_text_literals(spark):
    df = spark.createDataFrame([("a\x00b\rc\nd\te",), ("O'Brien",), ("",), ("\r",), (None,),
                                ("__NULL__",)], "s string")
    rows = df.select(oracle.strip_control(F.col("s")),
                     oracle.literal(F.col("s"), "varchar", df.schema["s"].dataType)).collect()
    assert rows[0][0] == "abc d e"
    assert [r[1] for r in rows] == ["'abc d e'", "'O''Brien'", "NULL", "NULL", "NULL", "'__NULL__'"]


def test_typed_literals(spark):
    df = spark.createDataFrame(
        [(bytearray(b"\x05"), date(2026, 2, 1), datetime(2026, 2, 1, 3, 4, 5, 999999), 1.5, 0.1,
          Decimal("12.3400"), bytearray(b"\x0a\xff"), Decimal(18446744073709551615))],
        "b binary, d date, t timestamp_ntz, f float, g double, x decimal(15,4), blob binary, "
        "u decimal(20,0)")
    types = {f.name: f.dataType for f in df.schema.fields}
    r = df.select(oracle.literal(F.col("b"), "bit", types["b"]),
                  oracle.literal(F.col("d"), "date", types["d"]),
                  oracle.literal(F.col("t"), "datetime", types["t"]),
                  oracle.literal(F.col("f"), "float", types["f"]),
                  oracle.literal(F.col("g"), "double", types["g"]),
                  oracle.literal(F.col("x"), "decimal", types["x"]),
                  oracle.literal(F.col("blob"), "blob", types["blob"]),
                  oracle.literal(F.col("u"), "bigint", types["u"])).collect()[0]
    assert tuple(r) == ("5", "TO_DATE('2026-02-01', 'YYYY-MM-DD')",
                        "TO_TIMESTAMP('2026-02-01 03:04:05', 'YYYY-MM-DD HH24:MI:SS')", "1.5",
                        "0.1", "12.3400", "HEXTORAW('0AFF')", "18446744073709551615")


def test_float_literals_read_back_equal(spark):
    import struct

    values = [6296.86328125, -1.4162704260805062e-129, 4.997617157873057e9, 1e-7, 2.0 ** 63]
    df = spark.createDataFrame([(v, v) for v in values], "f float, d double")
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(oracle.literal(F.col("f"), "float", types["f"]),
                     oracle.literal(F.col("d"), "double", types["d"]), "f", "d").collect()
    for f_text, d_text, f, d in rows:
        assert struct.unpack("f", struct.pack("f", float(f_text)))[0] == f
        assert float(d_text) == d


def test_render_text_and_literal_frames(spark):
    df = spark.createDataFrame([(bytearray(b"\x05"), date(2026, 2, 1), "x'y", None)],
                               "b binary, d date, s string, n int")
    assert tuple(oracle.render_text(df, {"b": "bit"}).collect()[0]) == ("5", "2026-02-01", "x'y", None)
    lits = oracle.oracle_literals(df, {"b": "bit", "d": "date", "s": "varchar", "n": "int"})
    assert tuple(lits.collect()[0]) == ("5", "TO_DATE('2026-02-01', 'YYYY-MM-DD')", "'x''y'", "NULL")


def test_narrow_types(spark):
    from dbcourier.operators.types import narrow_types

    df = spark.createDataFrame(
        [(1.0, 1.5, 2.0 ** 63, None, 3.0, "x"), (None, 2.0, 1.0, None, float("nan"), "y"),
         (-(2.0 ** 63), 3.0, 2.0, None, 4.0, "z")],
        "whole double, frac double, big double, empty double, with_nan float, s string")
    out = narrow_types(df)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"whole": "bigint", "frac": "double", "big": "double", "empty": "double",
                     "with_nan": "float", "s": "string"}
    assert [r.whole for r in out.collect()] == [1, None, -(2 ** 63)]
