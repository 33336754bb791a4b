"""Properties: successive increments cover each key once; results ignore input files."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dbcourier.operators import extract as ex
from dbcourier.operators.watermark import ControlStore
from dbcourier.plans import export, result_sql

from helpers import assert_same_rows
from test_result_sql import JOBS

RUN = datetime(2026, 6, 30, 20, 0, tzinfo=timezone.utc)


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12), st.integers(1, 3))
def test_successive_increments_cover_each_key_once(spark, keys, runs):
    keys = sorted(keys)  # rows land in key order, as an auto-increment key does
    rows = [(k, f"v{k % 7}") for k in keys]
    store = ControlStore(spark, tempfile.mkdtemp())
    store.seed(spark.createDataFrame([], "table_name string, last_id bigint"))
    spec = ex.TableSpec("t", key="id")
    exported = []
    for i in range(1, runs + 1):
        landed = rows[: len(rows) * i // runs]
        df = spark.createDataFrame(landed, "id bigint, v string")
        _, out = export.export_table(df, spec, RUN + timedelta(days=i), tempfile.mkdtemp(), store)
        exported += [tuple(r) for r in out.collect()]
    assert sorted(exported) == sorted(set(rows))
    assert store.last_id("t") == max(keys)


@pytest.fixture(scope="module")
def resplit(spark, sf0001):
    """The smallest tables rewritten as seven files each, in a different row order."""
    folder = tempfile.mkdtemp(prefix="resplit-")
    for p in Path(sf0001).glob("*.parquet"):
        df = spark.read.parquet(str(p))
        df.repartition(7, F.rand(seed=7)).write.parquet(f"{folder}/{p.name}")
    return folder


STREAMED = {"stream_export", "stream_lock_waits", "stream_lock_wait_gauge", "stream_digest_summary"}


@pytest.mark.parametrize("name", [n for n in result_sql.names() if n not in STREAMED])
def test_results_ignore_input_partitioning(spark, sf0001, resplit, name):
    assert_same_rows(JOBS[name](spark, resplit), sf0001, result_sql.statement(name))


MIB = 1024 * 1024
TIER_TABLE = [("optimize_now", 1024 * MIB, 128 * MIB, 10), ("review", 256 * MIB, 32 * MIB, 10),
              ("monitor", 40 * MIB, 4 * MIB, 10), ("hold", 1, 4 * MIB, 20)]


def _python_verdict(size, free):
    if size is None or free is None:
        return "keep"
    for name, min_size, min_free, pct in TIER_TABLE:
        if size >= min_size and free >= min_free and free * 100 >= size * pct:
            return name
    return "keep"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from([0, 1, 20 * MIB, 40 * MIB, 256 * MIB, 1024 * MIB, 1280 * MIB]),
              st.integers(0, 3000 * MIB)),
    st.one_of(st.sampled_from([0, 4 * MIB, 32 * MIB, 128 * MIB]), st.integers(0, 400 * MIB))),
    min_size=1, max_size=40))
def test_verdicts_match_first_matching_tier(spark, cases):
    from dbcourier.plans import storage_health

    df = spark.createDataFrame([(size, free) for size, free in cases], "size long, free long")
    got = [r[0] for r in df.select(storage_health.verdict(F.col("size"), F.col("free"))).collect()]
    assert got == [_python_verdict(size, free) for size, free in cases]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.dates(min_value=date(1000, 1, 1), max_value=date(9999, 12, 31)),
                min_size=1, max_size=40))
def test_iso_week_labels_match_python(spark, days):
    from dbcourier.functions.calendar import iso_week_label

    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(iso_week_label(F.col("d"))).collect()]
    assert got == [f"{d.isocalendar()[0]}_{d.isocalendar()[1]:02d}" for d in days]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.datetimes(min_value=datetime(2026, 11, 30), max_value=datetime(2027, 1, 7)),
                min_size=1, max_size=40))
def test_backfill_days_follow_the_cutoff(spark, stamps):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "id bigint, created_at timestamp_ntz")
    first, last = date(2026, 12, 2), date(2027, 1, 5)
    got = {r.id: r.day for r in export.backfill_rows(df, "created_at", first, last).collect()}
    want = {}
    for i, t in enumerate(stamps):
        day = (t - timedelta(hours=5)).date() + timedelta(days=1)
        if first <= day <= last:
            want[i] = day
    assert got == want
