"""Every job with a result statement returns exactly the statement's rows at sf0.01."""

from __future__ import annotations

import pytest

from dbcourier.plans import (catalog, export, incidents, locking, migrate, monitoring, result_sql, storage_health,
                             target_schema, workload)
from dbcourier.streaming import jobs as streaming

from helpers import assert_same_rows

JOBS = {
    "frag_report": storage_health.frag_report_job,
    "frag_candidates": storage_health.frag_candidates_job,
    "frag_log_tables": storage_health.frag_log_tables_job,
    "frag_verdict": storage_health.frag_verdict_job,
    "frag_summary": storage_health.frag_summary_job,
    "frag_trend": storage_health.frag_trend_job,
}
for _module in (catalog, export, incidents, locking, migrate, monitoring, storage_health, target_schema, workload, streaming):
    for _name in dir(_module):
        if _name.endswith("_job"):
            JOBS.setdefault(_name[:-4], getattr(_module, _name))


@pytest.mark.parametrize("name", result_sql.names())
def test_job_matches_result_sql(spark, sf001, name):
    assert name in JOBS, f"no job for result statement {name}"
    assert_same_rows(JOBS[name](spark, sf001), sf001, result_sql.statement(name))


@pytest.mark.parametrize("name", result_sql.names())
def test_job_matches_result_sql_on_odd_rows(spark, odd, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    assert_same_rows(JOBS[name](spark, odd), odd, result_sql.statement(name))
