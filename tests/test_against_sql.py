"""Every batch job equals its independent DuckDB statement on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from creditflow.plans import batch, check_sql, counter_history, order_table, rebuild

JOBS = sorted(check_sql.BY_JOB)


def _job(name):
    return next(getattr(module, name) for module in (rebuild, batch, order_table, counter_history) if hasattr(module, name))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    df = _job(name)(spark, data_dir)
    assert_same_rows(df.collect(), df.columns, duckdb_rows(data_dir, check_sql.BY_JOB[name]))


def test_resumed_daily_kpis_statement_runs(data_root):
    cols, rows = duckdb_rows(f"{data_root}/sf0.01", check_sql.RESUMED_DAILY_KPIS_SQL)
    assert cols == ["day", "orders", "success_orders", "success_amount", "total_latency_s"]
