"""Every job that has a reference SQL file returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from sourcehealth import jobs
from sourcehealth.reference_sql import reference_sql
from tests.conftest import data_root, rows_as_multiset

TABLES = ["marketplace_orders", "contract_columns", "column_catalog", "batch_runs", "raw_observations",
          "rejected_rows", "rule_results", "schema_snapshots", "run_events", "staged_orders", "log_lines"]
ORDERED = {"profile_status_distribution"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    sql = reference_sql()[name]
    con = duck(folder)
    expected_cur = con.execute(sql)
    expected_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == expected_cols
    actual = df.collect()
    if name in ORDERED:
        assert [tuple(r) for r in actual] == [tuple(r) for r in expected]
    else:
        assert rows_as_multiset(actual) == rows_as_multiset(expected)
