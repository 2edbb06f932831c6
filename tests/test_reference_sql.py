"""Every job agrees with its independent DuckDB statement, as a multiset of rows."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_for, rows_of_duckdb, rows_of_spark
from locusdepth import jobs
from locusdepth.plans import duckdb_sql

STATEMENTS = sorted(duckdb_sql.statements().items())
# The odd copy holds nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_for(path), sql, df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["tumor_log_ratios", "site_depth", "coverage_runs",
                                  "pileup_base_counts", "merge_loci", "allele_frequency"])
def test_job_matches_reference_sql_sf001(spark, data_root, name):
    path = os.path.join(data_root, "sf0.01")
    df = getattr(jobs, name)(spark, path)
    got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_for(path), duckdb_sql.statements()[name], df.columns)
    assert got == want, diff(got, want)
