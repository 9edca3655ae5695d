"""Every job equals its reference SQL (DuckDB) on the sf0.01 tables and on the odd tables."""

import os

import pytest

from tests.compare import spark_matches_sql
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, keys = CASES[name]
    spark_matches_sql(job(spark, sf001), sql, sf001, keys, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql, keys = CASES[name]
    spark_matches_sql(job(spark, odd), sql, odd, keys, rtol=1e-7, atol=1e-9)
