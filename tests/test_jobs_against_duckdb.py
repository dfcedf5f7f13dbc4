"""Every job with an SQL statement of what it returns is compared with DuckDB over the same
tables: on the small table set that carries NULLs, repeated rows and repeated keys, and on
the regular sf0.001 tables."""

import pytest

from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows
from tests.registry import jobs_with_sql

JOBS = jobs_with_sql()


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def small_duck(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_odd_tables(spark, odd, odd_duck, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd_duck, sql), name)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_small_tables(spark, sf0001, small_duck, name, job, sql):
    assert_same_rows(spark_rows(job(spark, sf0001)), duck_rows(small_duck, sql), name)


def test_registry_covers_jobs():
    assert len(JOBS) >= 70
