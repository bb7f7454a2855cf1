"""Each job with a SQL statement of its result must agree with DuckDB running it."""

import pytest

from meterline.plans import catalog
from meterline.plans import sql as sql_text

from frames import compare_with_sql

NAMES = sorted(set(sql_text.available()) & set(catalog.JOBS))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, name):
    df = catalog.JOBS[name](spark, sf_dir)
    compare_with_sql(df, sf_dir, sql_text.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = catalog.JOBS[name](spark, odd_dir)
    compare_with_sql(df, odd_dir, sql_text.load(name))
