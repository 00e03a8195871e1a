"""Every report with a SQL statement returns exactly the statement's rows."""

import pytest

from daybook import jobs, plans

from compare import assert_same, duck, rows_of_df, rows_of_sql


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", plans.statement_names())
def test_report_matches_statement(spark, sf001, con, name):
    got = rows_of_df(getattr(jobs, name)(spark, sf001))
    expected = rows_of_sql(con, plans.statement(name))
    assert_same(got, expected, name)
