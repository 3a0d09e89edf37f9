"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from cargostat.plans.sql import reference_sql
from tests.compare import duck, mismatches, rows_of_duck, rows_of_spark
from tests.registry import query_functions

SQL = reference_sql()
FUNCS = query_functions()


NAMES = sorted(n for n in SQL if n in FUNCS)


def _check(spark, folder, name):
    con = duck(folder)
    df = FUNCS[name](spark, folder)
    cols, expected = rows_of_duck(con, SQL[name])
    con.close()
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    problem = mismatches(rows_of_spark(df), expected)
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
