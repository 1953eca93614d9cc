"""Each job with SQL beside it returns the same rows as that SQL run by DuckDB at sf0.01."""

import pytest

from conftest import assert_same_rows, rows_of_duck, rows_of_spark
from oracle_cases import CASES


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_duck(duck, sql)
    assert want, "the SQL result is empty, so the comparison proves nothing"
    assert_same_rows(got, want)
