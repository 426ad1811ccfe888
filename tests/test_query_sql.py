"""Each query with a plain-SQL statement returns the same rows as that statement."""

import pytest

from revlens import reports
from revlens.specs import query_sql

from compare import duckdb_rows, same_rows, spark_rows

SPECS = query_sql()


@pytest.mark.parametrize("name", sorted(SPECS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    cols, expected = duckdb_rows(base, SPECS[name])
    got = spark_rows(getattr(reports, name)(spark, base), cols)
    ok, why = same_rows(got, expected)
    assert ok, why
