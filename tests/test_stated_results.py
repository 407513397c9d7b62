"""Tests that every query with a reference SQL statement returns exactly the same result as that SQL."""

import pytest

from calibrant.cli import REPORTS, STREAMS, discover_queries
from calibrant.jobs import queries as rehearsals
from calibrant.statements import statement, list_statement_names
from tests.comparing import assert_matches_sql

QUERIES = {**REPORTS, **STREAMS, **discover_queries(rehearsals)}
SQL_QUERY_NAMES = sorted(list_statement_names().intersection(QUERIES))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), statement(name), data_dir)
