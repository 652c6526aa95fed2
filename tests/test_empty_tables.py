"""Test that every query handles empty input tables, since a new deployment starts with no data."""

import pytest

from sunledger.cli.analysis import get_builtin_queries
from tests.compare import rows
from tests.odd_tables import write_edge_case_tables

QUERIES = get_builtin_queries()
ONE_ROW_REPORTS = {
    "quality_counters": [(0, 0, 0)],
    "transfer_report": [(0, 0, 0, 0.0, 0)],
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert rows(QUERIES[name](spark, empty_dir)) == ONE_ROW_REPORTS.get(name, [])
