"""Compare every query that can be expressed in SQL with its reference statement run in DuckDB."""

import sys

import pytest

from sunledger.cli.analysis import get_builtin_queries
from sunledger.operators import lookup
from sunledger.queries import metadata, store
from tests.compare import assert_same_table, run_sql

QUERIES = get_builtin_queries()
SHARED_STATEMENTS = {
    "load_stations": metadata.LAST_VALID_LINES_SQL,
    "dedupe_stations": metadata.LAST_VALID_LINES_SQL,
    "flatten_by_year": store.TAGGED_LINES_SQL,
    "tag_lines": store.TAGGED_LINES_SQL,
    "read_station_years": store.RECORD_FINGERPRINTS_SQL,
    "write_station_years": store.RECORD_FINGERPRINTS_SQL,
}
STATEMENTS = SHARED_STATEMENTS | {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(), run_sql(data_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, as_on_a_cluster, name):
    expected = run_sql(odd_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, odd_dir).toArrow(), expected)


ADAPTIVE_BROADCAST_QUERIES = [
    "best_winter_station",
    "colocated_station_groups",
    "ignored_files",
    "keep_eligible",
    "nearest_measuring_station",
    "neighbour_day_estimates",
    "repeated_station_years",
    "stream_best_winter_station",
    "stream_feed_health",
]


@pytest.mark.parametrize("name", ADAPTIVE_BROADCAST_QUERIES)
def test_query_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, odd_dir, as_on_a_cluster, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_table(
        QUERIES[name](spark, odd_dir).toArrow(), run_sql(odd_dir, STATEMENTS[name])
    )
