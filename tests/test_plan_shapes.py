"""Tests for the physical plan properties that the jobs need in order to scale."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from sunledger import workspace
from sunledger.operators import archives, climate, lines, lookup, network, totals
from sunledger.operators.feed import (
    HOUR_KEY,
    complete_days,
    distinct_readings,
    latest_rows,
)
from sunledger.plans import exports
from sunledger.queries import archives as archive_queries
from sunledger.queries import feed_quality, rankings, store
from sunledger.sources import chunks
from sunledger.sources.filesystem import Location
from sunledger.sources.tables import read_table
from tests.compare import operators, plan, get_shuffled_columns


@pytest.fixture
def table(spark, small_data_dir):
    return lambda name: read_table(spark, small_data_dir, name)


def yearly_winners(table):
    return totals.top_station_by_year(
        totals.winter_totals(table("station_files"), table("stations"))
    )


def test_flattening_and_unpacking_do_not_shuffle(
    spark, small_data_dir, table, monkeypatch
):
    plans = []
    original_write = exports.write_keyed_text
    monkeypatch.setattr(
        exports,
        "write_keyed_text",
        lambda df, path: plans.append(plan(df)) or original_write(df, path),
    )
    store.flatten_by_year(spark, small_data_dir)
    assert "Exchange" not in plans[0]
    assert "Exchange" not in plan(
        archives.unpack_station_years(archives.select_archives(table("landed_files")))
    )


def test_small_registry_filters_files_before_parsing(table):
    winners = yearly_winners(table)
    plan_nodes = operators(winners)
    assert plan_nodes.index("Generate") < plan_nodes.index("BroadcastHashJoin")
    assert not re.search("Python|Arrow", plan(winners))
    assert re.search(r"WindowGroupLimit .*Partial", plan(winners))


def test_large_registry_is_joined_after_aggregation(
    table, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    plan_nodes = operators(yearly_winners(table))
    assert (
        plan_nodes.index("SortMergeJoin")
        < plan_nodes.index("HashAggregate")
        < plan_nodes.index("Generate")
    )
    assert (
        "Exchange"
        not in plan_nodes[plan_nodes.index("Generate") : plan_nodes.index("FileScan")]
    )


def test_complete_days_shuffles_once_and_scans_five_columns(table):
    days = complete_days(table("hourly_readings"))
    assert operators(days).count("Exchange") == 1 and "SortAggregate" not in operators(
        days
    )
    assert len(re.search(r"FileScan parquet \[(.*?)\]", plan(days))[1].split(",")) == 5


@pytest.mark.parametrize(
    ("fold", "key"),
    [(distinct_readings, ["reading_id"]), (latest_rows, list(HOUR_KEY))],
)
def test_join_on_deduplication_key_reuses_partitioning(
    table, as_on_a_cluster, fold, key
):
    keys_df = table("hourly_readings").select(*key)
    assert (
        operators(fold(table("hourly_readings")).join(keys_df, key, "left")).count(
            "Exchange"
        )
        == 2
    )


def test_each_field_is_parsed_once(table):
    assert plan(yearly_winners(table)).count("NaN|Infinity") == 1


def test_parse_observations_codegen_stays_below_jit_limit(table):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        lines.parse_observations(lines.data_lines(table("station_files"))).explain(
            "codegen"
        )
    # HotSpot does not JIT-compile methods over 8000 bytes; interpreting them makes the load three times as slow.
    assert int(re.search(r"maxMethodCodeSize:(\d+)", output.getvalue())[1]) < 8000


def test_ignored_files_prunes_content_column(spark, small_data_dir):
    assert "content" not in plan(store.ignored_files(spark, small_data_dir))


@pytest.mark.parametrize(
    "query",
    [rankings.best_station_by_state_season, rankings.winner_by_eligibility_rule],
)
def test_ranking_and_count_share_one_file_scan(spark, small_data_dir, query):
    result = query(spark, small_data_dir)
    result.collect()
    assert plan(result).partition("Initial Plan")[0].count("posexplode") == 1


def test_no_cartesian_or_nested_loop_joins(spark, small_data_dir, table):
    for result in (
        network.nearest_measuring_stations(table("stations")),
        store.station_year_coverage(spark, small_data_dir),
    ):
        assert not re.search("Cartesian|NestedLoop", plan(result))


@pytest.mark.parametrize(
    "query", [archive_queries.ingest_archives_chunked, store.write_chunked]
)
def test_chunk_writers_shuffle_content_once(
    spark, small_data_dir, as_on_a_cluster, monkeypatch, query
):
    shuffles = []
    monkeypatch.setattr(
        chunks,
        "write_chunks",
        lambda df, *_: shuffles.extend(get_shuffled_columns(df)) or 0,
    )
    query(spark, small_data_dir)
    assert sum("content" in columns for columns in shuffles) == 1


@pytest.mark.parametrize(
    "query", [archive_queries.store_upsert, feed_quality.current_readings_merge]
)
def test_merged_table_is_read_without_shuffle_or_join(
    spark, small_data_dir, as_on_a_cluster, monkeypatch, query
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    assert not re.search("Exchange|Join", plan(query(spark, small_data_dir)))


def test_year_filter_prunes_store_partitions(spark, small_data_dir):
    year_df = store.write_station_years(spark, small_data_dir).filter("year = 2015")
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2015", plan(year_df))


def test_daily_insolation_shuffles_once(table):
    assert (
        operators(climate.daily_insolation(table("hourly_readings"))).count("Exchange")
        == 1
    )


def test_late_arrivals_shuffles_readings_once(spark, small_data_dir, as_on_a_cluster):
    shuffles = get_shuffled_columns(feed_quality.late_arrivals(spark, small_data_dir))
    assert [
        columns
        for columns in shuffles
        if columns & {"buf", "readings", "reading_id", "hour_no", "obs_hour"}
    ] == [{"station", "slice", "buf"}]


def test_scratch_data_and_checkpoints_use_configured_folder(spark):
    configured_folder = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.new_scratch_path(spark, "test").startswith(configured_folder)
    assert workspace.checkpoint_to_shared_folder(spark.range(3)).count() == 3
    assert configured_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_folder_raises(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(
                conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
            )
        )


def test_temporary_tables_are_deleted_on_exit_and_stored_tables_remain(spark):
    with workspace.temporary_tables(spark) as materialize:
        temp_df = materialize(spark.range(3))
        stored_df = workspace.stored(temp_df)
    assert stored_df.count() == 3 and not any(
        Location(spark, path).exists() for path in temp_df.inputFiles()
    )
