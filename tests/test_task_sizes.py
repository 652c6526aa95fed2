"""Tests for shuffle behavior and task sizes in the feed jobs."""

import datetime
import itertools
import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from sunledger.models.irradiance import IrradianceFromWeather
from sunledger.operators import dealing, packing, sensors, sun
from sunledger.operators.homogenize import homogenize
from sunledger.plans import feed_tables
from sunledger.sources import batch_table
from sunledger.streaming import feed_streams
from sunledger.workspace import stored
from tests.builders import day, feed, make_reading, station, stations
from tests.compare import operators, plan, rows, get_shuffled_columns


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)


@pytest.fixture(scope="module")
def sent(spark):
    """Fifty days of synthetic data for two stations, with two readings per station-hour."""
    sky_conditions = {
        "zenith": 60.0,
        "azimuth": 180.0,
        "etr": 700.0,
        "total_cloud_cover": 3,
    }
    values = sky_conditions | {
        "glo_mod": 150.0,
        "dir_mod": 200.0,
        "dif_mod": 50.0,
        "meas_glo": 140.0,
        "meas_glo_flag": 1,
    }
    dates = [
        str(day("2019-01-01") + datetime.timedelta(offset)) for offset in range(50)
    ]
    keys = 2 * list(itertools.product((1, 2), dates, range(1, 25)))
    return stored(
        feed(
            spark,
            (
                make_reading(reading_id, *key, **values)
                for reading_id, key in enumerate(keys)
            ),
        )
    )


def test_homogenize_shuffles_daily_rows_and_fills_missing_hour(spark, sent):
    readings_with_gap = sent.filter(
        "NOT (station = 1 AND obs_date = '2019-01-09' AND obs_hour = 12)"
    )
    series = homogenize(
        readings_with_gap, stations(spark, station(1), station(2, latitude=36.0))
    )
    assert not any("obs_hour" in columns for columns in get_shuffled_columns(series))
    hourly_rows = rows(
        series.selectExpr(
            "source", "station", "obs_date", "obs_hour", "round(value, 6)"
        )
    )
    assert len(hourly_rows) == 2400
    assert [row for row in hourly_rows if row[0] != "measured"] == [
        ("neighbours", 1, day("2019-01-09"), 12, 140.0)
    ]


def test_merge_shuffles_incoming_batch_once_without_shuffling_existing_rows(
    spark, sent, tmp_path, monkeypatch, as_on_a_cluster
):
    current = feed_tables.CurrentReadings(spark, str(tmp_path))
    current.merge(sent)
    shuffles = []
    original_write = batch_table.write_parquet

    def write_spy(df, *args):
        shuffles.extend(get_shuffled_columns(df))
        original_write(df, *args)

    monkeypatch.setattr(batch_table, "write_parquet", write_spy)
    # The single correction's key fits within the broadcast limit; the new year's keys exceed it.
    monkeypatch.setattr("sunledger.operators.lookup.BROADCAST_LIMIT_BYTES", 500)
    new_year_readings = [
        make_reading(9000 + hour, 1, "2020-01-01", hour) for hour in range(1, 25)
    ]
    current.merge(
        feed(spark, [make_reading(9000, 1, "2019-01-01", 1), *new_year_readings])
    )
    assert len(shuffles) == 1
    assert rows(current.read(), "reading_id") == list(
        zip([*range(2401, 4800), *range(9000, 9025)])
    )


def assert_repartitioned_before_buffering(df):
    """Assert no operator buffers rows between the first scan and its shuffle, which has one partition per 100 readings."""
    plan_nodes = operators(df)
    pre_shuffle_nodes = itertools.takewhile(
        "Exchange".__ne__, reversed(plan_nodes[: plan_nodes.index("FileScan")])
    )
    assert set(pre_shuffle_nodes) <= {"Project", "Filter"}
    assert re.search(r"hashpartitioning\(.*, 48\)", plan(df))


def test_weather_cases_are_deduplicated_in_bounded_tasks(sent):
    cases = IrradianceFromWeather().cases(sent)
    assert_repartitioned_before_buffering(cases)
    partition_sizes = [
        row_count for _, row_count in rows(cases.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2400 and max(partition_sizes) < 200


def test_model_agreement_is_computed_in_bounded_tasks(sent):
    agreement = sensors.model_agreement(sent)
    assert_repartitioned_before_buffering(agreement)
    assert rows(agreement, "station", "n_pairs", "bias") == [
        (1, 1200, 10.0),
        (2, 1200, 10.0),
    ]


def test_best_tilts_are_computed_in_bounded_tasks(sent):
    tilts = sun.best_tilts(sent)
    assert_repartitioned_before_buffering(tilts)
    assert rows(tilts, "station", "n_hours") == [(1, 1200), (2, 1200)]


def test_physical_limits_are_validated_in_bounded_tasks(
    spark, sent, tmp_path, monkeypatch
):
    written_dfs = []
    original_write = feed_tables.write_table
    monkeypatch.setattr(
        feed_tables,
        "write_table",
        lambda df, *args: written_dfs.append(df) or original_write(df, *args),
    )
    feed_tables.screen_physical_limits(sent, str(tmp_path / "out"))
    assert_repartitioned_before_buffering(written_dfs[0])
    clean_df = spark.read.parquet(str(tmp_path / "out/outcome=clean"))
    assert rows(clean_df.drop("violations")) == rows(sent)


def test_multi_month_batch_is_appended_in_bounded_tasks(sent, tmp_path, monkeypatch):
    appended_dfs = []
    monkeypatch.setattr(
        batch_table.BatchTable, "append", lambda _, batch: appended_dfs.append(batch)
    )
    feed_streams.append_new_readings(
        sent.withColumn("received_at", expr("timestamp(obs_date)")), str(tmp_path)
    )
    assert_repartitioned_before_buffering(appended_dfs[0])


def test_clocks_are_audited_in_bounded_tasks(spark, sent):
    audit = sun.clock_audit(sent, stations(spark, station(1), station(2)))
    assert_repartitioned_before_buffering(audit)
    assert rows(audit, "station", "n_hours") == [(1, 1200), (2, 1200)]


def test_large_registry_join_does_not_reshuffle_hourly_rows(
    spark, sent, as_on_a_cluster
):
    audit = sun.clock_audit(sent, stations(spark, station(1), station(3)))
    assert sum("zenith" in columns for columns in get_shuffled_columns(audit)) == 1
    assert rows(audit, "station", "n_hours") == [(1, 1200)]


def test_packing_deduplicates_in_bounded_tasks_then_shuffles_daily_rows(sent):
    packed = packing.pack_station_years(sent)
    assert_repartitioned_before_buffering(packed)
    assert ["obs_hour" in columns for columns in get_shuffled_columns(packed)] == [
        True,
        False,
    ]
    assert [
        (file_id, content.count(b"\n"))
        for file_id, content in rows(packed, "file_id", "content")
    ] == [
        (3599, 1201),
        (4799, 1201),
    ]
