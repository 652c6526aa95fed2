import pyarrow.parquet as pq

from sunledger.operators.feed import HOUR_KEY, has_valid_hour
from sunledger.operators.lines import data_lines, parse_observations
from sunledger.operators.packing import HEADER, parse_lines_with_time
from sunledger.plans.ingest import consolidate_store, store_feed
from sunledger.queries.sql_views import LATEST_READINGS_CTE
from sunledger.schemas import OBSERVATION_FIELDS
from sunledger.sources.store import KeyedStore, read_station_years
from sunledger.sources.tables import read_table
from tests.builders import content, feed, files, line, make_reading
from tests.compare import assert_same_table, rows, run_sql


def test_packed_files_round_trip_to_latest_readings_in_order(spark, odd_dir, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    store_feed(read_table(spark, odd_dir, "hourly_readings"), store)
    parsed = parse_observations(data_lines(store.records())).select(
        "station", "year", "line_no", *OBSERVATION_FIELDS
    )
    expected_sql = f"""WITH {LATEST_READINGS_CTE}
        SELECT station, year(obs_date)::INT AS year,
               row_number() OVER (PARTITION BY station, year(obs_date) ORDER BY hour_start)::INT + 1 AS line_no,
               {", ".join(OBSERVATION_FIELDS)}
        FROM settled"""
    assert_same_table(parsed.toArrow(), run_sql(odd_dir, expected_sql))


def test_packing_replaces_only_hours_present_in_feed(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    superseded = line("2019-01-01", 5, "9:00")
    retained = line("2019-01-01", 6)
    unchanged = retained.encode() + b"\r\n"
    bodies = [
        content(superseded, retained, "no date"),
        content(superseded),
        unchanged,
        None,
    ]
    store.add_files(
        files(
            spark, (7, 2018, content(superseded)), *((7, 2019, body) for body in bodies)
        )
    )
    for reading_id in (40, 41):
        store_feed(
            feed(spark, [make_reading(reading_id, 7, "2019-01-01", 9, year=1999)]),
            store,
        )
    *existing, (packed_id, _) = rows(store.records(), "file_id", "content")
    assert existing == [
        (1, content(superseded)),
        (2, content(HEADER, retained, "no date", "")),
        (4, unchanged),
        (5, None),
    ]
    assert packed_id == 41


def test_packing_sample_feed_preserves_all_stored_hours(spark, data_dir, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    feed_df = read_table(spark, data_dir, "hourly_readings")
    store.add_files(read_table(spark, data_dir, "station_files"))
    before = parse_lines_with_time(store.records())
    store_feed(feed_df, store)
    after = parse_lines_with_time(store.records())
    old_keys, feed_keys, merged_keys = (
        set(rows(df.filter(has_valid_hour()), *HOUR_KEY))
        for df in (before, feed_df, after)
    )
    assert old_keys - feed_keys and merged_keys == old_keys | feed_keys


def test_consolidation_is_idempotent(spark, odd_dir, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    first_report = consolidate_store(
        read_table(spark, odd_dir, "station_files"), first_path
    )
    second_report = consolidate_store(
        read_station_years(spark, first_path), second_path
    )
    assert rows(read_station_years(spark, second_path)) == rows(
        read_station_years(spark, first_path)
    )
    assert set(rows(second_report, "n_files", "n_superseded", "n_quarantined")) == {
        (1, 0, 0)
    }
    quarantined = pq.read_table(f"{first_path}/_quarantine")
    assert {"file_id", "line_no", "line"} <= set(quarantined.column_names)
    assert (
        len(quarantined) == first_report.selectExpr("sum(n_quarantined)").first()[0] > 0
    )
