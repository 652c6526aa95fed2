"""Test each stream with out-of-order batches and a restart between the table commit and the checkpoint commit."""

import datetime
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sunledger.plans.winter_totals import TOTALS_SCHEMA
from sunledger.queries import streams
from sunledger.schemas import HOURLY_READINGS, INPUT_TABLES
from sunledger.sources.batch_table import BatchTable
from sunledger.sources.store import KeyedStore
from sunledger.sources.tables import read_table, table_path
from sunledger.streaming import feed_streams, silences, store_streams
from sunledger.streaming.runner import (
    run_available_now,
    foreach_batch_writer,
    replay,
    start,
    watch_folder,
)
from tests.builders import (
    make_arrow_table,
    feed,
    make_df,
    make_reading,
    make_tar_gz,
    parse_utc,
)
from tests.compare import assert_same_table, rows, run_sql
from tests.test_archives import CORRUPT_ARCHIVES


@pytest.fixture
def run_with_a_stop(spark, monkeypatch):
    """Return a runner that fails a job right after its second commit, then restarts it to replay that batch."""
    original_commit = BatchTable.commit

    def commit_and_fail(table, batch, *args):
        original_commit(table, batch, *args)
        if batch == 2:
            raise RuntimeError("stopped by the test")

    def run(job):
        monkeypatch.setattr(BatchTable, "commit", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_available_now(spark, job())
        run_available_now(spark, job())

    return run


JOBS = {
    "winners": (
        "station_files",
        store_streams.track_winners,
        store_streams.winners_table,
    ),
    "counters": (
        "station_files",
        store_streams.track_quality,
        store_streams.counters_table,
    ),
    "health": ("hourly_readings", feed_streams.track_health, feed_streams.health_table),
    "readings": (
        "hourly_readings",
        feed_streams.land_readings,
        feed_streams.readings_table,
    ),
    "daily": (
        "hourly_readings",
        feed_streams.track_daily_energy,
        feed_streams.daily_energy_table,
    ),
    "silences": ("hourly_readings", silences.track_silences, None),
}
EXPECTED_SQL = {
    "winners": streams.STREAM_BEST_WINTER_STATION_SQL,
    "counters": streams.STREAM_QUALITY_COUNTERS_SQL,
    "health": streams.STREAM_FEED_HEALTH_SQL,
    "readings": streams.STREAM_DISTINCT_READINGS_SQL,
    "daily": streams.STREAM_DAILY_INSOLATION_SQL,
    "silences": streams.STREAM_STATION_SILENCES_SQL,
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_input_order_or_restart(
    spark, odd_dir, tmp_path, run_with_a_stop, name
):
    source, job, open_table = JOBS[name]
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")
    input_dir.mkdir()
    table = pq.read_table(table_path(odd_dir, source))
    for file_no, indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
    ):
        pq.write_table(table.take(indices), input_dir / f"{file_no}.parquet")

    lookups = (
        [read_table(spark, odd_dir, "stations")]
        if name in ("winners", "counters", "health")
        else []
    )
    run_with_a_stop(
        lambda: job(
            watch_folder(spark, str(input_dir), INPUT_TABLES[source], 1), *lookups, path
        )
    )

    result = (
        open_table(spark, path).read()
        if open_table
        else silences.read_alerts(spark, path)
    )
    expected = run_sql(odd_dir, EXPECTED_SQL[name])
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def test_landed_archives_are_ingested_exactly_once(spark, tmp_path, run_with_a_stop):
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "store")
    landing_dir.mkdir()
    (landing_dir / "1.tar.gz").write_bytes(make_tar_gz(("1_2005.csv", b"x")))
    (landing_dir / "_2.tar.gz").write_bytes(make_tar_gz(("2_2005.csv", b"x")))
    (landing_dir / "3.tar.gz").write_bytes(CORRUPT_ARCHIVES["cut sparse header"])
    (landing_dir / "4.tar.gz").write_bytes(CORRUPT_ARCHIVES["long name of false size"])
    (landing_dir / "5.md5").write_text("passed over")

    run_with_a_stop(
        lambda: store_streams.ingest_landing_folder(spark, str(landing_dir), path, 1)
    )
    store = KeyedStore(spark, path)
    assert rows(store.records(), "station") == [(1,), (2,)]
    statuses = [status for _, status in rows(store.receipts(), "archive", "status")]
    assert statuses == ["intact", "corrupt", "corrupt", "intact"]


@pytest.mark.parametrize(
    "take",
    [
        feed_streams.append_new_readings,
        feed_streams.merge_daily_energy,
        silences.update_alerts,
    ],
)
def test_io_for_batch_with_late_row_is_independent_of_history_size(
    spark, tmp_path, monkeypatch, take
):
    def make_reading_at(time: datetime.datetime, station_id: int) -> dict:
        return make_reading(
            int(time.timestamp()) + station_id,
            station_id,
            str(time.date()),
            12,
            glo_mod=1.0,
            received_at=time,
        )

    def count_rows_read_and_written(years: int) -> tuple[int, int]:
        path = tmp_path / str(years)
        scanned = set()
        scan = BatchTable._scan
        times = [
            parse_utc("2001-01-01") + datetime.timedelta(days)
            for days in range(0, 365 * years, 20)
        ]
        take(
            feed(
                spark,
                [
                    make_reading_at(time, station_id)
                    for time in times
                    for station_id in (1, 2, 3)
                ],
            ),
            str(path),
        )
        existing_files = set(path.rglob("*.parquet"))
        with monkeypatch.context() as patch:
            patch.setattr(
                BatchTable,
                "_scan",
                lambda table, folders: scanned.update(folders) or scan(table, folders),
            )
            take(
                feed(
                    spark,
                    [
                        make_reading_at(parse_utc("2001-01-21 05:00"), 1),
                        make_reading_at(parse_utc("2020-06-01"), 2),
                    ],
                ),
                str(path),
            )
        files_read = {
            file
            for folder in scanned
            for file in (path / "rows" / folder).glob("*.parquet")
        }
        files_written = set(path.rglob("*.parquet")) - existing_files
        return tuple(
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in (files_read, files_written)
        )

    assert count_rows_read_and_written(2) == count_rows_read_and_written(6) > (0, 0)


def test_land_readings_scans_batch_only_twice_and_keeps_invalid_readings(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")
    input_dir.mkdir()
    readings = [
        make_reading(1, 7, None, None),
        make_reading(2, 7, "2020-01-01", 25, glo_mod=-9900.0, received_at=None),
    ]
    readings += [
        make_reading(None, None, "2020-01-01", 1),
        make_reading(3, 7, "2020-01-01", 2, received_at=parse_utc("2020-01-02")),
    ]
    for file_no, records in enumerate([readings[:2] * 2, [], readings * 2]):
        pq.write_table(
            make_arrow_table(HOURLY_READINGS, records), input_dir / f"{file_no}.parquet"
        )

    query = start(
        spark,
        feed_streams.land_readings(
            watch_folder(spark, str(input_dir), HOURLY_READINGS, 1), path
        ),
    )
    query.awaitTermination()
    # A reading with a null ID is written as an all-null row.
    expected = feed(
        spark, [record if record["reading_id"] else {} for record in readings]
    )
    assert rows(feed_streams.readings_table(spark, path).read().drop("month")) == rows(
        expected
    )
    # numInputRows counts each row once per scan of the micro-batch.
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [
        0,
        2 * 4,
        2 * 8,
    ]


def test_yearly_leader_with_infinite_total_keeps_highest_reading_count(spark):
    versions = [(2005, 1, math.inf, n_readings) for n_readings in (1, 3, 2)]
    assert rows(
        store_streams.get_yearly_leaders(make_df(spark, TOTALS_SCHEMA, versions))
    ) == [(2005, 1, math.inf, 3)]


def test_alert_opens_closes_and_is_retracted_by_late_row(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")
    start_time = parse_utc("2020-01-01")
    input_dir.mkdir()

    def ingest_and_read_alerts(*arrivals: tuple[int, int]) -> list[tuple]:
        records = [
            make_reading(
                0, n, None, None, received_at=start_time + datetime.timedelta(hours=h)
            )
            for n, h in arrivals
        ]
        pq.write_table(
            make_arrow_table(HOURLY_READINGS, records),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        run_available_now(
            spark,
            silences.track_silences(
                watch_folder(spark, str(input_dir), HOURLY_READINGS, 1), path
            ),
        )
        hour_exprs = (
            f"(unix_seconds({name}) - {start_time.timestamp()}) div 3600"
            for name in ("last_heard", "heard_again")
        )
        return rows(
            silences.read_alerts(spark, path).selectExpr("station", *hour_exprs)
        )

    assert ingest_and_read_alerts((1, 0), (2, 0), (2, 36)) == []
    assert ingest_and_read_alerts((2, 37)) == [(1, 0, None)]
    assert ingest_and_read_alerts((1, 60)) == [(1, 0, 60)]
    assert ingest_and_read_alerts((1, 30)) == []


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_splits_table_into_batches_and_preserves_session_conf(
    spark, tmp_path, n_files
):
    batches = []
    original_conf = spark.conf.getAll
    path = str(tmp_path / "table")
    spark.range(100, numPartitions=n_files).write.parquet(path)
    stream = replay(spark, path, "id bigint")
    run_available_now(
        spark,
        foreach_batch_writer(
            stream, str(tmp_path), lambda batch: batches.append(rows(batch))
        ),
    )
    assert len(batches) == 3 and sorted(sum(batches, [])) == [(i,) for i in range(100)]
    assert spark.conf.getAll == original_conf
