import itertools
import math
import re

import pytest

from sunledger.operators import lookup
from sunledger.plans import feed_tables
from sunledger.workspace import stored
from tests.builders import day, feed, make_reading
from tests.compare import plan, rows


def test_merge_keeps_latest_reading_regardless_of_batch_order(spark, tmp_path):
    early = [
        make_reading(1, 7, "2019-12-31", 24, glo_mod=1.0),
        make_reading(2, 7, "2020-01-01", 1, glo_mod=2.0),
    ]
    late = [make_reading(3, 7, "2019-12-31", 24, glo_mod=None)] * 2
    invalid = [
        make_reading(4, 7, None, 1),
        make_reading(5, 7, "2020-01-01", 25),
        make_reading(6, 7, "2020-01-01", None),
    ]
    for name, batches in {
        "forward": (early, late, invalid),
        "back": (late, invalid, early, invalid),
    }.items():
        table = feed_tables.CurrentReadings(spark, str(tmp_path / name))
        for batch in batches:
            table.merge(feed(spark, batch))
        assert rows(table.read()) == rows(feed(spark, [early[1], late[0]]))
        assert rows(table.quarantined(), "reading_id") == [(4,), (5,), (6,)]


def test_rerun_overwrites_daily_table(spark, tmp_path):
    for date in ("2020-01-01", "2020-01-02"):
        daily_df = feed_tables.publish_daily_insolation(
            feed(spark, [make_reading(1, 7, date, 9)]), str(tmp_path)
        )
        assert rows(daily_df) == [(7, day(date), 0, None, None, None, None, 0, None)]


def test_screening_routes_each_reading_to_exactly_one_partition(spark, tmp_path):
    valid = make_reading(1, 7, None, None, glo_mod=900.0, etr=math.nan, dif_mod=-9900.0)
    invalid = make_reading(
        2,
        7,
        None,
        None,
        glo_mod=900.0,
        etr=800.0,
        zenith=60.0,
        dir_mod=200.0,
        dif_mod=50.0,
    )
    violations_df = feed_tables.screen_physical_limits(
        feed(spark, [valid, invalid] * 2), str(tmp_path / "out")
    )
    assert rows(violations_df) == [
        (2, "closure", 7, 900.0, 150.0),
        (2, "global_above_etr", 7, 900.0, 800.0),
    ]
    for outcome, reading_id in (("clean", 1), ("quarantined", 2)):
        assert rows(
            spark.read.parquet(str(tmp_path / f"out/outcome={outcome}")), "reading_id"
        ) == [(reading_id,)]


def test_screening_groups_slowly_changing_columns_in_shuffle_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    valid = make_reading(
        1,
        7,
        "2020-01-01",
        12,
        glo_mod=5.0,
        etr=9.0,
        glo_mod_unc=8.0,
        aod=0.1,
        aod_flag=2,
    )
    malformed = [
        make_reading(2, None, None, None, received_at=None),
        make_reading(-3, 7, "2020-01-01", 25, glo_mod=9.0, etr=5.0),
    ]
    captured_dfs = []
    original_write = feed_tables.write_table
    monkeypatch.setattr(
        feed_tables,
        "write_table",
        lambda df, *args: captured_dfs.append(df) or original_write(df, *args),
    )
    feed_tables.screen_physical_limits(
        stored(feed(spark, [valid, *malformed] * 2)), str(tmp_path / "out")
    )

    written_df = spark.read.parquet(str(tmp_path / "out"))
    expected_df = feed(spark, [valid, *malformed])
    assert written_df.columns == [*expected_df.columns, "violations", "outcome"]
    assert rows(written_df, *expected_df.columns) == rows(expected_df)
    [shuffle_input] = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan(captured_dfs[0], "formatted")
    )
    column_index = re.findall(r"(\w+)#", shuffle_input).index
    assert max(map(column_index, ["station", "received_at", "aod_flag"])) < min(
        map(column_index, ["zenith", "glo_mod", "meas_dif"])
    )


def test_repaired_series_flags_interpolated_hours_and_skips_long_gaps(spark, tmp_path):
    observed = [("2019-12-31", 23, 0.0), ("2020-01-01", 3, 8.0), ("2020-01-01", 8, 1.0)]
    records = [
        make_reading(n, 7, date, hour, glo_mod=value)
        for n, (date, hour, value) in enumerate(observed)
    ]
    feed_tables.publish_repaired_series(feed(spark, records), str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert [
        row[1:] for row in rows(written_df, "obs_date", "obs_hour", "glo_mod", "filled")
    ] == [
        (23, 0.0, False),
        (24, 2.0, True),
        (1, 4.0, True),
        (2, 6.0, True),
        (3, 8.0, False),
        (8, 1.0, False),
    ]


@pytest.mark.parametrize("limit_bytes", [0, 2**20])
def test_typical_year_contains_hours_from_selected_months(
    spark, tmp_path, monkeypatch, limit_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit_bytes)
    irradiance = {
        "2017-05-01": 1.0,
        "2018-05-01": 2.0,
        "2018-05-02": 4.0,
        "2019-05-01": 3.0,
        "2019-06-01": 1.0,
    }
    ids = itertools.count()
    records = [
        make_reading(next(ids), 7, d, h, glo_mod=value)
        for d, value in irradiance.items()
        for h in range(1, 25)
    ]
    records += [make_reading(next(ids), 7, "2018-05-03", 1, year=1999), records[30]]
    months_df = feed_tables.publish_typical_year(feed(spark, records), str(tmp_path))
    assert rows(months_df, "month", "year") == [(5, 2018), (6, 2019)]
    hour_counts_df = (
        spark.read.parquet(str(tmp_path / "hours")).groupBy("obs_date").count()
    )
    assert [(str(date), count) for date, count in rows(hour_counts_df)] == [
        ("2018-05-01", 24),
        ("2018-05-02", 24),
        ("2018-05-03", 1),
        ("2019-06-01", 24),
    ]
