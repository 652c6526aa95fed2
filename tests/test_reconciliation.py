"""Tests for reconciling the store with the feed. All files and readings are synthetic."""

import math
import re

import pytest

from sunledger.operators import dealing
from sunledger.operators.store_audit import reconcile
from sunledger.schemas import RECORD_FIELDS, to_ddl
from sunledger.workspace import stored
from tests.builders import (
    HEADER,
    content,
    feed,
    files,
    make_df,
    line,
    make_reading,
    parse_utc,
)
from tests.compare import plan, rows, get_shuffled_columns

DATE = "2020-01-01"


def hours(*values: tuple[int, object]) -> bytes:
    return content(HEADER, *(line(DATE, value, f"{hour}:00") for hour, value in values))


def test_compares_latest_values_and_treats_invalid_values_as_equal(spark):
    old_content = hours((1, 9), (2, 2), (3, 3), (4, "bad"), (5, -1), (25, 1), (1, 8))
    store_df = files(
        spark,
        (7, 2019, old_content),
        (7, 2019, hours((1, 7), (1, 1), (3, ""), (7, "-0"))),
        (7, 2019, None),
    )
    values = [
        (1, 5.0),
        (1, 1.0),
        (2, 2.0),
        (2, None),
        (3, math.nan),
        (4, -9900.0),
        (6, None),
        (7, 0.0),
        (0, 1.0),
    ]
    readings = [
        make_reading(reading_id, 7, DATE, hour, glo_mod=value)
        for reading_id, (hour, value) in enumerate(values)
    ]
    assert rows(
        reconcile(
            store_df, feed(spark, [*readings, *readings, make_reading(99, 7, None, 1)])
        )
    ) == [(7, 2020, 4, 1, 1, 1)]


def test_null_station_never_matches_and_null_id_reading_has_no_value(spark):
    store_df = files(spark, (None, 2020, hours((1, 1))), (7, 2020, hours((1, 1))))
    readings = [
        make_reading(1, None, DATE, 1, glo_mod=1.0),
        *(make_reading(None, 7, DATE, hour, glo_mod=1.0) for hour in (1, 2)),
    ]
    assert rows(reconcile(store_df, feed(spark, readings))) == [
        (None, 2020, 0, 0, 1, 1),
        (7, 2020, 0, 1, 0, 1),
    ]


def test_handles_empty_store_or_feed(spark):
    assert rows(
        reconcile(files(spark), feed(spark, [make_reading(1, 7, DATE, 1)]))
    ) == [(7, 2020, 0, 0, 0, 1)]
    assert rows(reconcile(files(spark, (7, 2020, hours((1, 1)))), feed(spark, []))) == [
        (7, 2020, 0, 0, 1, 0)
    ]


def test_most_recently_landed_record_takes_precedence(spark):
    records = [
        (9, None, None, 7, 2020, hours((1, 9), (2, 9)), None),
        (None, "b.tar.gz", 1, 7, 2020, hours((2, 2), (1, 9)), parse_utc("2021-01-01")),
        (None, "a.tar.gz", 1, 7, 2020, hours((1, 1)), parse_utc("2021-01-02")),
    ]
    feed_df = feed(
        spark,
        [make_reading(hour, 7, DATE, hour, glo_mod=float(hour)) for hour in (1, 2)],
    )
    assert rows(reconcile(make_df(spark, to_ddl(RECORD_FIELDS), records), feed_df)) == [
        (7, 2020, 2, 0, 0, 0)
    ]


def test_hourly_rows_are_shuffled_once(spark, as_on_a_cluster):
    store_df = files(spark, (7, 2020, hours((1, 1))))
    feed_df = feed(spark, [make_reading(1, 7, DATE, 1)])
    counts = reconcile(stored(store_df), stored(feed_df))
    assert sum("obs_hour" in columns for columns in get_shuffled_columns(counts)) == 1
    assert not re.search("Join|Broadcast", plan(counts))


@pytest.mark.parametrize(("n_lines", "n_readings"), [(500, 1), (1, 500)])
def test_partition_count_scales_with_either_input(
    spark, monkeypatch, n_lines, n_readings
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    store_df = files(spark, (7, 2020, content(*[line(DATE, 1) + ",0" * 19] * n_lines)))
    counts = reconcile(
        store_df,
        feed(
            spark,
            [make_reading(reading_id, 7, DATE, 1) for reading_id in range(n_readings)],
        ),
    )
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan(counts))[1]) >= 50
