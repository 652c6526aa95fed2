"""Tests for the ingestion funnel from publisher to store. The corrupt archive is deliberately truncated."""

from sunledger.operators import supply
from sunledger.operators.archives import select_archives
from tests.builders import files, make_df, landed, station, stations, make_tar_gz
from tests.compare import rows


def test_supply_funnel_reports_furthest_stage_per_station(spark):
    links = make_df(
        spark,
        "href string",
        [("2.tar.gz",), ("002-r2.tar.gz",), ("3.tar.gz",), ("9" * 30 + ".tar.gz",)],
    )
    valid_tar = make_tar_gz(
        ("4_2005.csv", b"x"),
        ("4_2006.csv", b"x"),
        ("5_2005.csv", b"x"),
        ("6_2005.txt", b"x"),
    )
    archives = select_archives(
        landed(
            spark,
            {"3.tar.gz": valid_tar[:-9], "by-hand.tar.gz": valid_tar, "7.zip": b"x"},
        )
    )
    store_df = files(spark, (5, 2004, None))
    stations_df = stations(spark, station(1), station(5))
    assert rows(supply.supply_funnel(links, archives, store_df, stations_df)) == [
        (1, True, 0, 0, 0, 0, "registered"),
        (2, False, 2, 0, 0, 0, "listed"),
        (3, False, 1, 1, 0, 0, "landed"),
        (4, False, 0, 0, 2, 0, "readable"),
        (5, True, 0, 0, 1, 1, "stored"),
    ]


def test_redelivered_station_years_are_compared_byte_for_byte(spark):
    store_df = files(
        spark,
        (1, 2005, b"a"),
        (1, 2005, b"b"),
        (2, 2005, b"a"),
        (3, 2005, None),
        (9, 2005, b"a"),
    )
    entries = [("1_2005.csv", b"a"), ("1_2005.csv", b"a"), ("1_2006.csv", b"a")]
    entries += [("2_2005.csv", b"a"), ("2_2005.csv", b"a\n"), ("3_2005.csv", b"a")]
    archives = select_archives(
        landed(
            spark,
            {"1.tar.gz": make_tar_gz(*entries), "2.tar.gz": make_tar_gz(*entries)[:-9]},
        )
    )
    assert rows(supply.preview_merge(archives, store_df)) == [
        (1, 2005, 2, 2, 2, "identical"),
        (1, 2006, 1, 0, 0, "new"),
        (2, 2005, 2, 1, 1, "revised"),
        (3, 2005, 1, 1, 0, "revised"),
    ]
