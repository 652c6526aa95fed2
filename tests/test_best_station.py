import math
import sys

import pytest

from sunledger.operators import totals
from sunledger.operators.lines import validate_lines, extract_seasonal_readings
from sunledger.plans import exports
from sunledger.plans.winter_totals import TOTALS_SCHEMA
from sunledger.sources.tables import write_table
from tests.builders import (
    HEADER,
    content,
    files,
    make_df,
    line,
    metadata,
    make_metadata_line,
    station,
    stations,
)
from tests.compare import rows


def run(spark, tmp_path, records, metadata_lines=None, **options):
    metadata_lines = metadata_lines or [
        make_metadata_line(station_id) for station_id in range(10)
    ]
    return exports.best_station_by_year(
        files(spark, *records),
        metadata(spark, *metadata_lines),
        str(tmp_path / "out"),
        **options,
    )


def output_files(tmp_path) -> dict[int, list[str]]:
    return {
        int(path.name[5:10]): path.read_text().splitlines()
        for path in (tmp_path / "out").glob("part-*")
    }


def test_file_totals_returns_one_row_per_file(spark):
    files_df = files(
        spark,
        (5, 2005, content(HEADER, line("2005-01-01", 1), line("2005-01-01", 124))),
    )
    assert rows(totals.file_totals(extract_seasonal_readings(files_df))) == [
        (1, 2005, 5, 125.0, 2)
    ]


def test_merges_partial_totals_and_formats_winner_with_metadata(spark):
    totals_by_station = {5: (8, 124, 12), 6: (8, 123, 12), 99: (7, 124)}
    partials_df = make_df(
        spark,
        TOTALS_SCHEMA,
        [(2005, n, x, 1) for n, xs in totals_by_station.items() for x in xs],
    )
    stations_df = stations(
        spark, station(5, latitude=32.433, longitude=-99.85), station(6)
    )
    winners_df = totals.enrich_winners(
        totals.top_station_by_year(totals.station_year_totals(partials_df)), stations_df
    )
    assert rows(totals.format_winners(winners_df), "year", "value") == [
        (2005, "5,1,false,MESA 5,TX,32.433,-99.85,900,-6,35.25,-101.5,900,144.0")
    ]


def test_winner_without_metadata_is_retained(spark):
    winners_df = totals.enrich_winners(
        make_df(spark, TOTALS_SCHEMA, [(2005, 9, 1.0, 1)]), stations(spark)
    )
    assert rows(totals.format_winners(winners_df), "station", "name", "value") == [
        (9, None, "?")
    ]


def test_max_double_total_round_trips(spark, tmp_path):
    record = (2005, 1000, sys.float_info.max, 1)
    assert rows(
        write_table(make_df(spark, TOTALS_SCHEMA, [record]), str(tmp_path / "t"))
    ) == [record]


def test_winter_covers_december_to_february_and_uses_file_year(spark):
    dates = [
        "2005-02-28",
        "2005-03-01",
        "2005-11-30",
        "2005-12-01",
        "2004-12-31",
        "2005-02-29",
        "2005-11-31",
    ]
    files_df = files(spark, (5, 2005, content(*(line(date, 1) for date in dates))))
    assert rows(extract_seasonal_readings(files_df), "year", "line_no") == [
        (2005, 1),
        (2005, 4),
        (2005, 5),
        (2005, 7),
    ]


def test_validation_rules_apply_in_order(spark):
    cases = {
        line("2005-", 1): "bad_date",
        line("2005-", 0): None,
        line("2005-", "NaN"): None,
        line("2005-", "BAD"): "bad_number",
        line("2005-07-01", "inf"): "bad_number",
        line("2005-01-01", ",8"): "bad_number",
        line("2005-01-01", ",,"): "short",
        line("2005-01-01", -9900): None,
        "   ": "short",
    }
    assert (
        dict(
            rows(
                validate_lines(files(spark, (5, 2005, content(*cases)))),
                "line",
                "fault",
            )
        )
        == cases
    )


def test_counters_include_ignored_files_but_not_their_parse_errors(spark, tmp_path):
    malformed = content(
        line("2005-", 1), line("2005-01-01", "BAD"), line("2005-07-01", "BAD")
    )
    records = [
        (5, 2005, malformed),
        (6, 2005, None),
        (6, 2006, malformed),
        (7, 2005, malformed),
    ]
    result = run(
        spark,
        tmp_path,
        records,
        [make_metadata_line(5), make_metadata_line(6, classification=3), "7,1"],
    )
    assert result.counters == {
        "station_ignored": 3,
        "date_parse_error": 1,
        "data_parse_error": 2,
    }
    assert result.winners.isEmpty()
    assert rows(spark.read.parquet(str(tmp_path / "out/_quarantine")), "line_no") == [
        (3,)
    ]


def test_handles_ties_duplicates_infinity_and_unpublished_ids(spark, tmp_path):
    def make_winter_file(value):
        return content(line("2005-01-01", value))

    records = [(9, 2001, make_winter_file(4)), (5, 2001, make_winter_file(4))]
    records += [
        (3, 2002, make_winter_file(3)),
        (3, 2002, make_winter_file(3)),
        (2, 2002, make_winter_file(5)),
    ]
    records += [(0, 2003, make_winter_file(9)), (1, 2003, make_winter_file(8))]
    records += [(1, 2004, make_winter_file("Infinity")), (1, 2005, make_winter_file(0))]
    winners_df = run(spark, tmp_path, records).winners
    assert rows(winners_df, "year", "station", "total") == [
        (2001, 5, 4),
        (2002, 3, 6),
        (2003, 0, 9),
        (2004, 1, math.inf),
    ]
    assert dict(rows(winners_df, "year", "value"))[2003] == "?"


def test_output_is_partitioned_and_sorted_by_year(spark, tmp_path):
    run(
        spark,
        tmp_path,
        [(1, year, content(line("2005-01-01", 2.5e7))) for year in range(9, 0, -1)],
        output_files=3,
    )
    value = "1,1,false,MESA 1,TX,35.25,-101.5,900,-6,35.25,-101.5,900,2.5E7"
    years_by_partition = {0: (3, 6, 9), 1: (1, 4, 7), 2: (2, 5, 8)}
    assert output_files(tmp_path) == {
        n: [f"{year}\t{value}" for year in years]
        for n, years in years_by_partition.items()
    }


def test_custom_measure_field(spark, tmp_path):
    records = [
        (1, 2005, content(line("2005-01-01", "9,0,0,1"))),
        (2, 2005, content(line("2005-01-01", "1,0,0,7"))),
    ]
    assert rows(run(spark, tmp_path, records, index=9).winners, "station", "total") == [
        (2, 7.0)
    ]


def test_custom_season_max_class_and_state_filters(spark, tmp_path):
    metadata_lines = [
        make_metadata_line(1),
        make_metadata_line(2, state="AK", classification=3),
        make_metadata_line(3, state="AK"),
    ]
    summer_values = {1: 9, 2: 5, 3: 4}
    records = [
        (n, 2005, content(line("2005-07-01", x), line("2005-01-01", 100 * n)))
        for n, x in summer_values.items()
    ]
    result = run(
        spark,
        tmp_path,
        records,
        metadata_lines,
        months=[6, 7, 8],
        max_class=3,
        states=["AK"],
    )
    assert rows(result.winners, "station", "total") == [(2, 5.0)]
    assert result.counters["station_ignored"] == 1


def test_raises_if_output_exists(spark, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        run(spark, tmp_path, [])
