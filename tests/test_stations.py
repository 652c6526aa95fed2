import pytest

from sunledger.errors import DataError
from sunledger.operators.stations import (
    CONTIGUOUS_STATES,
    eligible_stations,
    parse_stations,
)
from sunledger.plans import registry
from sunledger.sources.metadata_csv import read_metadata_lines
from tests.builders import metadata, make_metadata_line, station, stations
from tests.compare import rows


def test_line_parses_to_twelve_typed_fields_that_round_trip(spark, tmp_path):
    lines = metadata(
        spark, "123,1,1, DRY MESA,CO,33.5,-117.75,116,-8,33.25,-117.5,118,ignored"
    )
    assert rows(registry.load_stations(lines, str(tmp_path / "out"))) == [
        (123, 1, True, " DRY MESA", "CO", 33.5, -117.75, 116, -8, 33.25, -117.5, 118)
    ]


def test_parse_stations_assigns_line_status(spark):
    cases = {
        "": "empty",
        "USAF,class": "header",
        "usaf,class": "short",
        " \t,1,0": "blank_id",
        "   ": "blank_id",
        make_metadata_line(1, ish_elevation=""): "short",
        make_metadata_line(2, elevation="1.5"): "bad_number",
        make_metadata_line(3, classification=40000): "bad_number",
        make_metadata_line(4, ish_longitude="west"): "bad_number",
        make_metadata_line(5, name="", state="", solar="true"): "valid",
    }
    parsed = parse_stations(metadata(spark, *cases))
    assert dict(rows(parsed, "line", "status")) == cases
    assert rows(parsed.filter("status = 'valid'"), "name", "state", "solar") == [
        ("", "", False)
    ]


def test_load_keeps_last_valid_line_and_quarantines_malformed_lines(
    spark, tmp_path, caplog
):
    malformed_line = make_metadata_line(7, timezone="east")
    lines = metadata(
        spark,
        make_metadata_line(7),
        make_metadata_line("007", classification=3),
        malformed_line,
        ",1",
    )
    loaded = registry.load_stations(lines, str(tmp_path / "out"))
    assert rows(loaded, "station", "classification") == [(7, 3)]
    assert rows(spark.read.parquet(str(tmp_path / "out/_quarantine"))) == [
        (3, "bad_number", malformed_line)
    ]
    assert "blank_id, the first being line 4" in caplog.text


def test_strict_load_reports_first_malformed_line_and_writes_nothing(spark, tmp_path):
    lines = metadata(spark, ",1", "8,1,0", make_metadata_line(9, elevation="high"))
    with pytest.raises(DataError, match="line 2 .*8,1,0"):
        registry.load_stations(lines, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_eligible_stations_filters_by_class_and_state(spark):
    stations_df = stations(
        spark,
        station(1, classification=0),
        station(2, classification=2, state="WY"),
        station(3, classification=3),
        station(4, classification=None),
        *(
            station(5 + i, state=state)
            for i, state in enumerate(["AK", "HI", "DC", "tx", "TX ", "", None])
        ),
    )
    assert len(set(CONTIGUOUS_STATES)) == 48
    assert rows(eligible_stations(stations_df), "station") == [(1,), (2,)]
    assert rows(eligible_stations(stations_df, 3, ["TX", "AK"]), "station") == [
        (1,),
        (3,),
        (5,),
    ]


def test_csv_reader_preserves_line_order_across_splits(
    spark, tmp_path, as_on_a_cluster
):
    lines = [
        make_metadata_line(line_no % 7, elevation=line_no) if line_no % 50 else ""
        for line_no in range(1, 400)
    ]
    path = tmp_path / "stations.csv"
    path.write_bytes("\r\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        assert rows(read_metadata_lines(spark, str(path))) == list(
            enumerate(lines, start=1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_reader_preserves_byte_order_mark(spark, tmp_path):
    lines = ["\ufeff" + make_metadata_line(1), make_metadata_line(2)]
    (tmp_path / "my stations.csv").write_text("\n".join(lines), "utf-8")
    assert rows(read_metadata_lines(spark, str(tmp_path / "my stations.csv"))) == rows(
        metadata(spark, *lines)
    )


def test_registry_upsert_is_idempotent(spark, tmp_path):
    table = registry.registry_table(spark, str(tmp_path / "registry"))
    table.replace(stations(spark, station(1), station(2, name=None), station(3)))
    updates_df = metadata(
        spark,
        make_metadata_line(1),
        make_metadata_line(2),
        make_metadata_line(4),
        "3,2,0",
    )

    first = registry.upsert_registry(updates_df, table, str(tmp_path / "first"))
    assert rows(first, "station", "change") == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "absent"),
        (4, "inserted"),
    ]
    assert (
        rows(table.read())
        == rows(first.drop("change"))
        == rows(stations(spark, *map(station, (1, 2, 3, 4))))
    )

    second = registry.upsert_registry(updates_df, table, str(tmp_path / "second"))
    assert {change for (change,) in rows(second, "change")} == {"unchanged", "absent"}
    assert rows(table.read()) == rows(first.drop("change"))
