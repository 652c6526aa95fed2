import json
from pathlib import Path

import pytest

from sunledger.cli import main
from sunledger.sources.tables import table_path
from tests.builders import (
    HEADER,
    content,
    line,
    make_index_html,
    make_metadata_line,
    make_tar_gz,
)
from tests.compare import rows


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts success and parses the printed JSON report."""

    def run_command(*args) -> dict | None:
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        text
        for part in output_dir.glob("part-*")
        for text in part.read_text().splitlines()
    )


def test_index_page_to_winners_end_to_end(run, tmp_path):
    site, landing, store, stations_csv = (
        tmp_path / name for name in ("site", "landing", "store", "stations.csv")
    )
    site.mkdir()
    (site / "index.html").write_text(
        make_index_html("1.tar.gz", "2.tar.gz", "3.tar.gz")
    )
    for station_id, value in ((1, 5), (2, 8)):
        observations = content(
            HEADER, line("2005-01-01", value), line("2005-07-01", "n/a")
        )
        (site / f"{station_id}.tar.gz").write_bytes(
            make_tar_gz((f"{station_id}_2005.csv", observations))
        )
    stations_csv.write_text(f"USAF\n{make_metadata_line(1)}\n{make_metadata_line(2)}\n")
    local_args = ("--allow-scheme", "file", "--pause", 0)

    run("crawl", tmp_path / "pages", (site / "index.html").as_uri(), *local_args)
    assert run("fetch", tmp_path / "pages", landing, tmp_path / "log", *local_args) == {
        "fetched": 2,
        "failed": 1,
    }
    assert run("plan-downloads", tmp_path / "pages", landing, tmp_path / "plan") == {
        "landed": 2,
        "pending": 1,
    }
    assert (
        run("transfer-report", tmp_path / "pages", landing, tmp_path / "failed")[
            "n_failed"
        ]
        == 1
    )
    assert run("check-landing", landing, tmp_path / "again") == {"intact": 2}

    assert run("ingest", landing, store) == {"intact": 2}
    run("export-sequence", store, tmp_path / "sequence")
    run("flatten", tmp_path / "sequence", tmp_path / "flat", "--format", "sequence")
    counters = run("best-station", store, tmp_path / "winners", stations_csv)
    stage_dirs = {
        name: Path(folder)
        for name, folder in run(
            "run-all", landing, stations_csv, tmp_path / "all"
        ).items()
    }
    for _ in range(2):
        report = run(
            "index-to-store",
            (site / "index.html").as_uri(),
            tmp_path / "in",
            tmp_path / "chunks",
            *local_args,
        )
        assert (report["n_links"], report["n_archives"], report["n_failed"]) == (
            3,
            2,
            1,
        )
    run("flatten", tmp_path / "chunks", tmp_path / "flat chunks")
    assert run("consolidate", tmp_path / "chunks", tmp_path / "merged")["n_kept"] == 4

    assert counters == {
        "station_ignored": 0,
        "date_parse_error": 0,
        "data_parse_error": 2,
    }
    expected = ["2005\t2,1,false,MESA 2,TX,35.25,-101.5,900,-6,35.25,-101.5,900,8.0"]
    assert (
        read_output_lines(tmp_path / "winners")
        == read_output_lines(stage_dirs["winners"])
        == expected
    )
    assert (
        read_output_lines(tmp_path / "flat")
        == read_output_lines(stage_dirs["flat"])
        == read_output_lines(tmp_path / "flat chunks")
    )
    assert len(read_output_lines(tmp_path / "flat")) == 4


def test_stream_output_supports_compaction_and_snapshot(
    spark, run, tmp_path, small_data_dir
):
    readings_df = spark.read.parquet(table_path(small_data_dir, "hourly_readings"))
    readings_df.repartition(2).write.parquet(str(tmp_path / "inbox"))
    kind_args = ("--kind", "readings")
    run(
        "stream",
        tmp_path / "inbox",
        tmp_path / "table",
        *kind_args,
        "--files-per-batch",
        1,
    )
    obsolete = run("compact", tmp_path / "table", *kind_args)["obsolete"]
    assert obsolete and obsolete == sorted(
        map(str, tmp_path.glob("table/rows/batch=[12]/month=*"))
    )
    run("snapshot", tmp_path / "table", tmp_path / "plain", *kind_args)
    assert (
        spark.read.parquet(str(tmp_path / "plain")).count()
        == readings_df.distinct().count()
    )


@pytest.mark.parametrize(
    ("command", "inputs", "tables"),
    [
        ("quarantine-lines", ["station_files"], ["."]),
        ("load-typed", ["station_files"], ["outcome=loaded", "outcome=quarantined"]),
        ("load-stations", ["metadata_lines"], ["."]),
        ("screen", ["hourly_readings"], ["outcome=clean", "outcome=quarantined"]),
        ("repair", ["hourly_readings"], ["."]),
        ("typical-year", ["hourly_readings"], ["months", "hours"]),
        ("coverage", ["hourly_readings", "stations"], ["sketches", "estimates"]),
        ("day-shapes", ["hourly_readings"], ["means", "days"]),
    ],
)
def test_commands_write_output_tables(
    spark, run, tmp_path, small_data_dir, command, inputs, tables
):
    run(
        command,
        *(table_path(small_data_dir, name) for name in inputs),
        tmp_path / "out",
    )
    assert not any(
        spark.read.parquet(str(tmp_path / "out" / name)).isEmpty() for name in tables
    )


@pytest.mark.parametrize(
    ("command", "inputs", "kind"),
    [
        ("upsert", ["landed_files"], "store"),
        ("store-feed", ["hourly_readings"], "store"),
        ("merge-stations", ["metadata_lines"], "registry"),
        ("merge-totals", ["landed_files", "stations"], "winter-totals"),
        ("merge-readings", ["hourly_readings"], "current-readings"),
        ("daily", ["hourly_readings"], "daily-insolation"),
    ],
)
def test_incremental_commands_populate_target_tables(
    spark, run, tmp_path, small_data_dir, command, inputs, kind
):
    quarantine_args = [tmp_path / "quarantine"] if command == "merge-stations" else []
    run(
        command,
        *(table_path(small_data_dir, name) for name in inputs),
        tmp_path / "table",
        *quarantine_args,
    )
    run("snapshot", tmp_path / "table", tmp_path / "plain", "--kind", kind)
    stations = rows(spark.read.parquet(str(tmp_path / "plain")), "station")
    assert stations and (None,) not in stations


def test_train_and_score_commands(spark, run, tmp_path, small_data_dir):
    readings_path = table_path(small_data_dir, "hourly_readings")
    model_args = ("--model", "irradiance")
    metrics = run("train", readings_path, tmp_path / "trained", *model_args)
    run("score", readings_path, tmp_path / "trained", tmp_path / "scored", *model_args)
    assert spark.read.parquet(str(tmp_path / "scored")).count() > metrics["n_rows"] > 0


def test_runs_builtin_query(spark, run, tmp_path, small_data_dir):
    run("query", small_data_dir, tmp_path / "out", "--name", "quality_counters")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_failures_return_nonzero_exit_code(spark, tmp_path, small_data_dir):
    store = table_path(small_data_dir, "station_files")
    output = str(tmp_path / "out")
    assert main(["flatten", str(tmp_path / "missing"), output]) == 1
    assert main(["flatten", store, str(tmp_path)]) == 1
    assert main(["best-station", store, output, str(tmp_path / "missing.csv")]) == 1
    assert main(["compact", str(tmp_path / "missing"), "--kind", "store"]) == 1
    with pytest.raises(SystemExit, match="2"):
        main(["flatten", store])
    assert list(tmp_path.iterdir()) == []
