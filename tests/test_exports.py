import pytest
from pyspark.errors import AnalysisException

from sunledger.plans import exports
from sunledger.queries import store
from sunledger.sources.chunks import read_chunks
from sunledger.sources.keyed_text import read_keyed_text
from sunledger.sources.sequence_files import read_sequence_files, write_sequence_files
from tests.builders import HEADER, content, day, files, line
from tests.compare import assert_same_table, rows, run_sql


def test_flat_export_preserves_raw_lines(spark, tmp_path):
    # The invalid UTF-8 byte is intentional.
    body = (
        b"\xef\xbb\xbfYYYY-MM-DD\r\n"
        + HEADER.encode()
        + b'\r\r\n \ra\t"b"\xff\nlast\nlast'
    )
    output_dir = tmp_path / "flat"
    exports.flatten_by_year(
        files(spark, (7, 2005, body), (8, 2006, None), (9, 2007, b"")), str(output_dir)
    )

    values = ["7,﻿YYYY-MM-DD", "7, ", '7,a\t"b"�', "7,last", "7,last"]
    assert "".join(path.read_text() for path in output_dir.glob("part-*")) == "".join(
        f"2005\t{v}\n" for v in values
    )
    assert rows(read_keyed_text(spark, str(output_dir)), "year", "value") == sorted(
        (2005, v) for v in values
    )
    with pytest.raises(AnalysisException, match="already exists"):
        exports.flatten_by_year(files(spark), str(output_dir))


def test_typed_load_quarantines_undated_lines_and_partitions_by_year(spark, tmp_path):
    first_file = content(HEADER, line("2005-01-01", "4d,,1.5", "noon"), "", "no date")
    result = exports.load_typed_readings(
        files(
            spark, (7, 2005, first_file), (7, 2006, content(line("0017-13-01", -9900)))
        ),
        str(tmp_path / "typed"),
    )
    columns = (
        "file_id",
        "line_no",
        "obs_date",
        "obs_hour",
        "glo_mod",
        "glo_mod_unc",
        "glo_mod_source",
        "aod",
    )
    assert rows(result.readings, *columns) == [
        (1, 2, day("2005-01-01"), None, 4.0, None, None, None),
        (2, 1, day("0018-01-01"), 12, -9900.0, None, None, None),
    ]
    assert rows(result.quarantined, "file_id", "line_no", "line") == [(1, 4, "no date")]
    assert rows(
        spark.read.parquet(str(tmp_path / "typed/outcome=loaded/year=2006")), "file_id"
    ) == [(2,)]


def test_sequence_files_are_block_compressed_and_round_trip_binary_data(
    spark, tmp_path
):
    records = [
        (-3, -1, bytes(range(256))),
        (1000, 2005, b"a"),
        (1000, 2005, b"a"),
        (2**40, 2005, None),
    ]
    output_dir = tmp_path / "sequence"
    write_sequence_files(files(spark, *records).coalesce(1), str(output_dir))

    expected = [(station_id, year, body or b"") for station_id, year, body in records]
    (part_file,) = output_dir.glob("part-*")
    for path in (output_dir, part_file):
        assert rows(read_sequence_files(spark, str(path))) == [
            (n, *record) for n, record in enumerate(expected)
        ]
    # In the header, the compression and block-compression flags follow the value class name.
    assert b"org.apache.hadoop.io.BytesWritable\x01\x01" in part_file.read_bytes()


def test_stored_files_are_chunked_in_id_order(spark, tmp_path):
    half_chunk = b"x" * 2**19
    exports.export_chunks(
        files(spark, *[(1, 2005, half_chunk)] * 3, (1, 2005, None)),
        str(tmp_path / "chunks"),
        1,
    )
    chunks_df = read_chunks(spark, str(tmp_path / "chunks"))
    assert rows(chunks_df, "file_id", "chunk") == [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_sample_store_is_split_into_chunks_without_data_loss(spark, data_dir):
    actual = store.write_chunked(spark, data_dir).toArrow().sort_by("file_id")
    assert_same_table(
        actual.drop_columns(["chunk", "file_id"]),
        run_sql(data_dir, store.RECORD_FINGERPRINTS_SQL),
    )
    chunks_pdf = actual.to_pandas()
    assert chunks_pdf["chunk"].iloc[0] == 0 and set(
        chunks_pdf["chunk"].diff().dropna()
    ) == {0, 1}
    assert all(
        sizes.iloc[:-1].sum() < 2**19
        for _, sizes in chunks_pdf.groupby("chunk")["n_bytes"]
    )
