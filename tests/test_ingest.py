"""Tests for the keyed store's ingestion jobs. The corrupt archive is intentionally truncated."""

import random

import pyarrow.parquet as pq
import pytest

from sunledger.errors import DataError
from sunledger.plans import chain, ingest, stages
from sunledger.plans.winter_totals import WinterTotals
from sunledger.sources import chunks
from sunledger.sources.batch_table import BatchTable
from sunledger.sources.chunks import chunk_limit_bytes, read_chunks
from sunledger.sources.store import KeyedStore, read_station_years
from tests.builders import (
    content,
    files,
    landed,
    line,
    metadata,
    make_metadata_line,
    station,
    stations,
    make_tar_gz,
)
from tests.compare import read_work_list, rows

FIRST_ARCHIVE = make_tar_gz(
    ("1", None), ("1/1_2005.csv", b"a"), ("notes.txt", b"-"), ("1/1_2005.csv", b"b")
)
SECOND_ARCHIVE = make_tar_gz(("2_2006.csv", b"\xff"))
CORRUPT_ARCHIVE = SECOND_ARCHIVE[:-10]


@pytest.fixture
def store(spark, tmp_path):
    return KeyedStore(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that interrupts a job after it writes its batch but before it commits."""

    def interrupt(*_):
        raise KeyboardInterrupt

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(BatchTable, "commit", interrupt)
            job(*args)

    return run


def test_ingest_keeps_duplicates_and_quarantines_invalid_archives_by_name(spark, store):
    ingest.ingest(
        landed(
            spark,
            {
                "1.tar.gz": FIRST_ARCHIVE,
                "2.tar.gz": CORRUPT_ARCHIVE,
                "3.tar.gz": b"",
                "4.zip": SECOND_ARCHIVE,
            },
        ),
        store,
    )
    records_df = read_station_years(spark, store.table.path)
    assert rows(records_df, "archive", "entry_no", "station", "year", "content") == [
        ("1.tar.gz", 2, 1, 2005, b"a"),
        ("1.tar.gz", 4, 1, 2005, b"b"),
    ]
    assert rows(store.receipts(), "archive", "status", "outcome") == [
        ("1.tar.gz", "intact", "ingested"),
        ("2.tar.gz", "corrupt", "quarantined"),
        ("3.tar.gz", "empty", "quarantined"),
    ]


def test_row_group_size_is_bounded_for_highly_compressible_files(
    spark, store, tmp_path
):
    ingest.ingest(
        landed(spark, {"1.tar.gz": make_tar_gz(*[("1_2005.csv", b"0" * 2**20)] * 100)}),
        store,
    )
    (part_file,) = tmp_path.glob("store/rows/*/kind=record/*/*.parquet")
    footer = pq.read_metadata(part_file)
    assert footer.num_rows == 100
    assert (
        max(footer.row_group(n).total_byte_size for n in range(footer.num_row_groups))
        < 40 * 2**20
    )


def test_ingest_writes_nothing_without_matching_archives(spark, store, tmp_path):
    ignored_df = landed(spark, {"old/1.tar.gz": FIRST_ARCHIVE})
    ingest.ingest(ignored_df, store)
    ingest.ingest_chunked(ignored_df, str(tmp_path / "chunks"), 1)
    assert list(tmp_path.iterdir()) == []


def test_strict_ingest_reports_corrupt_archive_and_stores_nothing(
    spark, store, tmp_path
):
    landed_df = landed(spark, {"1.tar.gz": FIRST_ARCHIVE, "2.tar.gz": CORRUPT_ARCHIVE})
    with pytest.raises(DataError, match="2.tar.gz"):
        ingest.ingest(landed_df, store, strict=True)
    with pytest.raises(DataError, match="2.tar.gz"):
        ingest.ingest_chunked(landed_df, str(tmp_path / "chunks"), 1, strict=True)
    assert store.records().isEmpty() and not (tmp_path / "chunks").exists()


def test_restart_does_not_lose_or_duplicate_records(spark, store, stopped):
    all_archives_df = landed(
        spark, {"1.tar.gz": FIRST_ARCHIVE, "2.tar.gz": SECOND_ARCHIVE}
    )
    ingest.ingest(landed(spark, {"1.tar.gz": FIRST_ARCHIVE}), store)
    stopped(ingest.ingest, all_archives_df, store)
    assert rows(store.records(), "content") == [(b"a",), (b"b",)]

    for _ in range(2):
        ingest.ingest(all_archives_df, store)
        assert rows(store.records(), "content") == [(b"a",), (b"b",), (b"\xff",)]
        assert rows(store.receipts(), "archive", "run") == [
            ("1.tar.gz", 1),
            ("2.tar.gz", 2),
        ]


def test_redelivery_reprocesses_only_quarantined_archives(spark, store):
    ingest.ingest(
        landed(spark, {"1.tar.gz": FIRST_ARCHIVE, "2.tar.gz": CORRUPT_ARCHIVE}), store
    )
    ingest.ingest(
        landed(
            spark,
            {"1.tar.gz": CORRUPT_ARCHIVE, "2.tar.gz": SECOND_ARCHIVE},
            at="2021-05-01",
        ),
        store,
        strict=True,
    )
    assert rows(store.records(), "content") == [(b"a",), (b"b",), (b"\xff",)]


def test_upsert_replaces_redelivered_station_years_with_latest_entry(
    spark, store, stopped
):
    store.add_files(
        files(
            spark, (1, 2005, b"old"), (1, 2005, None), (3, 2005, b"c"), (3, 2005, None)
        )
    )
    conflicting_archive = make_tar_gz(("1_2005.csv", b"rival"))
    landed_df = landed(
        spark,
        {
            "0.tar.gz": conflicting_archive,
            "1.tar.gz": FIRST_ARCHIVE,
            "2.tar.gz": SECOND_ARCHIVE,
            "3.tar.gz": CORRUPT_ARCHIVE,
        },
    )
    stopped(ingest.upsert_archives, landed_df, store)
    assert rows(store.records(), "file_id") == [(1,), (2,), (3,), (4,)]

    stale_df = landed(spark, {"9.tar.gz": conflicting_archive}, at="2021-03-01")
    for batch_df in (landed_df, landed_df, stale_df):
        ingest.upsert_archives(batch_df, store)
        assert rows(store.records(), "station", "content") == [
            (1, b"b"),
            (2, b"\xff"),
            (3, None),
            (3, b"c"),
        ]
    assert rows(store.receipts().filter("outcome = 'quarantined'"), "archive") == [
        ("3.tar.gz",)
    ]

    ingest.upsert_archives(
        landed(spark, {"0.tar.gz": conflicting_archive}, at="2021-05-01"), store
    )
    store.table.compact()
    assert rows(store.records().filter("station = 1"), "content") == [(b"rival",)]
    assert store.receipts().count() == 6


def test_chunk_size_option():
    assert [chunk_limit_bytes(mb) for mb in (-1, 0, 1, 1024, 5000)] == [
        None,
        None,
        2**20,
        2**30,
        2**30,
    ]


@pytest.mark.parametrize("store_format", ["parquet", "sequence"])
@pytest.mark.parametrize(
    ("chunk_mb", "expected"), [(1, [0, 0, 1, 1]), (0, [0, 0, 0, 0])]
)
def test_chunked_ingest(spark, tmp_path, chunk_mb, expected, store_format):
    # The limit applies to compressed size, so the third and largest file does not fill a chunk.
    bodies = [
        random.Random(0).randbytes(2**19),
        random.Random(1).randbytes(2**21),
        b"x" * 2**22,
        b"y",
    ]
    archives = {
        f"{n}.tar.gz": make_tar_gz((f"{n}_2005.csv", body))
        for n, body in enumerate(bodies)
    }
    path = tmp_path / "chunks"
    landed_df = landed(
        spark, archives | {"1a.tar.gz": CORRUPT_ARCHIVE, "1b.tar.gz": make_tar_gz()}
    )
    ingest.ingest_chunked(landed_df, str(path), chunk_mb, store_format=store_format)

    assert rows(read_chunks(spark, str(path)), "station", "chunk") == list(
        enumerate(expected)
    )
    assert {directory.name for directory in path.glob("chunk*")} == {
        f"chunk-{chunk_id}" for chunk_id in expected
    }
    assert rows(read_station_years(spark, str(path)), "station", "content") == list(
        enumerate(bodies)
    )
    assert [
        read_work_list(directory, "archive") for directory in path.glob("_quarantine/*")
    ] == [["1a.tar.gz"]]


def test_incomplete_chunks_fail_on_read_and_are_replaced_on_restart(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "chunks")
    landed_df = landed(spark, {"1.tar.gz": FIRST_ARCHIVE, "2.tar.gz": SECOND_ARCHIVE})
    with monkeypatch.context() as patch:
        patch.setattr(chunks, "finish_chunks", lambda *_: None)
        ingest.ingest_chunked(landed_df, path, 1e-6)
    with pytest.raises(DataError, match="unfinished"):
        read_station_years(spark, path)

    ingest.ingest_chunked(landed_df, path, 1)
    assert rows(read_station_years(spark, path), "content") == [
        (b"a",),
        (b"b",),
        (b"\xff",),
    ]
    with pytest.raises(FileExistsError):
        ingest.ingest_chunked(landed_df, path, 1)


def winter(value: float) -> bytes:
    return content(line("2005-01-01", value))


def test_winter_totals_merge_each_archive_exactly_once(spark, tmp_path, stopped):
    stations_df = stations(
        spark, station(1), station(2), station(3), station(4, state="HI")
    )
    totals = WinterTotals(spark, str(tmp_path))
    totals.build(files(spark, (1, 2005, winter(5)), (2, 2005, winter(6))), stations_df)
    entries = [(f"{station_id}_2005.csv", winter(2)) for station_id in (1, 1, 3, 4)]
    landed_df = landed(
        spark, {"1.tar.gz": make_tar_gz(*entries), "2.tar.gz": CORRUPT_ARCHIVE}
    )

    stopped(totals.merge, landed_df, stations_df)
    expected = [(2005, 1, 9.0, 3), (2005, 2, 6.0, 1), (2005, 3, 2.0, 1)]
    changes = ["updated", "unchanged", "inserted"]
    assert rows(totals.merge(landed_df, stations_df)) == [
        (*row, change) for row, change in zip(expected, changes)
    ]
    assert rows(totals.merge(landed_df, stations_df)) == [
        (*row, "unchanged") for row in expected
    ]
    assert rows(totals.winners.read()) == expected[:1]


def test_pipeline_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    entries = [
        ("1_2005.csv", winter(5)),
        ("2_2005.csv", winter(6)),
        ("3_2006.csv", winter(7)),
    ]
    inputs = (
        landed(spark, {"1.tar.gz": make_tar_gz(*entries)}),
        metadata(spark, make_metadata_line(1), make_metadata_line(2)),
    )
    original_flatten = chain.flatten_by_year

    def flatten_and_interrupt(records_df, path):
        original_flatten(records_df, path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(chain, "flatten_by_year", flatten_and_interrupt)
        chain.run_winners_pipeline(*inputs, str(tmp_path))
    assert [
        bool(stages.get_completed_stage_path(spark, str(tmp_path), name))
        for name in chain.STAGES
    ] == [True, False, False]
    assert list(tmp_path.glob("flat/*/part-*"))

    monkeypatch.setattr(
        chain, "ingest", lambda *_: pytest.fail("the finished ingest ran again")
    )
    assert rows(chain.run_winners_pipeline(*inputs, str(tmp_path))) == [
        (2005, 2, 2, 6.0),
        (2006, 1, None, None),
    ]
