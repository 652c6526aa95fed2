"""Tests for reading archives, including intentionally corrupted ones."""

import gzip
import random
import tarfile

import pytest

from sunledger.operators import archives, chunking
from sunledger.plans.ingest import check_landing
from sunledger.sources import tarballs
from sunledger.sources.landing import read_landed_files
from tests.builders import make_df, landed, tar, make_tar_gz
from tests.compare import plan, read_work_list, rows

ENTRIES = (("1_2005.csv", b"a" * 700), ("2_2005.csv", random.Random(1).randbytes(3000)))
VALID_ARCHIVE = make_tar_gz(*ENTRIES)


def patch_tar_header(
    tar_bytes: bytes, header_offset: int, patches: dict[int, bytes]
) -> bytes:
    """Return a copy of the tar with one header patched and its checksum recomputed."""
    block = bytearray(tar_bytes[header_offset : header_offset + 512])
    for offset, value in (patches | {148: b" " * 8}).items():
        block[offset : offset + len(value)] = value
    block[148:155] = b"%06o\0" % sum(block[:512])
    return tar_bytes[:header_offset] + block[:512] + tar_bytes[header_offset + 512 :]


HUGE_SIZE_FIELD = b"\x80" + (2**60).to_bytes(11)
CORRUPT_ARCHIVES = {
    "cut sparse header": gzip.compress(
        patch_tar_header(tar(*ENTRIES), 0, {156: b"S", 482: b"\x01"})[:600]
    ),
    "long name of false size": gzip.compress(
        patch_tar_header(tar(*ENTRIES), 0, {156: b"L", 124: HUGE_SIZE_FIELD})
    ),
    "sparse entry of false size": gzip.compress(
        patch_tar_header(tar(*ENTRIES), 0, {156: b"S", 483: HUGE_SIZE_FIELD})
    ),
    "error page": b"<html>503</html>",
    "cut stream": VALID_ARCHIVE[:-300],
    "cut trailer": VALID_ARCHIVE[:-2],
    "wrong checksum": VALID_ARCHIVE[:-8] + bytes(4) + VALID_ARCHIVE[-4:],
    "bytes after the stream": VALID_ARCHIVE + b"junk",
    "gzip of text": gzip.compress(b"no tar " * 200),
    "gzip of nothing": gzip.compress(b""),
    "tar cut in an entry": gzip.compress(tar(*ENTRIES)[:2500]),
    "tar cut in a header": gzip.compress(tar(*ENTRIES)[:1600]),
    "tar cut between entries": gzip.compress(tar(*ENTRIES)[:1536]),
    "broken second header": gzip.compress(
        tar(*ENTRIES)[:1536] + b"x" * 512 + bytes(1024)
    ),
}


@pytest.mark.parametrize("with_content", [True, False])
@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_corrupt_archive_returns_no_entries(damage, with_content):
    assert tarballs.read_archive(CORRUPT_ARCHIVES[damage], with_content) == (
        "corrupt",
        (),
    )


@pytest.mark.parametrize("tar_format", [tarfile.GNU_FORMAT, tarfile.PAX_FORMAT])
def test_read_archive_handles_fuzzed_headers(tar_format):
    rng = random.Random(3)
    valid_tar = tar(
        ("é" * 80 + "/1_2005.csv", b"x" * 600), *ENTRIES, tar_format=tar_format
    )
    values = [
        HUGE_SIZE_FIELD,
        b"\xff" * 12,
        b"\xff" * 10 + b"\xfc\0",
        b"7" * 11,
        b"\x01",
        b"-1",
        bytes(12),
    ]
    for _ in range(2000):
        patches = {156: bytes([rng.choice(b"05LKSxg")])}
        patches |= {
            rng.choice([0, 124, 386, 398, 482, 483, rng.randrange(500)]): rng.choice(
                values
            )
            for _ in "ab"
        }
        header_offset = rng.choice([0, 512, 1024, 2560])
        truncate_at = rng.choice([None, rng.randrange(5000)])
        mutated = patch_tar_header(valid_tar, header_offset, patches)[:truncate_at]
        statuses = {
            tarballs.read_archive(gzip.compress(mutated, 1), with_content)[0]
            for with_content in (True, False)
        }
        assert len(statuses) == 1


def test_out_of_memory_is_not_reported_as_corruption(monkeypatch):
    def raise_memory_error(*_):
        raise MemoryError

    monkeypatch.setattr(gzip.GzipFile, "read", raise_memory_error)
    with pytest.raises(MemoryError):
        tarballs.read_archive(VALID_ARCHIVE, True)


@pytest.mark.parametrize(
    "tar_format", [tarfile.USTAR_FORMAT, tarfile.GNU_FORMAT, tarfile.PAX_FORMAT]
)
def test_long_name_headers_are_not_counted_as_entries(tar_format):
    name = "déjà/" * 20 + "1_2005.csv"
    status, entries = tarballs.read_archive(
        make_tar_gz((name, b"x"), tar_format=tar_format), True
    )
    assert (status, list(entries)) == ("intact", [(1, name, False, 1, b"x")])


def test_archive_over_buffer_limit_is_streamed(monkeypatch):
    monkeypatch.setattr(tarballs, "HOLD_BYTES", 1500)
    status, entries = tarballs.read_archive(VALID_ARCHIVE, True)
    assert (status, [(entry.entry_name, entry.content) for entry in entries]) == (
        "intact",
        list(ENTRIES),
    )
    assert tarballs.read_archive(CORRUPT_ARCHIVES["wrong checksum"], True) == (
        "corrupt",
        (),
    )


def test_entries_retain_source_archive_across_output_batches(spark, monkeypatch):
    monkeypatch.setattr(archives, "OUTPUT_BATCH_BYTES", 1000)
    files_df = landed(
        spark, {"1.tar.gz": VALID_ARCHIVE, "2.tar.gz": b"", "3.tar.gz": VALID_ARCHIVE}
    ).coalesce(1)
    entries_df = archives.unpack_archives(archives.select_archives(files_df)).filter(
        "entry_no IS NOT NULL"
    )
    expected = [
        (name, *entry) for name in ("1.tar.gz", "3.tar.gz") for entry in ENTRIES
    ]
    assert rows(entries_df, "archive", "entry_name", "content") == expected


def test_audit_classifies_entries(spark):
    cases = [
        ("a/b/640100_2005.csv", b"x", ("kept", 640100, 2005)),
        ("000123_+2005.csv", b"x", ("kept", 123, 2005)),
        ("-5_-1.csv", b"x", ("kept", -5, -1)),
        ("1_2005.csv", None, ("directory", None, None)),
        ("1_2005.CSV", b"x", ("not_csv", None, None)),
        ("1_2005.csv", b"", ("empty", None, None)),
        ("1_2005.csv", "elsewhere.csv", ("empty", None, None)),
    ]
    invalid_names = [
        "readme.csv",
        "x_2005.csv",
        "1_2005_v2.csv",
        "1_ 2.csv",
        "1_2147483648.csv",
        "9" * 20 + "_1.csv",
    ]
    cases += [(name, b"x", ("bad_name", None, None)) for name in invalid_names]
    files_df = landed(spark, {"1.tar.gz": make_tar_gz(*(case[:2] for case in cases))})
    audit_df = archives.audit_entries(archives.select_archives(files_df))
    assert rows(audit_df, "entry_no", "entry_name", "verdict", "station", "year") == [
        (entry_no, name, *verdict)
        for entry_no, (name, _, verdict) in enumerate(cases, start=1)
    ]


def test_check_landing_lists_archives_to_refetch(spark, tmp_path):
    contents = {
        "9.tar.gz": b"",
        "1.tar.gz": VALID_ARCHIVE,
        "2.tar.gz": make_tar_gz(),
        "3.tar.gz": VALID_ARCHIVE[:50],
    }
    contents |= {"old/4.tar.gz": VALID_ARCHIVE, "5.TAR.GZ": VALID_ARCHIVE}
    assert rows(check_landing(landed(spark, contents), str(tmp_path / "again"))) == [
        ("1.tar.gz", "intact", 2, 3700),
        ("2.tar.gz", "intact", 0, 0),
        ("3.tar.gz", "corrupt", None, None),
        ("5.TAR.GZ", "not_archive", None, None),
        ("9.tar.gz", "empty", None, None),
        ("old/4.tar.gz", "not_archive", None, None),
    ]
    assert read_work_list(tmp_path / "again", "file_name") == ["3.tar.gz", "9.tar.gz"]


def test_landing_read_is_non_recursive_by_default_and_includes_hidden_and_empty_files(
    spark, tmp_path
):
    top_level = {
        ".3.tar.gz": b"dot",
        "1 a+b%20.tar.gz": b"one",
        "2.tar.gz": b"",
        "4.md5": b"sum",
        "_5.tar.gz": b"bar",
    }
    nested = {"folder.tar.gz/6.tar.gz": b"inside", "year=2005/3.tar.gz": b"below"}
    for name, body in (top_level | nested).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body)
    columns = ("file_name", "size_bytes", "content")
    expected = [(name, len(body), body) for name, body in (top_level | nested).items()]
    assert (
        rows(read_landed_files(spark, str(tmp_path)), *columns)
        == expected[: len(top_level)]
    )
    assert (
        rows(read_landed_files(spark, str(tmp_path), subfolders=True), *columns)
        == expected
    )
    assert "content" not in plan(
        read_landed_files(spark, str(tmp_path)).drop("content")
    )


def test_chunks_are_ordered_contiguous_and_size_bounded(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(chunking, "CHUNKS_PER_SECTION", 3)
    rng, target_bytes = random.Random(5), 100
    sizes = {
        f"{index:04}": rng.choice([0, 1, 30, 60, 100, 450]) for index in range(500)
    }
    sizes_df = make_df(spark, "archive string, n_bytes bigint", sizes.items())
    assignments = rows(chunking.assign_chunks(sizes_df, "archive", target_bytes))

    chunks = [chunk for _, chunk in assignments]
    assert [name for name, _ in assignments] == list(sizes)
    assert chunks == sorted(chunks) and set(chunks) == set(range(chunks[-1] + 1))
    for chunk_id in set(chunks):
        archive_sizes = [
            sizes[name] for name, chunk in assignments if chunk == chunk_id
        ]
        assert sum(archive_sizes[:-1]) < 1.5 * target_bytes and (
            sum(archive_sizes) >= target_bytes / 2 or chunk_id == chunks[-1]
        )
