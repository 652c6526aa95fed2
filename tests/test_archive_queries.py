"""Test the archive queries on the sample tables against a plain Python reference that fully unpacks each archive."""

import gzip
import hashlib
import io
import re
import tarfile
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.operators.lines import extract_seasonal_readings
from sunledger.operators.store_audit import repeated_station_years
from sunledger.operators.totals import file_totals
from sunledger.plans.exports import export_chunks
from sunledger.plans.ingest import ingest
from sunledger.queries import archives, downloads, streams
from sunledger.queries.sql_views import IS_ELIGIBLE, METADATA_CTE, PARSED_CTE
from sunledger.sources.store import KeyedStore, read_station_years
from sunledger.sources.tables import read_table, table_path
from tests.compare import assert_same_table, rows, run_sql


def unpack_archive(name: str, content: bytes) -> list[dict] | None:
    try:
        tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)), mode="r:")
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None
    entries = []
    for entry_no, member in enumerate(tar.getmembers(), start=1):
        body = tar.extractfile(member).read() if member.isfile() else b""
        match = re.fullmatch(r"(?:.*/)?([+-]?[0-9]+)_([+-]?[0-9]+)\.csv", member.name)
        is_valid = bool(
            body and match and abs(int(match[1])) < 2**63 and abs(int(match[2])) < 2**31
        )
        entry = {
            "archive": name,
            "entry_no": entry_no,
            "entry_name": member.name,
            "is_dir": member.isdir(),
        }
        keys = (
            {"station": int(match[1]), "year": int(match[2])}
            if is_valid
            else {"station": None, "year": None}
        )
        entries.append(entry | keys | {"content": body})
    return entries


@pytest.fixture(scope="module")
def expect(data_dir, tmp_path_factory):
    """Return a reference SQL runner with extra CTEs: ``archives``, ``entries`` and ``records`` (valid entries)."""
    landed_files = pq.read_table(table_path(data_dir, "landed_files")).to_pylist()
    unpacked = {
        file["file_name"]: unpack_archive(file["file_name"], file["content"])
        for file in landed_files
        if re.fullmatch(r"[^/]*\.tar\.gz", file["file_name"])
    }
    folder = tmp_path_factory.mktemp("unpacked")
    statuses = [
        {"archive": name, "intact": entries is not None}
        for name, entries in unpacked.items()
    ]
    pq.write_table(pa.Table.from_pylist(statuses), folder / "archives")
    pq.write_table(
        pa.Table.from_pylist(
            [e for entries in unpacked.values() for e in entries or ()]
        ),
        folder / "entries",
    )
    ctes = f"""WITH archives AS (FROM read_parquet('{folder}/archives')),
        entries AS (
            SELECT * REPLACE (entry_no::INT AS entry_no, year::INT AS year), NULL::BIGINT AS file_id,
                   octet_length(content) AS n_bytes, sha256(content) AS sha256
            FROM read_parquet('{folder}/entries')
            JOIN (SELECT file_name AS archive, modified_at FROM landed_files) USING (archive)),
        records AS (FROM entries WHERE station IS NOT NULL)"""
    return lambda sql: run_sql(data_dir, f"{ctes} {sql}")


SIZE_AGGREGATES_SQL = (
    "count(station) AS n_records, coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes"
)
ARCHIVE_LINES_CTE = PARSED_CTE.replace("FROM station_files", "FROM records")
STATEMENTS = {
    archives.ingest_archives: "SELECT archive, entry_no, station, year, n_bytes, sha256 FROM records",
    archives.key_entries: "SELECT archive, entry_no, entry_name, station, year FROM records",
    archives.filter_csv_entries: """
        SELECT archive, entry_no, entry_name, n_bytes FROM entries WHERE entry_name LIKE '%.csv' AND n_bytes > 0""",
    archives.archive_entry_audit: """
        SELECT archive, entry_no, entry_name, n_bytes,
               CASE WHEN is_dir THEN 'directory' WHEN entry_name NOT LIKE '%.csv' THEN 'not_csv'
                    WHEN n_bytes = 0 THEN 'empty' WHEN station IS NULL THEN 'bad_name' ELSE 'kept' END AS verdict,
               station, year
        FROM entries""",
    archives.archive_integrity: """
        SELECT file_name,
               CASE WHEN intact IS NULL THEN 'not_archive' WHEN size_bytes = 0 THEN 'empty'
                    WHEN intact THEN 'intact' ELSE 'corrupt' END AS status,
               IF(intact, count(entry_no), NULL) AS n_entries, sum(n_bytes)::BIGINT AS unpacked_bytes
        FROM landed_files LEFT JOIN archives ON archive = file_name LEFT JOIN entries USING (archive)
        GROUP BY file_name, intact, size_bytes""",
    archives.ingest_resume: f"""
        SELECT archive, IF(landed_files.modified_at < '2021-04-16 00:00:00+00', 1, 2) AS run,
               IF(intact, 'ingested', 'quarantined') AS status, {SIZE_AGGREGATES_SQL}
        FROM archives JOIN landed_files ON archive = file_name LEFT JOIN records USING (archive) GROUP BY ALL""",
    streams.stream_ingest_archives: """
        SELECT station, year, count(*) AS n_records, count(DISTINCT archive) AS n_archives,
               sum(n_bytes)::BIGINT AS n_bytes, max(modified_at) AS last_landed
        FROM records GROUP BY ALL""",
    archives.archive_resend_preview: """
        SELECT station, year, count(*) AS n_entries, coalesce(any_value(n), 0) AS n_files, count(same) AS n_identical,
               IF(n_files = 0, 'new', IF(n_identical = n_entries, 'identical', 'revised')) AS verdict
        FROM records
        LEFT JOIN (SELECT station, year, count(*) AS n FROM station_files GROUP BY ALL) USING (station, year)
        LEFT JOIN (SELECT DISTINCT station, year, content, 1 AS same FROM station_files) USING (station, year, content)
        GROUP BY station, year""",
    archives.store_upsert: """
        SELECT station, year, file_id, archive, n_bytes, sha256 FROM records
        QUALIFY row_number() OVER (
            PARTITION BY station, year ORDER BY modified_at DESC, archive DESC, entry_no DESC) = 1
        UNION ALL
        SELECT station, year, file_id, NULL, octet_length(content), sha256(content)
        FROM station_files ANTI JOIN records USING (station, year)""",
    archives.archives_to_winners: f""", {ARCHIVE_LINES_CTE}, {METADATA_CTE}
        SELECT year, n_lines, station, total
        FROM (SELECT year, count(*) AS n_lines FROM data_lines GROUP BY ALL)
        LEFT JOIN (FROM totals JOIN edition USING (station) WHERE {IS_ELIGIBLE}) USING (year)
        QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, station) = 1""",
    archives.winter_totals_merge: f"""
        SELECT year, station, sum(total) AS total, sum(n_readings)::BIGINT AS n_readings,
               IF(count(*) = 2, 'updated', min(origin)) AS change
        FROM ((WITH {PARSED_CTE} SELECT *, 'unchanged' AS origin FROM totals)
              UNION ALL (WITH {ARCHIVE_LINES_CTE} SELECT *, 'inserted' FROM totals))
        JOIN stations USING (station) WHERE {IS_ELIGIBLE} GROUP BY ALL""",
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, expect, query):
    assert_same_table(query(spark, data_dir).toArrow(), expect(STATEMENTS[query]))


def test_chunked_ingest_stores_all_archives_in_consecutive_chunks(
    spark, data_dir, expect
):
    target_bytes = 2**15
    assignments = (
        archives.ingest_archives_chunked(spark, data_dir, target_bytes / 2**20)
        .toArrow()
        .sort_by("archive")
    )
    sizes = assignments.drop_columns(["chunk", "chunk_bytes"])
    assert_same_table(
        sizes,
        expect(f"SELECT archive, {SIZE_AGGREGATES_SQL} FROM records GROUP BY ALL"),
    )
    chunks = assignments.to_pandas()
    assert chunks["chunk"].iloc[0] == 0 and set(chunks["chunk"].diff().dropna()) == {
        0,
        1,
    }
    last_per_chunk = chunks.groupby("chunk").last()
    assert (last_per_chunk["chunk_bytes"][:-1] >= 0.95 * target_bytes).all()
    assert (
        last_per_chunk["chunk_bytes"] - last_per_chunk["n_bytes"] <= 1.05 * target_bytes
    ).all()


def test_ingested_store_supports_chunked_export_aggregation_and_audit(
    spark, data_dir, expect, tmp_path
):
    store = KeyedStore(spark, str(tmp_path / "store"))
    ingest(read_table(spark, data_dir, "landed_files"), store)
    export_chunks(store.records(), str(tmp_path / "chunks"), 0.25)
    exported_df = read_station_years(spark, str(tmp_path / "chunks"))
    assert rows(exported_df) == rows(store.records())

    arrival_rank_sql = "row_number() OVER (ORDER BY modified_at, archive, entry_no)"
    ctes = f""", aged AS (SELECT * REPLACE ({arrival_rank_sql} AS file_id) FROM records),
        {PARSED_CTE.replace("station_files", "aged")}"""
    file_totals_sql = "(SELECT file_id, sum(value) AS total FROM counted GROUP BY ALL)"
    assert_same_table(
        file_totals(extract_seasonal_readings(exported_df))
        .select("archive", "entry_no", "total")
        .toArrow(),
        expect(
            f"{ctes} SELECT archive, entry_no, total FROM aged JOIN {file_totals_sql} USING (file_id)"
        ),
    )
    assert_same_table(
        repeated_station_years(exported_df)
        .select("station", "year", "newest_archive", "total_newest")
        .toArrow(),
        expect(
            f"""{ctes} SELECT station, year, arg_max(archive, file_id) AS newest_archive,
                                   arg_max(coalesce(total, 0), file_id) AS total_newest
                   FROM aged LEFT JOIN {file_totals_sql} USING (file_id) GROUP BY ALL HAVING count(*) > 1"""
        ),
    )


def test_index_pages_to_chunks_end_to_end(spark, data_dir):
    def read_rows(name):
        return pq.read_table(table_path(data_dir, name)).to_pylist()

    responses = {
        row["url"]: row
        for row in sorted(
            read_rows("publisher_responses"), key=lambda row: row["response_id"]
        )
    }
    complete_bodies = {
        url: row["content"]
        for url, row in responses.items()
        if row["status"] == 200
        and row["content"]
        and row["content_length"] in (None, len(row["content"]))
    }
    pending = rows(downloads.pending_links(spark, data_dir))
    outcomes = [
        (href, url, "fetched" if url in complete_bodies else "failed")
        for href, url in pending
    ]
    assert (
        rows(
            downloads.fetch_pending_archives(spark, data_dir), "href", "url", "outcome"
        )
        == outcomes
    )
    assert {outcome for *_, outcome in outcomes} == {"fetched", "failed"}

    files = {row["file_name"]: row["content"] for row in read_rows("landed_files")}
    files |= {
        href: complete_bodies[url] for href, url in pending if url in complete_bodies
    }
    unpacked = (
        unpack_archive(name, body)
        for name, body in files.items()
        if re.fullmatch(r"[^/]*\.tar\.gz", name)
    )
    records = [
        entry
        for entries in unpacked
        for entry in entries or ()
        if entry["station"] is not None
    ]
    expected = [
        (
            record["station"],
            record["year"],
            hashlib.sha256(record["content"]).hexdigest(),
        )
        for record in records
    ]
    actual = rows(
        archives.index_to_store(spark, data_dir, 2**-6),
        "station",
        "year",
        "sha256",
        "chunk",
    )
    assert [row[:3] for row in actual] == sorted(expected)

    chunk_by_key = {row[:3]: row[3] for row in actual if expected.count(row[:3]) == 1}
    archive_chunks = sorted(
        (record["archive"], chunk_by_key[key])
        for record, key in zip(records, expected)
        if key in chunk_by_key
    )
    chunks = [chunk for _, chunk in archive_chunks]
    assert chunks == sorted(chunks) and chunks[-1] > 10
