"""Download tests that serve local directories through ``file:`` URLs."""

import contextlib
import functools
import http.client
import io
import time
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from sunledger.plans import download
from sunledger.sources.landing import read_landed_files
from sunledger.sources.web import HttpClient, fetch_archive, fetch_archives
from tests.builders import make_df, make_index_html
from tests.compare import rows

CLIENT = HttpClient(pause_seconds=0, schemes=("file",))


@pytest.fixture
def site(tmp_path):
    site_dir = tmp_path / "site"
    (site_dir / "4").mkdir(parents=True)
    for name in ("1.tar.gz", "2 b+c%.tar.gz", "3.tar.gz", "4/5.tar.gz"):
        (site_dir / name).write_text(name)
    hrefs = (
        "1.tar.gz",
        "2 b+c%.tar.gz",
        "3.tar.gz",
        "4/5.tar.gz",
        "6.tar.gz",
        "4/../../site/1.tar.gz",
    )
    (site_dir / "index.html").write_text(make_index_html(*hrefs))
    return site_dir


def test_fetch_logs_failures_and_retries_only_failed_downloads(spark, tmp_path, site):
    urls = [(site / "index.html").as_uri(), (site / "gone.html").as_uri()]
    pages_df = download.crawl_index(spark, urls, str(tmp_path / "pages"), CLIENT)
    assert [html is None for _, html in rows(pages_df, "page_id", "html")] == [
        False,
        True,
    ]
    landing_dir = tmp_path / "landing folder"
    landing_dir.mkdir()
    (landing_dir / "3.tar.gz").touch()

    def fetch(log_name):
        landed_df = read_landed_files(spark, str(landing_dir), subfolders=True)
        outcomes_df = download.fetch_pending(
            pages_df, landed_df, str(landing_dir), str(tmp_path / log_name), CLIENT
        )
        return dict(rows(outcomes_df, "href", "outcome"))

    fetched = ("1.tar.gz", "2 b+c%.tar.gz", "4/5.tar.gz")
    failed = ("6.tar.gz", "4/../../site/1.tar.gz")
    assert fetch("first") == dict.fromkeys(fetched, "fetched") | dict.fromkeys(
        failed, "failed"
    )
    on_disk = {
        str(path.relative_to(landing_dir)): path.read_text()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }
    assert on_disk == {name: name for name in fetched} | {"3.tar.gz": ""}

    (site / "6.tar.gz").write_text("late")
    assert fetch("second") == {"6.tar.gz": "fetched", "4/../../site/1.tar.gz": "failed"}


def test_task_retry_skips_already_fetched_archives(spark, tmp_path, site):
    requests_df = make_df(
        spark, "href string, url string", [("1.tar.gz", (site / "1.tar.gz").as_uri())]
    )
    attempts = [
        rows(fetch_archives(requests_df, (tmp_path / "in").as_uri(), CLIENT), "outcome")
        for _ in range(2)
    ]
    assert attempts == [[("fetched",)], [("present",)]]


def mock_connection(response: bytes | Exception):
    """Return an ``HTTPConnection.connect`` stub that serves ``response``, or raises it if it is an exception."""

    def connect(connection: http.client.HTTPConnection) -> None:
        if isinstance(response, Exception):
            raise response
        connection.sock = SimpleNamespace(
            sendall=len, makefile=lambda _: io.BytesIO(response), close=lambda: None
        )

    return connect


COMPLETE_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nabc"
FAILURE_RESPONSES = {
    "404": b"HTTP/1.1 404 Not Found\r\n\r\ngone",
    "status 206": b"HTTP/1.1 206 Partial Content\r\n\r\nab",
    "timed out": TimeoutError("timed out"),
    "received 3 of 10 bytes": b"HTTP/1.1 200 OK\r\nContent-Length: 10\r\n\r\nabc",
    "IncompleteRead": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nabc",
    "received 0 of 0 bytes": b"HTTP/1.1 200 OK\r\n\r\n",
}


@pytest.mark.parametrize("reason", FAILURE_RESPONSES)
def test_failed_request_leaves_no_file_and_retry_is_idempotent(
    tmp_path, monkeypatch, reason
):
    def fetch_with_response(response):
        monkeypatch.setattr(
            http.client.HTTPConnection, "connect", mock_connection(response)
        )
        request = functools.partial(
            HttpClient(pause_seconds=0).open, "http://host.example/1"
        )
        return fetch_archive(request, fs.LocalFileSystem(), str(tmp_path), "1.tar.gz")

    failed = fetch_with_response(FAILURE_RESPONSES[reason])
    assert (
        failed["outcome"] == "failed"
        and reason in failed["error"]
        and list(tmp_path.iterdir()) == []
    )
    assert fetch_with_response(COMPLETE_RESPONSE) == {
        "outcome": "fetched",
        "n_bytes": 3,
    }
    assert fetch_with_response(FAILURE_RESPONSES[reason]) == {
        "outcome": "present",
        "n_bytes": 3,
    }
    assert (tmp_path / "1.tar.gz").read_bytes() == b"abc"


def test_file_urls_are_rejected_by_default(site):
    with pytest.raises(ValueError, match="http or https"), HttpClient().open(
        (site / "1.tar.gz").as_uri()
    ):
        pass


def test_client_sleeps_after_every_request(site, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(time, "sleep", sleep_calls.append)
    for name in ("1.tar.gz", "missing"):
        with contextlib.suppress(OSError), HttpClient(schemes=("file",)).open(
            (site / name).as_uri()
        ):
            pass
    assert sleep_calls.count(2.0) == 2


def test_partitions_per_host_do_not_exceed_connection_limit(spark):
    requests_df = make_df(
        spark, "url string", [(f"http://host.example/{n}.tar.gz",) for n in range(200)]
    )
    partitioned_df = HttpClient(connections_per_host=2).into_lanes(requests_df)
    assert partitioned_df.select(spark_partition_id()).distinct().count() <= 2
