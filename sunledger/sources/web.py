"""Fetch index pages and archives on the executors, with per-host rate limiting."""

import contextlib
import datetime
import functools
import http.client
import io
import posixpath
import shutil
import time
import urllib.request
import urllib.response
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, regexp_extract

_FETCH_ERRORS = (OSError, ValueError, http.client.HTTPException)


@dataclass(frozen=True)
class HttpClient:
    """Rate-limited HTTP client for the publishers' hosts.

    Each host gets at most ``connections_per_host`` concurrent requests, and every request is followed by a
    pause. Links come from untrusted pages, so only the listed ``schemes`` are allowed.
    """

    pause_seconds: float = 2.0
    connections_per_host: int = 4
    timeout_seconds: float = 60.0
    schemes: tuple[str, ...] = ("http", "https")

    @contextlib.contextmanager
    def open(self, url: str | None) -> Iterator[BinaryIO]:
        if urlsplit(url or "").scheme not in self.schemes:
            raise ValueError(
                f"not an address of type {' or '.join(self.schemes)}: {url}"
            )
        try:
            escaped_url = quote(url, safe="%/:?#[]@!$&'()*+,;=")
            with urllib.request.urlopen(
                escaped_url, timeout=self.timeout_seconds
            ) as response:
                yield response
        finally:
            time.sleep(self.pause_seconds)

    def into_lanes(self, requests: DataFrame) -> DataFrame:
        """Repartition requests by ``url`` so that each host spans at most ``connections_per_host`` partitions."""
        connection_bucket = pmod(F.hash("url"), self.connections_per_host)
        n_partitions = requests.sparkSession.sparkContext.defaultParallelism
        host = regexp_extract("url", "^[^/]*//([^/]*)", 1)
        return requests.repartition(
            n_partitions, host, connection_bucket
        ).sortWithinPartitions("url")


@dataclass(frozen=True)
class RecordedResponses:
    """Offline transport for replays and dry runs, backed by a table with the ``publisher_responses`` schema."""

    responses: DataFrame

    def into_lanes(self, requests: DataFrame) -> DataFrame:
        """Join each request to the latest response for its ``url``. Offline requests need no rate limiting."""
        latest_ids = self.responses.groupBy("url").agg(
            F.max("response_id").alias("response_id")
        )
        keyed_df = requests.join(latest_ids, "url", "left")
        matched_df = keyed_df.join(self.responses.drop("url"), "response_id")
        return matched_df.unionByName(
            keyed_df.filter("response_id IS NULL"), allowMissingColumns=True
        ).drop("response_id")

    @staticmethod
    def open(
        url: str, status: int | None, content_length: int | None, content: bytes | None
    ) -> BinaryIO:
        if status is None:
            raise TimeoutError("no answer")
        headers = {} if content_length is None else {"Content-Length": content_length}
        return urllib.response.addinfourl(
            io.BytesIO(content or b""), headers, url, status
        )


# Request backend. ``into_lanes`` prepares the request rows, and ``open`` takes one row's columns as arguments.
Transport = HttpClient | RecordedResponses


def fetch_pages(requests: DataFrame, client: HttpClient) -> DataFrame:
    """Fetch the index page for each ``page_id`` and ``url``; ``html`` is null where the fetch failed."""

    def fetch_html(url: str) -> str | None:
        try:
            with client.open(url) as response:
                return response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                )
        except (*_FETCH_ERRORS, LookupError):
            return None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                html = pa.array([fetch_html(url)], pa.string())
                now = pa.array([datetime.datetime.now(datetime.UTC)])
                yield batch.slice(index, 1).append_column(
                    "fetched_at", now
                ).append_column("html", html)

    prepared_df = client.into_lanes(requests.select("page_id", "url"))
    return prepared_df.mapInArrow(
        fetch_partition, "page_id bigint, url string, fetched_at timestamp, html string"
    )


def _download(
    send_request: Callable[[], BinaryIO], filesystem: fs.FileSystem, target_path: str
) -> int:
    """Download to a hidden temporary file and rename it, so the target path never holds a partial file."""
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.download-{uuid.uuid4().hex}"
    with send_request() as response:
        if response.status not in (http.client.OK, None):
            raise OSError(f"status {response.status}")
        filesystem.create_dir(folder)
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as output:
                shutil.copyfileobj(response, output)
                size = output.tell()
            expected_size = int(response.headers.get("Content-Length", size))
            if size == 0 or size != expected_size:
                raise OSError(f"received {size} of {expected_size} bytes")
            filesystem.move(temp_path, target_path)
        except _FETCH_ERRORS:
            with contextlib.suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
    return size


def fetch_archive(
    send_request: Callable[[], BinaryIO],
    filesystem: fs.FileSystem,
    root: str,
    href: str,
) -> dict:
    """Download one archive under ``root`` unless it already exists, and return the outcome."""
    try:
        if {"", ".", ".."} & set(href.split("/")):
            raise ValueError("the link does not name a file inside the landing folder")
        file_info = filesystem.get_file_info(f"{root}/{href}")
        if file_info.is_file:
            return {"outcome": "present", "n_bytes": file_info.size}
        return {
            "outcome": "fetched",
            "n_bytes": _download(send_request, filesystem, f"{root}/{href}"),
        }
    except _FETCH_ERRORS as error:
        return {"outcome": "failed", "error": f"{type(error).__name__}: {error}"}


def fetch_archives(
    links: DataFrame, landing_uri: str, transport: Transport
) -> DataFrame:
    """Download each ``url`` to its ``href`` in the landing folder, when the returned rows are computed.

    The ``outcome`` is fetched, failed or, for a file that is there already, present. So a task that is run
    again repeats no finished download. The folder is any URI that ``pyarrow.fs`` can write to.
    """
    open_url = transport.open

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(landing_uri)
        str_type = pa.string()
        schema = pa.schema(
            {
                "href": str_type,
                "url": str_type,
                "outcome": str_type,
                "n_bytes": pa.int64(),
                "error": str_type,
            }
        )
        for batch in batches:
            outcomes = []
            for href, request in zip(
                batch["href"].to_pylist(), batch.drop_columns("href").to_pylist()
            ):
                outcome = fetch_archive(
                    functools.partial(open_url, **request), filesystem, root, href
                )
                outcomes.append({"href": href, "url": request["url"], **outcome})
            yield pa.RecordBatch.from_pylist(outcomes, schema)

    prepared_df = transport.into_lanes(links.select("href", "url"))
    return prepared_df.mapInArrow(
        fetch_partition,
        "href string, url string, outcome string, n_bytes bigint, error string",
    )
