import collections
import html
import itertools
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from sunledger.operators import links
from sunledger.plans import download
from sunledger.queries import downloads
from sunledger.sources.tables import table_path
from tests.builders import landed, make_index_html, pages
from tests.compare import read_work_list, rows

SITE = "http://host.example/data/index.html"


def test_extract_links_returns_only_anchor_hrefs(spark):
    markup = """<![odd section]><A HREF=1.tar.gz><a title="a > b" href='2&#46;tar&#46;gz' href="second">
        <a\n href = " 3.tar.gz"/><a href><a name="x"><a data-href="4"><area href="5"><link href="6">
        <!-- <a href="7"> --><script>write('<a href="8">')</script><a href="9?a&amp;b"><!-- <a href="10">"""
    links_df = links.extract_links(pages(spark, (SITE, markup), (SITE, None)))
    assert [row.href for row in links_df.collect()] == [
        "1.tar.gz",
        "2.tar.gz",
        " 3.tar.gz",
        "",
        "9?a&b",
    ]


def test_filter_links_requires_full_match(spark):
    near_misses = [
        "/1.tar.gz",
        "1.tar.gz.md5",
        "1.TAR.GZ",
        " 1.tar.gz",
        "1.tar.gz\n",
        "a1.tar.gz",
        "1.zip",
    ]
    links_df = links.extract_links(
        pages(spark, (SITE, make_index_html("1.tar.gz", *near_misses)))
    )
    assert rows(links.filter_links(links_df), "href") == [("1.tar.gz",)]
    assert rows(links.filter_links(links_df, r"1\.zip|1\.TAR"), "href") == [("1.zip",)]


def test_download_plan_and_manifest(spark, tmp_path, as_on_a_cluster):
    pages_df = pages(
        spark,
        (SITE, make_index_html("9.tar.gz", "10.tar.gz", "9.tar.gz", "2.tar.gz")),
        (
            "https://mirror.example/?sort=name",
            make_index_html("9.tar.gz", "3.tar.gz", "4/5.tar.gz"),
        ),
    )
    landed_df = landed(spark, {"2.tar.gz": b"x", "3.tar.gz": b""})
    assert rows(
        download.plan_downloads(pages_df, landed_df, str(tmp_path / "manifest"))
    ) == [
        ("10.tar.gz", 1, "http://host.example/data/10.tar.gz", "pending"),
        ("2.tar.gz", 2, "http://host.example/data/2.tar.gz", "landed"),
        ("3.tar.gz", 3, "https://mirror.example/3.tar.gz", "empty"),
        ("4/5.tar.gz", 4, "https://mirror.example/4/5.tar.gz", "pending"),
        ("9.tar.gz", 5, "http://host.example/data/9.tar.gz", "pending"),
    ]
    assert read_work_list(tmp_path / "manifest", "href") == [
        "10.tar.gz",
        "4/5.tar.gz",
        "9.tar.gz",
    ]


def test_download_plan_logs_when_no_links_are_found(spark, tmp_path, caplog):
    plan_df = download.plan_downloads(
        pages(spark, (SITE, "<h1>404</h1>")), landed(spark, {}), str(tmp_path / "m")
    )
    assert plan_df.isEmpty()
    assert "no link" in caplog.text


def test_transfer_report_rounds_half_up_and_ignores_unlinked_bytes(spark, tmp_path):
    pages_df = pages(
        spark, (SITE, make_index_html("3.tar.gz", "2.tar.gz", "1.tar.gz", "1.tar.gz"))
    )
    landed_df = landed(
        spark,
        {
            "1.tar.gz": bytes(2**17),
            "2.tar.gz": b"",
            "4.tar.gz": b"x",
            "old/5.tar.gz": b"x",
        },
    )
    assert rows(
        download.report_transfer(pages_df, landed_df, str(tmp_path / "failed"))
    ) == [(3, 3, 2**17, 0.13, 2)]
    assert read_work_list(tmp_path / "failed", "href") == ["2.tar.gz", "3.tar.gz"]


def test_link_changes_skip_failed_fetches(spark, as_on_a_cluster):
    listings = [
        make_index_html("1.tar.gz"),
        None,
        make_index_html("2.tar.gz", "1.tar.gz", "2.tar.gz"),
        "",
        make_index_html("1.tar.gz"),
    ]
    pages_df = pages(
        spark,
        *((SITE, markup) for markup in listings),
        ("http://other.example/", make_index_html("3.tar.gz"))
    )
    assert rows(links.link_changes(pages_df), "page_id", "href", "change") == [
        (3, "2.tar.gz", "added"),
        (4, "1.tar.gz", "removed"),
        (4, "2.tar.gz", "removed"),
        (5, "1.tar.gz", "added"),
    ]


@pytest.fixture(scope="module")
def sample_pages(data_dir) -> list[dict]:
    """Return the fetched sample pages, with hrefs extracted by regex instead of an HTML parser."""
    anchor_pattern = re.compile(
        r"""<a\s(?:[^>"]|"[^"]*")*?(?<![\w-])href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
        re.I,
    )
    table = pq.read_table(table_path(data_dir, "index_pages")).sort_by("page_id")
    fetched_pages = [page for page in table.to_pylist() if page["html"] is not None]
    for page in fetched_pages:
        cleaned_html = re.sub(
            r"<!--.*?-->|<script.*?</script>", "", page["html"], flags=re.S
        )
        page["targets"] = [
            html.unescape(value.strip("\"'"))
            for value in anchor_pattern.findall(cleaned_html)
        ]
        page["links"] = {
            href for href in page["targets"] if re.fullmatch(r"[0-9].*\.tar\.gz", href)
        }
    return fetched_pages


def test_download_plan_and_report_on_sample_data(spark, data_dir, sample_pages):
    files = pq.read_table(table_path(data_dir, "landed_files")).to_pylist()
    sizes = {file["file_name"]: file["size_bytes"] for file in files}
    urls = {
        href: urljoin(page["url"], href)
        for page in reversed(sample_pages)
        for href in page["links"]
    }
    assert rows(downloads.plan_downloads(spark, data_dir)) == [
        (
            href,
            position,
            urls[href],
            "pending" if href not in sizes else "landed" if sizes[href] else "empty",
        )
        for position, href in enumerate(sorted(urls), start=1)
    ]

    total_bytes = sum(sizes.get(href, 0) for href in urls)
    n_archives = sum(bool(re.fullmatch(r"[^/]*\.tar\.gz", name)) for name in sizes)
    n_failed = sum(not sizes.get(href) for href in urls)
    expected = (
        len(urls),
        n_archives,
        total_bytes,
        round(total_bytes / 2**20, 2),
        n_failed,
    )
    assert rows(downloads.transfer_report(spark, data_dir)) == [expected]


def test_link_catalog_on_sample_data(spark, data_dir, sample_pages):
    occurrences_by_href = collections.defaultdict(list)
    for page in sample_pages:
        for href in page["targets"]:
            occurrences_by_href[href].append(
                (page["fetched_at"], page["page_id"], href in page["links"])
            )
    catalog = (
        downloads.link_catalog(spark, data_dir).toArrow().sort_by("href").to_pylist()
    )
    assert [tuple(row.values()) for row in catalog] == [
        (
            href,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
            occurrences[0][2],
        )
        for href, occurrences in sorted(occurrences_by_href.items())
    ]


def test_link_changes_on_sample_data(spark, data_dir, sample_pages):
    sorted_pages = sorted(
        sample_pages,
        key=lambda page: (page["url"], page["fetched_at"], page["page_id"]),
    )
    expected = [
        (
            current["page_id"],
            href,
            current["url"],
            "added" if href in current["links"] else "removed",
        )
        for previous, current in itertools.pairwise(sorted_pages)
        if previous["url"] == current["url"]
        for href in previous["links"] ^ current["links"]
    ]
    changes_df = downloads.index_link_changes(spark, data_dir)
    assert rows(changes_df, "page_id", "href", "url", "change") == sorted(expected)
