"""Finding archive links on index pages and holding them against the landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    min_by,
)

from sunledger.functions.anchors import anchor_targets, resolve_url
from sunledger.operators.archives import is_archive
from sunledger.operators.ordering import with_row_number

# Archives are published under names that start with a digit.
DATA_LINK_PATTERN = r"[0-9].*[.]tar[.]gz"


def _matches(pattern: str) -> Column:
    return col("href").rlike(rf"\A(?:{pattern})\z")


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor: the page's other columns and the anchor's ``href``."""
    return pages.withColumn("href", explode(anchor_targets("html"))).drop("html")


def filter_links(links: DataFrame, pattern: str = DATA_LINK_PATTERN) -> DataFrame:
    """Keep links whose ``href`` fully matches a Java regular expression."""
    return links.filter(_matches(pattern))


def distinct_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by ``href``, keeping the ``page_url`` of the first page that contains each."""
    return links.groupBy("href").agg(min_by("url", "page_id").alias("page_url"))


def link_states(
    pages: DataFrame, landed_files: DataFrame, pattern: str = DATA_LINK_PATTERN
) -> DataFrame:
    """Return each data link with its ``url``, its file's ``size_bytes`` and a ``status``: pending, empty or landed."""
    links = distinct_links(filter_links(extract_links(pages), pattern))
    status = "CASE WHEN size_bytes IS NULL THEN 'pending' WHEN size_bytes > 0 THEN 'landed' ELSE 'empty' END"
    return links.join(
        landed_files.selectExpr("file_name AS href", "size_bytes"), "href", "left"
    ).select(
        "href",
        resolve_url("page_url", "href").alias("url"),
        "size_bytes",
        expr(status).alias("status"),
    )


def pending_links(states: DataFrame) -> DataFrame:
    """Return the links to download. Existing files are never downloaded again, even if they are empty."""
    return states.filter("status = 'pending'").select("href", "url")


def failed_links(states: DataFrame) -> DataFrame:
    """Return the links whose file is missing or empty."""
    return states.filter("status != 'landed'").select("href", "status")


def sort_manifest(df: DataFrame, sort_col: str) -> DataFrame:
    """Add each row's ``position`` in code point order of ``sort_col``, which must be unique."""
    return with_row_number(df, [sort_col])


def transfer_report(states: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return a one-row download summary. Unlinked archives are counted but excluded from the byte totals."""
    links = states.selectExpr(
        "true AS is_link", "IF(status = 'landed', size_bytes, 0L) AS n_bytes"
    )
    archives = landed_files.filter(is_archive()).selectExpr(
        "false AS is_link", "0L AS n_bytes"
    )
    total_bytes = "coalesce(sum(n_bytes), 0)"
    return links.unionByName(archives).selectExpr(
        "count_if(is_link) AS n_links",
        "count_if(NOT is_link) AS n_archives",
        f"{total_bytes} AS total_bytes",
        f"(({total_bytes} * 100 + 524288) div 1048576) / 100D AS total_mb",
        "count_if(is_link AND n_bytes = 0) AS n_failed",
    )


def link_catalog(pages: DataFrame, pattern: str = DATA_LINK_PATTERN) -> DataFrame:
    """Return each ``href`` with occurrence counts, first and last seen times, and whether it matches ``pattern``."""
    link_stats = (
        extract_links(pages)
        .groupBy("href")
        .agg(
            count("*").alias("n_anchors"),
            count_distinct("page_id").alias("n_pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return link_stats.withColumn("is_data_link", _matches(pattern))


def link_changes(pages: DataFrame, pattern: str = DATA_LINK_PATTERN) -> DataFrame:
    """Return the data links added or removed between consecutive successful fetches of the same URL."""
    fetched_pages = pages.filter("html IS NOT NULL")
    fetches = with_row_number(
        fetched_pages.drop("html"), ["fetched_at", "page_id"], ["url"], name="fetch_no"
    )
    links = filter_links(
        extract_links(fetched_pages.select("page_id", "html")), pattern
    )

    # Each link is part of two diffs: as the new side for its own fetch and as the old side for the next.
    diff_sides = links.join(fetches, "page_id").selectExpr(
        "url",
        "href",
        "stack(2, fetch_no, true, fetch_no + 1, false) AS (fetch_no, is_new)",
    )
    changed_links = (
        diff_sides.groupBy("url", "fetch_no", "href")
        .agg(bool_and("is_new").alias("only_new"), bool_or("is_new").alias("any_new"))
        .filter("fetch_no > 1 AND only_new = any_new")
    )
    return changed_links.join(fetches, ["url", "fetch_no"]).selectExpr(
        "page_id",
        "href",
        "url",
        "fetched_at",
        "IF(only_new, 'added', 'removed') AS change",
    )
