"""Arrow UDFs for href extraction and URL resolution, the two link discovery steps with no Spark built-in."""

from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            # Match browser behavior: use the first href and treat a missing value as an empty string.
            self.targets.extend(
                [value or "" for name, value in attrs if name == "href"][:1]
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![...>" as a comment; the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)


def _extract_hrefs(html: str | None) -> list[str]:
    collector = _AnchorCollector()
    collector.feed(html or "")
    return collector.targets


def _resolve_url(base: str, href: str) -> str | None:
    try:
        return urljoin(base, href)
    except ValueError:
        return None


@arrow_udf(ArrayType(StringType()))
def anchor_targets(pages: pa.Array) -> pa.Array:
    """Extract the entity-decoded ``href`` of each anchor on a page, ignoring comments and scripts."""
    return pa.array(
        [_extract_hrefs(page.as_py()) for page in pages], pa.list_(pa.string())
    )


@arrow_udf(StringType())
def resolve_url(bases: pa.Array, hrefs: pa.Array) -> pa.Array:
    """Resolve each link against its base URL, returning null if either cannot be parsed."""
    return pa.array(
        map(_resolve_url, bases.to_pylist(), hrefs.to_pylist()), pa.string()
    )
