"""Builders for small test corpora. All words, texts and addresses are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "or",
    "niß",
    "da",
    "pel",
    "qui",
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "score",
    "fingerprint",
    "signature",
    "bounds",
    "kept",
    "rank",
    "root",
    "node",
    "owner",
    "source",
    "trains",
    "tie",
    "weight",
    "n_items",
    "n_tokens",
    "token_ids",
    "host",
    "rule",
    "main_text",
    "_salt",
    "a.b c",
)

Row = tuple[int | None, str | None]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, *indices: int, to: str = "other") -> str:
    """Replace the words at the given indices with ``to``."""
    return " ".join(
        to if index in indices else word for index, word in enumerate(text.split())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"own {name}").alias(name) for name in CLASHING_NAMES))


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents, with extra columns to expose name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def assert_columns_preserved(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert {row[2:] for row in result.collect()} <= {
        tuple(f"own {name}" for name in CLASHING_NAMES)
    }


def make_edge_case_rows(long_words: int = 320_000) -> list[Row]:
    """Build null and empty texts, null and duplicate ids, duplicate rows, and one text longer than a task's slice."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "One"),
        (5, "TWO\u00a0words É"),
        (6, make_text(6, 60)),
        (6, make_text(6, 60)),
        (7, make_text(7, 60)),
        (7, make_text(8, 60)),
        (None, make_text(9, 60)),
        (None, make_text(7, 60)),
        (None, None),
        (-(2**63), "中文 😀 e\u0301 <|endoftext|> it's 12\x00"),
        (2**63 - 1, make_text(10, long_words)),
    ]


def find_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
