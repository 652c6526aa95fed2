"""Main-text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, based on how often each token kind was content on labelled
pages. A linear scan finds the contiguous region with the highest sum, and its blocks form the main text. Boilerplate
identified by the markup, such as an advert in the middle of an article, scores zero and is excluded.

A token's kind includes its region (``place``): inside or outside the page's article element. On pages without
article markup, the region is either the core, where text density is highest, or the surrounding rim. Every labelled
page also trains the core and rim weights, as if it had no article markup.
"""

import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from sunledger.llm.html_tokens import (
    BLOCK_TAGS,
    Element,
    Page,
    Token,
    block_text,
    split_into_blocks,
    parse_page,
)
from sunledger.llm.texts import text_slices, sanitize_text

# Prior content probabilities for the words and the tags of each region, keyed by name with ``None`` as the default.
_TEXT_TAGS = ("blockquote", "br", "h1", "h2", "h3", "h4", "inline", "p", "pre")
_PRIORS = {
    "inside": ({None: 0.996}, {None: 0.996}),
    "outside": ({None: 0.004}, {None: 0.004}),
    "core": ({None: 0.95, "a": 0.25}, {None: 0.5, **dict.fromkeys(_TEXT_TAGS, 0.95)}),
    "rim": (
        {None: 0.1, "a": 0.05, "h1": 0.9},
        {None: 0.1, **dict.fromkeys(_TEXT_TAGS, 0.7)},
    ),
}

# Pseudo-count and fixed mixing weight of the prior, since labelled pages are never fully representative.
_PRIOR_TOKENS = 20
_PRIOR_SHARE = 0.25

# Regions scoring below this threshold are treated as noise next to an empty article.
_MIN_SCORE = 0.15


class TokenKind(NamedTuple):
    """Lookup key for a weight. ``name`` is the tag name; words use ``a`` inside a link, otherwise their block tag."""

    place: str
    is_word: bool
    name: str


Weights = Mapping[TokenKind, float]


def _get_token_name(token: Token) -> str:
    if token.tag:
        return token.tag if token.tag in BLOCK_TAGS or token.tag == "a" else "inline"
    return "a" if token.element.in_link else token.element.block


def _is_within(token: Token, elements: set[Element]) -> bool:
    """Return whether a token is inside the given elements, excluding their outermost tags."""
    return token.element in elements and (
        token.tag != token.element.name or token.element.parent in elements
    )


def _get_unmarked_region(token: Token, page: Page) -> str:
    return "core" if _is_within(token, page.core) else "rim"


def _place(token: Token, page: Page) -> str:
    if not page.article:
        return _get_unmarked_region(token, page)
    return "inside" if _is_within(token, page.article) else "outside"


def weights_from_counts(counts: Mapping[TokenKind, tuple[int, int]]) -> Weights:
    """Convert (content, total) counts to weights: the smoothed content probability for words, its log for tags."""
    weights = {}
    for region, region_priors in _PRIORS.items():
        for is_word, priors in zip((True, False), region_priors):
            for name in (*BLOCK_TAGS, "a", "inline"):
                kind = TokenKind(region, is_word, name)
                prior = priors.get(name, priors[None])
                n_content, n_total = counts.get(kind, (0, 0))
                smoothed = (n_content + _PRIOR_TOKENS * prior) / (
                    n_total + _PRIOR_TOKENS
                )
                probability = _PRIOR_SHARE * prior + (1 - _PRIOR_SHARE) * smoothed
                weights[kind] = probability if is_word else math.log(probability)
    return weights


def _label_tokens(page: Page, main_text: str | None) -> list[bool]:
    """Label each token as content or not, using the lines of ``main_text`` if given, otherwise the article markup."""
    if main_text is None:
        return (
            [_is_within(token, page.article) for token in page.tokens]
            if page.article
            else []
        )
    lines = set(main_text.split("\n")) - {""}
    content_blocks = [
        block
        for block in split_into_blocks(page.tokens)
        if block_text(page.tokens, block) in lines
    ]
    content_indices = {i for block in content_blocks for i in block}
    region = (
        range(content_blocks[0].start - 1, content_blocks[-1].stop + 1)
        if content_blocks
        else ()
    )
    return [
        i in (region if token.tag else content_indices)
        for i, token in enumerate(page.tokens)
    ]


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in text_slices(batches, "html"):
        for markup, main_text in zip(*batch.to_pydict().values()):
            page = parse_page(markup)
            for token, label in zip(page.tokens, _label_tokens(page, main_text)):
                is_word = not token.tag
                name = _get_token_name(token)
                is_boilerplate = token.element.furniture
                size = token.n_words if is_word else 1
                counts[
                    _get_unmarked_region(token, page),
                    is_word,
                    name,
                    label and not is_boilerplate,
                ] += size
                if page.article and not is_boilerplate:
                    counts[_place(token, page), is_word, name, label] += size
    if counts:
        rows = [(*key, size) for key, size in counts.items()]
        yield pa.record_batch(
            list(map(list, zip(*rows))), [*TokenKind._fields, "content", "size"]
        )


def fit_weights(pages: DataFrame, main_text: str | None = None) -> Weights:
    """Fit weights on all labelled pages. The result has a few hundred entries regardless of input size.

    Labels come from the reference text in the ``main_text`` column, one block per line. Pages without it are
    labelled from their article markup, or ignored if they have none. With no labels, the priors are used.
    """
    reference_text = col(main_text) if main_text else lit(None).cast("string")
    labelled = pages.select(
        sanitize_text("html").alias("html"), reference_text.alias("main_text")
    )
    schema = "place string, is_word boolean, name string, content boolean, size bigint"
    by_kind = labelled.mapInArrow(_count_token_kinds, schema).groupBy(
        *TokenKind._fields
    )
    totals = by_kind.agg(expr("sum(IF(content, size, 0))"), F.sum("size"))
    return weights_from_counts(
        {
            TokenKind(*kind): (n_content, n_total)
            for *kind, n_content, n_total in totals.collect()
        }
    )


def find_best_region(scores: Iterable[float]) -> tuple[range, float]:
    """Return the first maximum-sum contiguous region and its sum. The region is empty if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = i + 1, 0.0
        elif running_sum > best_sum:
            best_region = range(start, i + 1)
            best_sum = running_sum
    return best_region, best_sum


def extract_page_text(markup: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring region, one block per line."""
    page = parse_page(markup)

    def score_token(token: Token) -> float:
        if token.element.furniture:
            return 0.0
        return weights[_place(token, page), not token.tag, _get_token_name(token)] * (
            1 if token.tag else token.n_words
        )

    region, total_score = find_best_region(map(score_token, page.tokens))
    if total_score < _MIN_SCORE:
        return ""
    overlapping = (
        block
        for block in split_into_blocks(page.tokens)
        if block.start < region.stop and region.start < block.stop
    )
    return "\n".join(
        filter(None, (block_text(page.tokens, block) for block in overlapping))
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], weights: Weights
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [
            extract_page_text(markup, weights) for markup in batch["html"].to_pylist()
        ]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each page, without a shuffle.

    The text is empty if the HTML is null, empty or only boilerplate. Ties between regions go to the first. Null
    ids and URLs are preserved, long pages are not truncated, duplicate rows are kept and other columns are
    ignored. Empty input produces empty output.
    """
    projected = pages.select(
        col("page_id").cast("bigint"), "url", sanitize_text("html").alias("html")
    )
    texts = projected.mapInArrow(
        functools.partial(_extract_text_batches, weights=weights),
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
