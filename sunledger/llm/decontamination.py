"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A document is contaminated if a window of its words matches a window of a benchmark item, allowing a few word
substitutions. A seed is the hash of the words selected by a mask that skips some positions. The masks are chosen
so that at least one avoids all substitutions wherever they occur, so joining on seeds has no false negatives.
Each candidate match is then verified by comparing the surrounding words.

Words are split on any Unicode whitespace and compared case-insensitively, using only letters and digits.
Each Chinese character counts as one word, since Chinese is written without spaces.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from sunledger.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from sunledger.llm.rows import row_key, wrapped
from sunledger.llm.texts import hash_words, split_words, text_slices, sanitize_text
from sunledger.operators.lookup import skew_safe_join, fits_broadcast
from sunledger.workspace import stored, temporary_tables

# Caps the Bloom filter of benchmark seeds at 32 MB, enough for up to three million words. An overloaded filter stays
# correct but lets more false positives into the join, so use a higher power of two for larger benchmarks.
MAX_FILTER_BITS = 2**28
_BITS_PER_SEED = 64
_BLOOM_PROBES = 4

# Word boundaries besides ASCII whitespace: other Unicode spaces and line breaks, and Chinese characters.
_WORD_BREAKS = r"[\pZ\x85\p{Han}]"

_SEEDS_PER_BATCH = 2**16
_SEED_SCHEMA = "seed bigint, position bigint, n_words bigint, around array<bigint>"

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and the masks guaranteed to detect such overlaps. A 0 in a mask skips a word.

    An item shorter than ``window`` must match exactly and in full. An item with fewer than ``min_words`` words is
    too short to indicate contamination and never matches.
    """

    masks: tuple[str, ...] = (
        "1011111",
        "11101011",
        "110100111",
        "1110001011",
        "10011000111",
    )
    window: int = 13
    max_substitutions: int = 3
    min_words: int = 8

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in self.picks(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.max_substitutions
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at the positions {substituted}"
                )
        if self.window - self.lead > self.min_words or self.lead + self.window > 62:
            raise ValueError(
                "one mask must fit the shortest item, and a window with its lead must fit 62 bits"
            )

    @staticmethod
    def picks(mask: str) -> list[int]:
        return [offset for offset, bit in enumerate(mask) if bit == "1"]

    @property
    def lead(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _compute_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalized word hashes and each text's offset into it."""
    raw_words = split_words(texts)
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.vocabulary), _WORD_BREAKS, r" \0 "
    )
    words = split_words(pc.replace_substring_regex(spaced, r"[^\pL\pN ]+", ""))
    n_words = np.diff(words.offsets)[raw_words.codes]
    hashes = hash_words(words.vocabulary)[words.codes]
    return (
        hashes[concat_ranges(words.offsets[raw_words.codes], n_words)],
        lengths_to_offsets(n_words)[raw_words.offsets],
    )


def _compute_seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash starting at each word position."""
    seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset in SeedFamily.picks(mask):
        seeds *= HASH_MULTIPLIER
        seeds += hashes[offset : offset + len(seeds)]
    return seeds


def _extract_seeds(
    texts: DataFrame, family: SeedFamily, seed_filter: SeedFilter | None = None
) -> DataFrame:
    """Extract seeds from each ``owner``'s ``text``, with the surrounding word hashes in ``around``."""
    context_offsets = np.arange(-family.lead, family.window)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, offsets = _compute_word_hashes(batch["text"])
            for mask in family.masks:
                seeds = _compute_seed_hashes(hashes, mask)
                candidates = (
                    seed_filter(seeds) if seed_filter else np.arange(len(seeds))
                )
                candidates = candidates[
                    candidates + len(mask)
                    <= offsets[np.searchsorted(offsets, candidates, "right")]
                ]
                for start in range(0, len(candidates), _SEEDS_PER_BATCH):
                    positions = candidates[start : start + _SEEDS_PER_BATCH]
                    row_indices = np.searchsorted(offsets, positions, "right") - 1
                    context = hashes.view(np.int64).take(
                        positions[:, None] + context_offsets, mode="clip"
                    )
                    yield pa.record_batch(
                        {
                            "owner": batch["owner"].take(row_indices),
                            "seed": seeds[positions].view(np.int64),
                            "position": positions - offsets[row_indices],
                            "n_words": np.diff(offsets)[row_indices],
                            "around": to_list_array(
                                context.ravel(),
                                np.arange(len(positions) + 1) * len(context_offsets),
                            ),
                        }
                    )

    return texts.mapInArrow(
        process_batches,
        f"owner {texts.schema['owner'].dataType.simpleString()}, {_SEED_SCHEMA}",
    )


def _build_bloom_filter(seeds: DataFrame, max_bits: int) -> SeedFilter:
    """Build a function that returns the indices of all hashes present in ``seeds``, plus a few false positives."""
    n_bits = max(64, min(max_bits, 1 << (seeds.count() * _BITS_PER_SEED).bit_length()))
    probes = ", ".join(
        f"shiftrightunsigned(seed, 32) + {n} * (seed & {2**32 - 1})"
        for n in range(_BLOOM_PROBES)
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({probes})) AS probe")
        .groupBy(expr(f"shiftright(probe & {n_bits - 1}, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(probe & 63))) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64 + 1, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap = seeds.sparkSession.sparkContext.broadcast(words.view(np.uint8))

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        probe = (hashes >> np.uint64(32)).astype(np.uint32)
        for _ in range(_BLOOM_PROBES):
            bit = probe & (n_bits - 1)
            hits = np.flatnonzero(
                bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
            )
            indices = indices[hits]
            probe = probe[hits] + hashes[indices].astype(np.uint32)
        return indices

    return find_candidates


def _verify_windows(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the windows around seed hits that fit inside both texts and are within the substitution limit."""
    mismatch_expr = """aggregate(reverse(zip_with(around, item_around, (a, b) -> IF(a = b, 0L, 1L))),
                             0L, (bits, bit) -> 2 * bits + bit)"""
    compared_df = hits.withColumns(
        {
            "differing": expr(mismatch_expr),
            "width": expr(f"int(least(item_words, {family.window}))"),
        }
    )
    return (
        compared_df.withColumn("back", explode(lit(list(range(family.lead + 1)))))
        .filter("back <= least(position, item_position)")
        .filter("width - back <= least(n_words - position, item_words - item_position)")
        .selectExpr(
            "owner AS key",
            "item_id",
            "position - back AS start",
            "width",
            f"bit_count(shiftright(differing, {family.lead} - back) & (shiftleft(1L, width) - 1)) AS substitutions",
        )
        .filter(
            f"substitutions <= IF(width = {family.window}, {family.max_substitutions}, 0)"
        )
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily, max_filter_bits: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").alias("owner"), sanitize_text().alias("text")
    )
    texts = docs.select(row_key().alias("owner"), sanitize_text().alias("text"))
    with temporary_tables(docs.sparkSession) as materialize:
        item_seeds = _extract_seeds(items, family).toDF(
            "item_id", "seed", "item_position", "item_words", "item_around"
        )
        item_seeds = materialize(item_seeds.filter(f"item_words >= {family.min_words}"))
        doc_seeds = materialize(
            _extract_seeds(
                texts, family, _build_bloom_filter(item_seeds, max_filter_bits)
            )
        )
        windows = _verify_windows(
            skew_safe_join(doc_seeds, item_seeds, "seed", "inner", spread_by="owner"),
            family,
        )
        return stored(
            windows.groupBy("key", "item_id").agg(
                expr("min(start) AS first_word"),
                expr("max(start + width) AS end_word"),
                expr("min(substitutions) AS substitutions"),
            )
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    ``first_word`` and ``end_word`` are the zero-based bounds of the document's matching windows, and
    ``substitutions`` is the minimum across those windows. Null and empty texts never match. Duplicate rows in
    either table are reported once, and a null id is treated like any other id.
    """
    overlaps = _compute_overlaps(docs, benchmark, family, max_filter_bits)
    return overlaps.select(
        "key.doc_id", "item_id", "first_word", "end_word", "substitutions"
    )


def _aggregate_by_document(overlaps: DataFrame) -> DataFrame:
    stats_df = overlaps.groupBy("key").agg(
        expr("count(*) AS n_items"), expr("min(substitutions) AS substitutions")
    )
    return broadcast(stats_df) if fits_broadcast(overlaps) else stats_df


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the minimum ``substitutions`` (null if clean) per row.

    Rows with null or empty text are clean, as are all rows if the benchmark is empty. Long texts are searched in
    full, each row is evaluated on its own text regardless of its id, and other columns are ignored. Empty input
    produces empty output.
    """
    return (
        docs.select(row_key())
        .join(
            _aggregate_by_document(
                _compute_overlaps(docs, benchmark, family, max_filter_bits)
            ),
            "key",
            "left",
        )
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "substitutions",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, with all columns unchanged."""
    contaminated_df = _aggregate_by_document(
        _compute_overlaps(docs, benchmark, family, max_filter_bits)
    )
    return wrapped(docs).join(contaminated_df, "key", "left_anti").select("row.*")
