"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance ``d`` have a segment that
differs in at most one bit. Each segment is indexed once per bit with that bit as a wildcard; an equi-join on these
variants finds segments one bit apart. Their fingerprints, and those that share a segment, are then verified.

Fingerprints are deduplicated, and those that share a segment are shuffled as tiles of bounded size. Each tile pair
is verified within a task and produces a spanning forest, so groups are never exploded into pairs of rows.
Fingerprints in heavily skewed segments are repeatedly split on their varying bits until each tile is compared with
a bounded number of others. Neither optimization loses any matches.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, explode, expr, lit

from sunledger.llm.arrays import (
    concat_ranges,
    offsets_to_row_indices,
    slice_by_weight,
    flatten_list_array,
)
from sunledger.llm.rows import row_key, wrapped
from sunledger.llm.texts import map_text_batches
from sunledger.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from sunledger.operators.lookup import skew_safe_join, with_group_totals
from sunledger.operators.ordering import top_n_per_group
from sunledger.workspace import Materializer, stored, temporary_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints that share a segment are hash-partitioned into tiles of roughly this size.
TILE_SIZE = 1024

# Buckets with up to this many tiles are compared pairwise. Larger buckets count as skewed and are split first.
CROWD_TILES = 64

_SIDES = ("a.members AS left", "b.members AS right")
_COMPARISONS_AT_ONCE = 2**20
_SHINGLES_AT_ONCE = 2**16


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    # Counting the values of each of a hash's eight bytes is cheaper than counting its 64 bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = 256 * np.arange(8)
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for row_idx, text in enumerate(texts.cast(pa.large_binary())):
        words = text.as_py().lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(itertools.islice(words, offset, None) for offset in range(width))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
        counts = np.zeros(8 * 256)
        while len(
            chunk := np.fromiter(itertools.islice(hashes, _SHINGLES_AT_ONCE), "<u8")
        ):
            counts += np.bincount(
                (chunk.view(np.uint8).reshape(-1, 8) + bin_offsets).ravel(),
                minlength=len(counts),
            )
        bit_counts = counts.reshape(8, 256) @ byte_to_bits
        fingerprints[row_idx] = np.packbits(
            2 * bit_counts > len(words) - width + 1, bitorder="little"
        )
    return pa.array(fingerprints.view("<i8").ravel())


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a bigint SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_text_batches(
        functools.partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        text,
    )


def _split_into_tiles(
    with_counts: DataFrame, bucket_cols: list[str], tile_size: int
) -> DataFrame:
    """Hash-partition each bucket's ``n`` fingerprints into numbered tiles, collected as ``members``."""
    tile = expr(f"pmod(xxhash64(fingerprint), ceil(n / {tile_size})) AS tile")
    return with_counts.groupBy(*bucket_cols, "n", tile).agg(
        collect_list("fingerprint").alias("members")
    )


def _build_segment_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Group distinct fingerprints into tiles by the ``value`` of each segment (bits ``low`` to ``high``)."""
    n_segments = max_distance // 2 + 1
    boundaries = [64 * n // n_segments for n in range(n_segments + 1)]
    segments = ", ".join(
        f"{low}, {end - 1}, fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - end + low}), {low})"
        for low, end in itertools.pairwise(boundaries)
    )
    segmented = fingerprints.distinct().selectExpr(
        "fingerprint", f"stack({n_segments}, {segments}) AS (low, high, value)"
    )
    with_counts = with_group_totals(
        segmented, ["low", "value"], "fingerprint", n=count("*")
    )
    return _split_into_tiles(with_counts, ["low", "high", "value"], tile_size)


def _pair_tiles_one_bit_apart(
    left_tiles: DataFrame, right_tiles: DataFrame
) -> DataFrame:
    """Pair tiles whose segments differ in exactly one bit, which is 0 on the left and 1 on the right."""

    def build_variants(tiles: DataFrame, bit_value: int) -> DataFrame:
        wildcards = tiles.selectExpr(
            "members", "value", "explode(sequence(low, high)) AS wildcard"
        )
        matching = wildcards.filter(f"getbit(value, wildcard) = {bit_value}")
        return matching.selectExpr(
            "wildcard", "value | shiftleft(1L, wildcard) AS variant", "members"
        )

    # Force a sort-merge join: Spark uses the size estimate from before the explode and would broadcast millions of rows.
    left = build_variants(left_tiles, 0).alias("a")
    right = build_variants(right_tiles, 1).hint("merge").alias("b")
    return left.join(right, ["wildcard", "variant"]).selectExpr(*_SIDES)


def _pair_tiles_within_bucket(tiles: DataFrame, bucket_cols: list[str]) -> DataFrame:
    """Self-join tiles to get every unordered pair within a bucket, including each tile with itself."""
    candidates = tiles.filter("n > 1").hint("merge")
    return (
        candidates.alias("a")
        .join(candidates.alias("b"), bucket_cols)
        .filter("a.tile <= b.tile")
        .selectExpr(*_SIDES)
    )


def _build_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return the members of each unique pair of tiles whose segments are equal or one bit apart."""
    return _pair_tiles_one_bit_apart(tiles, tiles).union(
        _pair_tiles_within_bucket(tiles, ["low", "value"])
    )


def _split_oversized_buckets(
    fingerprints: DataFrame, max_distance: int, tile_size: int, store: Materializer
) -> DataFrame:
    """Return tiles in buckets of bounded size, where any two fingerprints within ``max_distance`` share a ``bucket``.

    The varying bits of an oversized bucket are assigned round-robin to ``max_distance + 1`` masks, so near-duplicates
    match under at least one mask. Each split leaves fewer varying bits, so a few rounds suffice for any input size.
    """
    masks = expr(
        f"""
        aggregate(sequence(0, 63), array_repeat(0L, {max_distance + 1}), (masks, bit) ->
            IF(getbit(bit_or(fingerprint) ^ bit_and(fingerprint), bit) = 0, masks,
               slice(masks, 2, {max_distance}) || array(masks[0] | shiftleft(1L, bit))))"""
    )
    # More than 2**max_distance distinct fingerprints guarantee at least one varying bit per mask.
    is_oversized = col("n") > max(CROWD_TILES * tile_size, 2**max_distance)
    pending = fingerprints.withColumn("bucket", lit(0).cast("bigint"))
    tiles = []
    while not pending.isEmpty():
        with_counts = store(
            with_group_totals(
                pending, ["bucket"], "fingerprint", "n > 1", n=count("*"), masks=masks
            )
        )
        tiles.append(
            _split_into_tiles(with_counts.filter(~is_oversized), ["bucket"], tile_size)
        )
        masked = with_counts.filter(is_oversized).withColumn("mask", explode("masks"))
        pending = masked.selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
    return functools.reduce(DataFrame.union, tiles)


def _generate_candidate_pairs(
    tiles: DataFrame, max_distance: int, tile_size: int, store: Materializer
) -> DataFrame:
    """Return tile pairs covering all near-duplicate fingerprint pairs. Output size is linear in the tile count."""
    is_skewed = col("n") > CROWD_TILES * tile_size
    regular = tiles.filter(~is_skewed)
    skewed = tiles.filter(is_skewed)
    if skewed.isEmpty():
        return _build_tile_pairs(regular)
    skewed_fingerprints = skewed.selectExpr(
        "explode(members) AS fingerprint"
    ).distinct()
    skewed_pairs = _pair_tiles_within_bucket(
        _split_oversized_buckets(skewed_fingerprints, max_distance, tile_size, store),
        ["bucket"],
    )
    return (
        _build_tile_pairs(regular)
        .union(_pair_tiles_one_bit_apart(regular, skewed))
        .union(_pair_tiles_one_bit_apart(skewed, regular))
        .union(skewed_pairs)
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = flatten_list_array(
            batch["left"]
        ), flatten_list_array(batch["right"])
        pair_idx = offsets_to_row_indices(left_offsets)
        n_candidates = np.diff(right_offsets)[pair_idx]
        for chunk in slice_by_weight(n_candidates, _COMPARISONS_AT_ONCE):
            left_values = np.repeat(left[chunk], n_candidates[chunk])
            right_values = right[
                concat_ranges(right_offsets[pair_idx[chunk]], n_candidates[chunk])
            ]
            is_match = (
                np.bitwise_count((left_values ^ right_values).view(np.uint64))
                <= max_distance
            )
            yield build_star_edges(left_values[is_match], right_values[is_match])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. Roots and null fingerprints are omitted.
    """
    with temporary_tables(fingerprints.sparkSession) as store:
        tiles = store(
            _build_segment_tiles(
                fingerprints.select("fingerprint"), max_distance, tile_size
            )
        )
        pairs = _generate_candidate_pairs(tiles, max_distance, tile_size, store)
        # One task produces all tile pairs of a segment, so rebalance to spread verification across tasks.
        edges = pairs.hint("rebalance").mapInArrow(
            functools.partial(_verify_candidate_pairs, max_distance=max_distance),
            EDGE_SCHEMA,
        )
        return connected_components(store(edges)).withColumnRenamed(
            "node", "fingerprint"
        )


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and connected component ``root``."""
    fingerprints = stored(
        docs.select(row_key(), fingerprint("text", shingle_words).alias("fingerprint"))
    )
    with_roots = skew_safe_join(
        fingerprints,
        link_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
        spread_by="key",
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ID in its connected component.

    Null texts and texts without words are grouped as duplicates, and long texts are not truncated. Rows with a
    null ID are matched as usual; a group with only null IDs has a null ``component_id``. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    with_roots = _assign_component_roots(docs, shingle_words, max_distance)
    groups = with_group_totals(
        with_roots, ["root"], "key", component_id=F.min("key.doc_id")
    )
    return groups.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each near-duplicate group, preserving all columns.

    If several rows have the same ID and text, only one is kept.
    """
    with_roots = _assign_component_roots(docs, shingle_words, max_distance)
    canonical_keys = with_roots.groupBy("root").agg(
        expr("min(struct(key.doc_id IS NULL, key)).key AS key")
    )
    return top_n_per_group(
        wrapped(docs).join(canonical_keys, "key", "left_semi"), ["key"], ["key"]
    ).select("row.*")
