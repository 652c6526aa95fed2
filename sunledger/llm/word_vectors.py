"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every word has a fixed sparse index vector with a few entries of +1 or -1. Its context vector is the sum of its
neighbours' index vectors over the whole corpus. Words are hashed into a fixed number of slots (feature hashing),
so the table size is independent of the corpus: a frequent word dominates its slot, and collisions obscure rare words.
Word shapes, such as "short, uppercase, ends in a symbol", are embedded the same way to provide a signal for rare words.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from sunledger.llm.arrays import flatten_binary_array, offsets_to_row_indices
from sunledger.llm.packing import pack, unpack
from sunledger.llm.texts import hash_words, split_words, text_slices, sanitize_text
from sunledger.workspace import temporary_tables

DIMENSIONS = 32
WORD_SLOTS = 2**16
SHAPE_SLOTS = 2**11
SLOTS = WORD_SLOTS + SHAPE_SLOTS

# Layout of a pooled document's features: mean word vector, mean shape vector, and four scalars.
FEATURE_BLOCKS = (DIMENSIONS, DIMENSIONS, 1, 1, 1, 1)

_NONZERO = 4
_TOKENS_AT_ONCE = 2**15

# Per-task tables are split into _STRIPES stripes and tree-aggregated, _FAN_IN tables at a time.
_STRIPES = 32
_FAN_IN = 128
_STRIPE_SCHEMA = "stripe int, part int, sums binary"

# Byte classes that define a word shape. All other ASCII bytes count as symbols.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-?",
    bytes(range(128, 256)),
)


def _generate_index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Generate the dimensions and signs of the non-zero entries of all index vectors, one row per entry."""
    rng = np.random.default_rng(0)
    width = DIMENSIONS // _NONZERO
    dimensions = (
        rng.integers(width, size=(_NONZERO, SLOTS))
        + width * np.arange(_NONZERO)[:, None]
    )
    return dimensions.astype(np.int8), rng.choice(
        np.int8([-1, 1]), size=(_NONZERO, SLOTS)
    )


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's shape in 11 bits: the byte classes present, the last byte's class, and a length bucket."""
    class_lookup = np.full(256, len(_BYTE_KINDS), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_KINDS):
        class_lookup[list(class_bytes)] = class_id
    data, offsets = flatten_binary_array(vocabulary)
    classes = class_lookup[data]
    shapes = np.zeros(len(vocabulary), np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    ends = offsets[non_empty + 1]
    length_buckets = np.searchsorted([1, 3, 12], ends - starts)
    shapes[non_empty] = (
        length_buckets * 8 + classes[ends - 1]
    ) * 64 + np.bitwise_or.reduceat(1 << classes, starts)
    return shapes


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word slot, shape slot and source row index of every token."""
    words = split_words(texts)
    word_slots = (hash_words(words.vocabulary) % WORD_SLOTS).astype(np.int64)
    return (
        word_slots[words.codes],
        (WORD_SLOTS + _compute_word_shapes(words.vocabulary))[words.codes],
        offsets_to_row_indices(words.offsets),
    )


def _compute_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dimensions, signs = _generate_index_entries()
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for batch in text_slices(batches):
        *slot_arrays, row_indices = _slots(batch["text"])
        bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
        for slots in slot_arrays:
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            # Reverse the left neighbour's index vector so that the result is sensitive to word order.
            for word, neighbour, dims in (
                (left, right, dimensions),
                (right, left, DIMENSIONS - 1 - dimensions),
            ):
                base_offsets = word * DIMENSIONS
                for dim, sign in zip(dims, signs):
                    np.add.at(
                        sums,
                        base_offsets + dim[neighbour],
                        sign[neighbour].astype(np.int64),
                    )
    if sums.any():
        stripes = [
            pack(np.abs(stripe), stripe < 0) for stripe in np.split(sums, _STRIPES)
        ]
        yield pa.record_batch(
            {"stripe": np.arange(_STRIPES, dtype=np.int32), "sums": stripes}
        )


def _unpack_signed(packed: pa.Scalar) -> np.ndarray:
    magnitudes, is_negative = unpack(packed.as_py())
    return np.where(is_negative, -magnitudes, magnitudes)


def _sum_stripes(group: pa.Table) -> pa.Table:
    total = sum(map(_unpack_signed, group["sums"]))
    return group.select(["stripe", "part"])[:1].append_column(
        "sums", [[pack(np.abs(total), total < 0)]]
    )


def fit_word_vectors(docs_df: DataFrame) -> np.ndarray:
    """Fit a vector for each slot on all texts, as the sum of its L2-normalized context and index vectors.

    The result has ``SLOTS`` rows of ``DIMENSIONS`` floats (9 MB) and does not depend on partitioning.
    """
    context = np.zeros((_STRIPES, SLOTS * DIMENSIONS // _STRIPES), np.float32)
    with temporary_tables(docs_df.sparkSession) as store:
        stripes_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
            _compute_context_sums, "stripe int, sums binary"
        )
        stripes_df = store(stripes_df.withColumn("part", spark_partition_id()))
        n_partitions = stripes_df.selectExpr("coalesce(max(part), 0) + 1").first()[0]
        while n_partitions > 1:
            n_partitions = -(-n_partitions // _FAN_IN)
            regrouped_df = stripes_df.withColumn("part", col("part") % n_partitions)
            stripes_df = regrouped_df.groupBy("stripe", "part").applyInArrow(
                _sum_stripes, _STRIPE_SCHEMA
            )
        stripe_totals = stripes_df.toArrow()
    for stripe, sums in zip(stripe_totals["stripe"].to_pylist(), stripe_totals["sums"]):
        context[stripe] = _unpack_signed(sums)
    vectors = context.reshape(SLOTS, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for dimension, sign in zip(*_generate_index_entries()):
        vectors[np.arange(SLOTS), dimension] += sign / np.sqrt(_NONZERO)
    return vectors


def _sum_vectors(
    vectors: np.ndarray, slots: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each text, sum its token vectors and the squared distances between consecutive vectors."""
    totals = np.zeros((n_rows, DIMENSIONS))
    sq_distances = np.zeros(n_rows)
    for offset in range(0, len(slots), _TOKENS_AT_ONCE):
        overlapping_slice = slice(offset, offset + _TOKENS_AT_ONCE + 1)
        token_vectors = vectors.take(slots[overlapping_slice], axis=0)
        rows = row_indices[overlapping_slice]
        starts = np.flatnonzero(np.diff(rows[:_TOKENS_AT_ONCE], prepend=-1))
        for row, row_vectors in zip(
            rows[starts], np.split(token_vectors[:_TOKENS_AT_ONCE], starts[1:])
        ):
            totals[row] += row_vectors.sum(axis=0, dtype=np.float64)
        deltas = token_vectors[1:] - token_vectors[:-1]
        sq_distances += np.bincount(
            rows[1:],
            np.einsum("ij,ij->i", deltas, deltas) * (rows[1:] == rows[:-1]),
            n_rows,
        )
    return totals, sq_distances


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each full text into one feature row laid out as ``FEATURE_BLOCKS``. Texts with no words get all zeros.

    Mean pooling hides repetition, so the mean vectors are followed by the mean squared distances between
    consecutive vectors, the share of distinct word slots and the log of the text length.
    """
    word_slots, shape_slots, row_indices = _slots(texts)
    n_words = np.bincount(row_indices, minlength=len(texts))
    word_sums, word_sq_dists = _sum_vectors(
        vectors, word_slots, row_indices, len(texts)
    )
    shape_sums, shape_sq_dists = _sum_vectors(
        vectors, shape_slots, row_indices, len(texts)
    )
    n_distinct = np.bincount(
        row_indices,
        np.diff(np.sort(row_indices * WORD_SLOTS + word_slots), prepend=-1) > 0,
        len(texts),
    )
    means = (
        np.column_stack(
            [word_sums, shape_sums, word_sq_dists, shape_sq_dists, n_distinct]
        )
        / np.maximum(n_words, 1)[:, None]
    )
    return np.column_stack([means, np.log1p(n_words)]).astype(np.float32)
