"""Text helpers for Arrow UDFs: size-bounded batching, word splitting and hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from sunledger.llm.arrays import lengths_to_offsets, slice_by_weight

# Intermediate arrays are many times larger than the input, so tasks process this many bytes of text at a time.
SLICE_BYTES = 2**21


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can always decode the text."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of text, or a single oversized text."""
    for batch in batches:
        for chunk in slice_by_weight(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[chunk]


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it size-bounded chunks without nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return arrow_udf(apply, return_type)(sanitize_text(column))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by ``vocabulary_mask``."""
        word_mask = vocabulary_mask[self.codes]
        return Words(
            self.vocabulary,
            self.codes[word_mask],
            lengths_to_offsets(word_mask)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so that each distinct word is only processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    return words.only(pc.binary_length(encoded.dictionary).to_numpy() > 0)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string's bytes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
