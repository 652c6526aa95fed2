"""A cache that tokenizes each distinct piece of text once per Python worker instead of once per occurrence."""

from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from sunledger.llm.arrays import flatten_list_array
from sunledger.llm.texts import Words

CACHE_BYTES = 48 * 2**20

# Use larger text slices than usual, since each slice requires a full scan of the cache.
CACHED_SLICE_BYTES = 2**22

_PIECES_PER_BATCH = 1024

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object built lazily from a tokenizer definition, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, definition: str, factory: Callable[[str], Built]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._build = factory

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["definition"])
        return state["built"]


class PieceCache:
    """Caches the token ids of text pieces, up to ``max_bytes``. Caching affects performance only, not results."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of pre-tokenized texts and each text's offset into them."""
        vocabulary = texts.vocabulary.cast(pa.string())
        ids = self._ids
        vocab_indices = pc.index_in(self._pieces, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(ids) + np.arange(len(misses))
        new_pieces = vocabulary.take(misses)
        batches = (
            new_pieces[start : start + _PIECES_PER_BATCH].to_pylist()
            for start in range(0, len(new_pieces), _PIECES_PER_BATCH)
        )
        ids = pa.concat_arrays([ids, *map(self._encode, batches)])

        # Pieces seen first tend to be the most frequent, so evict the newer half when the cache is full.
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        while (
            len(self._ids) and self._pieces.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]

        values, offsets = flatten_list_array(ids.take(cache_indices).take(texts.codes))
        return values, offsets[texts.offsets]
