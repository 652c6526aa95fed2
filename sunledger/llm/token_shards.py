"""Token id shards stored in the Arrow IPC file format (the stream format plus a footer indexing the batches).

A shard concatenates its documents' token ids and splits them into fixed-length sequences. ``input_ids`` and
``attention_mask`` are uncompressed fixed-size lists, so each sequence is a zero-copy view of the memory-mapped file.
Only the last sequence is padded. A sidecar index file lists each document's ``doc_id`` and ``n_tokens`` in order.
"""

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from sunledger.llm.arrays import lengths_to_offsets

SEQUENCES_PER_BATCH = 256
PADDING_ID = 0

# Size of the per-process LRU cache of open shards used for random access.
MAX_OPEN_SHARDS = 256

_SEQUENCES = "{}.arrow"
_DOCUMENTS = "{}.documents.arrow"
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})

# A batch of documents: document ids, flattened token ids, and document offsets into the token ids.
TokenizedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _build_sequence_batch(token_ids: np.ndarray, length: int) -> pa.RecordBatch:
    padded = np.pad(
        token_ids, (0, -len(token_ids) % length), constant_values=PADDING_ID
    )
    columns = {
        "input_ids": padded,
        "attention_mask": np.arange(len(padded)) < len(token_ids),
    }
    return pa.record_batch(
        {
            name: pa.FixedSizeListArray.from_arrays(flat, length)
            for name, flat in columns.items()
        }
    )


def write_shard(
    uri: str,
    documents: Iterable[TokenizedBatch],
    sequence_length: int,
    id_type: np.dtype,
) -> int:
    """Stream documents to the sequence and index files with prefix ``uri``, and return the token count."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    buffer = np.empty(0, id_type)
    n_tokens = 0
    tokens_per_batch = sequence_length * SEQUENCES_PER_BATCH
    with (
        filesystem.open_output_stream(_SEQUENCES.format(path)) as sequence_file,
        filesystem.open_output_stream(_DOCUMENTS.format(path)) as document_file,
        pa.ipc.new_file(
            sequence_file, _build_sequence_batch(buffer, sequence_length).schema
        ) as sequence_writer,
        pa.ipc.new_file(document_file, _DOCUMENT_SCHEMA) as index_writer,
    ):
        for doc_ids, token_ids, offsets in documents:
            index_writer.write(
                pa.record_batch([doc_ids, np.diff(offsets)], schema=_DOCUMENT_SCHEMA)
            )
            buffer, n_tokens = np.concatenate(
                [buffer, token_ids.astype(id_type)]
            ), n_tokens + len(token_ids)
            while len(buffer) >= tokens_per_batch:
                sequence_writer.write(
                    _build_sequence_batch(buffer[:tokens_per_batch], sequence_length)
                )
                buffer = buffer[tokens_per_batch:]
        if len(buffer):
            sequence_writer.write(_build_sequence_batch(buffer, sequence_length))
    return n_tokens


def _open_arrow_file(uri: str) -> pa.RecordBatchFileReader:
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    )


class TokenShard:
    """Random-access reader for one shard's sequences and documents. The document index is loaded lazily."""

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self._file = _open_arrow_file(_SEQUENCES.format(uri))
        last_batch_index = self._file.num_record_batches - 1
        self._n_sequences = last_batch_index * SEQUENCES_PER_BATCH + len(
            self._file.get_batch(last_batch_index)
        )
        self.sequence_length = self._file.schema.field("input_ids").type.list_size

    @functools.cached_property
    def _index(self) -> pa.Table:
        return _open_arrow_file(_DOCUMENTS.format(self._uri)).read_all()

    @functools.cached_property
    def doc_ids(self) -> pa.Array:
        return self._index["doc_id"].combine_chunks()

    @functools.cached_property
    def doc_offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._index["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return one sequence's token ids and attention mask (zero-copy for local files)."""
        batch_index, row_index = divmod(range(len(self))[index], SEQUENCES_PER_BATCH)
        input_ids, attention_mask = self._file.get_batch(batch_index).columns
        return input_ids[row_index].values, attention_mask[row_index].values

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, stop)``. The range may span multiple sequences."""
        tokens_per_batch = self.sequence_length * SEQUENCES_PER_BATCH
        batch_indices = range(start // tokens_per_batch, -(-stop // tokens_per_batch))
        batches = [
            self._file.get_batch(index)["input_ids"].values for index in batch_indices
        ]
        id_type = self._file.schema.field("input_ids").type.value_type
        return (
            pa.chunked_array(batches, id_type)
            .slice(start % tokens_per_batch, stop - start)
            .to_numpy()
        )


_open_shard = functools.lru_cache(MAX_OPEN_SHARDS)(TokenShard)


class TokenSequences:
    """Map-style dataset over all sequences in a token directory, for use with a training data loader.

    It does not use Spark and holds only the manifest, so it can be pickled for data loader worker processes.
    """

    def __init__(self, uri: str) -> None:
        manifest = pq.read_table(f"{uri}/manifest").sort_by("shard")
        self._shards = [f"{uri}/{name}" for name in manifest["name"].to_pylist()]
        self._offsets = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return one sequence's token ids and attention mask (zero-copy for local files)."""
        index = range(len(self))[index]
        shard_index = np.searchsorted(self._offsets, index, "right") - 1
        return _open_shard(self._shards[shard_index])[
            index - self._offsets[shard_index]
        ]
