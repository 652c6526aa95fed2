"""Write a corpus as token IDs ordered by ``doc_id``, and read it back.

A token directory contains one shard (see ``token_shards``) per ``doc_id`` range and a Parquet ``manifest`` that
Spark commits last. Each task attempt writes under a unique name and readers only use files listed in the
manifest, so executor loss leaves at most orphaned files.
"""

import functools
import itertools
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, xxhash64
from tokenizers import Tokenizer

from sunledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_by_weight,
    flatten_list_array,
)
from sunledger.llm.piece_cache import CACHED_SLICE_BYTES, WorkerSingleton, PieceCache
from sunledger.llm.texts import split_words, text_slices, sanitize_text
from sunledger.llm.token_shards import TokenizedBatch, TokenShard, write_shard
from sunledger.operators.ordering import with_preceding_sums
from sunledger.sources.filesystem import Location
from sunledger.workspace import temporary_tables

SEQUENCE_LENGTH = 2048

_TOKENS_PER_BATCH = 2**20
_WHITESPACE_PROBE = " It's  a\ttest,\n\nof 12 white-space rules . "

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _build_encoder(definition: str, word_by_word: bool) -> Encoder:
    """Build a function that encodes texts as a flat array of token IDs and per-text offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return flatten_list_array(pa.array(token_ids, pa.list_(pa.int32())))

    def encode_words(words: list[str]) -> pa.Array:
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return to_list_array(
            np.array(encoded.ids, np.int32),
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1)),
        )

    cache = PieceCache(encode_words)
    return (
        (lambda texts: cache.encode(split_words(texts)))
        if word_by_word
        else encode_texts
    )


def _require_whitespace_insensitive(tokenizer: Tokenizer) -> None:
    text_encoding = tokenizer.encode(_WHITESPACE_PROBE, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        _WHITESPACE_PROBE.split(), is_pretokenized=True, add_special_tokens=False
    )
    if text_encoding.ids != word_encoding.ids:
        raise ValueError(
            "this tokenizer encodes white space, so it cannot be applied word by word"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    word_by_word: bool = False,
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write the tokens to a new directory ordered by ``doc_id``.

    For tokenizers that split on whitespace and discard it, ``word_by_word`` produces the same tokens much faster.
    Null or empty texts produce only the EOS token. Null IDs sort first, ties are broken by text hash, and
    duplicate rows are preserved. Long texts are not truncated and span as many sequences as needed. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    if word_by_word:
        _require_whitespace_insensitive(tokenizer)
    token_dtype = (
        np.uint16
        if max(eos_token_id, *tokenizer.get_vocab().values()) < 2**16
        else np.uint32
    )
    encoder = WorkerSingleton(
        spark, definition, functools.partial(_build_encoder, word_by_word=word_by_word)
    )
    output_dir = Location(spark, path)
    output_dir.require_absent()
    output_dir.make_folder()
    base_uri = output_dir.uri()

    def tokenize(batch: pa.RecordBatch) -> TokenizedBatch:
        token_ids, offsets = encoder.get()(batch["text"])
        return (
            batch["doc_id"],
            np.insert(token_ids, offsets[1:], eos_token_id),
            offsets + np.arange(len(offsets)),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = map(tokenize, text_slices(batches, limit=CACHED_SLICE_BYTES))
        if first_batch := next(tokenized, None):
            shard_id = TaskContext.get().partitionId()
            name = f"shard-{shard_id:06}-{uuid.uuid4().hex}"
            n_tokens = write_shard(
                f"{base_uri}/{name}",
                itertools.chain([first_batch], tokenized),
                sequence_length,
                token_dtype,
            )
            yield pa.record_batch(
                {"shard": [shard_id], "name": [name], "n_tokens": [n_tokens]}
            )

    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        xxhash64("text").alias("tie"),
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    with temporary_tables(spark) as store:
        shards = store(
            sorted_texts.mapInArrow(
                write_partition, "shard bigint, name string, n_tokens bigint"
            )
        )
        shards = shards.withColumn(
            "n_sequences", ceil(col("n_tokens") / sequence_length)
        )
        manifest = with_preceding_sums(
            shards, ["shard"], start=col("n_tokens"), first_sequence=col("n_sequences")
        )
        manifest.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: ``name``, ``n_tokens``, ``n_sequences``, ``start`` and ``first_sequence`` per ``shard``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian unsigned 32-bit integers and includes the EOS token.
    """
    base_uri = Location(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = TokenShard(f"{base_uri}/{entry['name']}")
            for chunk in slice_by_weight(np.diff(shard.doc_offsets), _TOKENS_PER_BATCH):
                offsets = shard.doc_offsets[chunk.start : chunk.stop + 1]
                token_ids = shard.tokens(int(offsets[0]), int(offsets[-1])).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[chunk],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(token_ids, offsets - offsets[0]),
                    }
                )

    shards = read_manifest(spark, path).select("name", "start")
    repartitioned = shards.repartition(max(1, shards.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
