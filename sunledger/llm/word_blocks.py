"""Encode a corpus as blocks of word ids, using a hash-partitioned vocabulary that is never broadcast.

A block holds a few megabytes of documents, dictionary-encoded against its local vocabulary. It sends each
distinct word once, with pre-aggregated counts, to the shard that owns the word. The shard responds with the
word's global id and corpus-wide counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from sunledger.llm.packing import pack, unpack
from sunledger.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    unpack_messages,
    sum_metrics,
)
from sunledger.llm.texts import hash_words, split_words, text_slices
from sunledger.workspace import Materializer

MIN_SHARDS = 8

# A word id stores its rank within the shard (by descending count) in these low bits, and the shard id above them.
RANK_BITS = 32

# End-of-text token, which also precedes each text's first word. Real words are never empty.
END = ""

_BLOCK_SCHEMA = "doc_id array<bigint>, trains array<boolean>, n_tokens bigint, train_tokens bigint, tokens binary, words binary"


@dataclass(frozen=True)
class TaskLimits:
    """Limits that bound task memory: text bytes per block, tokens per shard, and output rows per block or shard."""

    block_bytes: int = 2**23
    shard_tokens: int = 2_000_000
    fan_out: int = FAN_OUT


class WordBlocks(NamedTuple):
    """The encoded ``blocks``, the vocabulary shards' responses, and the training token and distinct word counts."""

    blocks: DataFrame
    dictionary: DataFrame
    routes: MessageRouter
    n_shards: int
    train_tokens: int
    train_words: int


class Block(NamedTuple):
    """A deserialized block. ``tokens`` are indices into the local vocabulary, which is sorted by word id."""

    lengths: np.ndarray
    trains: np.ndarray
    tokens: np.ndarray
    word_ids: np.ndarray
    train_counts: np.ndarray
    counts: np.ndarray


def unpack_block(block: pa.Table, dictionary: pa.Table) -> Block:
    """Deserialize a block's row and combine it with the word ids and counts returned by the shards."""
    lengths, codes = unpack(block["tokens"][0].as_py())
    shard_ids, local_indices, ranks, train_counts, other_counts = unpack_messages(
        dictionary
    )
    word_ids = (shard_ids << RANK_BITS) + ranks
    order = np.argsort(word_ids)
    sorted_positions = np.empty(len(order), np.int64)
    sorted_positions[local_indices[order]] = np.arange(len(order))
    is_train = block["trains"][0].values.to_numpy(zero_copy_only=False)
    counts = train_counts + other_counts
    return Block(
        lengths,
        is_train,
        sorted_positions[codes],
        word_ids[order],
        train_counts[order],
        counts[order],
    )


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=block_bytes):
        vocabulary, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
        if pc.index(vocabulary, END).as_py() < 0:
            vocabulary = pa.concat_arrays(
                [vocabulary, pa.array([END], vocabulary.type)]
            )
        codes, lengths = (
            np.insert(codes, offsets[1:], pc.index(vocabulary, END).as_py()),
            np.diff(offsets) + 1,
        )
        is_train = np.repeat(batch["trains"].to_numpy(zero_copy_only=False), lengths)
        counts = [
            np.bincount(codes[mask], minlength=len(vocabulary))
            for mask in (is_train, ~is_train)
        ]
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
                    for name in ("doc_id", "trains")
                },
                "n_tokens": [len(codes)],
                "train_tokens": [int(is_train.sum())],
                "tokens": [pack(lengths, codes)],
                "words": [pack(vocabulary, *counts)],
            }
        )


def _route_words_to_shards(
    batches: Iterator[pa.RecordBatch], router: MessageRouter, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, payload in zip(batch["address"].to_pylist(), batch["words"]):
            words, *counts = unpack(payload.as_py())
            shard_ids = (hash_words(words) % n_shards).astype(np.int64)
            yield from router.send(
                block_id, shard_ids, np.arange(len(words)), words, *counts
            ).to_batches()


def _assign_word_ids(messages: pa.Table, router: MessageRouter) -> pa.Table:
    """Count and rank one shard's words, respond to each requesting block, and report its training vocabulary size."""
    block_ids, local_indices, words, *counts = unpack_messages(messages)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    train_counts, other_counts = (
        np.bincount(codes, partial_counts).astype(np.int64) for partial_counts in counts
    )
    word_counts = pa.table({"count": train_counts, "word": encoded.dictionary})
    ranks = np.argsort(
        pc.sort_indices(
            word_counts, [("count", "descending"), ("word", "ascending")]
        ).to_numpy()
    )
    responses = local_indices, ranks[codes], train_counts[codes], other_counts[codes]
    return router.send(
        get_address(messages),
        block_ids,
        *responses,
        figures=[np.count_nonzero(train_counts)],
    )


def build_word_blocks(
    texts_df: DataFrame, store: Materializer, limits: TaskLimits
) -> WordBlocks:
    """Encode rows of ``doc_id``, ``text`` and ``trains`` as word blocks.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with ``END``.
    """
    blocks_df = texts_df.mapInArrow(
        lambda batches: _tokenize_blocks(batches, limits.block_bytes), _BLOCK_SCHEMA
    )
    blocks_df = store(blocks_df.withColumn("address", monotonically_increasing_id()))
    totals_df = blocks_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)", "coalesce(sum(train_tokens), 0)"
    )
    n_blocks, n_tokens, train_tokens = totals_df.first()
    n_shards = max(MIN_SHARDS, -(-n_tokens // limits.shard_tokens))
    router = MessageRouter(max(n_blocks, n_shards), limits.fan_out)

    words_df = blocks_df.select("address", "words")
    requests_df = router.deliver(
        words_df.mapInArrow(
            lambda batches: _route_words_to_shards(batches, router, n_shards),
            MESSAGE_SCHEMA,
        )
    )
    responses_df = store(
        requests_df.groupBy("address").applyInArrow(
            lambda group: _assign_word_ids(group, router), MESSAGE_SCHEMA
        )
    )
    (train_words,) = sum_metrics(responses_df, 1)
    blocks_df = blocks_df.select("address", "doc_id", "trains", "tokens")
    return WordBlocks(
        blocks_df,
        router.deliver(responses_df),
        router,
        n_shards,
        train_tokens,
        int(train_words),
    )
