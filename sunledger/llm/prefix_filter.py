"""Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) to split large candidate groups without losing matches.

If the elements of all sets are sorted by ascending frequency, two sets that meet a Jaccard threshold must share an
element in their prefixes. Texts that overlap only in a frequent passage share none, and are never compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from sunledger.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from sunledger.llm.packing import pack, unpack
from sunledger.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    cogroup_with_messages,
    unpack_messages,
    unpack_responses,
)
from sunledger.llm.texts import text_slices
from sunledger.workspace import Materializer

# Maps texts to their distinct element hashes and their set memberships as (element index, text index) pairs.
SetExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def compute_prefix_buckets(
    texts: DataFrame,
    extract_sets: SetExtractor,
    min_similarity: float,
    store: Materializer,
) -> DataFrame:
    """Return the prefix ``buckets`` of each ``node``'s ``text``. Any two similar input texts share at least one."""

    def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch(
                {"sets": [pack(batch["node"].to_numpy(), *extract_sets(batch["text"]))]}
            )

    blocks = store(
        texts.mapInArrow(pack_sets, "sets binary").withColumn(
            "address", monotonically_increasing_id()
        )
    )
    router = MessageRouter(max(1, blocks.count()))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            _, hashes, element_ids, _ = unpack(block["sets"])
            destinations = hashes % router.n_addresses
            yield from router.send(
                block["address"], destinations, hashes, np.bincount(element_ids)
            ).to_batches()

    def sum_counts(messages: pa.Table) -> pa.Table:
        senders, hashes, counts = unpack_messages(messages)
        _, element_ids = np.unique(hashes, return_inverse=True)
        return router.send(
            get_address(messages),
            senders,
            np.bincount(element_ids, counts).astype(np.int64)[element_ids],
        )

    def select_prefixes(block: pa.Table, responses: pa.Table) -> pa.Table:
        nodes, hashes, element_ids, text_ids = unpack(block["sets"][0].as_py())
        (counts,) = unpack_responses(responses, hashes % router.n_addresses)
        order = np.lexsort((hashes[element_ids], counts[element_ids], text_ids))
        element_ids, text_ids, sizes = (
            element_ids[order],
            text_ids[order],
            np.bincount(text_ids),
        )
        max_unmatched = sizes - np.ceil(min_similarity * sizes - 1e-9)
        mask = (concat_ranges(0, sizes) <= max_unmatched[text_ids]) & (
            counts[element_ids] > 1
        )
        offsets = lengths_to_offsets(np.bincount(text_ids[mask], minlength=len(nodes)))
        return pa.table(
            {
                "node": nodes,
                "buckets": to_list_array(hashes[element_ids[mask]], offsets),
            }
        )

    counts_by_address = router.deliver(
        blocks.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA)
    ).groupBy("address")
    totals = router.deliver(counts_by_address.applyInArrow(sum_counts, MESSAGE_SCHEMA))
    return cogroup_with_messages(
        blocks, totals, select_prefixes, "node bigint, buckets array<bigint>"
    )
