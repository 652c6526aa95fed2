"""MinHash document fingerprints (Broder, 1997) and near-duplicate detection.

A signature holds the minimum of each of many universal hash permutations over a text's word shingles. The fraction
of matching positions in two signatures estimates the Jaccard similarity of their shingle sets. Texts that match on
an entire LSH band are candidates, and are linked only after their exact similarity is verified.

Candidate pairs are never materialized. The text with the lowest hash in a bucket is its leader. Texts that share a
leader are compared within a task, which returns a spanning forest. Oversized groups are split into tiles that each
include the leader, so near-identical texts take linear work. Groups that remain disconnected are re-bucketed by
their rarest shingles (prefix filtering), which loses no similar pair. Within the new groups, texts not yet
connected to their leader are compared against every tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from sunledger.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
)
from sunledger.llm.prefix_filter import compute_prefix_buckets
from sunledger.llm.rows import row_key
from sunledger.llm.texts import hash_words, map_text_batches, split_words, sanitize_text
from sunledger.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from sunledger.operators.lookup import skew_safe_join, fits_broadcast, with_group_totals
from sunledger.workspace import Materializer, stored, temporary_tables

MIN_SIMILARITY = 0.8

# Target number of texts per tile. Tiles hold fewer when texts are longer than _USUAL_BYTES.
TILE_SIZE = 512
_USUAL_BYTES = 4096

_VALUE_BYTES = 4
_SHINGLES_AT_ONCE = 2**15
_COLUMNS_AT_ONCE = 2**12


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme. With the defaults, about 1 in 20,000 pairs with similarity 0.8 shares no band.

    Words are split on ASCII whitespace and lowercased. A text shorter than a shingle is padded to a single
    shingle, so null texts and all texts without words compare equal.
    """

    shingle_words: int = 5
    n_bands: int = 25
    band_rows: int = 5
    seed: int = 0

    @property
    def n_permutations(self) -> int:
        return self.n_bands * self.band_rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and each text's offset into them."""
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(
            pc.utf8_lower(words.vocabulary)
        )[words.codes]
        hashes = np.zeros(len(padded) - self.shingle_words + 1, np.uint64)
        for i in range(self.shingle_words):
            hashes *= HASH_MULTIPLIER
            hashes += padded[i : i + len(hashes)]
        n_shingles = np.diff(padded_offsets) - self.shingle_words + 1
        return mix64(
            hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)

    def shingle_sets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes and the unique (shingle index, text index) pairs, sorted by shingle."""
        hashes, offsets = self.shingles(texts)
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        pairs = np.sort(shingle_ids * len(texts) + offsets_to_row_indices(offsets))
        return unique_hashes, *np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        # For odd a, a * x + b permutes the 64-bit integers, and its high 32 bits are a universal hash.
        factors, addends = np.random.PCG64(self.seed).random_raw(
            (2, self.n_permutations)
        )
        hashes, offsets = self.shingles(texts)
        rows = offsets_to_row_indices(offsets)
        min_hashes = np.full(
            (self.n_permutations, len(texts)), np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
            chunk = hashes[start : start + _SHINGLES_AT_ONCE]
            chunk_rows = rows[start : start + _SHINGLES_AT_ONCE]
            row_starts = np.flatnonzero(np.diff(chunk_rows, prepend=-1))
            permuted = np.empty_like(chunk)
            for factor, addend, running_min in zip(
                factors | np.uint64(1),
                addends,
                min_hashes[:, chunk_rows[0] : chunk_rows[-1] + 1],
            ):
                np.add(np.multiply(chunk, factor, out=permuted), addend, out=permuted)
                np.minimum(
                    running_min,
                    np.minimum.reduceat(permuted, row_starts),
                    out=running_min,
                )
        # Minima have few high bits set, so mix them before truncating.
        values = mix64(min_hashes.T.ravel()).astype(f">u{_VALUE_BYTES}")
        return to_binary_array(values, np.arange(len(texts) + 1) * self.n_permutations)

    def signature(self, text: Column | str = "text") -> Column:
        """Return the signature of the full text, four bytes per permutation. Null is treated as empty."""
        return map_text_batches(self._sign, "binary", text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of positions at which two signatures match, from 0 to 1."""
        positions = sequence(
            lit(1), lit(self.n_permutations * _VALUE_BYTES), lit(_VALUE_BYTES)
        )
        width = lit(_VALUE_BYTES)
        matches = F.filter(
            positions,
            lambda pos: substring(left, pos, width) == substring(right, pos, width),
        )
        return size(matches) / self.n_permutations

    def bands(self, signature: Column | str) -> Column:
        """Return an array with one hash per band of the signature."""
        width = self.band_rows * _VALUE_BYTES
        starts = range(1, self.n_bands * width, width)
        return array(
            *(
                xxhash64(lit(start), substring(signature, start, width))
                for start in starts
            )
        )


def _find_similar_pairs(
    shingle: np.ndarray, text: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of texts in a tile whose shingle sets have at least the given Jaccard similarity."""
    sizes = np.bincount(text)

    # Prune texts that share too few shingles with all other texts combined, as they cannot match any one of them.
    is_shared = np.bincount(shingle)[shingle] > 1
    is_candidate = np.bincount(text, is_shared) / sizes >= min_similarity
    mask = is_shared & is_candidate[text]
    row = (np.cumsum(is_candidate) - 1)[text[mask]]
    column = np.cumsum(np.diff(shingle[mask], prepend=-1) > 0) - 1
    candidates = np.flatnonzero(is_candidate)

    intersections = np.zeros((len(candidates), len(candidates)))
    n_columns = column.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(candidates), min(_COLUMNS_AT_ONCE, n_columns - start)), np.float32
        )
        incidence[row[chunk], column[chunk] - start] = 1
        intersections += incidence @ incidence.T
    is_similar = (
        intersections / (sizes[candidates, None] + sizes[candidates] - intersections)
        >= min_similarity
    )
    left, right = np.nonzero(np.triu(is_similar, 1))
    return candidates[left], candidates[right]


def _join_texts(keys: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    return texts.join(broadcast(keys) if fits_broadcast(keys) else keys, "key")


def _verified_links(
    seats: DataFrame, docs: DataFrame, scheme: MinHash, min_similarity: float
) -> DataFrame:
    """Return a spanning forest of the similar texts in each comparison group (``meeting``) assigned by ``seats``."""

    def verify_group(group: pa.Table) -> pa.Table:
        _, shingle_ids, text_ids = scheme.shingle_sets(group["text"].combine_chunks())
        left, right = _find_similar_pairs(shingle_ids, text_ids, min_similarity)
        nodes = group["node"].to_numpy()
        return pa.table(build_star_edges(nodes[left], nodes[right]))

    assigned_texts = _join_texts(
        seats.groupBy("key").agg(collect_set("meeting").alias("meetings")), docs
    )
    groups = assigned_texts.selectExpr(
        "explode(meetings) AS meeting", "key.text_hash AS node", "text"
    ).groupBy("meeting")
    return groups.applyInArrow(verify_group, EDGE_SCHEMA)


def _assign_bucket_leaders(
    bucketed: DataFrame, representatives: DataFrame, tile_size: int, store: Materializer
) -> DataFrame:
    """Return one row per text and bucket ``leader``, with that leader's ``n_tiles``. Singleton buckets are dropped."""
    members = bucketed.select("node", explode("buckets").alias("bucket"))
    with_leaders = with_group_totals(
        members, ["bucket"], "node", "n > 1", n=count("*"), leader=F.min("node")
    )
    candidates = store(
        with_leaders.select("leader", "node")
        .distinct()
        .join(representatives.select("node", "key", "weight"), "node")
    )
    return store(
        with_group_totals(
            candidates,
            ["leader"],
            "node",
            n_tiles=expr(f"ceil(sum(weight) / {tile_size})"),
        )
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return skew_safe_join(df, roots, "node", "left", spread_by="key").withColumn(
        "root", coalesce("root", "node")
    )


def _assign_first_pass_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each text to one tile and replicate the leader to every tile."""
    tiles = expr(
        "explode(IF(node = leader, sequence(0, n_tiles - 1), array(pmod(node, n_tiles)))) AS tile"
    )
    return candidates.select("key", "leader", tiles).selectExpr(
        "key", "xxhash64(leader, tile) AS meeting"
    )


def _partition_unmerged_groups(
    candidates: DataFrame, roots: DataFrame, tile_size: int
) -> DataFrame:
    """Keep groups with texts outside the leader's component (``home``) and add their partition count, ``n_parties``."""
    leader_root = expr("max(IF(node = leader, root, NULL))")
    with_leader_root = with_group_totals(
        _with_roots(candidates, roots), ["leader"], "node", home=leader_root
    )
    n_partitions = expr(f"ceil(sum(IF(root = home, 0, weight)) / {tile_size})")
    return with_group_totals(
        with_leader_root, ["leader"], "node", "n_parties > 0", n_parties=n_partitions
    )


def _assign_second_pass_tiles(partitioned: DataFrame) -> DataFrame:
    """Pair each partition of texts not yet connected to their leader with every tile of the group."""
    tile_groups = "transform(sequence(0, n_parties - 1), party -> xxhash64(leader, party, pmod(node, n_tiles)))"
    probe_groups = "transform(sequence(0, n_tiles - 1), tile -> xxhash64(leader, pmod(node, n_parties), tile))"
    return partitioned.selectExpr(
        "key",
        f"explode({tile_groups} || IF(root = home, array(), {probe_groups})) AS meeting",
    )


def near_duplicate_classes(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    min_similarity: float = MIN_SIMILARITY,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its connected component of near duplicates.

    Texts are linked if their signatures share a band and their Jaccard similarity is at least ``min_similarity``.
    Identical texts, including null and empty ones, always share a class. ``class_id`` is null if all its ids are null.
    """
    weight = expr(f"greatest(1, octet_length(text) / {_USUAL_BYTES}) AS weight")
    signatures = docs.select(row_key(), weight, scheme.signature().alias("signature"))
    with temporary_tables(docs.sparkSession) as store:
        banded = store(
            signatures.select(
                "key", "weight", scheme.bands("signature").alias("buckets")
            )
        )
        banded = banded.withColumn("node", col("key.text_hash"))
        representatives = store(
            banded.groupBy("node").agg(
                *(F.min(name).alias(name) for name in ("key", "weight", "buckets"))
            )
        )

        def compute_edges(seats: DataFrame) -> DataFrame:
            return store(_verified_links(seats, docs, scheme, min_similarity))

        candidates = _assign_bucket_leaders(
            representatives, representatives, tile_size, store
        )
        roots = connected_components(
            compute_edges(_assign_first_pass_tiles(candidates))
        )
        unmerged = store(
            _partition_unmerged_groups(
                candidates.filter("n_tiles > 1"), roots, tile_size
            )
            .select("key", "node")
            .distinct()
        )
        if not unmerged.isEmpty():
            texts = _join_texts(unmerged, docs).hint("rebalance")
            prefix_buckets = store(
                compute_prefix_buckets(
                    texts, scheme.shingle_sets, min_similarity, store
                )
            )
            partitioned = store(
                _partition_unmerged_groups(
                    _assign_bucket_leaders(
                        prefix_buckets, representatives, tile_size, store
                    ),
                    roots,
                    tile_size,
                )
            )
            roots = connected_components(
                roots.union(compute_edges(_assign_second_pass_tiles(partitioned)))
            )
        members = _with_roots(banded.select("key", "node"), roots)
        classes = with_group_totals(
            members, ["root"], "key", class_id=F.min("key.doc_id")
        )
        return stored(classes.select("key.doc_id", "class_id"))
