import itertools
import random

import pytest
import xxhash

from sunledger.llm import simhash
from sunledger.operators import lookup
from sunledger.workspace import stored
from tests.builders import make_df
from tests.compare import sort_nulls_first, plan, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    replace_words,
    documents,
    find_connected_components,
    make_edge_case_rows,
    make_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(b" ".join(shingle), 42), "064b")
        for shingle in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int.from_bytes(int(bits or "0", 2).to_bytes(8), signed=True)


def find_cluster_roots(fingerprints, max_distance=3):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_clusters(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    roots = find_cluster_roots(fingerprints)
    for (doc_id, _), fp in zip(docs, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fp in zip(docs, fingerprints)
            if other_id is not None and roots[other_fp] == roots[fp]
        ]
        yield doc_id, fp, min(ids, default=None)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(3, 1024), (3, 3), (1, 2), (4, 5)]
)
def test_links_match_brute_force(spark, as_on_a_cluster, max_distance, tile_size):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        bits = rng.sample(
            rng.choice([range(64), range(54, 64), range(28, 36)]), rng.randrange(6)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = [value - 2**63 for value in fingerprints]
    links_df = simhash.link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), max_distance, tile_size
    )
    assert dict(rows(links_df)) == {
        node: root
        for node, root in find_cluster_roots(fingerprints, max_distance).items()
        if node != root
    }


def test_skewed_segment_is_not_expanded_into_pairs(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "xxhash64(id) & 4294967295 AS fingerprint"
    )
    assert (
        simhash._build_tile_pairs(
            simhash._build_segment_tiles(skewed_df, 3, 1024)
        ).count()
        < 300
    )


def test_tiles_and_variants_are_not_broadcast_regardless_of_file_size(spark):
    tiles = stored(
        simhash._build_segment_tiles(
            spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"), 3, 1024
        )
    )
    assert "Broadcast" not in plan(
        simhash._generate_candidate_pairs(tiles, 3, 1024, stored)
    )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_splitting_skewed_buckets_preserves_all_near_duplicate_pairs(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "CROWD_TILES", 2)
    rng = random.Random(max_distance)
    # Two skewed low segments at Hamming distance 1, plus two sparse ones that set or clear one bit of the first.
    sizes = {0b0110: 300, 0b0111: 300, 0b1110: 12, 0b0010: 12}
    fingerprints = {
        (rng.getrandbits(14) << 50 | low) - 2**63
        for low, size in sizes.items()
        for _ in range(size)
    }

    def filter_near_duplicates(pairs):
        return {
            frozenset((a, b))
            for a, b in pairs
            if 0 < ((a ^ b) % 2**64).bit_count() <= max_distance
        }

    tiles = stored(
        simhash._build_segment_tiles(
            make_df(spark, "fingerprint bigint", zip(fingerprints)), max_distance, 8
        )
    )
    candidates = simhash._generate_candidate_pairs(
        tiles, max_distance, 8, stored
    ).collect()
    actual = filter_near_duplicates(
        pair for left, right in candidates for pair in itertools.product(left, right)
    )
    assert actual == filter_near_duplicates(itertools.combinations(fingerprints, 2))


def test_candidate_pairs_per_tile_are_bounded_under_skew(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "xxhash64(id) & 4294967295 AS fingerprint"
    )
    tiles = stored(simhash._build_segment_tiles(skewed_df, 3, 16).filter("low = 32"))
    assert tiles.count() > 2000
    assert (
        simhash._generate_candidate_pairs(tiles, 3, 16, stored).count()
        < 30 * tiles.count()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_groups_edge_case_rows_and_near_duplicates(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    docs = make_edge_case_rows(long_words=70_000) + [
        (100 - n, replace_words(make_text(1, 600), 10 * n)) for n in range(30)
    ]
    expected = sort_nulls_first(brute_force_clusters(docs))
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group for _, _, group in expected}) + 5
    )
    assert rows(simhash.near_duplicate_groups(documents(spark, docs))) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    edge_cases = make_edge_case_rows(long_words=100)
    deduped_df = simhash.drop_near_duplicates(documents(spark, edge_cases))
    dropped_rows = {(2, ""), edge_cases[2], (None, None), (None, make_text(7, 60))}
    assert rows(deduped_df, "doc_id", "text") == sort_nulls_first(
        set(edge_cases) - dropped_rows
    )
    assert_columns_preserved(deduped_df)


def test_handles_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
