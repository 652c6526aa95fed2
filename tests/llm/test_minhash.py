import itertools
import random

import pytest

from sunledger.llm import minhash
from sunledger.llm.minhash import MinHash, near_duplicate_classes
from sunledger.operators import lookup
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import (
    replace_words,
    documents,
    find_connected_components,
    make_edge_case_rows,
    make_text,
)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def test_signature_agreement_estimates_jaccard_similarity(spark):
    base, hasher = make_text(1, 400), MinHash()
    others = [replace_words(base, *range(0, 10 * n, 10)) for n in range(41)] + [
        make_text(2, 400)
    ]
    pairs_df = make_df(
        spark,
        "n int, a string, b string",
        [(n, base.title(), other) for n, other in enumerate(others)],
    )
    signatures_df = pairs_df.select(
        "n", hasher.signature("a").alias("a"), hasher.signature("b").alias("b")
    )
    estimates = [
        similarity
        for _, similarity in rows(
            signatures_df.select("n", hasher.similarity("a", "b"))
        )
    ]
    errors = [
        abs(estimate - jaccard_similarity(shingles(base), shingles(other)))
        for estimate, other in zip(estimates, others)
    ]
    assert (estimates[0], estimates[-1]) == (1, 0) and max(errors) < 0.15


@pytest.mark.parametrize(("tile_size", "broadcast_bytes"), [(512, 2**26), (6, 0)])
def test_classes_match_brute_force_including_tiled_buckets(
    spark, as_on_a_cluster, monkeypatch, tile_size, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(0)
    texts = [make_text(n, 120) for n in range(3)]
    for n in range(150):
        texts.append(
            replace_words(
                rng.choice(texts), *rng.sample(range(120), rng.randrange(5)), to=f"w{n}"
            )
        )
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if jaccard_similarity(sets[a], sets[b]) >= 0.8
    ]
    expected = find_connected_components(range(len(sets)), edges)
    assert 20 < len(set(expected.values())) < 100
    classes_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), tile_size=tile_size
    )
    assert dict(rows(classes_df, "doc_id", "class_id")) == expected


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, make_text(1, 104)),
        (2, make_text(1, 84)),
        (3, make_text(2, 104)),
        (4, make_text(2, 83)),
    ]
    classes_df = near_duplicate_classes(documents(spark, docs))
    assert rows(classes_df, "doc_id", "class_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


@pytest.mark.parametrize(
    ("own_words", "n_classes", "seats_each"), [(1, 1, 4), (100, 600, 26)]
)
def test_verification_cost_is_linear_for_near_duplicates_and_shared_passages(
    spark, monkeypatch, own_words, n_classes, seats_each
):
    candidate_counts = []
    verify = minhash._verified_links

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(minhash, "_verified_links", count_and_verify)
    docs = [
        (n, f"{make_text(1, 300)} {make_text(n, own_words)}") for n in range(2, 602)
    ]
    classes_df = near_duplicate_classes(documents(spark, docs), tile_size=10)
    assert classes_df.select("class_id").distinct().count() == n_classes
    assert candidate_counts[0] < seats_each * len(docs) and not any(
        candidate_counts[1:]
    )


def test_handles_edge_case_rows(spark):
    edge_cases = make_edge_case_rows()
    longest = edge_cases[-1][1]
    classes_df = near_duplicate_classes(
        documents(
            spark, [*edge_cases, (8, longest[: len(longest) // 2]), (9, longest[500:])]
        )
    )
    min_id, max_id = -(2**63), 2**63 - 1
    assert rows(classes_df, "doc_id", "class_id") == [
        (None, None),
        (None, 1),
        (None, 7),
        (min_id, min_id),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 9),
        (max_id, 9),
    ]
    signatures = dict(
        rows(documents(spark, edge_cases).select("text", MinHash().signature()))
    )
    assert signatures[None] == signatures[""] == signatures[edge_cases[2][1]]
    assert len(set(signatures.values())) == len(signatures) - 2


def test_handles_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
