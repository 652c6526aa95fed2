import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import repeats
from sunledger.llm.difference_cover import COVER, PERIOD, sort_suffixes
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
)


def brute_force_repeats(docs, length=200):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"a" * 37, b"ab" * 21, b"\xff", b"\x00" * 9]), max_size=60
    ),
    st.integers(64, 230),
)
def test_suffix_order_and_equivalence_classes_match_naive_sort(parts, depth):
    data = b"".join(parts) + b"a" * depth
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    prefixes = [data[i : i + depth] for i in result.positions]
    assert sorted(result.positions) == list(
        range(len(prefixes))
    ) and prefixes == sorted(prefixes)
    assert result.opens_class.tolist() == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, 2**21), (200, 3000), (67, 1500)]
)
def test_spans_match_brute_force_including_salted_anchors(
    spark, as_on_a_cluster, length, bucket_bytes
):
    rng = random.Random(length)
    passage = make_text(0, 90)

    def random_fragment():
        excerpt = passage[rng.randrange(200) : -rng.randrange(1, 300)]
        return rng.choice(
            [excerpt, make_text(rng.randrange(10**6), 20), "xy" * rng.randrange(130)]
        )

    docs = [
        (n, "".join(random_fragment() for _ in range(rng.randrange(5))))
        for n in range(120)
    ]
    assert rows(
        repeats.find_repeats(documents(spark, docs), length, bucket_bytes)
    ) == list(brute_force_repeats(docs, length))


def test_handles_length_threshold_self_overlap_and_document_boundaries(spark):
    text = "".join(f"{n:04}" for n in range(250))
    docs = [
        (1, f"<{text[:200]}>"),
        (2, f"({text[:200]})"),
        (3, f"<{text[200:399]}>"),
        (4, f"({text[200:399]})"),
        (5, "z" * 201),
        (6, "y" * 200),
        (7, text[600:750]),
        (8, text[750:900]),
        (9, text[600:900]),
    ]
    actual = rows(
        repeats.find_repeats(documents(spark, docs, partitions=1)), "doc_id", "spans"
    )
    assert {doc_id: spans for doc_id, spans in actual if spans} == {
        1: [(1, 201)],
        2: [(1, 201)],
        5: [(0, 201)],
    }


def test_skewed_anchor_is_salted_into_bounded_buckets(spark):
    runs = spark.range(3000).selectExpr(
        "id AS key", "7L AS anchor", "0 AS start", "300 AS size", "false AS periodic"
    )
    buckets = rows(
        repeats._select_candidate_runs(runs, 30_000).groupBy("lot").sum("size")
    )
    assert len(buckets) == 30 and max(size for _, size in buckets) < 45_000


def test_handles_edge_case_rows(spark):
    edge_cases = make_edge_case_rows(long_words=40_000)
    edge_cases.append((8, edge_cases[-1][1][-300:]))
    assert rows(repeats.find_repeats(documents(spark, edge_cases))) == sort_nulls_first(
        brute_force_repeats(edge_cases)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = make_text(1, 50)
    docs = [
        (1, f"aé{shared}éb"),
        (2, f"cĩ{shared}èd"),
        (3, f" {shared}\n"),
        (4, None),
        (5, " "),
        (None, "own"),
    ]
    deduped_df = repeats.remove_repeats(documents(spark, docs))
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "own"),
        (1, "ab"),
        (2, "cd"),
        (4, None),
        (5, " "),
    ]
    assert_columns_preserved(deduped_df)


def test_handles_empty_table_and_rejects_length_below_minimum(spark):
    assert repeats.find_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 64"):
        repeats.find_repeats(documents(spark, []), 63)
