import itertools
import random
import re

import pytest

from sunledger.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from sunledger.operators import lookup
from tests.builders import make_df
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    replace_words,
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)


def benchmark(spark, items):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


def brute_force_contamination(docs, items):
    def tokenize(text):
        return [
            word
            for word in (re.sub(r"[\W_]", "", word) for word in text.lower().split())
            if word
        ]

    for (doc_id, text), (item_id, item) in itertools.product(docs, items):
        doc_words, item_words = tokenize(text), tokenize(item)
        width = min(13, len(item_words))
        windows = [
            (
                doc_start,
                sum(
                    a != b
                    for a, b in zip(
                        doc_words[doc_start : doc_start + width],
                        item_words[item_start:],
                    )
                ),
            )
            for doc_start in range(len(doc_words) - width + 1)
            for item_start in range(len(item_words) - width + 1)
        ]
        if width >= 8 and (
            matches := [
                window for window in windows if window[1] <= (3 if width == 13 else 0)
            ]
        ):
            yield doc_id, item_id, matches[0][0], matches[-1][0] + width, min(
                distance for _, distance in matches
            )


@pytest.mark.parametrize(("broadcast_bytes", "filter_bits"), [(2**26, 2**28), (0, 64)])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, as_on_a_cluster, monkeypatch, broadcast_bytes, filter_bits
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def random_text(word_limit):
        return " ".join(
            rng.choices(
                ["Ab", "ab,", "cd", "(éf)", "ÉF", "--"], k=rng.randrange(word_limit)
            )
        )

    docs = [(n, random_text(70)) for n in range(60)]
    items = [(n, random_text(28)) for n in range(25)]
    expected = sort_nulls_first(brute_force_contamination(docs, items))
    assert 50 < len(expected) < 1000
    assert (
        rows(
            find_overlaps(
                documents(spark, docs),
                benchmark(spark, items),
                max_filter_bits=filter_bits,
            )
        )
        == expected
    )


def test_flags_any_three_substitutions_but_not_four(spark):
    item = make_text(1, 13)
    edits = [
        *itertools.combinations(range(13), 3),
        *itertools.combinations(range(13), 4),
    ]
    docs = documents(
        spark,
        [
            (n, f"before {replace_words(item, *positions)} after")
            for n, positions in enumerate(edits)
        ],
    )
    flags = rows(
        flag_contaminated(docs, benchmark(spark, [(1, item)])), "doc_id", "contaminated"
    )
    assert flags == [(n, len(positions) == 3) for n, positions in enumerate(edits)]


def test_finds_overlaps_with_unicode_whitespace_and_in_unspaced_text(spark):
    item = words(1, 15)
    unspaced = "".join(chr(0x4E00 + 7 * n) for n in range(60))
    texts = [space.join(["before", *item]) for space in "\u00a0\u2009\u3000\u2028\x85"]
    texts += [f"前{unspaced[:9]}，别{unspaced[10:20]}后", unspaced[20:]]
    items = benchmark(spark, enumerate([" ".join(item), unspaced[:20]]))
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), items)
    assert rows(overlaps_df) == [
        *((n, 0, 1, 16, 0) for n in range(5)),
        (5, 1, 1, 21, 1),
    ]


def test_overlap_never_spans_two_documents(spark):
    item = words(1, 14)
    docs = documents(
        spark, [(1, " ".join(item[:7])), (2, " ".join(item[7:]))], partitions=1
    )
    assert find_overlaps(docs, benchmark(spark, [(1, " ".join(item))])).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(masks=("111111",))


def test_handles_edge_case_rows_in_both_tables(spark):
    edge_cases = make_edge_case_rows()
    suffix = " ".join(edge_cases[-1][1].split()[-13:])
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (None, make_text(7, 20)),
            (4, suffix),
            (4, suffix),
        ],
    )
    leaked = {make_text(7, 60), edge_cases[-1][1]}
    flags_df = flag_contaminated(documents(spark, edge_cases), items)
    assert rows(flags_df, "doc_id", "n_items") == sort_nulls_first(
        (n, int(text in leaked)) for n, text in edge_cases
    )
    clean_df = drop_contaminated(documents(spark, edge_cases), items)
    assert rows(clean_df, "doc_id", "text") == sort_nulls_first(
        row for row in edge_cases if row[1] not in leaked
    )
    assert_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    records = [(1, make_text(1, 30))]
    assert rows(flag_contaminated(documents(spark, records), benchmark(spark, []))) == [
        (1, False, 0, None)
    ]
    assert flag_contaminated(documents(spark, []), benchmark(spark, records)).isEmpty()
