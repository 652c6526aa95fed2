import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunledger.llm import bpe
from sunledger.llm.tables import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from sunledger.llm.transducers import MergeList, StreamDecoder, StreamEncoder
from tests.builders import make_df
from tests.compare import sort_nulls_first, plan, rows
from tests.llm.corpus import documents, make_edge_case_rows

VOCABULARY = tokenizer_file(BYTE_VOCABULARY)
LIBRARY = Tokenizer.from_file(VOCABULARY)
CODEC = bpe.load_codec(VOCABULARY)
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "the",
        "12",
        "<|endoftext|>",
        "<",
    ]
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def library_ids(text):
    return pack_token_ids(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=3
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert CODEC.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300) | st.just(2**32 - 1)))
def test_decode_matches_reference_tokenizer(ids):
    assert CODEC.decode(pa.array([pack_token_ids(ids)])).to_pylist() == [
        LIBRARY.decode(ids, skip_special_tokens=False)
    ]


@given(
    st.lists(
        st.sampled_from(
            [b"\xf0", b"\x9f", b"\x98\x80", b"\xc3", b"\xed\xa0", b"\xff", b"a", b""]
        )
    )
)
def test_stream_decoder_is_independent_of_chunk_boundaries(chunks):
    decoder, text = StreamDecoder(), ""
    for chunk in chunks:
        text += decoder.feed(chunk)
        assert len(decoder.pending) <= 3
    assert text + decoder.flush() == b"".join(chunks).decode("utf-8", "replace")


@pytest.mark.parametrize("letters", ["a", "-", "=-", "01", "etaoinshr", "ÃÂ"])
def test_encodes_long_word_in_constant_memory(letters):
    word = "".join(random.Random(0).choices(letters, k=9001))
    encoder = StreamEncoder(CODEC.merges)
    ids = []
    for chunk in itertools.batched(word.encode(), 50):
        ids += encoder.feed(bytes(chunk))
        assert len(encoder.held) < 2 * CODEC.merges.lookahead
    assert pack_token_ids(ids + encoder.flush()) == library_ids(word)


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = dict(
        zip([*(bytes([value]) for value in range(256)), *tokens[3:]], itertools.count())
    )
    merge_list = MergeList(vocabulary, merges)
    data = b"".join(rng.choices(tokens, k=400))
    encoder = StreamEncoder(merge_list)
    assert [*encoder.feed(data), *encoder.flush()] == merge_list.apply(data)


def test_lookahead_covers_entire_merge_chain():
    merges = [(bytes([value]), bytes([value + 1])) for value in reversed(range(20))]
    vocabulary = dict(
        zip(
            [*(bytes([value]) for value in range(256)), *map(b"".join, merges)],
            itertools.count(),
        )
    )
    merge_list = MergeList(vocabulary, merges)
    assert merge_list.lookahead == 21
    assert (
        merge_list.apply(bytes(range(20)))[0] != merge_list.apply(bytes(range(21)))[0]
    )


def test_encodes_and_decodes_edge_case_rows(spark):
    edge_case_rows = make_edge_case_rows(long_words=60_000)
    encoded_df = bpe.encode_documents(
        documents(spark, edge_case_rows), VOCABULARY, decode_again=True
    )
    expected = [
        (doc_id, library_ids(text or ""), text or "") for doc_id, text in edge_case_rows
    ]
    assert rows(encoded_df) == sort_nulls_first(
        (doc_id, ids, text, len(ids) // 4) for doc_id, ids, text in expected
    )
    token_ids_df = make_df(
        spark,
        "doc_id bigint, token_ids binary",
        [(0, None), *(row[:2] for row in expected)],
    )
    decoded_df = bpe.decode_documents(token_ids_df, VOCABULARY)
    assert rows(decoded_df) == sort_nulls_first(
        [(0, ""), *((doc_id, text) for doc_id, _, text in expected)]
    )
    assert "Exchange" not in plan(decoded_df)


def test_encode_handles_empty_input_and_rejects_non_byte_level_vocabulary(spark):
    assert bpe.encode_documents(documents(spark, []), VOCABULARY).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(documents(spark, []), tokenizer_file(WORD_VOCABULARY))
