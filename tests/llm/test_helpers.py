import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sunledger.llm import arrays
from sunledger.llm.packing import pack, unpack
from sunledger.llm.parcels import MessageRouter
from sunledger.llm.piece_cache import PieceCache
from sunledger.llm.texts import split_words

BIGINTS = st.lists(st.integers(-(2**63), 2**63 - 1))


@given(
    BIGINTS,
    st.lists(st.floats(width=32, allow_nan=False)),
    st.lists(st.binary()),
    st.lists(st.integers(0, 300)),
)
def test_pack_unpack_round_trip(bigints, floats, strings, small_ints):
    expected = [
        bigints,
        sorted(bigints),
        floats,
        strings,
        small_ints,
        sorted(small_ints),
    ]
    converters = (
        np.int64,
        np.int64,
        np.float32,
        lambda values: pa.array(values, pa.binary()),
        np.int32,
        np.int32,
    )
    packed = pack(*(convert(values) for convert, values in zip(converters, expected)))
    assert [array.tolist() for array in unpack(packed)] == expected


def test_fan_out_bounds_message_count():
    messages = MessageRouter(10**6, fan_out=100).send(
        7, np.arange(10**6), np.zeros(10**6, bool)
    )
    assert len(messages) <= 101


@given(st.lists(st.text("ab é\t\n\v\f\r\x1c\u00a0"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    vocabulary, codes, offsets = split_words(pa.array(["sliced away", *texts])[1:])
    actual = [
        vocabulary.take(text_codes).to_pylist()
        for text_codes in np.split(codes, offsets[1:-1])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@given(st.lists(st.integers(0, 20)))
def test_slices_cover_all_rows_and_respect_weight_limit(weights):
    batches = [
        weights[row_slice]
        for row_slice in arrays.slice_by_weight(np.array(weights, np.int64), 10)
    ]
    assert sum(batches, []) == weights
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)


def test_cache_overflow_does_not_change_token_ids():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return pa.array(
            [list(piece.encode()) for piece in pieces], pa.list_(pa.int32())
        )

    cache = PieceCache(encode, max_bytes=200)
    for i in range(50):
        ids, offsets = cache.encode(
            split_words(pa.array([f"common rare{i}", "", "common"]))
        )
        assert bytes(ids.tolist()) == f"commonrare{i}common".encode()
        assert offsets.tolist() == [0, len(ids) - 6, len(ids) - 6, len(ids)]
    assert cache_misses.count("common") == 1
