import pickle
import shutil

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sunledger.llm.tables import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from sunledger.llm.token_files import read_manifest, read_token_files, write_token_files
from sunledger.llm.token_shards import TokenSequences, TokenShard
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows, make_text

WORDS = tokenizer_file(WORD_VOCABULARY)
BYTES = tokenizer_file(BYTE_VOCABULARY)


@pytest.mark.parametrize(
    ("vocabulary", "word_by_word", "end_id"), [(WORDS, True, 2), (BYTES, False, 70_000)]
)
def test_round_trip_matches_reference_tokenizer_on_edge_case_rows(
    spark, as_on_a_cluster, tmp_path, vocabulary, word_by_word, end_id
):
    edge_case_text = "ΟΔΟΣ İ a \u0301b x<|startoftext|>y <|EndOfText|> don 't\u2003\x85\x1c 'S ﬁ \u00a0"
    docs = [
        *make_edge_case_rows(long_words=60_000),
        (8, edge_case_text),
        *((n, make_text(n, n % 50)) for n in range(300, 10, -1)),
    ]
    path = str(tmp_path / "my tokens")
    tokenizer = Tokenizer.from_file(vocabulary)
    write_token_files(
        documents(spark, docs), path, vocabulary, end_id, 16, word_by_word
    )

    actual = rows(
        read_token_files(spark, path), "start", "doc_id", "n_tokens", "token_ids"
    )
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for n, text in docs
    ]
    assert sort_nulls_first(
        (n, np.frombuffer(ids, "<u4").tolist()) for _, n, _, ids in actual
    ) == sort_nulls_first(expected)
    starts, doc_ids, lengths, _ = zip(*actual)
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_nulls_first(expected)]
    assert list(starts) == (np.cumsum(lengths) - lengths).tolist()
    assert read_manifest(spark, path).count() > 1


def test_sequences_are_fixed_length_masked_and_zero_copy(spark, tmp_path):
    path = tmp_path / "tokens"
    text = make_text(1, 2000)
    write_token_files(
        documents(spark, [(1, text)]), str(path), WORDS, 2, sequence_length=7
    )
    expected = [*Tokenizer.from_file(WORDS).encode(text).ids, 2]
    (entry,) = read_manifest(spark, str(path)).collect()
    shard = TokenShard(str(path / entry.name))
    assert (entry.n_tokens, entry.n_sequences) == (len(expected), len(shard))

    allocated = pa.total_allocated_bytes()
    sequences = [shard[i] for i in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(7, 7)}
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == expected

    # After the 8-byte header, the file is a standard Arrow IPC stream.
    stream = pa.ipc.open_stream((path / f"{entry.name}.arrow").read_bytes()[8:])
    assert stream.schema.types == [pa.list_(pa.uint16(), 7), pa.list_(pa.bool_(), 7)]
    assert stream.read_all().num_rows == len(shard)


def test_loader_indexes_sequences_across_shards(spark, as_on_a_cluster, tmp_path):
    path = tmp_path / "my tokens"
    texts = [make_text(n, 90) for n in range(40)]
    tokenizer = Tokenizer.from_file(WORDS)
    write_token_files(
        documents(spark, enumerate(texts)), str(path), WORDS, 2, sequence_length=7
    )
    assert read_manifest(spark, str(path)).filter("n_sequences > 256").count() > 1
    expected = [
        token
        for text in texts
        for token in (*tokenizer.encode(text, add_special_tokens=False).ids, 2)
    ]
    for path_or_uri in (str(path), path.as_uri()):
        sequences = pickle.loads(pickle.dumps(TokenSequences(path_or_uri)))
        assert [
            token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
        ] == expected
        assert sequences[-1] == sequences[len(sequences) - 1]


def test_ignores_orphan_files_from_failed_attempts(spark, tmp_path):
    path = tmp_path / "tokens"
    write_token_files(documents(spark, [(1, "a")]), str(path), WORDS, 2)
    for file in list(path.glob("*.arrow")):
        shutil.copy(file, file.with_name(file.name.replace("shard-", "shard-0")))
    assert rows(read_token_files(spark, str(path)), "doc_id", "start", "n_tokens") == [
        (1, 0, 2)
    ]


def test_handles_empty_table_and_rejects_existing_path_and_incompatible_tokenizer(
    spark, tmp_path
):
    path = str(tmp_path / "tokens")
    empty_df = documents(spark, [])
    write_token_files(empty_df, path, WORDS, 2)
    assert read_token_files(spark, path).isEmpty() and not TokenSequences(path)
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, path, WORDS, 2)
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            empty_df, str(tmp_path / "other"), BYTES, 2, word_by_word=True
        )
