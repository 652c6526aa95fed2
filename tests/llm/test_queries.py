"""Tests for the built-in corpus reports and the corpus pipeline, using the sample tables."""

import hashlib
import html
import json
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from sunledger.llm import queries
from sunledger.llm.tables import (
    SCHEMAS,
    WORD_VOCABULARY,
    read_corpus_table,
    tokenizer_file,
)
from sunledger.sources.filesystem import Location
from sunledger.sources.tables import table_path
from sunledger.workspace import stored
from tests.builders import make_arrow_table
from tests.compare import assert_same_table, rows
from tests.llm import test_bpe, test_repeats, test_simhash
from tests.llm.corpus import (
    assert_columns_preserved,
    replace_words,
    documents,
    make_edge_case_rows,
    make_text,
    words,
)


def read(data_dir, table, *columns):
    return sorted(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(small_data_dir):
    return read(small_data_dir, "documents", "doc_id", "text")


def test_flags_only_documents_that_quote_the_benchmark(spark, data_dir):
    def extract_10grams(text):
        tokens = re.sub(r"[^\w\s]", "", text.lower()).split()
        return {tuple(tokens[i : i + 10]) for i in range(len(tokens) - 9)}

    benchmark_ngrams = set().union(
        *(extract_10grams(text) for (text,) in read(data_dir, "benchmark", "text"))
    )
    texts = read(data_dir, "documents", "doc_id", "text")
    expected = [
        (n, not benchmark_ngrams.isdisjoint(extract_10grams(text))) for n, text in texts
    ]
    assert (
        rows(queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(flag for _, flag in expected)


def test_predicts_quality_on_held_out_fold(spark, data_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, row in scored.items()
    )
    labels = read(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [scored[n].predicted == label for n, label in labels if scored[n].held_out]
        )
        > 0.97
    )


def test_repeated_passages(spark, small_data_dir, docs):
    reference = test_repeats.brute_force_repeats(docs)
    expected = [
        (n, size, size - len(deduped), len(spans), sha256(deduped))
        for n, size, spans, deduped in reference
    ]
    assert rows(queries.repeated_passages(spark, small_data_dir)) == expected


def test_token_file_index(spark, small_data_dir, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    expected = []
    start = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(test_bpe.pack_token_ids(ids)))
        )
        start += len(ids)
    assert rows(queries.token_file_index(spark, small_data_dir)) == expected


def test_simhash_groups(spark, small_data_dir, docs):
    expected = [
        (n, f"{fingerprint % 2**64:016x}", group)
        for n, fingerprint, group in test_simhash.brute_force_clusters(docs)
    ]
    assert rows(queries.simhash_groups(spark, small_data_dir)) == expected


def test_language_model_scores(spark, data_dir):
    table = pq.read_table(table_path(data_dir, "documents"))
    held_out = [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", table)
        connection.register(
            "folds", pa.table({"doc_id": table["doc_id"], "held_out": held_out})
        )
        expected = connection.sql(queries.ADD_ONE_SCORES_SQL).to_arrow_table()
    scored_df = queries.language_model_scores(spark, data_dir)
    assert_same_table(scored_df.select(*expected.column_names).toArrow(), expected)
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_bpe_round_trip(spark, small_data_dir, docs):
    encoded = ((n, test_bpe.library_ids(text), text) for n, text in docs)
    expected = [
        (n, len(ids) // 4, sha256(ids), sha256(text.encode()))
        for n, ids, text in encoded
    ]
    assert rows(queries.bpe_round_trip(spark, small_data_dir)) == expected


def test_page_main_texts(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (n, extract_article(page))
        for n, page in read(data_dir, "pages", "page_id", "html")
    ]
    assert rows(queries.page_main_texts(spark, data_dir), "page_id", "text") == expected


def write_corpus(corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.get(name, [])),
            table_path(str(corpus_dir), name),
        )
    return str(corpus_dir)


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    passage, item = make_text(1, 60), make_text(2, 20)
    clean = {n: make_text(n, 150) for n in range(100, 160)}
    # Synthetic low-quality documents.
    low_quality = {
        n: " ".join(f"{word.upper()}$$$" for word in words(n, 150))
        for n in range(200, 220)
    }
    injected = {
        300: clean[100],
        301: clean[101].replace(" ", "\n", 3),
        302: f"{make_text(302, 90)}\n{passage}",
        303: f"{passage}\n{make_text(303, 90)}",
        304: f"{make_text(304, 130)} {replace_words(item, 4, 9, 15)}",
    }
    records = [
        (n, text, "xx", "made up", len(text))
        for n, text in (clean | low_quality | injected).items()
    ]
    labels = [(n, int(n in clean), 0) for n in (*range(100, 140), *range(200, 212))]
    corpus_dir = write_corpus(
        tmp_path, documents=records, labels=labels, benchmark=[(1, item)]
    )

    docs, dropped_ids = read_corpus_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stored(stage(spark, docs, corpus_dir))
        assert (
            docs.dtypes == input_df.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        dropped_ids.append(
            {n for (n,) in set(rows(input_df, "doc_id")) - set(rows(docs, "doc_id"))}
        )
    assert dropped_ids == [set(low_quality), {300, 301}, set(), {304}]

    expected_texts = clean | {
        302: f"{make_text(302, 90)}\n",
        303: f"\n{make_text(303, 90)}",
    }
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert rows(encoded_df, "doc_id", "token_ids") == [
        (n, test_bpe.library_ids(text)) for n, text in expected_texts.items()
    ]


def test_every_stage_handles_edge_case_rows_with_extra_columns(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows(long_words=30_000)).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    results = [
        stage(spark, docs, write_corpus(tmp_path))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [14, 9, 10, 14, 14]
    for result in results[:-1]:
        assert_columns_preserved(result.drop("n_chars"))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def stage(spark, docs, _):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stage) for name in "abc"])
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[(1, "a", "xx", "made up", 1)])
    )
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [file.exists() for file in input_files] == [True, False, False] and rows(
        result, "text"
    ) == [("a",)]


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    conditions = ["doc_id > 0", "raise_error('stopped') IS NULL", "doc_id > 1"]

    def stage(spark, docs, _):
        return docs.filter(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    corpus_dir = write_corpus(
        tmp_path, documents=[(n, "a", "xx", "made up", 1) for n in range(5)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([corpus_dir, str(tmp_path / "out")])
    corpus_pipeline.main([corpus_dir, str(tmp_path / "out")])
    assert json.loads(capsys.readouterr().out) == {"first": 4, "second": 3}
