"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory with the ``documents``, ``labels`` and ``benchmark`` tables. Every stage is materialized as Parquet
before the next reads it, so losing an executor recomputes at most part of one stage. ``run`` retains only the final
table. ``publish``, which also backs this module's CLI, retains all of them and can resume an interrupted job.

Null and empty texts are evaluated like any other text; they count as duplicates, so at most one is retained.
Long texts are not truncated, rows with a null or duplicate id are evaluated on their own text, and duplicate rows
are reduced to one. Extra columns of any name pass through all stages but the last, as does an empty table.
"""

import argparse
import functools
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sunledger.llm import bpe, decontamination, quality, queries, repeats, simhash
from sunledger.llm.tables import BYTE_VOCABULARY, read_corpus_table, tokenizer_file
from sunledger.plans.stages import run_stage
from sunledger.session import build_session
from sunledger.workspace import Materializer, stored, stored_at, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the lowest id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicated passages, drop documents that consist of them, and recompute ``n_chars``."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, with digests of the ids and the decoded text."""
    encoded_df = bpe.encode_documents(
        docs, tokenizer_file(BYTE_VOCABULARY), decode_again=True
    )
    return queries.with_token_digests(encoded_df).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]],
    store: Materializer,
) -> DataFrame:
    """Run the stages and return the final table. Each intermediate table is deleted once the next is written."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = stages
    with temporary_tables(spark) as materialize_temp:
        return store(
            final_stage(
                spark,
                _run_stages(spark, sf_dir, upstream_stages, materialize_temp),
                sf_dir,
            )
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    return _run_stages(spark, sf_dir, STAGES, stored)


def publish(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Like ``run``, but write every stage's table to ``folder`` and return the tables by stage name.

    Stages already completed in ``folder`` are skipped, so different input needs a different folder.
    """

    def write_stage(stage: Stage, docs: DataFrame, path: str) -> None:
        stored_at(path, stage(spark, docs, sf_dir))

    docs, tables = read_corpus_table(spark, sf_dir, "documents"), {}
    for name, stage in STAGES:
        tables[name] = docs = spark.read.parquet(
            run_stage(spark, folder, name, functools.partial(write_stage, stage, docs))
        )
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a corpus and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output",
        help="folder for the stages' tables; name it again to go on after a stop",
    )
    args = parser.parse_args(argv)
    tables = publish(build_session(), args.data, args.output)
    print(json.dumps({name: df.count() for name, df in tables.items()}))


if __name__ == "__main__":
    main()
