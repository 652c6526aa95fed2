"""Predefined reports on the corpus tables in a data directory, each a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from sunledger.llm import (
    bpe,
    decontamination,
    language_model,
    main_text,
    quality,
    repeats,
    simhash,
    token_files,
)
from sunledger.llm.tables import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    read_corpus_table,
    tokenizer_file,
)
from sunledger.workspace import new_scratch_path

END_ID = 2

# Documents are assigned to folds by the CRC32 of their id. This fold is excluded from training.
HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

ADD_ONE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def held_out(n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out evaluation fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality classifier on ``docs`` using the labels in ``data_dir`` outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~held_out(QUALITY_FOLDS)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_model(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated elsewhere in the corpus, with a digest of the remaining text."""
    return repeats.find_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a few words changed."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as training sequences, then read them back and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(WORD_VOCABULARY), END_ID, word_by_word=True
    )
    reloaded = token_files.read_token_files(spark, output_dir)
    return reloaded.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, alongside a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return language_model.score_documents(
        docs, ~held_out(LANGUAGE_MODEL_FOLDS)
    ).selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the ``token_ids`` and ``decoded`` columns."""
    return encoded.withColumns(
        {"ids_sha256": sha2("token_ids", 256), "decoded_sha256": sha2("decoded", 256)}
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests to verify that the BPE round trip preserves its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        docs, tokenizer_file(BYTE_VOCABULARY), decode_again=True
    )
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on the pages that have article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_weights(pages))
