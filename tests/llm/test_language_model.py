import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sunledger.llm import language_model, seating
from sunledger.llm.language_model import SamplerConfig, score_documents
from sunledger.llm.packing import unpack
from sunledger.llm.word_blocks import TaskLimits, build_word_blocks
from sunledger.workspace import stored
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows

SHORT_CHAIN = SamplerConfig(burn_in=2, samples=2)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_crp_sampler(n_customers, rate, discount, sweeps):
    """Yield one dish's table count after each sweep of the standard Chinese restaurant process Gibbs sampler."""
    rng = random.Random(0)
    assignments = [0] * n_customers
    for _ in range(sweeps):
        for customer in range(n_customers):
            sizes = Counter(assignments[:customer] + assignments[customer + 1 :])
            weights = [size - discount for size in sizes.values()]
            (assignments[customer],) = rng.choices(
                [*sizes, max(sizes) + 1], [*weights, rate]
            )
        yield len(set(assignments))


@pytest.mark.parametrize(
    ("customers", "rate", "discount"), [(2, 0.3, 0.8), (7, 0.5, 0.8), (9, 2.0, 0.3)]
)
def test_blocked_sampler_matches_per_customer_gibbs_sampler(customers, rate, discount):
    samples = seating.sample_table_counts(
        np.full(8000, customers),
        np.full(8000, rate),
        discount,
        np.random.default_rng(0),
    )
    reference = list(reference_crp_sampler(customers, rate, discount, 8000))
    actual, expected = (
        np.bincount(counts, minlength=customers + 1) / 8000
        for counts in (samples, reference)
    )
    assert np.abs(actual - expected).max() < 0.035


@pytest.mark.parametrize("rate", [1e-9, 0.5, 8, 300, 1e7])
def test_table_counts_follow_exact_distribution_for_many_customers(rate):
    table_counts = np.arange(1, 601)
    weights = seating.log_stirling_numbers(600, 0.8)[600, 1:] + table_counts * math.log(
        rate
    )
    weights = np.exp(weights - weights.max())
    mean = np.average(table_counts, weights=weights)
    std = math.sqrt(np.average((table_counts - mean) ** 2, weights=weights))
    samples = seating.sample_table_counts(
        np.full(5000, 600), np.full(5000, rate), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        mean, abs=1
    ) and samples.std() == pytest.approx(std, abs=0.3, rel=0.1)


def test_log_likelihood_peaks_at_true_strength():
    rng = np.random.default_rng(0)
    table_counts = np.zeros(3000, np.int64)
    for n_customers in range(80):
        table_counts += rng.random(3000) < (16 + 0.5 * table_counts) / (
            16 + n_customers
        )
    log_likelihood = seating.strength_log_likelihood(
        np.full(3000, 80), table_counts, 0.5
    )
    assert seating.STRENGTH_GRID[log_likelihood.argmax()] == pytest.approx(16)


def test_counts_and_base_scores_match_brute_force_on_edge_case_rows(spark):
    edge_cases = make_edge_case_rows(long_words=50_000)
    counts = Counter(
        token
        for n, text in edge_cases
        if n is not None and n != 7
        for token in tokens(text)
    )
    total = counts.total() + len(counts) + 1

    def expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = round(
            sum(math.log10((count + 1) / total) for count in token_counts), 4
        )
        return (
            doc_id,
            doc_id not in (None, 7),
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            base_score,
        )

    limits = TaskLimits(block_bytes=300, shard_tokens=5000)
    scored_df = score_documents(
        documents(spark, edge_cases), col("doc_id") != 7, SHORT_CHAIN, limits
    )
    actual_df = scored_df.selectExpr(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        "train_tokens",
        "round(base_score, 4)",
    )
    assert rows(actual_df) == sort_nulls_first(
        itertools.starmap(expected_row, edge_cases)
    )
    assert scored_df.filter(
        "NOT (score < 0 AND perplexity BETWEEN 1 AND 1e9)"
    ).isEmpty()


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    training = [
        (-1, " ".join(rng.choices("ab", [3, 1], k=rng.randrange(3))))
        for _ in range(400)
    ]
    all_texts = [
        " ".join(text)
        for n in range(8)
        for text in itertools.product(("a", "b", "unknown"), repeat=n)
    ]
    docs = documents(spark, [*training, *enumerate(all_texts)])
    scored_df = score_documents(
        docs, col("doc_id") < 0, SHORT_CHAIN, TaskLimits(shard_tokens=2000)
    )
    assert (
        0.998
        < scored_df.filter("NOT trains").selectExpr("sum(pow(10, score))").first()[0]
        < 1.00001
    )


def test_model_learns_word_order_and_is_invariant_to_partitioning_and_routing(spark):
    rng = random.Random(0)
    walks = [
        [f"w{pos % 40}" for pos in itertools.accumulate(rng.choices([1, 7], k=100))]
        for _ in range(200)
    ]
    docs = [*enumerate(map(" ".join, walks)), (-1, " ".join(rng.sample(walks[0], 100)))]
    results = [
        rows(
            score_documents(
                documents(spark, docs, n), col("doc_id") > 0, SHORT_CHAIN, limits
            )
        )
        for n, limits in (
            (1, TaskLimits()),
            (5, TaskLimits(block_bytes=4000, fan_out=3)),
        )
    ]
    assert results[0] == results[1]
    (*_, shuffled_perplexity), (*_, base_score, score, _, perplexity) = results[0][:2]
    assert 2 < perplexity < 2.3 and score > base_score / 4 and shuffled_perplexity > 100


def test_skewed_context_is_distributed_across_shards(spark):
    texts = spark.range(4000).selectExpr(
        "id AS doc_id", "concat('the w', id) AS text", "true AS trains"
    )
    limits = TaskLimits(shard_tokens=1000)
    cells = language_model._count_cells(
        build_word_blocks(texts, stored, limits), limits
    )
    sizes = [len(unpack(row.cells)[-1]) for row in cells.collect()]
    assert sum(sizes) == 1 + 2 * 4000 and max(sizes) < 900


def test_handles_empty_training_set_and_empty_table(spark):
    config = SamplerConfig(burn_in=1, samples=1)
    scored_df = score_documents(documents(spark, [(1, "a b")]), lit(False), config)
    assert rows(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ) == [(3, 0, 0, 0, 0)]
    assert score_documents(documents(spark, []), lit(True), config).isEmpty()
