"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the corpus.

In Chinese restaurant process terms, each word is predicted by the restaurant of the preceding word, backing off
to a shared parent restaurant and then to a uniform distribution. Seating arrangements are drawn by Gibbs sampling,
with all shards running in parallel on the previous sweep's totals. Predictive probabilities are averaged over the
final sweeps.

Nothing that grows with the corpus is broadcast or collected. Each document block sends every distinct bigram
once, with its count, and receives one probability. A frequent word's restaurant is salted across many shards.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from sunledger.llm import restaurants
from sunledger.llm.arrays import lengths_to_offsets, mix64
from sunledger.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    cogroup_with_messages,
    unpack_responses,
    sum_metrics,
)
from sunledger.llm.restaurants import ChainState
from sunledger.llm.seating import STRENGTH_GRID, sample_index
from sunledger.llm.texts import sanitize_text
from sunledger.llm.word_blocks import (
    RANK_BITS,
    Block,
    WordBlocks,
    TaskLimits,
    build_word_blocks,
    unpack_block,
)
from sunledger.workspace import Materializer, stored, temporary_tables

# Approximate upper bound on the fraction of a shard that one restaurant occupies.
_RESTAURANT_SHARE = 1 / 16


@dataclass(frozen=True)
class SamplerConfig:
    """Fixed hyperparameters and Markov chain length. The context strength is sampled along with the seating."""

    discount: float = 0.8
    parent_discount: float = 0.7
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and 0 < self.parent_discount < 1
            and self.parent_strength > 0
        ):
            raise ValueError(
                "discounts must lie between 0 and 1, and the strength above 0"
            )
        if min(self.burn_in, self.samples) < 1:
            raise ValueError(
                "the chain needs at least one sweep to start and one to sample"
            )


def _extract_bigrams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct (context, word) bigrams, sorted by id, and the bigram index of each token."""
    vocab_size = len(block.word_ids)
    bigrams, bigram_indices = np.unique(
        np.roll(block.tokens, 1) * vocab_size + block.tokens, return_inverse=True
    )
    return *np.divmod(bigrams, vocab_size), bigram_indices


def _assign_shards(
    block: Block,
    context: np.ndarray,
    word: np.ndarray,
    n_shards: int,
    limits: TaskLimits,
) -> np.ndarray:
    """Assign bigrams to their context's shard, salting frequent contexts by word across consecutive shards."""
    n_salts = np.ceil(block.counts / (limits.shard_tokens * _RESTAURANT_SHARE)).astype(
        np.uint64
    )
    salt = (mix64(block.word_ids)[word] % n_salts[context]).astype(np.int64)
    return ((block.word_ids >> RANK_BITS)[context] + salt) % n_shards


def _count_cells(corpus: WordBlocks, limits: TaskLimits) -> DataFrame:
    """Aggregate all corpus bigrams into one row per shard. Bigrams not seen in training have a count of zero."""
    router, n_shards = corpus.routes, corpus.n_shards

    def build_requests(row: pa.Table, dictionary: pa.Table) -> pa.Table:
        block = unpack_block(row, dictionary)
        context, word, bigram_indices = _extract_bigrams(block)
        counts = np.bincount(
            bigram_indices[np.repeat(block.trains, block.lengths)],
            minlength=len(context),
        )
        shards = _assign_shards(block, context, word, n_shards, limits)
        return router.send(
            get_address(row),
            shards,
            block.word_ids[context],
            block.word_ids[word],
            counts,
        )

    requests = router.deliver(
        cogroup_with_messages(corpus.blocks, corpus.dictionary, build_requests)
    )
    return requests.groupBy("address").applyInArrow(
        restaurants.gather_cells, restaurants.CELL_SCHEMA
    )


def _run_gibbs_sweep(
    cells: DataFrame,
    totals: DataFrame,
    state: ChainState,
    router: MessageRouter,
    materialize: Materializer,
) -> tuple[DataFrame, ChainState]:
    """Resample all context restaurants, then the parent restaurant, then the context strength."""
    reports = cogroup_with_messages(
        cells.drop("askers"),
        totals,
        lambda shard, prev_totals: restaurants.resample_shard(
            shard, prev_totals, state, router
        ),
    )
    by_shard = router.deliver(reports).groupBy("address")
    totals = materialize(
        by_shard.applyInArrow(
            lambda rows: restaurants.aggregate_shard_reports(rows, state, router),
            MESSAGE_SCHEMA,
        )
    )
    customers, tables, *evidence = sum_metrics(totals, 2 + len(STRENGTH_GRID))
    strength = float(STRENGTH_GRID[sample_index(np.array(evidence), state.random(2))])
    next_state = replace(
        state,
        sweep=state.sweep + 1,
        strength=strength,
        parent_customers=customers,
        parent_tables=tables,
    )
    return router.deliver(totals).withColumn("sweep", lit(next_state.sweep)), next_state


def _compute_predictions(
    corpus: WordBlocks,
    config: SamplerConfig,
    limits: TaskLimits,
    materialize: Materializer,
) -> DataFrame:
    """Run the Gibbs sampler and return the mean predictive probabilities of each block's bigrams."""
    spark = corpus.blocks.sparkSession
    router = corpus.routes
    state = ChainState(
        seed=config.seed,
        sweep=0,
        discount=config.discount,
        strength=1.0,
        parent_discount=config.parent_discount,
        parent_strength=config.parent_strength,
        parent_customers=corpus.train_words,
        parent_tables=corpus.train_words,
        n_words=corpus.train_words,
    )
    with temporary_tables(spark) as materialize_chain:
        cells, totals = materialize_chain(
            _count_cells(corpus, limits)
        ), corpus.dictionary.limit(0)
        with temporary_tables(spark) as materialize_burn_in:
            for remaining in reversed(range(config.burn_in)):
                totals, state = _run_gibbs_sweep(
                    cells,
                    totals,
                    state,
                    router,
                    materialize_burn_in if remaining else materialize_chain,
                )
        history, states = totals, [state]
        for _ in range(config.samples):
            totals, state = _run_gibbs_sweep(
                cells, totals, state, router, materialize_chain
            )
            history, states = history.union(totals), [*states, state]
        predictions = cogroup_with_messages(
            cells,
            history,
            lambda shard, responses: restaurants.predict(
                shard, responses, states, router
            ),
        )
        return router.deliver(materialize(predictions))


def _sum_by_document(
    corpus: WordBlocks, predictions: DataFrame, limits: TaskLimits
) -> DataFrame:
    n_shards = corpus.n_shards
    smoothed_total = corpus.train_tokens + corpus.train_words + 1

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        is_prediction = responses["predicts"].to_numpy()
        block = unpack_block(row, responses.filter(~is_prediction))
        context, word, bigram_indices = _extract_bigrams(block)
        (scores,) = unpack_responses(
            responses.filter(is_prediction),
            _assign_shards(block, context, word, n_shards, limits),
        )
        per_token = {
            "n_known": (block.train_counts > 0).astype(np.int64)[block.tokens],
            "base_score": np.log10((block.train_counts + 1) / smoothed_total)[
                block.tokens
            ],
            "score": scores.astype(np.float64)[bigram_indices],
        }
        sums = {
            name: np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
            for name, values in per_token.items()
        }
        return pa.table(
            {
                "doc_id": row["doc_id"][0].values,
                "trains": block.trains,
                "n_tokens": block.lengths,
                **sums,
            }
        )

    responses = corpus.dictionary.withColumn("predicts", lit(False))
    responses = responses.unionByName(predictions.withColumn("predicts", lit(True)))
    schema = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return cogroup_with_messages(corpus.blocks, responses, score_block, schema)


def score_documents(
    docs: DataFrame,
    is_train: Column,
    config: SamplerConfig = SamplerConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Train on the rows where ``is_train`` is true and score the full text of every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended; a null or empty
    text has only that token. Each output row has ``doc_id``, ``trains`` (``is_train``, with null as false),
    ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide ``train_tokens``, ``score`` (the model's
    log10 probability), ``perplexity`` and ``base_score`` (the log10 probability under an add-one unigram model).

    Duplicate rows each count in training. Without training rows, every token is unknown and both scores are 0.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output. Results depend
    on the seed but not on partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        coalesce(is_train, lit(False)).alias("trains"),
    )
    with temporary_tables(docs.sparkSession) as materialize:
        corpus = build_word_blocks(texts, materialize, limits)
        scored_df = stored(
            _sum_by_document(
                corpus,
                _compute_predictions(corpus, config, limits, materialize),
                limits,
            )
        )
    return scored_df.withColumns(
        {
            "train_tokens": lit(corpus.train_tokens).cast("bigint"),
            "perplexity": expr("pow(10, -score / n_tokens)"),
        }
    )
