"""Per-shard Gibbs sampling and message passing for a hierarchical Pitman-Yor model.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words that follow it.
Each of its tables is a customer of the shared parent restaurant. A shard holds cells, one per (context, dish)
bigram. It resamples their table counts and sends partial sums to each word's home partition. That partition
aggregates the word's restaurant, resamples its table count in the parent, and returns the totals for the next sweep.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sunledger.llm.packing import pack, unpack
from sunledger.llm.parcels import (
    MessageRouter,
    get_address,
    unpack_messages,
    unpack_responses,
)
from sunledger.llm.seating import sample_table_counts, strength_log_likelihood
from sunledger.llm.word_blocks import RANK_BITS

CELL_SCHEMA = "address bigint, cells binary, askers binary"


@dataclass(frozen=True)
class ChainState:
    """Global sampler state shared by all shards after ``sweep`` Gibbs sweeps."""

    seed: int
    sweep: int
    discount: float
    strength: float
    parent_discount: float
    parent_strength: float
    parent_customers: float
    parent_tables: float
    n_words: int

    @property
    def unseen_mass(self) -> float:
        """The weight of a new table in the parent, per vocabulary word and for one out-of-vocabulary token."""
        return (self.parent_strength + self.parent_discount * self.parent_tables) / (
            self.n_words + 1
        )

    def random(self, *task_key: int) -> np.random.Generator:
        """Return a random generator for one task, seeded so that retries are deterministic."""
        return np.random.default_rng([self.seed, self.sweep, *task_key])


class _Cells(NamedTuple):
    """Sorted word IDs in ``contexts`` and ``dishes``, with each cell's indices into them and its customer count."""

    contexts: np.ndarray
    dishes: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    customers: np.ndarray

    def homes_and_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's home partition and rank within it, for the contexts followed by the dishes."""
        ids = np.concatenate([self.contexts, self.dishes])
        return ids >> RANK_BITS, ids & (2**RANK_BITS - 1)


class _Totals(NamedTuple):
    """Global customer and table counts for a shard's contexts, and parent restaurant counts for its dishes."""

    customers: np.ndarray
    parent_customers: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray

    def parent_mass(self, state: ChainState) -> np.ndarray:
        return (
            self.parent_customers
            - state.parent_discount * self.parent_tables
            + state.unseen_mass
        )


def _unpack_cells(shard: pa.Table) -> _Cells:
    return _Cells(*unpack(shard["cells"][0].as_py()))


def _unpack_totals(cells: _Cells, responses: pa.Table) -> _Totals | None:
    if not len(responses):
        return None
    customers, tables = unpack_responses(responses, cells.homes_and_ranks()[0])
    return _Totals(
        *np.split(customers, [len(cells.contexts)]),
        *np.split(tables, [len(cells.contexts)])
    )


def _sum_by_position(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(positions, values).astype(np.int64)


def gather_cells(requests: pa.Table) -> pa.Table:
    """Aggregate the blocks' bigram counts into a shard's cells, recording which cells each block needs scored."""
    block_ids, context_ids, dish_ids, counts = unpack_messages(requests)
    (contexts, context_idx), (dishes, dish_idx) = (
        np.unique(ids, return_inverse=True) for ids in (context_ids, dish_ids)
    )
    bigrams, cell_idx = np.unique(
        context_idx * len(dishes) + dish_idx, return_inverse=True
    )
    cells = pack(
        contexts,
        dishes,
        *np.divmod(bigrams, len(dishes)),
        _sum_by_position(cell_idx, counts)
    )
    return pa.table(
        {
            "address": [get_address(requests)],
            "cells": [cells],
            "askers": [pack(block_ids, cell_idx)],
        }
    )


def _resample_cell_tables(
    shard_id: int, cells: _Cells, totals: _Totals | None, state: ChainState
) -> np.ndarray:
    """Sample each cell's table count for the next sweep. The chain is initialized with one table per dish.

    Two auxiliary variables make the cells conditionally independent: a gamma variable per restaurant accounts for
    its other tables, and a sample of the parent's word probabilities accounts for all other restaurants.
    """
    if totals is None:
        return np.minimum(cells.customers, 1)
    rng = state.random(0, shard_id)
    context_rates = state.discount * rng.gamma(
        state.strength / state.discount + totals.tables
    )
    parent_probs = rng.gamma(totals.parent_mass(state)) / (
        state.parent_strength + state.parent_customers
    )
    return sample_table_counts(
        cells.customers,
        context_rates[cells.context] * parent_probs[cells.dish],
        state.discount,
        rng,
    )


def resample_shard(
    shard: pa.Table, responses: pa.Table, state: ChainState, router: MessageRouter
) -> pa.Table:
    """Resample a shard's table counts from the previous totals and send partial sums to each word's home partition.

    Contexts report customer and table counts. Dishes report table counts, which are customer counts in the parent.
    """
    cells = _unpack_cells(shard)
    tables = _resample_cell_tables(
        get_address(shard), cells, _unpack_totals(cells, responses), state
    )
    home_partitions, ranks = cells.homes_and_ranks()
    is_dish = np.arange(len(home_partitions)) >= len(cells.contexts)
    customer_sums = np.concatenate(
        [
            _sum_by_position(cells.context, cells.customers),
            _sum_by_position(cells.dish, tables),
        ]
    )
    table_sums = np.pad(_sum_by_position(cells.context, tables), (0, len(cells.dishes)))
    return router.send(
        get_address(shard),
        home_partitions,
        2 * ranks + is_dish,
        customer_sums,
        table_sums,
    )


def aggregate_shard_reports(
    reports: pa.Table, state: ChainState, router: MessageRouter
) -> pa.Table:
    """Aggregate a home partition's counts, resample its words in the parent, and send the totals to the shards.

    ``figures`` holds this partition's parent customer and table counts, followed by the log-likelihood of each
    candidate strength for the context restaurants.
    """
    shard_ids, slots, *partial_sums = unpack_messages(reports)
    customers, tables = (_sum_by_position(slots, values) for values in partial_sums)
    contexts = slice(0, None, 2)
    dishes = slice(1, None, 2)
    parent_customers = customers[dishes]
    rng = state.random(1, get_address(reports))
    tables[dishes] = sample_table_counts(
        parent_customers,
        np.full(len(parent_customers), state.unseen_mass),
        state.parent_discount,
        rng,
    )
    log_likelihoods = strength_log_likelihood(
        customers[contexts], tables[contexts], state.discount
    )
    stats = np.concatenate(
        [[parent_customers.sum(), tables[dishes].sum()], log_likelihoods]
    )
    return router.send(
        get_address(reports), shard_ids, customers[slots], tables[slots], figures=stats
    )


def predict(
    shard: pa.Table,
    responses: pa.Table,
    states: Sequence[ChainState],
    router: MessageRouter,
) -> pa.Table:
    """Average each cell's predictive probability over all states but the first and send its log10 to the blocks.

    Per-cell table counts are not stored; they are recomputed from the previous state's totals and seed.
    """
    cells = _unpack_cells(shard)
    sweeps = responses["sweep"].to_numpy()
    prev_totals = _unpack_totals(cells, responses.filter(sweeps == states[0].sweep))
    prob_sums = 0
    for prev_state, state in zip(states, states[1:]):
        totals = _unpack_totals(cells, responses.filter(sweeps == state.sweep))
        discounted_counts = cells.customers - state.discount * _resample_cell_tables(
            get_address(shard), cells, prev_totals, prev_state
        )
        backoff_mass = state.strength + state.discount * totals.tables
        parent_probs = totals.parent_mass(state) / (
            state.parent_strength + state.parent_customers
        )
        weights = (
            discounted_counts + backoff_mass[cells.context] * parent_probs[cells.dish]
        )
        prev_totals = totals
        prob_sums = (
            prob_sums + weights / (state.strength + totals.customers)[cells.context]
        )
    scores = np.log10(prob_sums / (len(states) - 1)).astype(np.float32)
    block_ids, cell_idx = unpack(shard["askers"][0].as_py())
    return router.send(get_address(shard), block_ids, scores[cell_idx])
