"""Batching of many small entries into a few packed messages to reduce shuffle overhead.

A Spark row costs about twenty bytes in a shuffle, while a word id has about two bytes of payload. Each work unit
therefore packs all its entries for an address into one row. When there are so many addresses that each would get
only a few entries, they are routed through several shuffles, each resolving one digit of the address.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.llm.arrays import iter_group_indices, mix64, stable_argsort
from sunledger.llm.packing import Values, pack, unpack

FAN_OUT = 256

# ``figures`` holds optional metrics that a sender reports alongside its messages.
MESSAGE_SCHEMA = "address bigint, body binary, figures array<double>"


def get_address(messages: pa.Table) -> int:
    """Return the address shared by a group of rows."""
    return messages["address"][0].as_py()


def _pack_entries(
    destination: np.ndarray, sender: np.ndarray, *columns: Values
) -> bytes:
    run_starts = np.flatnonzero(
        np.append(
            True, (destination[1:] != destination[:-1]) | (sender[1:] != sender[:-1])
        )
    )
    return pack(
        np.diff(run_starts, append=len(destination)),
        destination[run_starts],
        sender[run_starts],
        *columns,
    )


def _unpack_entries(messages: pa.Table) -> list[Values]:
    run_lengths, destination, sender, *columns = (
        (
            pa.concat_arrays(parts)
            if isinstance(parts[0], pa.Array)
            else np.concatenate(parts)
        )
        for parts in zip(*map(unpack, messages["body"].to_pylist()))
    )
    return [
        np.repeat(destination, run_lengths),
        np.repeat(sender, run_lengths),
        *columns,
    ]


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages to about ``n_addresses`` addresses, limiting each work unit to roughly ``fan_out`` rows."""

    n_addresses: int
    fan_out: int = FAN_OUT

    def send(
        self,
        sender: int,
        destination: np.ndarray,
        *columns: Values,
        figures: Sequence[float] = (),
    ) -> pa.Table:
        """Pack one sender's entries into messages by each entry's ``destination``. Runs inside a task."""
        return self._parcels(
            [destination, np.full(len(destination), sender), *columns],
            self._strides()[0],
            figures,
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Shuffle sent messages until each contains only entries destined for its ``address``."""
        for stride in self._strides()[1:]:
            messages = self._regrouped(messages, stride)
        return messages.drop("figures")

    def _strides(self) -> list[int]:
        n_digits = next(
            n for n in itertools.count(1) if self.fan_out**n >= self.n_addresses
        )
        base = math.ceil(self.n_addresses ** (1 / n_digits))
        return [base**digit for digit in reversed(range(n_digits))]

    def _regrouped(self, messages: DataFrame, stride: int) -> DataFrame:
        groups = messages.groupBy("address")
        return groups.applyInArrow(
            lambda group: self._parcels(_unpack_entries(group), stride), MESSAGE_SCHEMA
        )

    def _parcels(
        self, entries: list[Values], stride: int, figures: Sequence[float] = ()
    ) -> pa.Table:
        next_hop = entries[0]
        if stride > 1:
            # Take high digits from the destination and low digits from the sender to avoid skew at intermediate hops.
            destination, sender = (
                mix64(address) % self.n_addresses for address in entries[:2]
            )
            next_hop = destination - destination % stride + sender % stride
        bodies = {
            address: _pack_entries(*(column.take(indices) for column in entries))
            for address, indices in iter_group_indices(next_hop)
        }
        metrics = pa.array(
            [figures, *[None] * (len(bodies) - 1)], pa.list_(pa.float64())
        )
        return pa.table(
            {"address": list(bodies), "body": list(bodies.values()), "figures": metrics}
        )


def cogroup_with_messages(
    work_units: DataFrame,
    messages: DataFrame,
    func: Callable,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup work units with their delivered messages by ``address`` and apply ``func`` to each group."""
    return (
        work_units.groupBy("address")
        .cogroup(messages.groupBy("address"))
        .applyInArrow(func, schema)
    )


def unpack_messages(messages: pa.Table) -> list[Values]:
    """Return the sender and payload columns delivered to one address, sorted by sender and then by send order."""
    _, *entries = _unpack_entries(messages)
    order = stable_argsort(entries[0])
    return [column.take(order) for column in entries]


def unpack_responses(
    messages: pa.Table, request_addresses: np.ndarray
) -> list[np.ndarray]:
    """Return the response columns in request order, given one response per entry sent to ``request_addresses``."""
    inverse_order = np.empty(len(request_addresses), np.int64)
    inverse_order[stable_argsort(request_addresses)] = np.arange(len(request_addresses))
    return [column[inverse_order] for column in unpack_messages(messages)[1:]]


def sum_metrics(messages: DataFrame, n_metrics: int) -> list[float]:
    """Sum each of the first ``n_metrics`` metrics across all senders."""
    return list(
        messages.selectExpr(
            *(f"coalesce(sum(figures[{i}]), 0)" for i in range(n_metrics))
        ).first()
    )
