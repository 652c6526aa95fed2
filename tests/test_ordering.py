import itertools
import random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from sunledger.operators import lookup, ordering
from tests.builders import make_df
from tests.compare import sort_nulls_first, rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "station int, step int, amount int"


@pytest.fixture(scope="module")
def records():
    """Return skewed records: one station has two thirds of the rows, so it spans several partitions."""
    rng = random.Random(2)
    return sorted(
        (rng.choice([5, 5, 5, 5, 1, 9]), step, rng.randint(-50, 50))
        for step in range(600)
    )


def iter_preceding_amounts(records):
    for _, group in itertools.groupby(records, key=lambda record: record[0]):
        group = list(group)
        yield from (
            (record, [amount for *_, amount in group[:index]])
            for index, record in enumerate(group)
        )


def test_running_sums_and_maxima(spark, records):
    df = make_df(spark, SCHEMA, records).repartition(3)
    amount = col("amount")
    sums = ordering.with_preceding_sums(df, ["step"], ["station"], before=amount)
    maxima = ordering.with_preceding_max(df, ["step"], ["station"], before=amount)
    assert rows(sums) == [
        (*record, sum(preceding))
        for record, preceding in iter_preceding_amounts(records)
    ]
    assert rows(maxima) == [
        (*record, max(preceding, default=None))
        for record, preceding in iter_preceding_amounts(records)
    ]


def test_row_number_in_descending_order(spark, records):
    numbered = ordering.with_row_number(make_df(spark, SCHEMA, records), [desc("step")])
    assert rows(numbered, "step", "position") == [
        (step, 600 - step) for step in range(600)
    ]


def test_row_number_on_empty_input(spark):
    assert ordering.with_row_number(make_df(spark, SCHEMA, []), ["step"]).isEmpty()


@pytest.mark.parametrize("limit_bytes", [0, 2**20])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_and_broadcast_joins_return_same_rows(
    spark, monkeypatch, records, how, limit_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit_bytes)
    states = {5: "TX", 9: None, 7: "NM"}
    stations_df = make_df(spark, "station int, state string", states.items())
    joined = lookup.skew_safe_join(
        make_df(spark, SCHEMA, records), stations_df, "station", how, "step"
    )
    expected = [
        (*record, states.get(record[0]))
        for record in records
        if how == "left" or record[0] in states
    ]
    assert rows(joined) == sort_nulls_first(expected)


def test_salting_spreads_hot_key_across_partitions(spark, monkeypatch, records):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    stations_df = make_df(spark, "station int", [(5,)])
    joined = lookup.skew_safe_join(
        make_df(spark, SCHEMA, records), stations_df, "station", "left", "step"
    )
    partition_sizes = rows(joined.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < len(records) / 3


def test_broadcast_size_estimate_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 1000)
    assert lookup.fits_broadcast(make_df(spark, "name string", [("x",)]))
    assert not lookup.fits_broadcast(make_df(spark, "name string", [("x" * 2000,)]))
