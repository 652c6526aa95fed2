import random

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sunledger.operators.components import EDGE_SCHEMA, connected_components
from sunledger.operators.lookup import with_group_totals
from sunledger.workspace import stored
from tests.builders import make_df
from tests.compare import plan, rows


def test_finds_chain_and_star_components_split_across_tasks(spark, as_on_a_cluster):
    rng = random.Random(2)
    chain = rng.sample(range(-40, 0), 40)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(300)), (7, 7)]
    rng.shuffle(edges)
    expected = {node: -40 for node in range(-39, 0)} | {
        node: 0 for node in (*range(1, 300), 900)
    }
    assert (
        dict(rows(connected_components(make_df(spark, EDGE_SCHEMA, edges), at_once=10)))
        == expected
    )


def test_group_totals_spread_skewed_key_across_partitions(spark, as_on_a_cluster):
    members_df = spark.range(4000).selectExpr("id", "IF(id < 3990, 0, id) AS root")
    totals_df = with_group_totals(members_df, ["root"], "id", "n > 1", n=F.count("*"))
    partition_counts = rows(
        totals_df.groupBy("n", spark_partition_id()).count(), "n", "count"
    )
    assert {n for n, _ in partition_counts} == {3990} and max(
        count for _, count in partition_counts
    ) < 1300


def test_group_totals_avoid_broadcast_even_for_small_files(spark):
    members_df = stored(spark.range(4000).selectExpr("id", "id div 2 AS root"))
    assert "Broadcast" not in plan(
        with_group_totals(members_df, ["root"], "id", lowest=F.min("id"))
    )
