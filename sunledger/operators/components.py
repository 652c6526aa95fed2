"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond").

The number of iterations is logarithmic in the length of the longest path. The joins are salted, so a component
of any size is spread over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sunledger.operators.lookup import with_group_totals
from sunledger.workspace import checkpoint_to_shared_folder

# A task contracts this many edges in memory at a time, before the first shuffle.
MAX_EDGES_PER_PARTITION = 250_000

EDGE_SCHEMA = "node bigint, root bigint"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges between bigint ids to one edge from each non-root node to the smallest id in its component."""
    nodes, endpoint_indices = np.unique([src, dst], return_inverse=True)
    src, dst = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})


def _contract_edges(edges_df: DataFrame, at_once: int) -> DataFrame:
    def contract_table(table: pa.Table) -> pa.RecordBatch:
        return build_star_edges(*(column.to_numpy() for column in table.columns))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer) >= at_once:
                yield contract_table(buffer[:at_once])
                buffer = buffer[at_once:]
        if buffer:
            yield contract_table(buffer)

    edges_df = checkpoint_to_shared_folder(edges_df)
    return edges_df.coalesce(edges_df.count() // at_once + 1).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, node)"
    )
    neighbours_df = with_group_totals(
        bidirectional_df, ["centre"], "node", lowest=F.min("node")
    )
    return (
        neighbours_df.filter("node > centre")
        .selectExpr("node", "least(centre, lowest) AS root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_totals(edges_df, ["node"], "root", lowest=F.min("root"))
    return neighbours_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, hangs)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(hangs) AND count(*) > 1 AS unsettled")
    )
    return degrees_df.filter("unsettled").isEmpty()


def connected_components(
    edges_df: DataFrame, at_once: int = MAX_EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``edges_df`` has two bigint columns. The better connected edges are co-located, the more of the work is
    done before the first shuffle.
    """
    stars_df = checkpoint_to_shared_folder(_contract_edges(edges_df, at_once))
    while not _is_star_forest(stars_df):
        stars_df = checkpoint_to_shared_folder(_small_star(_large_star(stars_df)))
    return stars_df
