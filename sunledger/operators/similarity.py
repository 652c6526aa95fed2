"""Station similarity by approximate nearest-neighbour search over mean 24-hour profiles.

Uses an inverted file (IVF) index with 2 * sqrt(n) of the n stations sampled as centroids. Each station is assigned
to the cell of its nearest centroid and probes the cells of the nearest few. Sampling centroids from the data keeps
cells balanced across dense and sparse regions, and the number of rows per station does not grow with the network.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from sunledger.functions.dates import HOURS_PER_DAY
from sunledger.operators.ordering import top_n_per_group
from sunledger.workspace import checkpoint_to_shared_folder

NUM_PROBES = 12

_MAX_DISTANCES_PER_BATCH = 2**21


def mean_profiles(days: DataFrame) -> DataFrame:
    """Compute each station's ``profile``: its mean radiation per hour of day, over its complete days."""
    hourly_means = ", ".join(f"avg(hours[{hour}])" for hour in range(HOURS_PER_DAY))
    return days.groupBy("station").agg(expr(f"array({hourly_means}) AS profile"))


def _nearest_indices(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> np.ndarray:
    """Return the indices of each query's ``count`` nearest candidates, with a self-match or else the nearest first."""
    vectors = np.stack(candidates["profile"])
    mean_vector = vectors.mean(axis=0)
    count = min(count, len(candidates))
    vectors = vectors - mean_vector
    batch_size = _MAX_DISTANCES_PER_BATCH // len(candidates) + 1
    indices = []
    for start in range(0, len(queries), batch_size):
        batch = queries.iloc[start : start + batch_size]
        scores = (vectors**2).sum(axis=1) - 2 * (
            np.stack(batch["profile"]) - mean_vector
        ) @ vectors.T
        ids = [pdf["station"].to_numpy() for pdf in (batch, candidates)]
        # Deterministic jitter from the hashed ids spreads identical profiles evenly across tied centroids.
        scores += (
            np.outer(*(pd.util.hash_array(arr) | 1 for arr in ids))
            / 2.0**64
            * 1e-12
            * (1 + np.abs(scores))
        )
        scores[np.equal.outer(*ids)] = -np.inf
        indices.append(np.argpartition(scores, [0, count - 1])[:, :count])
    return np.concatenate(indices)


def assign_probe_cells(profiles: DataFrame, num_probes: int) -> DataFrame:
    """Return one row per station and probed ``cell``, with ``at_home`` marking the station's assigned cell."""
    profiles = checkpoint_to_shared_folder(profiles)
    # Even a billion stations yield only about 63,000 centroids, so they are always small enough to broadcast.
    centroids = profiles.orderBy(xxhash64("station")).limit(
        math.ceil(2 * math.sqrt(profiles.count()))
    )
    centroids = profiles.sparkSession.sparkContext.broadcast(
        centroids.toArrow().to_pandas()
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = _nearest_indices(batch, centroids.value, num_probes)
            row_indices, probe_indices = np.indices(cells.shape).reshape(2, -1)
            yield batch.iloc[row_indices].assign(
                cell=cells.ravel(), at_home=probe_indices == 0
            )

    return profiles.mapInPandas(
        assign_cells,
        "station bigint, profile array<double>, cell bigint, at_home boolean",
    )


def similar_stations(
    profiles: DataFrame, count: int = 5, num_probes: int = NUM_PROBES
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per station, ranked by exact profile ``distance``.

    Neighbours outside the probed cells are missed. No cell is empty, so the search finds enough candidates.
    """

    def find_nearest_in_cell(queries: pd.DataFrame) -> pd.DataFrame:
        members = queries[queries["at_home"]]
        nearest = _nearest_indices(queries, members, count + 1)
        differences = (
            np.stack(queries["profile"])[:, None]
            - np.stack(members["profile"])[nearest]
        )
        return pd.DataFrame(
            {
                "station": queries["station"].to_numpy().repeat(nearest.shape[1]),
                "similar_station": members["station"].to_numpy()[nearest].ravel(),
                "distance": np.linalg.norm(differences, axis=2).ravel(),
            }
        )

    candidate_pairs = (
        assign_probe_cells(profiles, max(num_probes, count + 1))
        .groupBy("cell")
        .applyInPandas(
            find_nearest_in_cell,
            "station bigint, similar_station bigint, distance double",
        )
        .where("similar_station != station")
    )
    neighbours = top_n_per_group(
        candidate_pairs, ["station"], ["distance", "similar_station"], count
    )
    return neighbours.select("station", "rank", "similar_station", "distance")
