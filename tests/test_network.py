"""Validate spatial searches against brute-force pairwise distances computed with NumPy."""

import numpy as np
import pytest

from sunledger.operators import network, spatial_index
from sunledger.operators.components import connected_components
from tests.builders import make_df
from tests.compare import rows

SCHEMA = "station bigint, latitude float, longitude float"


def make_random_positions(rng, count, latitude, longitude, stddev):
    points = rng.normal((latitude, longitude), stddev, (count, 2))
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


@pytest.fixture(scope="module")
def positions():
    """Return sparse global positions plus dense clusters, duplicates, and points at a pole and the antimeridian."""
    rng = np.random.default_rng(4)
    groups = [
        make_random_positions(rng, 80, 0, 0, 70),
        make_random_positions(rng, 200, 38, -99, 0),
        make_random_positions(rng, 120, 38, -99, 0.0003),
        make_random_positions(rng, 120, 38.0062, -99, 0.0003),
        make_random_positions(rng, 100, 38.1, -99, 0.015),
        make_random_positions(rng, 40, 10, 180, 0.006),
        make_random_positions(rng, 40, 89.995, 0, (0.004, 120)),
    ]
    return rng.permutation(np.concatenate(groups)).astype(np.float32)


def pairwise_distances(positions):
    lat, lon = np.radians(positions.astype(float)).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def make_stations_df(spark, positions):
    return make_df(
        spark,
        SCHEMA,
        [(station_id, *position) for station_id, position in enumerate(positions)],
    )


@pytest.mark.parametrize(
    ("every", "count", "broadcast_rows"),
    [(1, 5, 10**6), (9, 1, 0), (2, 3, 150), (400, 3, 10**6)],
)
def test_nearest_stations_match_brute_force(
    spark, monkeypatch, positions, every, count, broadcast_rows
):
    monkeypatch.setattr(spatial_index, "BROADCAST_ROW_LIMIT", broadcast_rows)
    stations_df = make_stations_df(spark, positions)
    distances = pairwise_distances(positions)
    actual = rows(
        spatial_index.nearest_stations(
            stations_df, stations_df.filter(f"station % {every} = 0"), count, 8
        )
    )

    expected = []
    for origin, distance_row in enumerate(distances.round(6)):
        ranked = sorted(
            (distance_row[other], other)
            for other in range(0, len(positions), every)
            if other != origin
        )
        expected += [(origin, other) for _, other in ranked[:count]]
    assert [row[:2] for row in actual] == sorted(expected)
    assert [row[2] for row in actual] == pytest.approx(
        [distances[row[:2]] for row in actual], abs=1e-7
    )


def test_search_avoids_all_pairs_comparison_for_adjacent_dense_clusters(spark):
    rng = np.random.default_rng(6)
    origins_df, candidates_df = (
        make_stations_df(spark, make_random_positions(rng, 2000, 38, lon, 0.02))
        for lon in (-99, -99.2)
    )
    index = spatial_index.SpatialIndex(
        spatial_index.with_spatial_position(candidates_df), 1
    )
    pairs_df = index.search(
        index.searches_from(spatial_index.with_spatial_position(origins_df)),
        0,
        ["station"],
    )
    assert pairs_df.count() < 2000 * 100


def test_nearest_stations_is_empty_without_candidates(spark, positions):
    assert spatial_index.nearest_stations(
        make_stations_df(spark, positions), make_df(spark, SCHEMA, []), 3
    ).isEmpty()


def test_site_assignments_match_brute_force(spark, positions, as_on_a_cluster):
    adjacency = pairwise_distances(positions) <= 0.5
    labels, previous_labels = np.arange(len(positions)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(positions)).min(axis=1),
            labels,
        )
    expected = [
        (station_id, site_id, (labels == site_id).sum())
        for station_id, site_id in enumerate(labels)
    ]
    assert (
        rows(network.assign_sites(make_stations_df(spark, positions), leaf_size=4))
        == expected
    )


def test_connected_components_with_long_chains_across_partitions(spark):
    rng = np.random.default_rng(8)
    chains = np.split(rng.permutation(900) - 100, [2, 300])
    edges = rng.permutation(
        [pair for chain in chains for pair in zip(chain, chain[1:])] + [(5000, 5000)]
    )
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", map(tuple, edges)).repartition(4)
    )
    assert rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
