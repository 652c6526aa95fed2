"""Validate sketch estimates and approximate nearest-neighbour search against exact results."""

import numpy as np
import pytest

from sunledger.operators.similarity import assign_probe_cells, similar_stations
from sunledger.queries import estimates
from sunledger.queries.sql_views import LATEST_READINGS_CTE, positive
from tests.builders import make_df
from tests.compare import rows, run_sql

READINGS_WITH_STATE_SQL = """(SELECT * REPLACE (coalesce(state, '?state?') AS state)
    FROM hourly_readings LEFT JOIN stations USING (station))"""


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT state, month(obs_date), list(glo_mod ORDER BY glo_mod) FROM {READINGS_WITH_STATE_SQL}
            WHERE obs_date IS NOT NULL AND {positive("glo_mod")} GROUP BY ALL""",
    )
    exact = {
        (state, month): values
        for state, month, values in zip(*groups.to_pydict().values())
    }
    actual = rows(estimates.approx_irradiance_quantiles(spark, data_dir))
    assert {(state, month): n for state, month, n, *_ in actual} == {
        key: len(v) for key, v in exact.items()
    }
    for state, month, n, *quantiles in actual:
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(exact[state, month]) == quantile) + 1
            assert np.abs(ranks - probability * n).min() <= 0.005 * n + 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT state, year, count(*), count(DISTINCT (station, obs_date, obs_hour)),
                   count(DISTINCT (station, obs_date))
            FROM {READINGS_WITH_STATE_SQL} WHERE obs_date IS NOT NULL AND obs_hour BETWEEN 1 AND 24
            GROUP BY ROLLUP (year, state)""",
    )
    exact = {
        (state, year): counts
        for state, year, *counts in zip(*groups.to_pydict().values())
    }
    actual = rows(estimates.approx_station_hours(spark, data_dir))
    assert len(actual) == len(exact)
    for level, state, year, n_rows, *distinct_counts in actual:
        assert level == (
            "all" if year is None else "year" if state is None else "state_year"
        )
        assert n_rows == exact[state, year][0]
        assert distinct_counts == pytest.approx(exact[state, year][1:], rel=0.05, abs=3)


def neighbour_recall(
    neighbours: list[tuple], ids: list[int], profiles: np.ndarray
) -> float:
    index_by_id = {station_id: index for index, station_id in enumerate(ids)}
    distances = np.array(
        [np.linalg.norm(profiles - profile, axis=1) for profile in profiles]
    )
    k = min(5, len(ids) - 1)
    assert [row[:2] for row in neighbours] == [
        (station_id, rank) for station_id in ids for rank in range(1, k + 1)
    ]
    assert len(
        {
            (station_id, other)
            for station_id, _, other, _ in neighbours
            if station_id != other
        }
    ) == len(neighbours)

    actual = np.array([row[3] for row in neighbours])
    np.testing.assert_allclose(
        actual,
        [distances[index_by_id[row[0]], index_by_id[row[2]]] for row in neighbours],
        atol=1e-9,
    )
    actual = actual.reshape(-1, k)
    assert (np.diff(actual) >= 0).all()
    return (actual <= np.sort(distances)[:, [k]] + 1e-9).mean()


def search(spark, profiles: np.ndarray, **options) -> float:
    profiles_df = make_df(
        spark, "station bigint, profile array<double>", enumerate(profiles.tolist())
    )
    return neighbour_recall(
        rows(similar_stations(profiles_df, **options)),
        list(range(len(profiles))),
        profiles,
    )


def test_similar_stations_has_full_recall_on_sample_feed(spark, data_dir):
    means = run_sql(
        data_dir,
        f"""WITH {LATEST_READINGS_CTE}
            SELECT station, list(mean ORDER BY obs_hour) AS profile
            FROM (SELECT station, obs_hour, avg(glo_mod) AS mean
                  FROM present SEMI JOIN days USING (station, obs_date) GROUP BY ALL)
            GROUP BY ALL ORDER BY ALL""",
    ).to_pydict()
    neighbours = rows(estimates.approx_similar_stations(spark, data_dir))
    assert (
        neighbour_recall(neighbours, means["station"], np.array(means["profile"])) == 1
    )


def test_search_handles_skew_from_duplicate_profiles(spark):
    rng = np.random.default_rng(1)
    hours = np.arange(24)
    amplitude, peak_hour, width = (
        rng.uniform(*bounds, (2000, 1)) for bounds in ((200, 600), (11, 13), (2, 4))
    )
    unique_profiles = (
        amplitude
        * np.exp(-(((hours - peak_hour) / width) ** 2))
        * rng.normal(1, 0.02, (2000, 24))
    )
    profiles = np.concatenate(
        [
            unique_profiles,
            np.repeat(unique_profiles[:1], 1000, axis=0),
            np.full((1, 24), 1e6),
        ]
    )
    profiles = rng.permutation(profiles)
    assert search(spark, profiles) >= 0.95

    probes_df = assign_probe_cells(
        make_df(
            spark, "station bigint, profile array<double>", enumerate(profiles.tolist())
        ),
        12,
    )
    cell_sizes = [
        count for _, count in rows(probes_df.filter("at_home").groupBy("cell").count())
    ]
    assert (
        probes_df.count() == 12 * len(profiles) and max(cell_sizes) < len(profiles) / 20
    )


def test_search_with_fewer_stations_than_requested_neighbours(spark):
    assert search(spark, np.eye(3, 24)) == 1
    assert similar_stations(
        make_df(spark, "station bigint, profile array<double>", [(1, [0.0] * 24)])
    ).isEmpty()
