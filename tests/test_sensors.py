import datetime
import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sunledger.operators import sensors
from sunledger.operators.feed import HOUR_KEY
from sunledger.operators.homogenize import homogenize
from sunledger.queries import sensors as sensor_queries
from sunledger.queries.sql_views import positive
from sunledger.sources.tables import read_table
from tests.builders import day, feed, make_reading, station, stations
from tests.compare import rows, run_sql


def huber_gain_by_bisection(x, y):
    x, y = np.array(x, float), np.array(y, float)
    low, high = 0.0, (y / x).max()
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if x @ np.clip(y - mid * x, -20, 20) > 0 else (low, mid)
    return high


def test_robust_gain_matches_reference_on_sample_feed(spark, data_dir, as_on_a_cluster):
    pairs = run_sql(
        data_dir,
        f"""SELECT station, list(glo_mod) AS x, list(meas_glo) AS y FROM (SELECT DISTINCT * FROM hourly_readings)
            WHERE {positive("glo_mod")} AND {positive("meas_glo")} GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (station_id, len(x), huber_gain_by_bisection(x, y), np.dot(x, y) / np.dot(x, x))
        for station_id, x, y in zip(*pairs.to_pydict().values())
    ]
    np.testing.assert_allclose(
        rows(sensor_queries.robust_sensor_gain(spark, data_dir)), expected, rtol=1e-10
    )


def test_robust_gain_edge_cases(spark):
    samples = {
        1: [(200.0, 150.0)],
        2: [(100.0, 100.0), (100.0, 300.0)],
        3: [(0.1, 50.0), (0.2, 90.0), (0.3, 400.0)],
        4: [(500.0, 450.0)] * 9
        + [(500.0, 3000.0), (math.nan, 1.0), (5.0, math.inf), (0.0, 1.0), (1.0, None)],
    }
    ids = itertools.count()
    records = [
        make_reading(next(ids), station_id, None, None, glo_mod=x, meas_glo=y)
        for station_id in samples
        for x, y in samples[station_id]
    ]
    gains = rows(
        sensors.robust_gain(feed(spark, records + records)),
        "station",
        "n_readings",
        "gain",
    )
    # Stations 2 and 3 have an interval of optimal gains; the smallest is returned.
    np.testing.assert_allclose(
        gains, [(1, 1, 0.75), (2, 2, 1.2), (3, 3, 700), (4, 10, (450 + 20 / 9) / 500)]
    )


def test_stuck_run_spans_midnight_and_is_broken_by_correction(spark):
    hours = [
        ("2019-12-31", 23),
        ("2019-12-31", 24),
        ("2020-01-01", 1),
        ("2020-01-01", 2),
    ]
    records = [
        make_reading(
            10 * station_id + i, station_id, *hour, meas_glo=7.0, meas_glo_flag=flag
        )
        for station_id in (1, 2)
        for i, (hour, flag) in enumerate(zip(hours, (3, 4, 99, None)))
    ]
    records.append(make_reading(99, 2, *hours[1], meas_glo=None))
    assert rows(sensors.find_stuck_runs(feed(spark, records))) == [
        (1, day("2019-12-31"), 23, 4, 7.0, 1)
    ]


HOURLY_SOLAR_PROFILE = np.maximum(0, 36 - (np.arange(1, 25) - 12.0) ** 2)


@pytest.fixture(scope="module")
def homogenized(spark):
    """Homogenize a synthetic series with two gain shifts and every outage type, and attach the ground truth."""
    rng = np.random.default_rng(9)
    ids = itertools.count()
    records, ground_truth = [], []
    for offset in range(150):
        date = str(day("2019-01-01") + datetime.timedelta(offset))
        model_values = HOURLY_SOLAR_PROFILE * rng.uniform(5, 20)
        gain = (
            (1.1, 0.8, 0.95)[offset // 50]
            * rng.normal(1, 0.005)
            * (0.4 if offset == 20 else 1)
        )
        ground_truth += list(0.95 * model_values)
        for hour, value in enumerate(model_values, start=1):
            measured = {
                "meas_glo": value * gain,
                "meas_glo_flag": 99 if 60 <= offset < 70 else 1,
            }
            if not 110 <= offset < 130:
                records.append(
                    make_reading(next(ids), 1, date, hour, glo_mod=value, **measured)
                )
            if offset != 120:
                records += [
                    make_reading(next(ids), n, date, hour, glo_mod=value * n / 2.5)
                    for n in (2, 3)
                ]
    stations_df = stations(
        spark,
        *(station(station_id, latitude=35.0 + station_id) for station_id in (1, 2, 3)),
    )
    return (
        homogenize(feed(spark, records), stations_df)
        .orderBy("obs_date", "obs_hour")
        .toPandas()
        .assign(truth=ground_truth)
    )


def test_homogenized_series_has_no_gaps_and_labels_sources(homogenized):
    expected = ["measured"] * 150
    expected[60:70], expected[110:130] = ["model"] * 10, ["neighbours"] * 20
    expected[20], expected[120] = "model", "normal"
    assert homogenized["source"].tolist() == np.repeat(expected, 24).tolist()
    assert set(zip(homogenized["station"], homogenized["component"])) == {(1, "glo")}
    assert np.isfinite(homogenized["value"]).all()


def test_homogenized_series_recovers_ground_truth(homogenized):
    without_normals = homogenized[homogenized["source"] != "normal"]
    np.testing.assert_allclose(
        without_normals["value"], without_normals["truth"], rtol=0.02
    )
    np.testing.assert_allclose(
        homogenized["factor"].dropna().unique(), [0.95 / 1.1, 0.95 / 0.8, 1], rtol=0.01
    )


def test_small_and_late_gain_shifts_are_corrected_per_component(spark):
    records, ids = [], itertools.count()
    for offset, (hour, irradiance) in itertools.product(
        range(60), enumerate(HOURLY_SOLAR_PROFILE, start=1)
    ):
        gains = {
            "glo": 1.025 if offset >= 30 else 1,
            "dir": 1.12 if offset >= 55 else 1,
            "dif": 0.9,
        }
        values = {}
        for name, gain in gains.items():
            values |= {
                f"{name}_mod": irradiance,
                f"meas_{name}": irradiance * gain,
                f"meas_{name}_flag": 1,
            }
        records.append(
            make_reading(
                next(ids),
                1,
                str(day("2019-01-01") + datetime.timedelta(offset)),
                hour,
                **values,
            )
        )
    noon_df = homogenize(feed(spark, records), stations(spark, station(1))).where(
        "obs_hour = 12"
    )
    levels = noon_df.selectExpr(
        "component", "source", "round(value / 36, 6)"
    ).distinct()
    assert rows(levels) == [
        ("dif", "measured", 0.9),
        ("dir", "measured", 1.12),
        ("glo", "measured", 1.025),
    ]


def test_holdout_error_per_source_is_within_limits(spark, large_data_dir):
    feed_df, stations_df = (
        read_table(spark, large_data_dir, name)
        for name in ("hourly_readings", "stations")
    )
    bucket = "pmod(hash(station, obs_date), 20)"
    flags = {
        f"meas_{name}_flag": expr(f"IF({bucket} = 0, 99, meas_{name}_flag)")
        for name in sensors.COMPONENTS
    }
    masked_df = feed_df.withColumns(flags).where(
        f"{bucket} != 1 AND pmod(hash(obs_date), 20) != 2"
    )
    truth_df = (
        homogenize(feed_df, stations_df)
        .where("source = 'measured'")
        .withColumnRenamed("value", "truth")
    )
    filled_df = homogenize(masked_df, stations_df).join(
        truth_df.drop("source"), ["component", *HOUR_KEY]
    )
    errors = dict(
        rows(
            filled_df.groupBy("source").agg(
                expr("sum(abs(value - truth)) / sum(truth)")
            )
        )
    )
    limits = {"measured": 0.01, "model": 0.1, "neighbours": 0.4, "normal": 0.5}
    assert sorted(errors, key=errors.get) == list(limits)
    assert all(errors[source] < limit for source, limit in limits.items()), errors
