"""Test the mathematical invariants of fitted models and their accuracy on held-out days."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from sunledger.models.clearness import NextDayClearness
from sunledger.models.day_shapes import cluster_days
from sunledger.models.faults import SuspectMeasurements
from sunledger.models.irradiance import IrradianceFromWeather
from sunledger.models.winter_levels import fit_winter_levels
from sunledger.operators.feed import complete_days
from sunledger.queries import estimates
from sunledger.queries.sql_views import IN_WINTER, LATEST_READINGS_CTE, positive, usable
from sunledger.sources.tables import read_table
from tests.builders import day, feed, make_df, make_reading
from tests.compare import assert_same_table, rows, run_sql

DAYS_SCHEMA = "station bigint, obs_date date, total double, hours array<double>"
DAYLIGHT_CTE = f"{LATEST_READINGS_CTE}, daylight AS (FROM settled WHERE {positive('etr')} AND glo_mod BETWEEN 0 AND etr)"


@pytest.fixture(scope="module")
def sample_feed(spark, data_dir):
    return read_table(spark, data_dir, "hourly_readings")


def rmse(pdf: pd.DataFrame, column: str) -> float:
    return np.sqrt(((pdf[column] - pdf["actual"]) ** 2).mean())


def assert_least_squares(fit_pdf: pd.DataFrame) -> None:
    residual = fit_pdf["total"] - fit_pdf["station_level"] - fit_pdf["date_effect"]
    assert residual.notna().all() and abs(fit_pdf["date_effect"].mean()) < 0.01
    for key, effect in (("station", "station_level"), ("obs_date", "date_effect")):
        assert residual.groupby(fit_pdf[key]).mean().abs().max() < 0.01
        assert fit_pdf.groupby(key)[effect].nunique().max() == 1


def test_winter_levels_on_sample_feed(spark, data_dir):
    fit = estimates.weather_adjusted_winter_levels(spark, data_dir).toArrow()
    days = run_sql(
        data_dir,
        f"WITH {LATEST_READINGS_CTE} SELECT station, obs_date, total FROM days WHERE {IN_WINTER}",
    )
    assert_same_table(fit.select(days.column_names), days)
    assert_least_squares(fit.to_pandas())


def test_winter_levels_with_minimal_station_overlap(spark):
    rng = np.random.default_rng(2)
    chain = [
        (station_id, station_id + offset)
        for station_id in range(12)
        for offset in (0, 1)
    ]
    disconnected = [(50, 40), (50, 41), (51, 40), (51, 41), (60, 50)]
    days = [
        (n, day("2020-01-01") + datetime.timedelta(d), rng.uniform(0, 5000))
        for n, d in chain + disconnected
    ]
    assert_least_squares(
        fit_winter_levels(make_df(spark, DAYS_SCHEMA, days)).toPandas()
    )


def test_cluster_days_on_sample_feed(sample_feed):
    days_df = complete_days(sample_feed)
    clusters = cluster_days(days_df)
    assigned_pdf = clusters.days.join(
        days_df.drop("total"), ["station", "obs_date"]
    ).toPandas()
    profiles = np.stack(assigned_pdf["hours"]) / assigned_pdf[["total"]].to_numpy()
    centroids = np.array(
        [
            profiles[assigned_pdf["cluster"] == cluster].mean(axis=0)
            for cluster in range(6)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert len(assigned_pdf) == days_df.where("total > 0").count()
    np.testing.assert_allclose(
        assigned_pdf["distance"],
        distances[np.arange(len(profiles)), assigned_pdf["cluster"]],
    )
    assert (distances.argmin(axis=1) == assigned_pdf["cluster"]).mean() >= 0.97
    assert rows(clusters.means, "cluster", "n_days") == sorted(
        assigned_pdf["cluster"].value_counts().items()
    )


def test_cluster_days_with_fewer_profiles_than_clusters(spark):
    morning = [1.0] * 12 + [0.0] * 12
    evening = [0.0] * 12 + [1.0] * 12
    hours = [morning, [2 * value for value in morning], evening, [0.0] * 24]
    days_df = make_df(
        spark,
        DAYS_SCHEMA,
        [(n, day("2020-01-01"), sum(h), h) for n, h in enumerate(hours)],
    )
    (_, first, distance), (_, second, _), (_, third, _) = rows(
        cluster_days(days_df).days, "station", "cluster", "distance"
    )
    assert first == second != third and distance == 0


def test_irradiance_model_halves_baseline_rmse(sample_feed, data_dir, tmp_path):
    model = IrradianceFromWeather()
    model_dir = str(tmp_path / "model")
    predictions_df, metrics = model.train(sample_feed, model_dir)
    expected_sql = f"""WITH {DAYLIGHT_CTE}, cases AS (FROM daylight WHERE total_cloud_cover BETWEEN 0 AND 10)
        SELECT station, obs_date, obs_hour, glo_mod AS actual,
               etr * (SELECT sum(glo_mod) / sum(etr) FROM cases WHERE year(obs_date) < 2020) AS baseline
        FROM cases WHERE year(obs_date) >= 2020"""
    assert_same_table(
        predictions_df.drop("predicted").toArrow(), run_sql(data_dir, expected_sql)
    )
    holdout_pdf = predictions_df.toPandas()
    assert metrics["predicted_rmse"] == pytest.approx(rmse(holdout_pdf, "predicted"))
    assert rmse(holdout_pdf, "predicted") <= 0.5 * rmse(holdout_pdf, "baseline")

    weather_only = make_reading(
        1,
        7,
        "2030-06-01",
        12,
        etr=900.0,
        total_cloud_cover=0,
        aod=-9900.0,
        zenith=np.nan,
    )
    ((prediction,),) = rows(
        model.score(feed(sample_feed.sparkSession, [weather_only]), model_dir),
        "predicted",
    )
    assert 450 < prediction <= 900


def test_clearness_forecast_beats_persistence_baseline(sample_feed, data_dir, tmp_path):
    model = NextDayClearness()
    model_dir = str(tmp_path / "model")
    predictions_df, metrics = model.train(sample_feed, model_dir)
    expected_sql = f"""WITH {DAYLIGHT_CTE},
        clear AS (
            SELECT station, obs_date, sum(glo_mod) / sum(etr) AS k FROM daylight GROUP BY ALL HAVING count(*) >= 4)
        SELECT a.station, a.obs_date, a.k AS actual, b.k AS previous
        FROM clear a JOIN clear b ON a.station = b.station AND a.obs_date = b.obs_date + 1
        WHERE year(a.obs_date) >= 2020"""
    assert_same_table(
        predictions_df.drop("predicted").toArrow(), run_sql(data_dir, expected_sql)
    )
    holdout_pdf = predictions_df.toPandas()
    assert holdout_pdf["predicted"].between(0, 1).all()
    assert metrics["previous_rmse"] == pytest.approx(rmse(holdout_pdf, "previous"))
    assert rmse(holdout_pdf, "predicted") <= 0.99 * rmse(holdout_pdf, "previous")

    # Check for data leakage: withholding the target date and all later dates must not change the forecast.
    target_date = holdout_pdf["obs_date"].mode()[0]
    forecast_pdf = model.score(
        sample_feed.where(col("obs_date") < target_date), model_dir
    ).toPandas()
    joined_pdf = holdout_pdf[holdout_pdf["obs_date"] == target_date].merge(
        forecast_pdf, on=["station", "obs_date"], how="left"
    )
    np.testing.assert_allclose(joined_pdf["predicted_x"], joined_pdf["predicted_y"])


def test_fault_model_ranks_failed_measurements_above_passed(
    sample_feed, data_dir, tmp_path
):
    model = SuspectMeasurements()
    model_dir = str(tmp_path / "model")
    predictions_df, metrics = model.train(sample_feed, model_dir)
    expected_sql = f"""WITH {LATEST_READINGS_CTE}
        SELECT station, obs_date, obs_hour, meas_glo_flag > 3 AS failed FROM settled
        WHERE {positive("glo_mod")} AND {usable("meas_glo")} AND meas_glo_flag BETWEEN 1 AND 98
          AND year(obs_date) >= 2020"""
    assert_same_table(
        predictions_df.drop("score").toArrow(), run_sql(data_dir, expected_sql)
    )
    holdout_pdf = predictions_df.toPandas()
    failed, passed = (
        holdout_pdf["score"][holdout_pdf["failed"] == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(failed[:, None] - passed).mean() + 1) / 2
    assert holdout_pdf["score"].between(0, 1).all()
    assert metrics["area_under_curve"] == pytest.approx(auc) and auc >= 0.8

    unlabelled_pdf = model.score(
        sample_feed.withColumn("meas_glo_flag", lit(99)), model_dir
    ).toPandas()
    joined_pdf = holdout_pdf.merge(
        unlabelled_pdf, on=["station", "obs_date", "obs_hour"], how="left"
    )
    np.testing.assert_allclose(joined_pdf["score_x"], joined_pdf["score_y"])


def make_small_feed(spark, *dates: str):
    values = {
        "etr": 800.0,
        "glo_mod": 400.0,
        "meas_glo": 390.0,
        "meas_glo_flag": 1,
        "total_cloud_cover": 5,
    }
    hours = [(date, hour) for date in dates for hour in range(10, 15)]
    return feed(
        spark, [make_reading(n, 7, *hour, **values) for n, hour in enumerate(hours)]
    )


@pytest.mark.parametrize(
    ("learner", "column", "untrained", "trained"),
    [
        (IrradianceFromWeather(), "predicted", None, 400),
        (NextDayClearness(), "predicted", 0.5, 0.5),
        (SuspectMeasurements(), "score", 0.025, 0),
    ],
    ids=["irradiance", "clearness", "faults"],
)
def test_models_handle_empty_and_constant_training_data(
    spark, tmp_path, learner, column, untrained, trained
):
    holdout_dates = ("2020-01-01", "2020-01-02")
    for name, train_dates, expected in (
        ("none", (), untrained),
        ("flat", ("2019-01-01", "2019-01-02"), trained),
    ):
        predictions_df, _ = learner.train(
            make_small_feed(spark, *train_dates, *holdout_dates), str(tmp_path / name)
        )
        assert rows(predictions_df.select(column).distinct()) == [
            (pytest.approx(expected, abs=1e-3),)
        ]


def test_training_succeeds_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), count("id")).collect()
    readings_df = make_small_feed(spark, "2019-01-01", "2020-01-01")
    assert (
        SuspectMeasurements()
        .train(readings_df, str(tmp_path / "model"))
        .metrics["n_rows"]
        == 5
    )
