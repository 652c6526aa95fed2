"""Next-day forecast of each station's clearness index."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, expr, unix_date

from sunledger.functions.values import is_positive
from sunledger.models.holdout import (
    SupervisedModel,
    feature_vector,
    root_mean_squared_errors,
)
from sunledger.operators.feed import DAY_KEY, latest_readings

MIN_DAYLIGHT_HOURS = 4
RECENT_DAYS = 2

# Smooth the long-term mean with pseudo-observations of mid-range clearness to stabilize stations with little history.
PRIOR_DAYS, PRIOR_CLEARNESS = 30, 0.5


def daily_clearness(feed_df: DataFrame) -> DataFrame:
    """Compute the clearness index (surface / extraterrestrial radiation) and cloud fraction per station and day."""
    is_plausible = expr("glo_mod BETWEEN 0 AND etr") & is_positive("etr")
    daily_df = (
        latest_readings(feed_df, "etr", "glo_mod", "total_cloud_cover")
        .filter(is_plausible)
        .groupBy(*DAY_KEY)
        .agg(
            expr("count(*) AS n_hours"),
            expr("sum(glo_mod) / sum(etr) AS clearness"),
            expr(
                "coalesce(avg(total_cloud_cover) FILTER (WHERE total_cloud_cover BETWEEN 0 AND 10), 5) / 10 AS cloud"
            ),
        )
    )
    return daily_df.filter(f"n_hours >= {MIN_DAYLIGHT_HOURS}").drop("n_hours")


class NextDayClearness(SupervisedModel):
    """Linear model of how daily clearness reverts to the station's recent and long-term means.

    Each day with a clearness value yields an example for the next date, with features from that day and earlier
    ones only. Scoring a feed therefore also forecasts the day after its last date.
    """

    name = "next-day clearness"
    model_type = LinearRegressionModel

    def cases(self, feed_df: DataFrame) -> DataFrame:
        daily_df = daily_clearness(feed_df).withColumn("day_no", unix_date("obs_date"))
        station_window = Window.partitionBy("station").orderBy("day_no")
        cumulative_clearness = (
            F.sum("clearness").over(station_window) + PRIOR_DAYS * PRIOR_CLEARNESS
        )
        return daily_df.select(
            "station",
            date_add("obs_date", 1).alias("obs_date"),
            F.max("clearness").over(station_window.rangeBetween(1, 1)).alias("label"),
            col("clearness").alias("previous"),
            col("cloud").alias("previous_cloud"),
            avg("clearness")
            .over(station_window.rangeBetween(1 - RECENT_DAYS, 0))
            .alias("recent_mean"),
            (
                cumulative_clearness / (count("*").over(station_window) + PRIOR_DAYS)
            ).alias("long_term_mean"),
        )

    def features(self) -> Column:
        # Selected by leave-one-year-out cross-validation on the training set; seasonality gave no improvement.
        return feature_vector(
            ["previous", "recent_mean", "long_term_mean", "previous_cloud"]
        )

    def estimator(self) -> LinearRegression:
        return LinearRegression(regParam=1e-3, solver="normal")

    def predict(
        self, examples_df: DataFrame, model: LinearRegressionModel | None
    ) -> DataFrame:
        if model is None:
            return examples_df.withColumn(
                "predicted", expr("(previous + long_term_mean) / 2")
            )
        clipped_prediction = expr("least(greatest(prediction, 0D), 1D)")
        return (
            model.transform(examples_df)
            .withColumn("predicted", clipped_prediction)
            .drop("prediction")
        )

    def compare(self, predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
        return predictions_df.selectExpr(
            *DAY_KEY, "label AS actual", "previous", "predicted"
        )

    def measure(self, comparison_df: DataFrame) -> DataFrame:
        return root_mean_squared_errors(comparison_df, "predicted", "previous")
