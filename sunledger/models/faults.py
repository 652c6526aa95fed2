"""Detect faulty measurements, using the stations' quality flags as training labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag, lead, when

from sunledger.functions.values import (
    flag_failed,
    flag_passed,
    is_positive,
    is_valid_measurement,
)
from sunledger.models.holdout import SupervisedModel, feature_vector
from sunledger.operators.feed import DAY_KEY, HOUR_KEY, latest_readings
from sunledger.operators.ordering import with_preceding_sums

# Offset in W/m^2 added to a ratio's numerator and denominator, so that rounding at dawn does not look like a fault.
NOISE_FLOOR = 3


def area_under_curve(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the fraction of failed-passed pairs where the failed row scores higher.

    Ties count as half. Pairs are counted with a cumulative sum over the sorted scores and are never materialized.
    """
    score_counts_df = scored_df.groupBy("score").agg(
        expr("count_if(failed) AS n_failed"), expr("count_if(NOT failed) AS n_passed")
    )
    return with_preceding_sums(
        score_counts_df, ["score"], passed_below=col("n_passed")
    ).selectExpr(
        "coalesce(sum(n_failed + n_passed), 0) AS n_rows",
        """try_divide(sum(n_failed * (passed_below + n_passed / 2)),
                      double(sum(n_failed)) * sum(n_passed)) AS area_under_curve""",
    )


class SuspectMeasurements(SupervisedModel):
    """Predicts which deviations from modelled irradiance get flagged: spikes, covered sensors and stuck values."""

    name = "suspect measurements"
    model_type = LogisticRegressionModel

    def cases(self, feed_df: DataFrame) -> DataFrame:
        hourly_df = (
            latest_readings(feed_df, "glo_mod", "meas_glo", "meas_glo_flag")
            .filter(is_positive("glo_mod") & is_valid_measurement("meas_glo"))
            .withColumn(
                "departure",
                expr(
                    f"abs(ln((meas_glo + {NOISE_FLOOR}) / (glo_mod + {NOISE_FLOOR})))"
                ),
            )
        )
        window = Window.partitionBy(*DAY_KEY).orderBy("obs_hour")
        reading = col("meas_glo")
        is_repeated = reading.eqNullSafe(
            lag(reading).over(window)
        ) | reading.eqNullSafe(lead(reading).over(window))
        label = when(flag_failed("meas_glo_flag"), 1.0).when(
            flag_passed("meas_glo_flag"), 0.0
        )
        return hourly_df.select(
            *HOUR_KEY,
            "departure",
            avg(expr("least(departure, 0.7)"))
            .over(window.rowsBetween(-1, 1))
            .alias("nearby_departure"),
            is_repeated.cast("int").alias("repeated"),
            label.alias("label"),
        )

    def features(self) -> Column:
        # Piecewise-linear in the deviation: small values are calibration error, and very large ones add no signal.
        piecewise_terms = [f"least(departure, {knot})" for knot in (0.1, 0.2, 0.4, 0.8)]
        return feature_vector([*piecewise_terms, "nearby_departure", "repeated"])

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(
            regParam=1e-3, maxIter=25, tol=1e-4, family="binomial"
        )

    def predict(
        self, examples_df: DataFrame, model: LogisticRegressionModel | None
    ) -> DataFrame:
        if model is None:
            return examples_df.withColumn("score", expr("1 - exp(-departure)"))
        return model.transform(examples_df).select(
            *examples_df.columns, vector_to_array("probability")[1].alias("score")
        )

    def compare(self, predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
        return predictions_df.selectExpr(*HOUR_KEY, "label = 1 AS failed", "score")

    def measure(self, comparison_df: DataFrame) -> DataFrame:
        return area_under_curve(comparison_df)
