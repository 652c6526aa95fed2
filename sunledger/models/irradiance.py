"""Estimate global irradiance from sun position, cloud, water vapour and aerosol for hours with only weather data."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sunledger.functions.values import is_positive
from sunledger.models.holdout import (
    SupervisedModel,
    feature_vector,
    root_mean_squared_errors,
)
from sunledger.operators.feed import HOUR_KEY, latest_readings

# Extraterrestrial normal irradiance, in W/m². Used to estimate cos(zenith) when zenith is missing.
SOLAR_CONSTANT = 1367

# Maps each atmospheric input to (maximum valid value, default for missing or out-of-range values).
ATMOSPHERE = {"precip_water": (10, 2.0), "aod": (5, 0.1)}


class IrradianceFromWeather(SupervisedModel):
    """Models the clearness index: the fraction of ``etr`` that reaches the ground.

    The index is the product of a cloud term and a clear-sky term that decreases with air mass, water vapour
    and aerosol. The expanded product is linear in its coefficients, so it can be fitted in a single pass.
    Weighting by the square of ``etr`` makes the fit minimise the error in W/m².
    """

    name = "irradiance from weather"
    model_type = LinearRegressionModel

    def cases(self, feed: DataFrame) -> DataFrame:
        hourly_df = latest_readings(
            feed, "etr", "glo_mod", "zenith", "total_cloud_cover", *ATMOSPHERE
        )
        cos_zenith = f"IF(zenith BETWEEN 0 AND 90, cos(radians(zenith)), least(etr / {SOLAR_CONSTANT}, 1))"
        return (
            hourly_df.filter(is_positive("etr"))
            .filter("total_cloud_cover BETWEEN 0 AND 10")
            .selectExpr(
                *HOUR_KEY,
                "etr",
                "IF(glo_mod BETWEEN 0 AND etr, glo_mod, NULL) AS actual",
                "actual / etr AS label",
                f"pow(least(etr / {SOLAR_CONSTANT}, 1), 2) AS weight",
                "total_cloud_cover / 10 AS cloud",
                f"-ln(greatest({cos_zenith}, 0.03)) AS log_air_mass",
                *(
                    f"IF({name} BETWEEN 0 AND {max_value}, {name}, {default}) AS {name}"
                    for name, (max_value, default) in ATMOSPHERE.items()
                ),
            )
        )

    def features(self) -> Column:
        clear_sky_terms = ["1", "log_air_mass", "log_air_mass * log_air_mass"]
        clear_sky_terms += [
            term for name in ATMOSPHERE for term in (name, f"{name} * log_air_mass")
        ]
        cloud_terms = ["1", "cloud", "cloud * cloud", "cloud * cloud * cloud"]
        # Drop the first product: it is constant and already covered by the intercept.
        return feature_vector(
            [f"{sky} * {cloud}" for cloud in cloud_terms for sky in clear_sky_terms][1:]
        )

    def estimator(self) -> LinearRegression:
        return LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")

    def predict(
        self, features_df: DataFrame, model: LinearRegressionModel | None
    ) -> DataFrame:
        if model is None:
            return features_df.withColumn("predicted", lit(None).cast("double"))
        predicted = expr("etr * least(greatest(prediction, 0D), 1D)")
        return (
            model.transform(features_df)
            .withColumn("predicted", predicted)
            .drop("prediction")
        )

    def compare(self, predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
        clearness = train_df.selectExpr("sum(actual) / sum(etr)").scalar()
        return predictions_df.select(
            *HOUR_KEY, "actual", (col("etr") * clearness).alias("baseline"), "predicted"
        )

    def measure(self, comparison_df: DataFrame) -> DataFrame:
        return root_mean_squared_errors(comparison_df, "predicted", "baseline")
