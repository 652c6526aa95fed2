"""Queries whose results are estimates: sketches, approximate search and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.models.clearness import NextDayClearness
from sunledger.models.day_shapes import cluster_days
from sunledger.models.faults import SuspectMeasurements
from sunledger.models.irradiance import IrradianceFromWeather
from sunledger.models.winter_levels import fit_winter_levels
from sunledger.operators import similarity, sketches
from sunledger.operators.feed import complete_days
from sunledger.plans import feed_tables
from sunledger.sources.tables import read_table, write_table
from sunledger.workspace import new_scratch_path


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_readings")


def approx_irradiance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daytime irradiance quantiles per state and calendar month in a single pass over the raw feed.

    The quantiles come from a sketch with a relative rank error of about 0.001. The count is exact.
    """
    return sketches.irradiance_quantiles(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def approx_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed coverage as distinct station-hours and station-days by state and year, by year, and overall.

    HyperLogLog sketches are stored per state and year, and every level is estimated from those sketches alone.
    """
    stations_df = read_table(spark, data_dir, "stations")
    return feed_tables.publish_coverage(
        _read_feed(spark, data_dir), stations_df, new_scratch_path(spark, "sketches")
    )


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five approximate nearest neighbours by mean diurnal profile.

    These can serve as proxies for a station with little history. Distances are exact, but the search may miss some
    of the true nearest neighbours.
    """
    return similarity.similar_stations(
        similarity.mean_profiles(complete_days(_read_feed(spark, data_dir)))
    )


def weather_adjusted_winter_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's winter insolation, controlling for the weather on the dates it reported.

    Fits each complete winter day by least squares as the sum of a station level and a date effect.
    """
    return fit_winter_levels(complete_days(_read_feed(spark, data_dir)))


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group days into six clusters by hourly energy distribution, such as clear mornings or short winter days.

    Returns one row per complete day with nonzero energy, with its cluster and distance to the centroid. The
    centroids are written to a table.
    """
    clusters = cluster_days(complete_days(_read_feed(spark, data_dir)))
    write_table(clusters.means, new_scratch_path(spark, "day-shapes"))
    return clusters.days


def irradiance_from_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts irradiance from weather data, for sites without a radiometer.

    Returns one prediction per daylight hour in the test set (2020 onward), with a constant-clearness baseline.
    """
    return (
        IrradianceFromWeather()
        .train(_read_feed(spark, data_dir), new_scratch_path(spark, "irradiance"))
        .predictions
    )


def next_day_clearness_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that forecasts the clearness index one day ahead.

    Returns one prediction per day in the test set (2020 onward), with the previous day as a persistence baseline.
    """
    return (
        NextDayClearness()
        .train(_read_feed(spark, data_dir), new_scratch_path(spark, "clearness"))
        .predictions
    )


def suspect_measurement_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fault classifier for measurements not yet flagged, using historical quality flags as labels.

    Returns one row per measurement in the test set (2020 onward), with a score from 0 to 1 and its actual label.
    """
    return (
        SuspectMeasurements()
        .train(_read_feed(spark, data_dir), new_scratch_path(spark, "faults"))
        .predictions
    )
