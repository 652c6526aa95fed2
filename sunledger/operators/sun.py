"""Solar position analytics: station clock offset detection and optimal panel tilt."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from sunledger.functions.dates import season_name
from sunledger.functions.geo import has_valid_coordinates
from sunledger.functions.values import is_valid_measurement
from sunledger.operators.feed import latest_readings
from sunledger.operators.ordering import top_n_per_group

# Standard approximations of solar declination and the equation of time, both in degrees.
_DECLINATION = "23.45D * sin(2 * pi() * (dayofyear(obs_date) + 284) / 365)"
_YEAR_ANGLE = "2 * pi() * (dayofyear(obs_date) - 81) / 364"
_EQUATION_OF_TIME = f"(9.87D * sin(2 * {_YEAR_ANGLE}) - 7.53D * cos({_YEAR_ANGLE}) - 1.5D * sin({_YEAR_ANGLE})) / 4"

# Exclude hours near sunrise and sunset, where the reported position covers only the sunlit part of the hour.
MAX_AUDITED_ZENITH = 80

# Offset threshold in minutes. Beyond it, the clock is closer to another time zone than to its own.
MAX_CLOCK_OFFSET = 30

# Fraction of global radiation reflected by typical ground.
GROUND_ALBEDO = 0.2
TILTS = range(0, 91, 5)


def _clock_fit_sums(feed: DataFrame) -> DataFrame:
    """Aggregate the location-independent sums for the least-squares clock fit, one row per station.

    ``p`` and ``q`` are the cosine and sine terms of the hour angle at the standard meridian of the station's time zone.
    """
    readings = latest_readings(feed, "zenith").filter(
        f"zenith BETWEEN 0 AND {MAX_AUDITED_ZENITH}"
    )
    fit_terms = readings.selectExpr(
        "station",
        f"radians({_DECLINATION}) AS declination",
        f"radians(15 * (obs_hour - 12.5D) + {_EQUATION_OF_TIME}) AS hour_angle",
        "cos(radians(zenith)) AS z",
        "sin(declination) AS d",
        "cos(declination) * cos(hour_angle) AS p",
        "-cos(declination) * sin(hour_angle) AS q",
    )
    product_sums = (
        expr(f"sum({a} * {b}) AS {a}{b}")
        for a, b in ("pp", "pq", "qq", "pz", "qz", "pd", "qd")
    )
    return fit_terms.groupBy("station").agg(expr("count(*) AS n_hours"), *product_sums)


def clock_audit(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate each station's clock offset in minutes from its reported solar positions.

    A positive offset means the reported position is ahead of that expected for the registered location and time
    zone. A wrong time zone or longitude, or a logger on daylight saving time, shows up as a ``suspect`` offset.
    The cosine of the zenith is sinusoidal in the hour angle, so its phase comes from a linear fit using five sums.
    ``offset_minutes`` is null if the readings are too few or too similar to determine the phase.
    """
    valid_stations = stations.filter(has_valid_coordinates()).filter(
        "timezone IS NOT NULL"
    )
    # Location shifts all hour angles equally, so rotate the sums instead of joining hourly rows to the registry.
    enriched_sums = (
        _clock_fit_sums(feed)
        .join(valid_stations, "station")
        .withColumns(
            {
                "u": expr("cos(radians(longitude - 15D * timezone))"),
                "v": expr("sin(radians(longitude - 15D * timezone))"),
                "py": expr("pz - sin(radians(latitude)) * pd"),
                "qy": expr("qz - sin(radians(latitude)) * qd"),
            }
        )
    )
    # Regress y = z - sin(latitude) * d on the rotated terms c = u * p + v * q and s = u * q - v * p.
    product_sums = (
        "sum(u * u * pp + 2 * u * v * pq + v * v * qq) AS cc",
        "sum(u * v * (qq - pp) + (u * u - v * v) * pq) AS cs",
        "sum(v * v * pp - 2 * u * v * pq + u * u * qq) AS ss",
        "sum(u * py + v * qy) AS cy",
        "sum(u * qy - v * py) AS sy",
    )
    phase_sql = "IF(cc * ss - cs * cs > 1e-3 * pow(cc + ss, 2), atan2(cc * sy - cs * cy, ss * cy - cs * sy), NULL)"
    return (
        enriched_sums.groupBy("station")
        .agg(expr("coalesce(sum(n_hours), 0) AS n_hours"), *map(expr, product_sums))
        .selectExpr("station", "n_hours", f"4 * degrees({phase_sql}) AS offset_minutes")
        .withColumn("suspect", F.abs("offset_minutes") > MAX_CLOCK_OFFSET)
    )


def _tilted_energy(tilt: int) -> str:
    """Build SQL for the total radiation on a south-facing plane, using the Liu-Jordan isotropic sky model."""
    cos_tilt = math.cos(math.radians(tilt))
    sin_tilt = math.sin(math.radians(tilt))
    direct_sql = (
        f"sum(greatest({cos_tilt}D * from_above + {sin_tilt}D * from_south, 0D))"
    )
    return f"{direct_sql} + {(1 + cos_tilt) / 2}D * sum(dif_mod) + {GROUND_ALBEDO * (1 - cos_tilt) / 2}D * sum(glo_mod)"


def best_tilts(feed: DataFrame, tilts: Sequence[int] = TILTS) -> DataFrame:
    """Return the ``tilt`` in degrees that maximises energy on a south-facing panel, per station and season.

    ``tilted_wh`` and ``flat_wh`` are summed over the ``n_hours`` daylight hours in which all inputs are valid.
    Ties are broken by the lowest tilt.
    """
    radiation_cols = ("glo_mod", "dir_mod", "dif_mod")
    daylight = (
        latest_readings(feed, "zenith", "azimuth", *radiation_cols)
        .filter("zenith >= 0 AND zenith < 90 AND azimuth BETWEEN 0 AND 360")
        .filter(
            is_valid_measurement("glo_mod")
            & is_valid_measurement("dir_mod")
            & is_valid_measurement("dif_mod")
        )
        .withColumns(
            {
                "from_above": expr("dir_mod * cos(radians(zenith))"),
                "from_south": expr(
                    "-dir_mod * sin(radians(zenith)) * cos(radians(azimuth))"
                ),
            }
        )
    )
    # Aggregate all tilts first and unpivot afterwards to avoid exploding each hourly row by the number of tilts.
    structs = ", ".join(
        f"struct({tilt:d} AS tilt, {_tilted_energy(tilt)} AS tilted_wh)"
        for tilt in tilts
    )
    totals = daylight.groupBy("station", season_name("obs_date").alias("season")).agg(
        expr("count(*) AS n_hours"),
        expr(f"{_tilted_energy(0)} AS flat_wh"),
        expr(f"array({structs}) AS choices"),
    )
    best = top_n_per_group(
        totals.selectExpr("*", "inline(choices)"),
        ["station", "season"],
        [desc("tilted_wh"), "tilt"],
    )
    return best.select("station", "season", "n_hours", "tilt", "tilted_wh", "flat_wh")
