import itertools
import math

import pytest

from sunledger.operators import sun
from sunledger.queries.sun import station_clock_audit
from tests.builders import feed, make_reading, station, stations
from tests.compare import rows

# Almanac reference values: solar declination in degrees and equation of time in minutes.
ALMANAC = {
    "2019-02-11": (-13.9, -14.2),
    "2019-06-21": (23.4, -1.8),
    "2019-11-03": (-15.1, 16.4),
}


def zenith(
    date: str, utc_hour: float, latitude: float = 35.25, longitude: float = -101.5
) -> float:
    declination, equation_of_time = ALMANAC[date]
    hour_angle = 15 * (utc_hour - 12) + longitude + equation_of_time / 4
    lat, dec, angle = map(math.radians, (latitude, declination, hour_angle))
    return math.degrees(
        math.acos(
            math.sin(lat) * math.sin(dec)
            + math.cos(lat) * math.cos(dec) * math.cos(angle)
        )
    )


def test_clock_timezone_and_longitude_errors_are_reported_as_offsets(spark):
    # All loggers share one location. Station 2's logger uses daylight saving time.
    logger_utc_offsets = {1: -6, 2: -5, 3: -6, 4: -6, 6: -6}
    ids = itertools.count()
    records = [
        make_reading(
            next(ids),
            station_id,
            date,
            hour,
            zenith=zenith(date, hour - 0.5 - utc_offset),
        )
        for (station_id, utc_offset), date, hour in itertools.product(
            logger_utc_offsets.items(), ALMANAC, range(1, 25)
        )
    ]
    records += [
        make_reading(next(ids), 5, "2019-06-21", hour, zenith=z)
        for hour, z in ((12, 20.0), (13, math.nan))
    ]
    misconfigured = (
        station(3, timezone=-8),
        station(4, longitude=-116.5),
        station(6, latitude=-999.0),
    )
    audit = sun.clock_audit(
        feed(spark, records),
        stations(spark, station(1), station(2), station(5), *misconfigured),
    )
    assert rows(audit, "station", "offset_minutes", "suspect") == [
        (1, pytest.approx(0, abs=1), False),
        (2, pytest.approx(-60, abs=1), True),
        (3, pytest.approx(-120, abs=1), True),
        (4, pytest.approx(60, abs=1), True),
        (5, None, None),
    ]


def test_offsets_wrap_at_12_hours_and_duplicate_stations_share_one_fit(spark):
    hours = itertools.product((1, 2), ALMANAC, range(1, 25))
    records = [
        make_reading(i, station_id, date, h, zenith=zenith(date, h + 5.5))
        for i, (station_id, date, h) in enumerate(hours)
    ]
    stations_df = stations(
        spark, station(1, timezone=8), station(2), station(2, timezone=-8)
    )
    assert rows(
        sun.clock_audit(feed(spark, records), stations_df),
        "station",
        "n_hours",
        "offset_minutes",
    ) == [
        (1, 29, pytest.approx(-600, abs=1)),
        (2, 58, pytest.approx(-60, abs=1)),
    ]


def test_sample_feed_has_no_suspect_clocks(spark, data_dir):
    assert rows(station_clock_audit(spark, data_dir).select("suspect").distinct()) == [
        (False,)
    ]


def test_best_tilt_faces_direct_beam_and_is_zero_for_diffuse_sky(spark):
    beam = {
        "zenith": 60.0,
        "azimuth": 180.0,
        "glo_mod": 0.0,
        "dir_mod": 800.0,
        "dif_mod": 0.0,
    }
    cases = [
        beam,
        beam | {"azimuth": 0.0},
        beam | {"dir_mod": 0.0, "dif_mod": 90.0, "glo_mod": 90.0},
    ]
    cases += [beam | {"dif_mod": -9900.0}, beam | {"zenith": 99.0}]
    tilts = sun.best_tilts(
        feed(
            spark,
            [
                make_reading(i, i, "2019-01-01", 12, **fields)
                for i, fields in enumerate(cases)
            ],
        )
    )
    assert rows(tilts, "station", "tilt", "tilted_wh", "flat_wh") == [
        pytest.approx(row)
        for row in [(0, 60, 800, 400), (1, 0, 400, 400), (2, 0, 90, 90)]
    ]
