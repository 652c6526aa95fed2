"""Edge-case input tables. All data is synthetic, and the corrupted text is intentional."""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from sunledger.schemas import INPUT_TABLES, OBSERVATION_FIELDS
from sunledger.sources.tables import table_path
from tests.builders import (
    HEADER,
    make_arrow_table,
    day,
    make_metadata_line,
    make_reading,
    station,
    make_tar_gz,
    parse_utc,
)

EDGE_CASE_NUMBERS = [
    "",
    " 7 ",
    "4d",
    "3e1",
    ".5",
    "7.",
    "+2",
    "NaN",
    "nan",
    "inf",
    "-Infinity",
    "0x1p3",
    "1_0",
    "４",
]
EDGE_CASE_DATES = [
    "2017-11-31",
    "2017-3-0",
    "2017-13-02x",
    " 2018-1-5",
    "2017-",
    "2016-02-29",
    "17-12-01",
    "?",
]
EDGE_CASE_HOURS = ["0:00", "24:00", "25:00", "01:00", "8:30", "noon", ""]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -9900.0, -1.0, 0.0, 2500.0]

STATIONS = [
    station(0),
    station(-4, solar=True, elevation=2**31 - 1),
    station(1, solar=True, latitude=35.253, elevation=-(2**31)),
    station(2, classification=2, state="NM", latitude=35.256, name=None),
    station(3, classification=3, solar=None, latitude=0.2, longitude=179.999),
    station(4, state="AK", solar=True, latitude=0.2, longitude=-179.999, timezone=14),
    station(5, state=None, latitude=89.999, longitude=10.0, elevation=None),
    station(6, classification=None, latitude=89.999, longitude=-170.0, timezone=15),
    station(7, state="tx", latitude=-999.0, timezone=None),
    station(8, state="?state?", latitude=math.nan),
    station(20, latitude=None),
    station(21, latitude=-90.0, longitude=180.0),
]

METADATA_LINES = [
    "USAF,class,solar",
    "",
    " ,1,0",
    make_metadata_line(0),
    make_metadata_line(1, classification=3),
    make_metadata_line("001", name=' "PADDED" ', solar=1, latitude=" 31d"),
    make_metadata_line(2, solar="true") + ",extra,,",
    make_metadata_line(2, elevation="1.5"),
    make_metadata_line(3),
    make_metadata_line(3, state="DC"),
    make_metadata_line(4, classification=40000),
    make_metadata_line(5, name='"DRY, LAKE"'),
    make_metadata_line(6, ish_elevation=""),
    make_metadata_line(" 7"),
    make_metadata_line(8, state="?state?", latitude="NaN"),
    make_metadata_line(30, name="", state=""),
]


def _make_observation_line(rng: random.Random, year: int) -> str:
    def sample_field(default: object, edge_cases: list[str]) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.15 else str(default)

    date = sample_field(
        f"{year}-{rng.choice([1, 2, 7, 12]):02}-0{rng.randint(1, 3)}", EDGE_CASE_DATES
    )
    fields = [date, sample_field(f"{rng.randint(10, 13)}:00", EDGE_CASE_HOURS)]
    fields += [
        sample_field(rng.choice([0, 100, 200, -9900]), EDGE_CASE_NUMBERS)
        for _ in range(25)
    ]
    return ",".join(fields[: rng.choice([1, 6, 7, 16, 26, 26, 26, 27])]) + rng.choice(
        ["", "", ",,,"]
    )


def _make_station_files(rng: random.Random) -> list[tuple]:
    keys = [
        (station_id, year)
        for station_id in range(-4, 11)
        for year in (2016, 2017, 2019, 2020)
    ]
    records = []
    for file_id, (station_id, year) in enumerate(
        rng.choices(keys, k=70) + [(1, 2019)] * 30
    ):
        lines = [
            _make_observation_line(rng, year).encode()
            for _ in range(rng.randint(0, 25))
        ]
        lines += [
            HEADER.encode(),
            b"",
            b"   ",
            b"\xef\xbb\xbf" + HEADER.encode(),
            b'a\tb "c" \xff\xe2\x80\xa8',
        ]
        rng.shuffle(lines)
        body = b"".join(text + rng.choice([b"\n", b"\r", b"\r\n"]) for text in lines)
        stored_at = parse_utc("2021-01-01") + datetime.timedelta(
            hours=rng.randint(0, 90)
        )
        records.append(
            (
                file_id,
                station_id,
                year,
                rng.choice([None, b"", body.rstrip(), *[body] * 9]),
                stored_at,
            )
        )
    return records


def _make_hourly_readings(rng: random.Random) -> list[dict]:
    start_dates = ("2016-12-29", "2018-12-29", "2019-12-29", "2020-02-26")
    dates = [
        day(start) + datetime.timedelta(offset)
        for start in start_dates
        for offset in range(6)
    ]
    double_columns = [
        name for name, data_type in OBSERVATION_FIELDS.items() if data_type == "double"
    ]
    # Skew the data: station 1 delivers each day five times, so it accounts for a third of all rows.
    deliveries = [
        (station_id, date)
        for date in dates
        for station_id in [*range(11), 1, 1, 1, 1]
        if rng.random() < 0.9
    ]
    ids, records = itertools.count(-500), []
    for station_id, date in sorted(
        deliveries,
        key=lambda delivery: delivery[1].toordinal() + rng.choice([0, 0, 0, 4]),
    ):
        sky_factor = rng.choice([0, 1, 1, 6, 9, 10])
        corruption_rate = rng.choice([0, 0, 0, 0.25])
        received_at = parse_utc(str(date)) + datetime.timedelta(
            hours=rng.choice([24, 30, 36, 72, 900])
        )
        for hour in range(1, 25):
            irradiance = float(sky_factor * max(0, 49 - (hour - 12) ** 2))
            record = make_reading(
                next(ids), station_id, str(date), hour, received_at=received_at
            )
            record |= dict.fromkeys(double_columns, irradiance) | {
                "zenith": 60.0,
                "etr": 450.0,
                "dif_mod": irradiance // 3,
            }
            record["meas_glo"] = (
                77.0 if sky_factor == 6 else irradiance + rng.randint(0, 9)
            )
            record |= {
                f"meas_{part}_flag": rng.choice([1, 2, 3, 3, 50, 99, None])
                for part in ("glo", "dir", "dif")
            }
            if rng.random() < corruption_rate:
                record |= {
                    name: rng.choice(EDGE_CASE_VALUES)
                    for name in rng.sample(double_columns, 8)
                }
                record |= rng.choice(
                    [
                        {},
                        {},
                        {"obs_date": None},
                        {"obs_hour": 25},
                        {"obs_hour": None},
                        {"year": 3},
                    ]
                )
            records += [record] * rng.choice([1] * 20 + [2])
    return records


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables to ``output_dir``. If ``empty`` is set, write their schemas with no rows."""
    rng = random.Random(11)
    archive = make_tar_gz(("1_2017.csv", _make_observation_line(rng, 2017).encode()))
    file_names = [
        "1.tar.gz",
        "10.tar.gz",
        "ä.tar.gz",
        "Z.tar.gz",
        "old/2.tar.gz",
        "3.TAR.GZ",
    ]
    tables = {
        "index_pages": [
            (1, "http://host.example/", parse_utc("2021-03-01"), '<a href="1.tar.gz">')
        ],
        "landed_files": [
            (name, len(archive), parse_utc("2021-04-01"), archive)
            for name in file_names
        ],
        "publisher_responses": [
            (1, "http://host.example/1.tar.gz", 200, None, archive)
        ],
        "station_files": _make_station_files(rng),
        "metadata_lines": [
            (3 * index, text) for index, text in enumerate(METADATA_LINES)
        ],
        "stations": STATIONS,
        "hourly_readings": _make_hourly_readings(rng),
    }
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], [] if empty else records),
            table_path(str(output_dir), name),
        )
    return str(output_dir)
