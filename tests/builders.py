"""Builders for small test inputs. All stations, pages and readings are synthetic."""

import datetime
import gzip
import io
import tarfile
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger import schemas

HEADER = "YYYY-MM-DD,HH:MM (LST),Zenith (deg),Azimuth (deg),ETR (W/m^2),ETRN (W/m^2),Glo Mod (W/m^2)"


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def line(date: str, value: object, hour: str = "12:00") -> str:
    """Build an observation CSV line that ends at the modelled global radiation field."""
    return f"{date},{hour},60.5,180.0,700,1400,{value}"


def content(*lines: str) -> bytes:
    return "\n".join(lines).encode()


def files(spark: SparkSession, *records: tuple[int, int, bytes | None]) -> DataFrame:
    """Build a DataFrame of stored files from (station, year, content) tuples, with ids starting at 1."""
    rows = [
        (file_id, *record, parse_utc("2021-01-01"))
        for file_id, record in enumerate(records, start=1)
    ]
    return make_df(spark, schemas.STATION_FILES, rows)


def station(number: int, **fields) -> dict:
    """Build a station record that is eligible by default. ``fields`` overrides the defaults."""
    location = {"latitude": 35.25, "longitude": -101.5, "elevation": 900}
    defaults = {
        "classification": 1,
        "solar": False,
        "name": f"MESA {number}",
        "state": "TX",
        "timezone": -6,
    }
    return (
        {"station": number}
        | defaults
        | location
        | {f"ish_{name}": value for name, value in location.items()}
        | fields
    )


def stations(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.STATIONS, records)


def make_metadata_line(number: object, **fields) -> str:
    record = station(number, **({"solar": 0} | fields))
    return ",".join(str(record[name]) for name in schemas.STATION_FIELDS)


def metadata(spark: SparkSession, *lines: str) -> DataFrame:
    return make_df(spark, schemas.METADATA_LINES, enumerate(lines, start=1))


def make_reading(
    reading_id: int, number: int, date: str | None, hour: int | None, **fields
) -> dict:
    keys = {
        "reading_id": reading_id,
        "station": number,
        "obs_date": date and day(date),
        "obs_hour": hour,
    }
    return (
        keys
        | {"year": int((date or "2019")[:4]), "received_at": parse_utc("2021-01-01")}
        | fields
    )


def feed(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.HOURLY_READINGS, records)


def tar(
    *entries: tuple[str, bytes | str | None], tar_format: int = tarfile.PAX_FORMAT
) -> bytes:
    """Build a tar from (name, body) entries. The body is bytes for a file, str for a symlink, None for a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, body in entries:
            member = tarfile.TarInfo(name)
            if isinstance(body, bytes):
                member.size = len(body)
                archive.addfile(member, io.BytesIO(body))
            else:
                member.type, member.linkname = (
                    (tarfile.SYMTYPE, body) if body else (tarfile.DIRTYPE, "")
                )
                archive.addfile(member)
    return buffer.getvalue()


def make_tar_gz(*entries: tuple[str, bytes | str | None], **options) -> bytes:
    return gzip.compress(tar(*entries, **options))


def landed(
    spark: SparkSession, contents: dict[str, bytes], at: str = "2021-04-01"
) -> DataFrame:
    records = [
        (name, len(body), parse_utc(at), body) for name, body in contents.items()
    ]
    return make_df(spark, schemas.LANDED_FILES, records)


def pages(spark: SparkSession, *records: tuple[str, str | None]) -> DataFrame:
    """Build a DataFrame of index pages from (url, html) tuples, with fetch times one day apart."""
    start = parse_utc("2021-03-01")
    rows = [
        (n, url, start + datetime.timedelta(n), html)
        for n, (url, html) in enumerate(records, start=1)
    ]
    return make_df(spark, schemas.INDEX_PAGES, rows)


def make_index_html(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">file</a>' for href in hrefs)
