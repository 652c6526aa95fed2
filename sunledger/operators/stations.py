"""Station metadata: parsing, ranking eligibility and merging of editions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, split, when

from sunledger.functions.formatting import sql_string
from sunledger.functions.parsing import has_field, parse_typed
from sunledger.functions.records import get_lineage_columns, record_id
from sunledger.operators.lookup import skew_safe_join, aggregate_matching_keys
from sunledger.operators.ordering import top_n_per_group
from sunledger.schemas import STATION_FIELDS

HEADER_PREFIX = "USAF"
UNKNOWN_STATE = "?state?"

# Data of a higher classification is too uncertain to rank.
MAX_CLASS = 2

# Postal codes of the 48 contiguous US states.
CONTIGUOUS_STATES = tuple(
    "AL AR AZ CA CO CT DE FL GA IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT "
    "NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY".split()
)

_ATTRIBUTES = [name for name in STATION_FIELDS if name != "station"]


def parse_stations(lines: DataFrame) -> DataFrame:
    """Parse each metadata line into twelve typed fields and a ``status``.

    The status is the first match among empty, header, blank_id, short, bad_number and valid.
    """
    typed_cols = {
        name: parse_typed(f"get(fields, {index})", data_type)
        for index, (name, data_type) in enumerate(STATION_FIELDS.items())
    }
    status = rf"""CASE WHEN line = '' THEN 'empty'
                       WHEN startswith(line, '{HEADER_PREFIX}') THEN 'header'
                       WHEN line RLIKE r'\A[\x00-\x20]*+(?:,|\z)' THEN 'blank_id'
                       WHEN NOT is_whole THEN 'short'
                       WHEN {" OR ".join(f"{name} IS NULL" for name in typed_cols)} THEN 'bad_number'
                       ELSE 'valid' END"""
    raw_cols = {
        "fields": split("line", ",", len(typed_cols) + 1),
        "is_whole": has_field("line", len(typed_cols) - 1),
    }
    parsed = lines.withColumns(raw_cols).withColumns(typed_cols)
    return parsed.selectExpr("line_no", "line", *typed_cols, f"{status} AS status")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the metadata lines that have a station id but fail to parse."""
    return parsed.filter("status IN ('short', 'bad_number')").select(
        "line_no", "status", "line"
    )


def dedupe_stations(parsed: DataFrame) -> DataFrame:
    """Deduplicate by station, keeping the last valid line."""
    return top_n_per_group(
        parsed.filter("status = 'valid'"), ["station"], [desc("line_no")]
    ).select(*STATION_FIELDS)


def has_class(max_class: int = MAX_CLASS) -> Column:
    """Return whether the station's classification is at most ``max_class``; false if it is null."""
    return expr(f"(classification <= {max_class:d}) IS TRUE")


def in_states(states: Collection[str] = CONTIGUOUS_STATES) -> Column:
    """Return whether the station's state exactly matches one of the codes; false if it is null."""
    return expr(f"(state IN ({', '.join(map(sql_string, states))})) IS TRUE")


def filter_station_class(stations: DataFrame, max_class: int = MAX_CLASS) -> DataFrame:
    """Filter to stations with a classification of at most ``max_class``."""
    return stations.filter(has_class(max_class))


def filter_station_states(
    stations: DataFrame, states: Collection[str] = CONTIGUOUS_STATES
) -> DataFrame:
    """Filter to stations in the given states."""
    return stations.filter(in_states(states))


def eligible_stations(
    stations: DataFrame,
    max_class: int = MAX_CLASS,
    states: Collection[str] = CONTIGUOUS_STATES,
) -> DataFrame:
    """Return the stations whose classification and state make them eligible for ranking."""
    return filter_station_states(filter_station_class(stations, max_class), states)


def eligible_files(files: DataFrame, eligible: DataFrame) -> DataFrame:
    """Filter batch or streaming files to the given stations, allowing for heavy skew toward one station."""
    return skew_safe_join(
        files,
        eligible.select("station"),
        "station",
        "left_semi",
        spread_by=record_id(files),
    )


def keep_eligible(df: DataFrame, eligible: DataFrame) -> DataFrame:
    """Filter rows, such as station totals, to the given stations."""
    return df.join(eligible, "station", "left_semi").selectExpr(*df.columns)


def aggregate_eligible_files(
    files: DataFrame,
    eligible: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the files of the given stations. ``aggregate_fn`` must include station in its grouping keys."""
    return aggregate_matching_keys(files, eligible.select("station"), aggregate_fn)


def _eligibility_status() -> Column:
    return when(~has_class(), "class").when(~in_states(), "state").otherwise("eligible")


def state_label() -> Column:
    """Return the reporting ``state``, or ``UNKNOWN_STATE`` if the station is unknown or has no state."""
    return coalesce("state", lit(UNKNOWN_STATE))


def with_state(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the reporting ``state`` to each feed reading."""
    joined = skew_safe_join(
        feed,
        stations.select("station", "state"),
        "station",
        "left",
        spread_by="reading_id",
    )
    return joined.withColumn("state", state_label())


def ignored_files(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the files excluded from rankings, with the ``reason``: unknown, class or state."""
    eligibility = stations.select("station", _eligibility_status().alias("reason"))
    return (
        skew_safe_join(
            files, eligibility, "station", "left", spread_by=record_id(files)
        )
        .selectExpr(
            *get_lineage_columns(files),
            "station",
            "year",
            "coalesce(reason, 'unknown') AS reason",
        )
        .filter("reason != 'eligible'")
    )


def audit_lines(parsed: DataFrame) -> DataFrame:
    """Report the load status of each metadata line and, for loaded lines, the station's eligibility."""
    lines = parsed.select(
        "line_no",
        "status",
        expr("IF(status = 'valid', station, NULL) AS station"),
        _eligibility_status().alias("eligibility"),
    )
    loaded = (
        lines.groupBy("station")
        .agg(F.max("line_no").alias("line_no"))
        .selectExpr("line_no", "station IS NOT NULL AS loaded")
    )
    return lines.join(loaded, "line_no", "left").selectExpr(
        "line_no",
        "CASE WHEN loaded THEN 'loaded' WHEN status = 'valid' THEN 'superseded' ELSE status END AS status",
        "station",
        "IF(loaded, eligibility, NULL) AS eligibility",
    )


def compare_editions(registry: DataFrame, edition: DataFrame) -> DataFrame:
    """Diff an edition against the registry, returning the latest fields and ``change`` type of stations in either."""
    attributes_struct = f"struct({', '.join(_ATTRIBUTES)})"
    joined = registry.selectExpr("station", f"{attributes_struct} AS old").join(
        edition.selectExpr("station", f"{attributes_struct} AS new"), "station", "full"
    )
    return joined.selectExpr(
        "station",
        "coalesce(new, old) AS fields",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'absent'
                WHEN old <=> new THEN 'unchanged'
                ELSE 'updated' END AS change""",
    ).select("station", "fields.*", "change")
