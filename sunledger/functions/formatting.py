"""Value formatting for text exports and SQL literals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Decimal places in scientific notation that guarantee a lossless round trip.
_ROUND_TRIP_DECIMALS = {"float": 8, "double": 16}


def format_as_string(col_name: str, data_type: str) -> Column:
    """Format a column as a string. Floats use the shortest round-trip representation, such as 31.0 or 2.5E7."""
    text = f"string({col_name})"
    if data_type not in _ROUND_TRIP_DECIMALS:
        return expr(text)
    # Before Java 19 the cast can produce extra digits in scientific notation: 1.9999999999999998E23 for 2E23.
    candidates = f"transform(sequence(1, {_ROUND_TRIP_DECIMALS[data_type]}), n -> printf('%.' || n || 'E', {col_name}))"
    lossless = f"get(filter({candidates}, spelling -> try_cast(spelling AS {data_type}) = {col_name}), 0)"
    shortest = rf"regexp_replace({lossless}, r'E\+?(-?)0*(?=\d)', 'E$1')"
    return expr(
        f"IF(contains({text}, 'E') AND length({shortest}) < length({text}), {shortest}, {text})"
    )


def sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
