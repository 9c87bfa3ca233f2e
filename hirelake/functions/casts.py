"""Safe casts from API strings to silver types. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, timestamp_seconds, when

from hirelake.functions.text import ascii_lower, strip_whitespace
from hirelake.schemas import JobField

# Accepted boolean strings, in lowercase.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")

# The last second of the year 9999. Recent timestamps in epoch milliseconds exceed this limit.
MAX_EPOCH_SECONDS = 253_402_300_799

# Validate the format first, because Spark's cast also accepts "NaN", "1f" and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*+\z"
_INTEGER_PATTERN = r"\A\s*+([+-]?\d++)\s*+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_flag(text: Column) -> Column:
    """Parse a common boolean string, ignoring case."""
    normalized = ascii_lower(strip_whitespace(text))
    return when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def to_amount(text: Column) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a finite double."""
    return finite_or_null(regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double"))


def to_instant(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp in the years 1970 to 9999."""
    seconds = regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")
    return when(seconds.between(0, MAX_EPOCH_SECONDS), timestamp_seconds(seconds))


_CASTS_BY_TYPE = {"boolean": to_flag, "double": to_amount, "timestamp": to_instant}


def cast_field(field: JobField) -> Column:
    """Cast a job field's raw API column to its silver type."""
    text = col(field.source)
    return text if field.type == "string" else _CASTS_BY_TYPE[field.type](text)
