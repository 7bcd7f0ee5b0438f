"""Column expressions for parsing timestamps and deriving calendar features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    get,
    hour,
    lit,
    month,
    substring,
    trunc,
    unix_seconds,
    weekday,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Matches a date, a second-precision time and an offset. The subsequent cast validates the date.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)
_TIMESTAMP_NTZ_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def _iso_timestamp_or_null(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO timestamp with an offset, or return null if invalid."""
    return _iso_timestamp_or_null(text).try_cast("timestamp")


def parse_wall_clock(text: Column | str) -> Column:
    """Parse the local part of an ISO timestamp with an offset as TIMESTAMP_NTZ; null if invalid."""
    return (
        _iso_timestamp_or_null(text)
        .substr(1, _TIMESTAMP_NTZ_LENGTH)
        .try_cast("timestamp_ntz")
    )


def written_offset(text: Column | str) -> Column:
    """Extract the UTC offset from a valid ISO timestamp, such as 'Z' or '+05:30'."""
    return substring(text, _TIMESTAMP_NTZ_LENGTH + 1, len("+HH:MM"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, truncated to the second."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * unix_seconds(timestamp)


def ntz_to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, interpreting it as UTC."""
    return (timestamp_ntz - expr(_EPOCH)).cast("bigint")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of `bucket_seconds` containing a timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def month_start(date: Column | str = "measurement_date") -> Column:
    return trunc(date, "month").alias("month_start")


def month_name(timestamp: Column | str) -> Column:
    """Return the full English name of the month."""
    return get(lit(_MONTH_NAMES), month(timestamp) - 1)


def day_name(timestamp: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(_DAY_NAMES), weekday(timestamp))


def is_weekend(timestamp: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or null."""
    return coalesce(weekday(timestamp) >= 5, lit(False))


def calendar_features(timestamp_ntz: Column | str) -> dict[str, Column]:
    """Return the clean table's calendar columns, keyed by column name."""
    return {
        "year": year(timestamp_ntz),
        "month": month(timestamp_ntz),
        "month_name": month_name(timestamp_ntz),
        "day": dayofmonth(timestamp_ntz),
        "day_name": day_name(timestamp_ntz),
        "hour": hour(timestamp_ntz),
        "is_weekend": is_weekend(timestamp_ntz).cast("int"),
    }
