"""Filters that select the stations, sensors and readings to extract."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from hazeworks.functions.text import unpack_ids
from hazeworks.functions.times import parse_instant
from hazeworks.operators.rows import with_computed

COUNTRY_CODE = "IN"

# Denylist of stations whose sensors are never ingested.
DENIED_STATIONS = (3409327,)

# Default time window for readings; both bounds are inclusive.
WINDOW_START = datetime(2024, 1, 1, tzinfo=UTC)
WINDOW_END = datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)


def filter_by_country(
    records: DataFrame, country_code: str = COUNTRY_CODE
) -> DataFrame:
    """Return the station records for the given country."""
    return records.filter(col("record.country.code") == country_code)


def filter_by_time_window(
    readings: DataFrame, start: datetime = WINDOW_START, end: datetime = WINDOW_END
) -> DataFrame:
    """Return flattened readings with a valid `datetime_utc` from `start` to `end`, inclusive."""
    parsed = with_computed(readings, {"instant": parse_instant("datetime_utc")})
    return parsed.filter(col("instant").between(start, end)).drop("instant")


def get_distinct_stations(
    stations: DataFrame, denied: Collection[int] = DENIED_STATIONS
) -> DataFrame:
    """Return an extract's distinct station ids, each with its `first_line` and a `denied` flag."""
    return (
        stations.filter(col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.min("line_no").alias("first_line"))
        .withColumn("denied", col("location_id").isin(list(denied)))
    )


def get_distinct_sensor_ids(
    stations: DataFrame, max_sensors: int | None = None
) -> DataFrame:
    """Return an extract's distinct sensor ids, optionally limited to the lowest `max_sensors`."""
    sensors = stations.select(
        explode(unpack_ids("sensor_ids")).alias("sensor_id")
    ).distinct()
    return (
        sensors
        if max_sensors is None
        else sensors.orderBy("sensor_id").limit(max_sensors)
    )
