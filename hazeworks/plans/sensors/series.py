"""Build per-sensor time series from raw readings.

Timestamps have one-second precision, so after deduplication a sensor has at most 86,400 rows per
day regardless of input volume. This bounds the size of any window over a sensor-day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    hour,
    timestamp_seconds,
    to_date,
    when,
)

from hazeworks.functions.numbers import parse_number
from hazeworks.functions.text import pollutant_code
from hazeworks.functions.times import (
    HOUR,
    is_weekend,
    parse_instant,
    parse_wall_clock,
    time_bucket,
)
from hazeworks.operators.rows import first_per_key, with_computed

# Minimum fraction of hours in a window that must have data to compute a rolling mean.
MIN_HOURLY_COVERAGE = 0.75


def parse_utc_readings(raw: DataFrame) -> DataFrame:
    """Parse `value` and `datetime_utc`, dropping rows where either is invalid."""
    parsed_columns = {
        "value": parse_number("value"),
        "datetime_utc": parse_instant("datetime_utc"),
    }
    return with_computed(raw, parsed_columns).dropna(subset=list(parsed_columns))


def parse_local_readings(raw: DataFrame) -> DataFrame:
    """Parse `value` and `datetime_local`, dropping rows where either is invalid."""
    parsed_columns = {
        "value": parse_number("value"),
        "datetime_local": parse_wall_clock("datetime_local"),
    }
    return with_computed(raw, parsed_columns).dropna(subset=list(parsed_columns))


def get_latest_revisions(readings: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently ingested `value` per key, breaking ties by the largest value."""
    projected = readings.select(*keys, "value", "landed_at")
    return first_per_key(projected, keys, [desc("landed_at"), desc("value")])


def build_sensor_series(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate readings to one `value` per `sensor_id` and `datetime_utc`."""
    return get_latest_revisions(
        parse_utc_readings(raw), "sensor_id", "datetime_utc"
    ).drop("landed_at")


def compute_rolling_means(raw: DataFrame) -> DataFrame:
    """Compute hourly means and 8- and 24-hour rolling means per sensor, excluding negatives."""

    def rolling_window(hours: int) -> WindowSpec:
        return (
            Window.partitionBy("sensor_id").orderBy("hour").rangeBetween(1 - hours, 0)
        )

    def rolling_mean(hours: int) -> Column:
        has_min_coverage = (
            count("*").over(rolling_window(hours)) >= MIN_HOURLY_COVERAGE * hours
        )
        return when(
            has_min_coverage, avg("hourly_mean").over(rolling_window(hours))
        ).alias(f"mean_{hours}h")

    return (
        build_sensor_series(raw)
        .filter(col("value") >= 0)
        .groupBy("sensor_id", time_bucket("datetime_utc", HOUR).alias("hour"))
        .agg(avg("value").alias("hourly_mean"))
        .select(
            "sensor_id",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "hourly_mean",
            rolling_mean(8),
            rolling_mean(24),
            count("*").over(rolling_window(24)).alias("hours_24h"),
        )
    )


def hourly_profile(raw: DataFrame) -> DataFrame:
    """Compute each pollutant's mean by local hour, split by weekday and weekend.

    Distinct non-negative readings are averaged per sensor and hour first, so each sensor-hour
    has equal weight regardless of reporting frequency.
    """
    series_keys = ("sensor_id", "pollutant", "units")
    local_time = col("datetime_local")
    readings = parse_local_readings(raw).filter(col("value") >= 0)
    return (
        with_computed(readings, {"pollutant": pollutant_code("parameter")})
        .filter(col("pollutant").isNotNull())
        .select(*series_keys, local_time, "value")
        .distinct()
        .groupBy(
            *series_keys,
            to_date(local_time).alias("date"),
            hour(local_time).alias("hour"),
        )
        .agg(avg("value").alias("hourly_mean"))
        .groupBy("pollutant", "units", is_weekend("date").alias("is_weekend"), "hour")
        .agg(
            avg("hourly_mean").alias("avg_value"),
            count("*").alias("sensor_hours"),
            count_distinct("sensor_id").alias("sensors"),
        )
    )
