"""Clean stations and readings, and join them into the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, col, explode, upper, when

from hazeworks.functions.numbers import parse_number
from hazeworks.functions.text import clean_text, unpack_ids
from hazeworks.functions.times import (
    calendar_features,
    parse_instant,
    parse_wall_clock,
    written_offset,
)
from hazeworks.operators.joins import broadcast_if_small, join_dimension
from hazeworks.operators.rows import (
    first_per_key,
    select_existing_columns,
    with_computed,
)
from hazeworks.schemas import CLEAN_READINGS, MEASUREMENTS_RAW

LOCAL_OFFSET = "local_offset"

# Cleaning function for each station column. The state column is left unchanged.
STATION_CLEANERS = {
    "location_name": clean_text,
    "locality": clean_text,
    "country_name": clean_text,
    "provider_name": clean_text,
    "timezone": clean_text,
    "latitude": parse_number,
    "longitude": parse_number,
}

# Deduplication key: rows that match on these columns are duplicates, regardless of `landed_at`.
READING_COLUMNS = tuple(
    name for name in MEASUREMENTS_RAW.columns if name != "landed_at"
)


def deduplicate_stations(extract: DataFrame) -> DataFrame:
    """Keep the first row by `line_no` for each non-null `location_id` in a station extract."""
    stations_with_id = extract.filter(col("location_id").isNotNull())
    return first_per_key(stations_with_id, ["location_id"], ["line_no"])


def clean_stations(extract: DataFrame) -> DataFrame:
    """Deduplicate stations, trim their text columns and parse their coordinates."""
    cleaned_columns = {
        name: cleaner(name)
        for name, cleaner in STATION_CLEANERS.items()
        if name in extract.columns
    }
    return deduplicate_stations(extract).withColumns(cleaned_columns)


def explode_sensors(stations: DataFrame) -> DataFrame:
    """Explode each station's `sensor_ids` into one row per entry, keeping duplicates."""
    return stations.withColumn("sensor_id", explode(unpack_ids("sensor_ids")))


def explode_distinct_sensors(stations: DataFrame) -> DataFrame:
    """Explode each station's `sensor_ids` into one row per distinct `sensor_id`."""
    return stations.withColumn(
        "sensor_id", explode(array_distinct(unpack_ids("sensor_ids")))
    )


def parse_numeric_readings(raw: DataFrame) -> DataFrame:
    """Parse numeric columns and drop rows with no numeric value. Keep negatives and outliers."""
    parsed_columns = {
        name: parse_number(name)
        for name in ("value", "coverage")
        if name in raw.columns
    }
    readings = select_existing_columns(raw, READING_COLUMNS)
    return with_computed(readings, parsed_columns).filter(col("value").isNotNull())


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Return the deduplicated readings that have a numeric value.

    Numbers are compared after parsing, so 4.5 equals 4.50, while timestamps are compared as
    strings. Different values for the same sensor and timestamp are separate readings.
    """
    return parse_numeric_readings(raw).distinct()


def with_time_features(readings: DataFrame) -> DataFrame:
    """Parse the timestamp columns and add calendar features based on local time."""
    if "datetime_utc" in readings.columns:
        readings = readings.withColumn("datetime_utc", parse_instant("datetime_utc"))
    if "datetime_local" in readings.columns:
        offset = when(col("wall_clock").isNotNull(), written_offset("datetime_local"))
        readings = (
            readings.withColumn("wall_clock", parse_wall_clock("datetime_local"))
            .withColumns({**calendar_features("wall_clock"), LOCAL_OFFSET: offset})
            .drop("datetime_local")
            .withColumnRenamed("wall_clock", "datetime_local")
        )
    return readings


def with_stations(
    readings: DataFrame, stations: DataFrame, raw: DataFrame
) -> DataFrame:
    """Left join readings to stations, producing one row per matching sensor map entry.

    The sensor map already includes the station attributes, so only one join is needed and
    unmatched readings cause no skew on a null station ID. Skewed sensor keys are detected in
    `raw`, the source rows of `readings`.
    """
    salt_columns = [
        name for name in ("datetime_utc", "value") if name in readings.columns
    ]
    return join_dimension(
        readings, explode_sensors(stations), "sensor_id", salt_columns, "left", raw
    )


def build_clean_table(enriched_readings: DataFrame) -> DataFrame:
    """Build the clean table from readings joined to stations, omitting any missing columns.

    `LOCAL_OFFSET` is appended so that local timestamps can be formatted with their UTC offset.
    """
    return select_existing_columns(
        with_time_features(enriched_readings), [*CLEAN_READINGS.columns, LOCAL_OFFSET]
    )


def with_pollutant_labels(df: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Add `pollutant_display` and `known`. Missing labels default to the uppercase code."""
    labels = broadcast_if_small(pollutants).select("pollutant", "pollutant_display")
    return df.join(labels, "pollutant", "left").withColumns(
        {
            "pollutant_display": coalesce("pollutant_display", upper("pollutant")),
            "known": col("pollutant_display").isNotNull(),
        }
    )
