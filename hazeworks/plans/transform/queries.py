"""Queries that run the transform's audits and individual steps on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from hazeworks.functions import text
from hazeworks.functions.numbers import parse_number
from hazeworks.functions.times import calendar_features, parse_instant, parse_wall_clock
from hazeworks.operators.rows import select_existing_columns
from hazeworks.plans.transform import audits, cleaning
from hazeworks.schemas import (
    CLEAN_READINGS,
    LOCATIONS_RAW,
    MEASUREMENTS_RAW,
    POLLUTANTS,
)
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_extract, read_table, read_tables, table_path
from hazeworks.sources.tasks import run_in_bounded_tasks


def _read_extracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, LOCATIONS_RAW, MEASUREMENTS_RAW)


def sensor_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sensor is mapped once, repeatedly, to several stations or not at all."""
    return audits.audit_sensor_map(*_read_extracts(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage of the transform."""
    return run_in_bounded_tasks(
        audits.stage_row_counts, *_read_extracts(spark, data_dir)
    )


def pollutant_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutant code and label for each parameter variant in the raw readings."""
    return audits.audit_pollutant_labels(
        *read_tables(spark, data_dir, MEASUREMENTS_RAW, POLLUTANTS)
    )


# Individual steps, for tracing a row from the extracts to the clean table.


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the station extract, keeping each station's first row unchanged."""
    return cleaning.deduplicate_stations(read_table(spark, data_dir, LOCATIONS_RAW))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the descriptive text columns of each station row and replace nulls with 'Unknown'."""
    text_columns = [
        name
        for name, cleaner in cleaning.STATION_CLEANERS.items()
        if cleaner is text.clean_text
    ]
    stations = read_table(spark, data_dir, LOCATIONS_RAW)
    return stations.select(
        "line_no", *(text.clean_text(name).alias(name) for name in text_columns)
    )


def explode_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensor map, with one row per entry in each station's `sensor_ids`."""
    sensor_map = cleaning.explode_sensors(dedup_by_key(spark, data_dir))
    return sensor_map.select("sensor_id", "location_id")


def sensor_map_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct stations and distinct sensors in the sensor map."""
    return explode_sensor_ids(spark, data_dir).agg(
        count("*").alias("row_count"),
        count_distinct("location_id").alias("stations"),
        count_distinct("sensor_id").alias("sensors"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw `value` and `coverage` columns alongside their parsed numeric values."""
    parsed_columns = (
        parse_number(name).alias(f"parsed_{name}") for name in ("value", "coverage")
    )
    raw = read_table(spark, data_dir, MEASUREMENTS_RAW)
    return raw.select("sensor_id", "value", "coverage", *parsed_columns)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp strings alongside their parsed UTC and local timestamps."""
    return read_table(spark, data_dir, MEASUREMENTS_RAW).select(
        "sensor_id",
        "datetime_utc",
        "datetime_local",
        parse_instant("datetime_utc").alias("instant"),
        parse_wall_clock("datetime_local").alias("wall_clock"),
    )


def filter_valid_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have a numeric value, including duplicates."""
    return cleaning.parse_numeric_readings(
        read_table(spark, data_dir, MEASUREMENTS_RAW)
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings that have a numeric value."""
    raw = read_table(spark, data_dir, MEASUREMENTS_RAW)
    return run_in_bounded_tasks(cleaning.distinct_readings, raw)


def _join_readings_to_stations(extract: DataFrame, raw: DataFrame) -> DataFrame:
    stations = cleaning.clean_stations(extract)
    readings = cleaning.distinct_readings(raw)
    return select_existing_columns(
        cleaning.with_stations(readings, stations, raw), CLEAN_READINGS.columns
    )


def join_location_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the deduplicated readings to their station attributes."""
    return run_in_bounded_tasks(
        _join_readings_to_stations, *_read_extracts(spark, data_dir)
    )


def join_sensor_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings with the ID of every station mapped to their sensor."""

    def with_location_ids(extract: DataFrame, raw: DataFrame) -> DataFrame:
        return _join_readings_to_stations(extract, raw).select(
            *cleaning.READING_COLUMNS, "location_id"
        )

    return run_in_bounded_tasks(with_location_ids, *_read_extracts(spark, data_dir))


def _select_calendar_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    features_df = coerce_timestamps(spark, data_dir).withColumns(
        calendar_features("wall_clock")
    )
    return features_df.select("sensor_id", "datetime_local", *features)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the local year, month, day and hour of each raw reading."""
    return _select_calendar_features(spark, data_dir, "year", "month", "day", "hour")


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local month and weekday names for each raw reading."""
    return _select_calendar_features(spark, data_dir, "month_name", "day_name")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw readings taken on a Saturday or Sunday in local time."""
    return _select_calendar_features(spark, data_dir, "is_weekend")


def project_existing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clean table columns present in the cleaned stations, in schema order."""
    stations = cleaning.clean_stations(read_table(spark, data_dir, LOCATIONS_RAW))
    return select_existing_columns(stations, CLEAN_READINGS.columns)
