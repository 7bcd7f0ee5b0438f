"""Schemas of the nested API records, and column expressions that flatten them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    ifnull,
    lit,
    sort_array,
    transform,
)

from hazeworks.functions.text import join_non_null
from hazeworks.schemas import LOCATION_PAGES, MEASUREMENT_PAGES, SENSOR_PAGES

STATION_RECORD = """struct<
    id:bigint, name:string, locality:string, timezone:string,
    country:struct<code:string, name:string>,
    coordinates:struct<latitude:double, longitude:double>,
    provider:struct<id:bigint, name:string>,
    isMobile:boolean, isMonitor:boolean,
    datetimeFirst:struct<utc:string>, datetimeLast:struct<utc:string>,
    sensors:array<struct<id:bigint, parameter:struct<name:string>>>
>"""

SENSOR_RECORD = """struct<
    id:bigint, name:string,
    parameter:struct<id:bigint, name:string, displayName:string, units:string>,
    datetimeFirst:struct<utc:string>, datetimeLast:struct<utc:string>
>"""

READING_RECORD = """struct<
    value:double,
    parameter:struct<name:string, units:string>,
    period:struct<datetimeFrom:struct<utc:string, local:string>>,
    coverage:struct<percentCoverage:double>
>"""

# Each landed page table, paired with the schema of the records in its responses.
PAGE_SOURCES = (
    (LOCATION_PAGES, STATION_RECORD),
    (SENSOR_PAGES, SENSOR_RECORD),
    (MEASUREMENT_PAGES, READING_RECORD),
)


def _select_record_fields(**paths: str) -> list[Column]:
    return [col(f"record.{path}").alias(name) for name, path in paths.items()]


def station_columns() -> list[Column]:
    """Return flattened station columns, with sensor ids and parameters as delimited strings."""
    sensors_with_parameter = F.filter(
        "record.sensors", lambda sensor: sensor["parameter"].isNotNull()
    )
    parameter_names = transform(
        sensors_with_parameter,
        lambda sensor: ifnull(sensor["parameter"]["name"], lit("")),
    )
    return [
        *_select_record_fields(
            location_id="id",
            location_name="name",
            locality="locality",
            timezone="timezone",
            country_code="country.code",
            country_name="country.name",
            latitude="coordinates.latitude",
            longitude="coordinates.longitude",
            provider_id="provider.id",
            provider_name="provider.name",
            is_mobile="isMobile",
            is_monitor="isMonitor",
            datetime_first="datetimeFirst.utc",
            datetime_last="datetimeLast.utc",
        ),
        join_non_null(col("record.sensors.id")).alias("sensor_ids"),
        join_non_null(sort_array(array_distinct(parameter_names))).alias("parameters"),
    ]


def sensor_columns() -> list[Column]:
    """Return flattened columns for a sensor `record`. `location_id` comes from the request."""
    return [
        col("location_id"),
        *_select_record_fields(
            sensor_id="id",
            sensor_name="name",
            parameter_id="parameter.id",
            parameter_name="parameter.name",
            parameter_display_name="parameter.displayName",
            units="parameter.units",
            datetime_first="datetimeFirst.utc",
            datetime_last="datetimeLast.utc",
        ),
    ]


def reading_columns() -> list[Column]:
    """Return flattened columns for a reading `record`. `sensor_id` comes from the request."""
    return [
        col("sensor_id"),
        *_select_record_fields(
            parameter="parameter.name",
            units="parameter.units",
            value="value",
            datetime_utc="period.datetimeFrom.utc",
            datetime_local="period.datetimeFrom.local",
            coverage="coverage.percentCoverage",
        ),
    ]
