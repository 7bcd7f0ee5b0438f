"""Audit the transform for dropped rows, join fan-out and pollutant label coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    size,
    when,
)

from hazeworks.functions.text import pollutant_code, unpack_ids
from hazeworks.operators.rows import union_all
from hazeworks.plans.transform.cleaning import (
    distinct_readings,
    deduplicate_stations,
    explode_sensors,
    with_pollutant_labels,
)


def _aggregate_sensor_totals(extract: DataFrame, readings: DataFrame) -> DataFrame:
    """Count sensor map entries, stations and readings for each sensor in either input."""
    mapping_counts = (
        explode_sensors(deduplicate_stations(extract))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("listings"),
            count_distinct("location_id").alias("stations"),
            F.min("location_id").alias("first_location_id"),
        )
    )
    reading_counts = readings.groupBy("sensor_id").agg(count("*").alias("rows"))
    return mapping_counts.join(reading_counts, "sensor_id", "full").fillna(
        0, ["listings", "stations", "rows"]
    )


def audit_sensor_map(extract: DataFrame, raw: DataFrame) -> DataFrame:
    """Report whether each sensor's readings would be unmatched or duplicated in the station join."""
    status = (
        when(col("listings") == 0, "unlisted")
        .when(col("stations") > 1, "shared")
        .when(col("listings") > 1, "repeated")
        .otherwise("ok")
    )
    totals = _aggregate_sensor_totals(extract, raw).withColumnRenamed(
        "rows", "raw_rows"
    )
    return totals.withColumn("status", status)


def stage_row_counts(extract: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the exact `row_count` after each `stage` of the transform.

    Join cardinalities are derived from per-sensor counts, so the joins themselves are not run.
    Stations are already deduplicated at that point, so joining their attributes adds no rows.
    """
    joined_row_count = F.sum(col("rows") * greatest("listings", lit(1)))
    count_dfs = [
        extract.agg(count("*").alias("locations_read")),
        raw.agg(count("*").alias("readings_read")),
        deduplicate_stations(extract).agg(
            count("*").alias("locations_clean"),
            count_if(size(unpack_ids("sensor_ids")) > 0).alias("map_stations"),
        ),
        _aggregate_sensor_totals(extract, distinct_readings(raw)).agg(
            F.sum("listings").alias("sensor_map"),
            count_if(col("listings") > 0).alias("map_sensors"),
            F.sum("rows").alias("readings_clean"),
            joined_row_count.alias("after_sensor_join"),
            joined_row_count.alias("after_station_join"),
        ),
    ]
    stage_counts = union_all(
        df.unpivot([], df.columns, "stage", "row_count") for df in count_dfs
    )
    return stage_counts.fillna({"row_count": 0})


def audit_pollutant_labels(raw: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return each distinct raw (parameter, units) pair with its pollutant code and label."""
    parameter_variants = (
        raw.groupBy("parameter", "units")
        .agg(
            count("*").alias("row_count"), count_distinct("sensor_id").alias("sensors")
        )
        .withColumn("pollutant", pollutant_code("parameter"))
    )
    return with_pollutant_labels(parameter_variants, pollutants).select(
        "parameter",
        "units",
        "pollutant",
        "pollutant_display",
        "known",
        "row_count",
        "sensors",
    )
