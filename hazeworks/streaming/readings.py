"""Watermarked streaming jobs for on-time readings. Input rows must arrive in landing order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    sequence,
    try_divide,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hazeworks.functions.times import MINUTE
from hazeworks.plans.reports.totals import PM10, PM25
from hazeworks.schemas import MEASUREMENTS_RAW, Table
from hazeworks.streaming.arrivals import (
    StationLinks,
    deduplicate_within_watermark,
    get_rejected_readings,
    filter_on_time_readings,
)
from hazeworks.streaming.output import StreamOutput
from hazeworks.streaming.results import store_results

STATION_READINGS = Table(
    "station_readings",
    {
        "location_id": "bigint",
        "location_name": "string",
        "locality": "string",
        "state": "string",
        "sensor_id": "bigint",
        "parameter": "string",
        "units": "string",
        "datetime_utc": "timestamp",
        "value": "double",
    },
)
QUARANTINED_READINGS = Table(
    "set_aside_readings", {**MEASUREMENTS_RAW.columns, "reasons": "array<string>"}
)
CITY_WINDOWS = Table(
    "city_windows",
    {
        "city": "string",
        "window_start": "timestamp",
        "readings": "bigint",
        "avg_pm25": "double",
        "max_pm25": "double",
    },
    key=("city", "window_start"),
    dated_by="date_from_unix_date(int(unix_seconds(window_start) div 86400))",
    sorted_by=("window_start", "city"),
)
PARTICLE_PAIRS = Table(
    "particle_pairs",
    {
        "location_id": "bigint",
        "pm25_sensor_id": "bigint",
        "pm25_at": "timestamp",
        "pm25": "double",
        "pm10_sensor_id": "bigint",
        "pm10_at": "timestamp",
        "pm10": "double",
        "pm_ratio": "double",
    },
)


def clean_readings(
    raw: DataFrame, links: StationLinks, output: StreamOutput
) -> list[StreamingQuery]:
    """Append deduplicated on-time readings with their stations, and quarantine rejected rows."""

    def deduplicate_and_enrich(readings_df: DataFrame) -> DataFrame:
        return links.attach(
            deduplicate_within_watermark(readings_df, "parameter", "units"), "left"
        )

    return [
        store_results(
            output,
            STATION_READINGS,
            filter_on_time_readings(raw),
            deduplicate_and_enrich,
            "datetime_utc",
        ),
        output.append(QUARANTINED_READINGS, get_rejected_readings(raw)),
    ]


def _filter_on_time_by_parameter(raw: DataFrame, *parameters: str) -> DataFrame:
    return filter_on_time_readings(raw.filter(col("parameter").isin(*parameters)))


def track_city_windows(
    raw: DataFrame,
    links: StationLinks,
    output: StreamOutput,
    length: str = "3 hours",
    slide: str = "1 hour",
) -> list[StreamingQuery]:
    """Maintain sliding-window PM2.5 aggregates for each city.

    A window is written when its first reading arrives and updated until the watermark passes its
    end.
    """

    def aggregate_windows(readings_df: DataFrame) -> DataFrame:
        return (
            links.attach(deduplicate_within_watermark(readings_df))
            .groupBy(
                col("locality").alias("city"), window("datetime_utc", length, slide)
            )
            .agg(
                count("*").alias("readings"),
                avg("value").alias("avg_pm25"),
                F.max("value").alias("max_pm25"),
            )
            .withColumn("window_start", col("window.start"))
        )

    pm25_df = _filter_on_time_by_parameter(raw, PM25).filter(col("value") >= 0)
    window_seconds = expr(f"INTERVAL '{length}'").cast("interval second").cast("bigint")
    return [
        store_results(
            output,
            CITY_WINDOWS,
            pm25_df,
            aggregate_windows,
            "window_start",
            window_seconds + 1,
        )
    ]


def pair_particles(
    raw: DataFrame,
    links: StationLinks,
    output: StreamOutput,
    max_apart: int = 10 * MINUTE,
) -> list[StreamingQuery]:
    """Append each station's pairs of PM2.5 and PM10 readings at most `max_apart` seconds apart.

    The join key includes a time bucket as well as the station. This spreads a high-volume
    station's state across all tasks and limits comparisons to readings that are close in time.
    """

    def prepare_join_side(pm_df: DataFrame, parameter: str) -> DataFrame:
        readings_df = deduplicate_within_watermark(
            pm_df.filter(col("parameter") == parameter)
        )
        return links.attach(readings_df).select(
            col("location_id").alias(f"{parameter}_location_id"),
            col("sensor_id").alias(f"{parameter}_sensor_id"),
            col("datetime_utc").alias(f"{parameter}_at"),
            col("value").alias(parameter),
        )

    def time_bucket(time_col: str, offset_seconds: int = 0) -> Column:
        return floor((unix_seconds(time_col) + offset_seconds) / (2 * max_apart + 1))

    def join_pm_readings(pm_df: DataFrame) -> DataFrame:
        pm25_df = prepare_join_side(pm_df, PM25).withColumn(
            "pm25_slot", time_bucket("pm25_at")
        )
        buckets = sequence(
            time_bucket("pm10_at", -max_apart), time_bucket("pm10_at", max_apart)
        )
        pm10_df = prepare_join_side(pm_df, PM10).withColumn(
            "pm10_slot", explode(buckets)
        )
        tolerance = expr(f"INTERVAL {max_apart} SECONDS")
        joined_df = pm25_df.join(
            pm10_df,
            (col("pm25_location_id") == col("pm10_location_id"))
            & (col("pm25_slot") == col("pm10_slot"))
            & (col("pm10_at") >= col("pm25_at") - tolerance)
            & (col("pm10_at") <= col("pm25_at") + tolerance),
        )
        derived_cols = {
            "location_id": col("pm25_location_id"),
            "pm_ratio": try_divide(PM25, PM10),
        }
        return joined_df.withColumns(derived_cols)

    positive_df = _filter_on_time_by_parameter(raw, PM25, PM10).filter(col("value") > 0)
    return [
        store_results(
            output, PARTICLE_PAIRS, positive_df, join_pm_readings, "pm25_at", max_apart
        )
    ]
