"""Plan backfill requests for gaps in the warehouse, so existing data is not downloaded again."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    date_diff,
    date_from_unix_date,
    floor,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    unix_seconds,
    zip_with,
)

from hazeworks.functions.times import DAY, parse_instant
from hazeworks.plans.ingest import selection
from hazeworks.plans.ingest.extracts import (
    select_valid_sensor_pages,
    build_sensor_catalogue,
)
from hazeworks.plans.ingest.pages import stage_responses
from hazeworks.plans.ingest.records import SENSOR_RECORD
from hazeworks.sources.csv import write_csv
from hazeworks.sources.tables import table_path, write_table

BACKFILL_REQUESTS = "backfill_requests"


def _parse_utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(parse_instant(timestamp_col)) / DAY).cast("int")
    )


def find_missing_ranges(
    sensors_df: DataFrame, facts_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return date ranges from `start_date` through `end_date` where an active sensor has no facts.

    A sensor is active from the UTC date of `datetime_first` through that of `datetime_last`; a
    missing or invalid timestamp leaves that end unbounded. Each sensor's loaded dates are collected
    into an array, whose size is bounded by the date window.
    """
    loaded_dates_df = (
        facts_df.filter(col("measurement_date").between(start_date, end_date))
        .groupBy("sensor_id")
        .agg(sort_array(collect_set("measurement_date")).alias("held"))
    )
    active_periods_df = sensors_df.filter(col("sensor_id").isNotNull()).select(
        "sensor_id",
        "location_id",
        (greatest(_parse_utc_date("datetime_first"), lit(start_date)) - 1).alias(
            "before"
        ),
        (least(_parse_utc_date("datetime_last"), lit(end_date)) + 1).alias("after"),
    )

    def build_gap(prev_date: Column, next_date: Column) -> Column:
        days = (date_diff(next_date, prev_date) - 1).cast("bigint")
        return struct(
            (prev_date + 1).alias("date_from"),
            (next_date - 1).alias("date_to"),
            days.alias("days"),
        )

    lower_bound = col("before")
    upper_bound = col("after")
    dates = F.filter(
        coalesce("held", array()), lambda day: (day > lower_bound) & (day < upper_bound)
    )
    gaps = zip_with(
        array_prepend(dates, lower_bound), array_append(dates, upper_bound), build_gap
    )
    coverage_df = active_periods_df.join(loaded_dates_df, "sensor_id", "left")
    return coverage_df.select("sensor_id", "location_id", inline(gaps)).filter(
        "days > 0"
    )


def plan_backfill(
    pages_df: DataFrame,
    stations_df: DataFrame,
    facts_df: DataFrame,
    output_dir: str,
    start_date: date = selection.WINDOW_START.date(),
    end_date: date = selection.WINDOW_END.date(),
    denied_station_ids: Collection[int] = selection.DENIED_STATIONS,
) -> DataFrame:
    """Write the missing ranges for sensors in landed pages as Parquet and CSV, and return them."""
    valid_pages_df = select_valid_sensor_pages(
        stage_responses(pages_df, SENSOR_RECORD), stations_df, denied_station_ids
    )
    missing_ranges_df = find_missing_ranges(
        build_sensor_catalogue(valid_pages_df), facts_df, start_date, end_date
    )
    requests_df = write_table(missing_ranges_df, output_dir, BACKFILL_REQUESTS)
    write_csv(requests_df, table_path(output_dir, BACKFILL_REQUESTS, "csv"))
    return requests_df
