"""Extraction jobs for stations, sensors and readings.

Each job writes its extract to an output directory as Parquet for the next stage and as CSV for
other tools, along with a JSON archive that preserves full station and sensor records. A job with no
valid records writes nothing, so a failed download does not overwrite the last successful extract.
"""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    spark_partition_id,
)

from hazeworks.operators.joins import broadcast_if_small, join_dimension
from hazeworks.operators.ordering import assign_row_numbers
from hazeworks.operators.rows import first_per_key
from hazeworks.plans.ingest import selection
from hazeworks.plans.ingest.downloads import find_failed_stations
from hazeworks.plans.ingest.pages import (
    RECORD_ORDER,
    select_valid_pages,
    explode_page_records,
    stage_responses,
)
from hazeworks.plans.ingest.records import (
    READING_RECORD,
    SENSOR_RECORD,
    STATION_RECORD,
    reading_columns,
    sensor_columns,
    station_columns,
)
from hazeworks.schemas import LOCATIONS_RAW, MEASUREMENTS_RAW
from hazeworks.session import run_concurrently
from hazeworks.sources.archives import json_line, write_archive, write_json_lines
from hazeworks.sources.csv import write_csv
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import checkpoint, stage_to_parquet
from hazeworks.sources.tables import table_path, write_table

logger = logging.getLogger(__name__)

SENSORS_RAW = "sensors_raw"
FAILED_LOCATIONS = "failed_locations"

TRIAL_MAX_SENSORS = 100
TRIAL_MAX_PAGES = 10


def extract_stations(
    pages: DataFrame, output_dir: str, country_code: str = selection.COUNTRY_CODE
) -> DataFrame:
    """Write and return one country's stations in download order, including duplicates."""
    records = explode_page_records(
        select_valid_pages(stage_responses(pages, STATION_RECORD, whole=True))
    )
    country_records = selection.filter_by_country(records, country_code).select(
        *RECORD_ORDER, "record"
    )
    numbered, row_count = assign_row_numbers(country_records, RECORD_ORDER, "line_no")
    stations = numbered.select("line_no", *station_columns())
    logger.info("Kept %d station records for %s", row_count, country_code)
    if row_count:
        json_lines = numbered.select("record.json")
        run_concurrently(
            pages.sparkSession,
            lambda: write_json_lines(
                json_lines, table_path(output_dir, LOCATIONS_RAW, "json")
            ),
            lambda: write_csv(
                stations.drop("line_no"), table_path(output_dir, LOCATIONS_RAW, "csv")
            ),
            lambda: write_table(
                LOCATIONS_RAW.conform(stations), output_dir, LOCATIONS_RAW
            ),
        )
    return stations.drop("line_no")


def build_sensor_archive(valid_pages: DataFrame) -> DataFrame:
    """Build one JSON line per non-empty sensor page, sorted by station, download and page."""
    page_key = ("location_id", "fetch_id", "page")
    sensors_json = concat(lit("["), array_join("results.json", ","), lit("]"))
    lines = valid_pages.filter("record_count > 0").withColumn(
        "line", json_line(*page_key, sensors=sensors_json)
    )
    return lines.orderBy(*page_key).select("line")


def select_valid_sensor_pages(
    responses: DataFrame, stations: DataFrame, denied: Collection[int]
) -> DataFrame:
    """Return valid pages for known, non-denylisted stations, with each station's `first_line`."""
    allowed_stations = selection.get_distinct_stations(stations, denied).filter(
        ~col("denied")
    )
    return join_dimension(
        select_valid_pages(responses),
        allowed_stations,
        "location_id",
        ["response_id"],
        counted=responses,
    )


def build_sensor_catalogue(valid_pages: DataFrame) -> DataFrame:
    """Deduplicate sensors by id, preferring the station that appears first in the extract."""
    precedence = ["first_line", *RECORD_ORDER]
    sensors = explode_page_records(valid_pages).select(*precedence, *sensor_columns())
    return first_per_key(sensors, ["sensor_id"], precedence).drop(*precedence)


def extract_sensors(
    pages: DataFrame,
    stations: DataFrame,
    output_dir: str,
    denied: Collection[int] = selection.DENIED_STATIONS,
) -> DataFrame:
    """Write and return the sensor catalogue for known stations, and report failed stations."""
    responses = stage_responses(pages, SENSOR_RECORD, whole=True)
    valid_pages = stage_to_parquet(
        select_valid_sensor_pages(responses, stations, denied), "kept-pages"
    )
    sensors = checkpoint(build_sensor_catalogue(valid_pages))
    if sensors.isEmpty():
        logger.warning("No sensor record was kept; nothing is written")
        return sensors
    run_concurrently(
        pages.sparkSession,
        lambda: write_json_lines(
            build_sensor_archive(valid_pages),
            table_path(output_dir, SENSORS_RAW, "json"),
        ),
        lambda: write_csv(sensors, table_path(output_dir, SENSORS_RAW, "csv")),
        lambda: write_table(sensors, output_dir, SENSORS_RAW),
        lambda: _write_failures(
            find_failed_stations(stations, responses, denied), output_dir
        ),
    )
    return sensors


def _write_failures(failures: DataFrame, output_dir: str) -> None:
    """Write the failure report if there are failures or a stale report must be cleared."""
    failures = checkpoint(failures)
    path = table_path(output_dir, FAILED_LOCATIONS, "csv")
    if not failures.isEmpty() or SharedPath(failures.sparkSession, path).exists():
        write_csv(failures, path)


def extract_readings(
    pages: DataFrame,
    stations: DataFrame,
    output_dir: str,
    start: datetime = selection.WINDOW_START,
    end: datetime = selection.WINDOW_END,
) -> DataFrame:
    """Write and return the distinct readings of all listed sensors from `start` through `end`."""
    responses = stage_responses(pages, READING_RECORD)
    # Filter pages on metadata alone so that the records go through only one join.
    valid_pages = select_valid_pages(responses.drop("results"))
    sensor_ids = selection.get_distinct_sensor_ids(stations)
    selected_pages = join_dimension(
        valid_pages, sensor_ids, "sensor_id", ["response_id"], "semi", counted=pages
    )
    selected_responses = responses.join(selected_pages, "response_id", "semi")
    records = explode_page_records(selected_responses).select(
        *reading_columns(), "fetched_at"
    )
    return _write_readings(
        checkpoint(selection.filter_by_time_window(records, start, end)), output_dir
    )


def sort_for_export(readings: DataFrame) -> DataFrame:
    """Sort stored readings by their UTC timestamp string, nulls last.

    The extra sort keys only serve to spread a heavily skewed timestamp across several tasks.
    """
    tie_breakers = ("sensor_id", "value", spark_partition_id())
    return readings.orderBy(asc_nulls_last("datetime_utc"), *tie_breakers)


def _write_readings(records: DataFrame, output_dir: str) -> DataFrame:
    """Archive the flattened records as is, and write and return the deduplicated readings."""
    raw_readings = records.drop("fetched_at")
    if records.isEmpty():
        logger.warning("No reading was kept; nothing is written")
        return raw_readings

    def write_extract() -> DataFrame:
        deduplicated = records.groupBy(*raw_readings.columns).agg(
            F.min("fetched_at").alias("landed_at")
        )
        stored = write_table(
            MEASUREMENTS_RAW.conform(deduplicated), output_dir, MEASUREMENTS_RAW
        )
        sorted_readings = sort_for_export(stored.drop("landed_at"))
        write_csv(sorted_readings, table_path(output_dir, MEASUREMENTS_RAW, "csv"))
        return stored.select(
            *(col(name).cast(dtype) for name, dtype in raw_readings.dtypes)
        )

    readings, _ = run_concurrently(
        records.sparkSession,
        write_extract,
        lambda: write_archive(
            raw_readings, table_path(output_dir, MEASUREMENTS_RAW, "json")
        ),
    )
    return readings


def extract_trial(
    pages: DataFrame,
    stations: DataFrame,
    output_dir: str,
    max_sensors: int = TRIAL_MAX_SENSORS,
    max_pages: int = TRIAL_MAX_PAGES,
) -> DataFrame:
    """Write a trial extract of the lowest sensor ids and the first pages of their downloads.

    Returns one row per selected sensor with its page and record counts, and a `capped` flag that
    is set if `max_pages` truncated any of its downloads.
    """
    lowest_ids = selection.get_distinct_sensor_ids(stations, max_sensors)
    trial_sensors = stage_to_parquet(
        assign_row_numbers(lowest_ids, ["sensor_id"], "position").rows, "trial-sensors"
    )

    def filter_to_trial_sensors(df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(trial_sensors), "sensor_id", "semi")

    fetch_ids = stage_to_parquet(
        filter_to_trial_sensors(pages).select("fetch_id").distinct(), "trial-downloads"
    )
    responses = stage_responses(
        pages.join(broadcast_if_small(fetch_ids), "fetch_id", "semi"), READING_RECORD
    )
    valid_pages = checkpoint(
        filter_to_trial_sensors(select_valid_pages(responses, max_pages))
    )
    _write_readings(
        explode_page_records(valid_pages).select(*reading_columns(), "fetched_at"),
        output_dir,
    )

    is_capped = (col("page") == max_pages) & (col("record_count") >= col("page_limit"))
    sensor_stats = valid_pages.groupBy("sensor_id").agg(
        count("*").alias("pages_kept"),
        F.sum("record_count").alias("records_kept"),
        F.max(is_capped).alias("capped"),
    )
    return (
        trial_sensors.withColumn("position", col("position").cast("int"))
        .join(sensor_stats, "sensor_id", "left")
        .fillna({"pages_kept": 0, "records_kept": 0, "capped": False})
    )
