"""Extraction jobs, download audits and individual ingest steps over a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct

from hazeworks.operators.rows import union_all
from hazeworks.plans.ingest import backfill, downloads, extracts, payloads, selection
from hazeworks.plans.ingest.pages import (
    select_valid_pages,
    explode_page_records,
    parse_responses,
    stage_responses,
)
from hazeworks.plans.ingest.records import (
    PAGE_SOURCES,
    READING_RECORD,
    SENSOR_RECORD,
    STATION_RECORD,
    reading_columns,
    sensor_columns,
    station_columns,
)
from hazeworks.schemas import (
    LOCATION_PAGES,
    LOCATIONS_RAW,
    MEASUREMENT_PAGES,
    MEASUREMENTS,
    MEASUREMENTS_RAW,
    SENSOR_PAGES,
    Table,
)
from hazeworks.session import run_concurrently
from hazeworks.sources.archives import read_archive, write_json_lines
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_table, read_tables

_RECORD_KEY = ("response_id", "position")


def ingest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one country's flattened station records from the landed station pages."""
    pages = read_table(spark, data_dir, LOCATION_PAGES)
    return extracts.extract_stations(pages, new_scratch_path(spark, "raw"))


def ingest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per sensor of the known stations from the landed sensor pages."""
    inputs = read_tables(spark, data_dir, SENSOR_PAGES, LOCATIONS_RAW)
    return extracts.extract_sensors(*inputs, new_scratch_path(spark, "raw"))


def ingest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct readings of listed sensors in the time window from the landed pages."""
    inputs = read_tables(spark, data_dir, MEASUREMENT_PAGES, LOCATIONS_RAW)
    return extracts.extract_readings(*inputs, new_scratch_path(spark, "raw"))


def trial_sensor_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for a trial extraction of the 100 lowest sensor ids, 10 pages per download."""
    inputs = read_tables(spark, data_dir, MEASUREMENT_PAGES, LOCATIONS_RAW)
    return extracts.extract_trial(*inputs, new_scratch_path(spark, "trial"))


def fetch_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's completion status and the page to resume from."""

    def audit_source(table: Table, record_schema: str) -> DataFrame:
        record_counts = downloads.count_response_records(
            read_table(spark, data_dir, table), record_schema
        )
        return downloads.find_resume_points(record_counts).select(
            lit(table.name).alias("source"), "*"
        )

    audits = (partial(audit_source, *source) for source in PAGE_SOURCES)
    return union_all(run_concurrently(spark, *audits))


def failed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that yielded no sensors, with the failure reason."""
    stations, pages = read_tables(spark, data_dir, LOCATIONS_RAW, SENSOR_PAGES)
    return downloads.find_failed_stations(
        stations, downloads.count_response_records(pages, SENSOR_RECORD)
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name, location and provider changes as numbered versions."""
    return downloads.build_station_history(read_table(spark, data_dir, LOCATION_PAGES))


def archive_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw records of all valid pages with their lineage, and read them back."""
    archive_dir = new_scratch_path(spark, "archive")
    payloads.archive_records(spark, payloads.read_sources(spark, data_dir), archive_dir)
    return payloads.read_raw_records(spark, archive_dir)


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the landed responses with its type, frequency and time span."""
    return payloads.build_field_inventory(payloads.read_sources(spark, data_dir))


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a catalogued sensor was active but has no fact rows."""
    inputs = read_tables(spark, data_dir, SENSOR_PAGES, LOCATIONS_RAW, MEASUREMENTS)
    return backfill.plan_backfill(*inputs, new_scratch_path(spark, "backfill"))


# Individual steps, for inspecting intermediate results between landed pages and extracts.


def _read_page_records(
    spark: SparkSession, data_dir: str, pages: Table, record: str
) -> DataFrame:
    return explode_page_records(
        parse_responses(read_table(spark, data_dir, pages), record)
    )


def scan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensor records from successful responses with page, position and requested station."""
    records = _read_page_records(spark, data_dir, SENSOR_PAGES, SENSOR_RECORD)
    sensor_id = col("record.id").alias("sensor_id")
    return records.select(*_RECORD_KEY, "fetch_id", "page", "location_id", sensor_id)


def scan_page_stop_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid measurement pages, excluding retries and pages past the end of a download."""
    record_counts = downloads.count_response_records(
        read_table(spark, data_dir, MEASUREMENT_PAGES), READING_RECORD
    )
    return select_valid_pages(record_counts).select(
        "fetch_id", "page", "response_id", "record_count"
    )


def flatten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the station records of all successful responses."""
    records = _read_page_records(spark, data_dir, LOCATION_PAGES, STATION_RECORD)
    return records.select(*_RECORD_KEY, *station_columns())


def flatten_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sensor records of all successful responses."""
    records = _read_page_records(spark, data_dir, SENSOR_PAGES, SENSOR_RECORD)
    return records.select(*_RECORD_KEY, *sensor_columns())


def flatten_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the reading records of all successful responses."""
    records = _read_page_records(spark, data_dir, MEASUREMENT_PAGES, READING_RECORD)
    return records.select(*_RECORD_KEY, *reading_columns())


def pack_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station record's sensor ids as a delimited string."""
    return flatten_locations(spark, data_dir).select(
        *_RECORD_KEY, "location_id", "sensor_ids"
    )


def pack_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station record's distinct parameters as a delimited string."""
    return flatten_locations(spark, data_dir).select(
        *_RECORD_KEY, "location_id", "parameters"
    )


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened station records for the default country."""
    records = _read_page_records(spark, data_dir, LOCATION_PAGES, STATION_RECORD)
    return selection.filter_by_country(records).select(*_RECORD_KEY, *station_columns())


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the landed readings to the default time window."""
    return selection.filter_by_time_window(
        read_table(spark, data_dir, MEASUREMENTS_RAW)
    )


def distinct_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct station ids, each with its first line number."""
    return selection.get_distinct_stations(
        read_table(spark, data_dir, LOCATIONS_RAW)
    ).drop("denied")


def exclude_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct station ids, flagging those on the denylist."""
    return selection.get_distinct_stations(
        read_table(spark, data_dir, LOCATIONS_RAW)
    ).drop("first_line")


def first_n_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 lowest listed sensor ids, as used by a trial extraction."""
    stations = read_table(spark, data_dir, LOCATIONS_RAW)
    return selection.get_distinct_sensor_ids(stations, extracts.TRIAL_MAX_SENSORS)


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the landed readings in export order."""
    return extracts.sort_for_export(read_table(spark, data_dir, MEASUREMENTS_RAW))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union station, sensor and reading requests into one log, without response bodies."""
    return union_all(
        read_table(spark, data_dir, pages)
        .drop("body")
        .withColumn("source", lit(pages.name))
        for pages in (LOCATION_PAGES, SENSOR_PAGES, MEASUREMENT_PAGES)
    )


def _round_trip_archive(lines: DataFrame, schema: str) -> DataFrame:
    path = new_scratch_path(lines.sparkSession, "archive")
    write_json_lines(lines, path)
    return read_archive(lines.sparkSession, path, schema, strict=False)


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write station records to a nested JSON archive and read them back."""
    responses = stage_responses(
        read_table(spark, data_dir, LOCATION_PAGES), STATION_RECORD, whole=True
    )
    restored = _round_trip_archive(
        explode_page_records(responses).select("record.json"), STATION_RECORD
    )
    return restored.select(struct("*").alias("record")).select(*station_columns())


def sink_json_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sensor records of valid pages, grouped by station, and read them back."""
    responses = stage_responses(
        read_table(spark, data_dir, SENSOR_PAGES), SENSOR_RECORD, whole=True
    )
    lines = extracts.build_sensor_archive(select_valid_pages(responses))
    restored = _round_trip_archive(
        lines, f"location_id bigint, sensors array<{SENSOR_RECORD}>"
    )
    return restored.withColumn("record", explode("sensors")).select(*sensor_columns())
