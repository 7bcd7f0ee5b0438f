"""Job entry points for the CLI and schedulers. Each takes paths and simple options."""

import os
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from hazeworks import schemas
from hazeworks.catalog import QUERIES
from hazeworks.operators.rows import union_all
from hazeworks.plans.ingest import backfill, extracts, payloads, selection
from hazeworks.plans.models import lines, next_day, site_kinds, source_factors
from hazeworks.plans.refresh.stages import STAGES, Refresh
from hazeworks.plans.reports import publishing
from hazeworks.plans.sensors import health
from hazeworks.plans.stations import india, states
from hazeworks.plans.summaries import sketches
from hazeworks.plans.transform.job import read_extracts, transform_extracts
from hazeworks.plans.warehouse import (
    constraints,
    flat,
    layout,
    maintenance,
    sensor_days,
    star,
    summary,
)
from hazeworks.schemas import Table
from hazeworks.sources.csv import is_csv, records_in_files, records_in_texts, write_csv
from hazeworks.sources.database import Database
from hazeworks.sources.tables import (
    read_extract,
    read_page_files,
    read_parquet,
    read_star_tables,
    read_table,
    write_table,
)
from hazeworks.sources.warehouse import Period, Warehouse
from hazeworks.streaming import alerts, loads
from hazeworks.streaming import readings as reading_streams
from hazeworks.streaming.arrivals import StationLinks
from hazeworks.streaming.landing import read_stream
from hazeworks.streaming.output import StreamOutput, await_all

COMMANDS: dict[str, Callable[..., None]] = {}

PASSWORD_ENV_VAR = "HAZEWORKS_JDBC_PASSWORD"


def _command(run: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[run.__name__.replace("_", "-")] = run
    return run


def _read_pages(
    spark: SparkSession, path: str, table: Table, json_page_size: int
) -> DataFrame:
    if json_page_size:
        return read_page_files(spark, path, table, json_page_size)
    return read_parquet(spark, path, table)


def _read_station_extract(spark: SparkSession, path: str) -> DataFrame:
    stations_df = read_extract(
        spark, path, schemas.LOCATIONS_RAW, required=["location_id"]
    )
    return schemas.LOCATIONS_RAW.conform(stations_df)


def _read_lookup_table(
    spark: SparkSession, path: str | None, table: Table
) -> DataFrame:
    return (
        table.conform(read_extract(spark, path, table)) if path else table.empty(spark)
    )


def _read_clean_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if all(map(is_csv, paths)):
        return union_all(records_in_files(spark, path, flat.FIELDS) for path in paths)
    files_df = union_all(
        read_parquet(spark, path, schemas.PROCESSED_FILES) for path in paths
    )
    return records_in_texts(files_df, flat.FIELDS)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(50, truncate=False)
    elif is_csv(output):
        write_csv(df, output, mode="errorifexists")
    else:
        df.write.parquet(output)


def _require_path(path: str | None, option: str) -> str:
    if path is None:
        raise ValueError(f"This job needs --{option}")
    return path


@_command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory or warehouse.

    The result is written to a new directory, as CSV if the path ends in .csv and as Parquet
    otherwise. If no output path is given, the first rows are printed.
    """
    if name not in QUERIES:
        raise ValueError(f"There is no query {name}; the list command shows them all.")
    _show_or_write(QUERIES[name](spark, data), output)


@_command
def refresh(
    spark: SparkSession,
    landed: str,
    output: str,
    name: str = Refresh.name,
    stages: Sequence[str] = tuple(STAGES),
    country_code: str = selection.COUNTRY_CODE,
    start: datetime = selection.WINDOW_START,
    end: datetime = selection.WINDOW_END,
) -> None:
    """Run all or selected pipeline stages, from raw API pages to the monthly summary.

    Rerunning with the same name skips completed stages.
    """
    Refresh(spark, landed, output, name, country_code, start, end).run(stages)


@_command
def ingest_stations(
    spark: SparkSession,
    pages: str,
    output: str,
    country_code: str = selection.COUNTRY_CODE,
    json_page_size: int = 0,
) -> None:
    """Build the station extract for one country from station API pages.

    Pages are read from a Parquet table, or one JSON file per response if a JSON page size is set.
    """
    pages_df = _read_pages(spark, pages, schemas.LOCATION_PAGES, json_page_size)
    extracts.extract_stations(pages_df, output, country_code)


@_command
def ingest_sensors(
    spark: SparkSession,
    pages: str,
    stations: str,
    output: str,
    deny: Sequence[int] = selection.DENIED_STATIONS,
    json_page_size: int = 0,
) -> None:
    """Build the sensor extract and a list of failed stations from sensor API pages."""
    pages_df = _read_pages(spark, pages, schemas.SENSOR_PAGES, json_page_size)
    extracts.extract_sensors(
        pages_df, _read_station_extract(spark, stations), output, deny
    )


@_command
def ingest_readings(
    spark: SparkSession,
    pages: str,
    stations: str,
    output: str,
    start: datetime = selection.WINDOW_START,
    end: datetime = selection.WINDOW_END,
    json_page_size: int = 0,
) -> None:
    """Build the reading extract for a time window from measurement API pages."""
    pages_df = _read_pages(spark, pages, schemas.MEASUREMENT_PAGES, json_page_size)
    extracts.extract_readings(
        pages_df, _read_station_extract(spark, stations), output, start, end
    )


@_command
def trial_extract(
    spark: SparkSession,
    pages: str,
    stations: str,
    output: str,
    max_sensors: int = extracts.TRIAL_MAX_SENSORS,
    max_pages: int = extracts.TRIAL_MAX_PAGES,
) -> None:
    """Extract the first pages for the lowest sensor ids and print size statistics."""
    pages_df = read_parquet(spark, pages, schemas.MEASUREMENT_PAGES)
    stations_df = _read_station_extract(spark, stations)
    stats_df = extracts.extract_trial(
        pages_df, stations_df, output, max_sensors, max_pages
    )
    stats_df.orderBy("position").show(extracts.TRIAL_MAX_SENSORS)


@_command
def archive_records(spark: SparkSession, landed: str, archive: str) -> None:
    """Append full records from a directory's page tables to a JSON archive, once per page."""
    payloads.archive_records(spark, payloads.read_sources(spark, landed), archive)


@_command
def plan_backfill(
    spark: SparkSession,
    pages: str,
    stations: str,
    warehouse: str,
    output: str,
    start: datetime = selection.WINDOW_START,
    end: datetime = selection.WINDOW_END,
) -> None:
    """List the dates with missing facts to backfill for each sensor in the given pages."""
    pages_df = read_parquet(spark, pages, schemas.SENSOR_PAGES)
    stations_df = _read_station_extract(spark, stations)
    facts_df = read_star_tables(spark, warehouse)[0]
    backfill.plan_backfill(
        pages_df, stations_df, facts_df, output, start.date(), end.date()
    )


@_command
def enrich_states(
    spark: SparkSession,
    stations: str,
    output: str,
    rules: str | None = None,
    gazetteer: str | None = None,
    radius_km: float = states.SEARCH_RADIUS_KM,
    whole_words: bool = False,
) -> None:
    """Enrich each extracted station with its state. Defaults to the built-in rules for India."""
    rules_df = (
        _read_lookup_table(spark, rules, schemas.STATE_RULES)
        if rules
        else india.state_rules(spark)
    )
    gazetteer_df = _read_lookup_table(spark, gazetteer, schemas.GAZETTEER)
    stations_df = _read_station_extract(spark, stations)
    states.enrich_extract(
        stations_df, rules_df, gazetteer_df, output, radius_km, whole_words
    )


@_command
def transform(spark: SparkSession, stations: str, readings: str, output: str) -> None:
    """Transform the station and reading extracts (Parquet or CSV) into the clean table."""
    transform_extracts(*read_extracts(spark, stations, readings), output)


@_command
def profile_readings(spark: SparkSession, readings: str, output: str) -> None:
    """Write per-sensor data quality metrics and quarantine invalid readings."""
    health.profile_readings(
        read_parquet(spark, readings, schemas.MEASUREMENTS_RAW), output
    )


@_command
def create_warehouse(
    spark: SparkSession, warehouse: str, period: Period = "month"
) -> None:
    """Create missing star schema tables. A new warehouse is partitioned by the given period."""
    with Warehouse(spark, warehouse, period).change() as transaction:
        star.create_star_tables(transaction)


@_command
def load_flat(
    spark: SparkSession,
    files: Sequence[str],
    warehouse: str,
    table: str = schemas.FLAT_READINGS.name,
    load_name: str | None = None,
) -> None:
    """Append clean files (.csv paths or Parquet tables of file contents) to a flat table."""
    flat.load_records(
        Warehouse(spark, warehouse), _read_clean_records(spark, files), table, load_name
    )


@_command
def load_database(
    spark: SparkSession,
    files: Sequence[str],
    url: str,
    table: str = schemas.FLAT_READINGS.name,
    user: str | None = None,
    max_connections: int = 8,
) -> None:
    """Atomically append clean files to a JDBC table.

    The password is read from the HAZEWORKS_JDBC_PASSWORD environment variable.
    """
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {key: value for key, value in credentials.items() if value is not None}
    database = Database(spark, url, options, max_connections)
    flat.load_into_database(database, _read_clean_records(spark, files), table)


@_command
def build_star(
    spark: SparkSession,
    stations: str,
    readings: str,
    warehouse: str,
    pollutants: str | None = None,
) -> None:
    """Create or update the station dimension and the daily fact table from the extracts.

    Strings are truncated to the warehouse's length limits. Separate tables record the full values.
    """
    pollutants_df = _read_lookup_table(spark, pollutants, schemas.POLLUTANTS)
    star.build_star(
        Warehouse(spark, warehouse),
        *read_extracts(spark, stations, readings),
        pollutants_df,
    )


@_command
def import_star(spark: SparkSession, data: str, warehouse: str) -> None:
    """Initialize a warehouse from the star schema tables in a data directory."""
    star.import_star(Warehouse(spark, warehouse), *read_star_tables(spark, data))


@_command
def validate_facts(
    spark: SparkSession, staged: str, warehouse: str, output: str
) -> None:
    """Split staged facts into accepted and rejected rows according to the insert constraints."""
    staged_df = read_parquet(spark, staged, schemas.MEASUREMENT_BATCHES)
    constraints.validate_batches(staged_df, *read_star_tables(spark, warehouse), output)


@_command
def upsert_facts(spark: SparkSession, staged: str, warehouse: str) -> None:
    """Upsert staged facts into a warehouse, quarantining invalid rows."""
    staged_df = read_parquet(spark, staged, schemas.MEASUREMENT_BATCHES)
    maintenance.upsert_staged_facts(Warehouse(spark, warehouse), staged_df)


@_command
def merge_stations(spark: SparkSession, stations: str, warehouse: str) -> None:
    """Merge a station extract into the station dimension."""
    maintenance.merge_stations(
        Warehouse(spark, warehouse), _read_station_extract(spark, stations)
    )


@_command
def delete_delisted(spark: SparkSession, stations: str, warehouse: str) -> None:
    """Delete stations that are no longer in the station extract, along with their facts."""
    maintenance.delete_delisted(
        Warehouse(spark, warehouse), _read_station_extract(spark, stations)
    )


@_command
def store_summary(spark: SparkSession, warehouse: str) -> None:
    """Materialize the monthly city summary. Later warehouse changes keep it up to date."""
    summary.ensure_summary(Warehouse(spark, warehouse))


@_command
def store_sketches(spark: SparkSession, warehouse: str) -> None:
    """Store daily sketches for approximate distinct counts of reporting stations."""
    target_warehouse = Warehouse(spark, warehouse)
    sketches.store_station_sketches(
        target_warehouse, target_warehouse.read(schemas.MEASUREMENTS)
    )


@_command
def catch_up(spark: SparkSession, readings: str, warehouse: str) -> None:
    """Incrementally recompute the sensor-days affected by new readings since the last run."""
    raw_df = read_parquet(spark, readings, schemas.MEASUREMENTS_RAW)
    sensor_days.load_incremental(Warehouse(spark, warehouse), raw_df)


@_command
def lay_out(spark: SparkSession, warehouse: str, output: str) -> None:
    """Export the star schema tables to plain Parquet, optimized for dashboard filters."""
    layout.write_layout(*read_star_tables(spark, warehouse), output)


@_command
def publish(
    spark: SparkSession, warehouse: str, output: str, database: str | None = None
) -> None:
    """Publish all standard reports and views from a single snapshot of the star schema tables.

    If a catalog database is given, the three views are created in it for SQL clients.
    """
    counts_df = publishing.publish(
        *read_star_tables(spark, warehouse), Warehouse(spark, output), database
    )
    counts_df.show(truncate=False)


@_command
def sql(
    spark: SparkSession, statement: str, warehouse: str, output: str | None = None
) -> None:
    """Run Spark SQL on the warehouse tables. Output is handled as in the query command."""
    Warehouse(spark, warehouse).snapshot().create_views()
    _show_or_write(spark.sql(statement), output)


@_command
def train(
    spark: SparkSession,
    model: Literal["level", "exceedance", "particle-lines", "site-kinds", "sources"],
    warehouse: str,
    output: str,
    pollutants: str | None = None,
) -> None:
    """Fit and save a model, writing results to results.parquet. Exceedance needs --pollutants."""
    facts_df, stations_df = read_star_tables(spark, warehouse)
    match model:
        case "level":
            results_df = next_day.forecast_levels(facts_df, output)
        case "exceedance":
            limits_df = read_parquet(
                spark, _require_path(pollutants, "pollutants"), schemas.POLLUTANTS
            )
            results_df = next_day.predict_exceedances(facts_df, limits_df, output)
        case "particle-lines":
            results_df = lines.estimate_fine_particles(facts_df, stations_df, output)
        case "site-kinds":
            results_df = site_kinds.cluster_stations(facts_df, output)
        case "sources":
            results_df = source_factors.estimate_source_shares(
                facts_df, stations_df, output
            )
    write_table(results_df, output, "results")


@_command
def stream(
    spark: SparkSession,
    job: Literal[
        "pages", "clean", "days", "facts", "latest", "cities", "alerts", "pairs"
    ],
    landing: str,
    output: str,
    lookup: str | None = None,
    interval: str | None = None,
    period: Period = "day",
    state_partitions: int = 0,
) -> None:
    """Run a streaming job on a landing directory, until caught up or on a trigger interval.

    --lookup points to the station extract for the clean, cities and pairs jobs, the warehouse for
    facts, and the pollutants table for alerts.
    """
    source_tables = {
        "pages": schemas.MEASUREMENT_PAGES,
        "facts": schemas.MEASUREMENT_BATCHES,
    }
    stream_df = read_stream(
        spark, landing, source_tables.get(job, schemas.MEASUREMENTS_RAW)
    )
    sink = StreamOutput(spark, output, interval, period, state_partitions)

    def build_station_lookup() -> StationLinks:
        landed_df = spark.read.schema(stream_df.schema).parquet(
            landing, recursiveFileLookup=True
        )
        return StationLinks(
            _read_station_extract(spark, _require_path(lookup, "lookup")), landed_df
        )

    match job:
        case "pages":
            active_queries = loads.flatten_pages(stream_df, sink)
        case "days":
            active_queries = loads.roll_up_days(stream_df, sink)
        case "latest":
            active_queries = loads.track_latest(stream_df, sink)
        case "facts":
            stations_df = read_table(
                spark, _require_path(lookup, "lookup"), schemas.LOCATIONS
            )
            active_queries = loads.upsert_facts(stream_df, stations_df, sink)
        case "alerts":
            limits_df = read_parquet(
                spark, _require_path(lookup, "lookup"), schemas.POLLUTANTS
            )
            active_queries = alerts.watch_limits(stream_df, limits_df, sink)
        case "clean":
            active_queries = reading_streams.clean_readings(
                stream_df, build_station_lookup(), sink
            )
        case "cities":
            active_queries = reading_streams.track_city_windows(
                stream_df, build_station_lookup(), sink
            )
        case "pairs":
            active_queries = reading_streams.pair_particles(
                stream_df, build_station_lookup(), sink
            )
    await_all(active_queries)
