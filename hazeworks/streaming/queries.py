"""Queries that run a streaming job to completion on a data directory and return its output."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeworks.plans.warehouse.sensor_days import SENSOR_DAYS
from hazeworks.schemas import (
    LOCATIONS,
    LOCATIONS_RAW,
    MEASUREMENT_BATCHES,
    MEASUREMENT_PAGES,
    MEASUREMENTS_RAW,
    POLLUTANTS,
    Table,
)
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_table, read_tables, table_path
from hazeworks.streaming import alerts, loads, readings
from hazeworks.streaming.arrivals import StationLinks
from hazeworks.streaming.landing import (
    choose_partition_period,
    compute_replay_boundaries,
    read_stream,
    replay_readings,
)
from hazeworks.streaming.output import StreamOutput, await_all

_Job = Callable[..., Iterable[StreamingQuery]]


def _run_unordered(
    spark: SparkSession, data_dir: str, source: Table, job: _Job, *static: object
) -> StreamOutput:
    path = table_path(data_dir, source)
    output = StreamOutput(
        spark,
        new_scratch_path(spark, "stream"),
        period=choose_partition_period(spark, path),
    )
    await_all(job(read_stream(spark, path, source), *static, output))
    return output


def _run_in_landing_order(
    spark: SparkSession, data_dir: str, job: _Job, static: object
) -> StreamOutput:
    path = table_path(data_dir, MEASUREMENTS_RAW)
    period = choose_partition_period(spark, path)
    cutoffs = compute_replay_boundaries(spark, path)
    output = StreamOutput(
        spark, new_scratch_path(spark, "stream"), period=period, cuts=cutoffs
    )
    replay_readings(spark, path, lambda raw_df: job(raw_df, static, output), cutoffs)
    return output


def _links(spark: SparkSession, data_dir: str) -> StationLinks:
    return StationLinks(*read_tables(spark, data_dir, LOCATIONS_RAW, MEASUREMENTS_RAW))


def stream_page_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records of all valid measurement pages, each exactly once."""
    output = _run_unordered(spark, data_dir, MEASUREMENT_PAGES, loads.flatten_pages)
    return output.read(loads.PAGE_READINGS)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates per sensor, including all late arrivals and revisions."""
    return _run_unordered(spark, data_dir, MEASUREMENTS_RAW, loads.roll_up_days).read(
        SENSOR_DAYS
    )


def stream_fact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each staged daily fact."""
    stations_df = read_table(spark, data_dir, LOCATIONS)
    output = _run_unordered(
        spark, data_dir, MEASUREMENT_BATCHES, loads.upsert_facts, stations_df
    )
    return output.read(loads.LATEST_FACTS)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor."""
    output = _run_unordered(spark, data_dir, MEASUREMENTS_RAW, loads.track_latest)
    return output.read(loads.LATEST_READINGS)


def stream_transform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated on-time readings joined to their stations."""
    lookup = _links(spark, data_dir)
    output = _run_in_landing_order(spark, data_dir, readings.clean_readings, lookup)
    return output.read(readings.STATION_READINGS)


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 aggregates per city over three-hour sliding windows."""
    lookup = _links(spark, data_dir)
    output = _run_in_landing_order(spark, data_dir, readings.track_city_windows, lookup)
    return output.read(readings.CITY_WINDOWS)


def stream_pm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's near-simultaneous PM2.5 and PM10 readings, with their ratio."""
    lookup = _links(spark, data_dir)
    output = _run_in_landing_order(spark, data_dir, readings.pair_particles, lookup)
    return output.read(readings.PARTICLE_PAIRS)


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a sensor exceeded its pollutant's limit."""
    pollutants_df = read_table(spark, data_dir, POLLUTANTS)
    return alerts.read_alerts(
        _run_in_landing_order(spark, data_dir, alerts.watch_limits, pollutants_df)
    )
