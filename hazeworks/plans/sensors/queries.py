"""Time series and health check queries over the raw readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.sensors import health, series
from hazeworks.schemas import LOCATIONS_RAW, MEASUREMENTS_RAW
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_table, read_tables
from hazeworks.sources.tasks import run_in_bounded_tasks


def hourly_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's mean by local hour, split by weekday and weekend."""
    return run_in_bounded_tasks(
        series.hourly_profile, read_table(spark, data_dir, MEASUREMENTS_RAW)
    )


def rolling_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means and 8- and 24-hour rolling means per sensor."""
    return series.compute_rolling_means(read_table(spark, data_dir, MEASUREMENTS_RAW))


def reading_quality_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late rows per sensor, and quarantine unparseable rows."""
    raw = read_table(spark, data_dir, MEASUREMENTS_RAW)
    return health.profile_readings(raw, new_scratch_path(spark, "quality"))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three hours between a sensor's consecutive readings."""
    return health.detect_outages(read_table(spark, data_dir, MEASUREMENTS_RAW))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical values per sensor."""
    return run_in_bounded_tasks(
        health.stuck_runs, read_table(spark, data_dir, MEASUREMENTS_RAW)
    )


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to their sensor's daily median."""
    return health.detect_spikes(read_table(spark, data_dir, MEASUREMENTS_RAW))


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings ingested more than once with different values."""
    return health.find_revised_readings(read_table(spark, data_dir, MEASUREMENTS_RAW))


def pm_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per station where PM2.5 exceeds PM10."""
    inputs = read_tables(spark, data_dir, MEASUREMENTS_RAW, LOCATIONS_RAW)
    return health.check_pm_consistency(*inputs)
