"""Sketch and sampling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.summaries import sampling, sketches
from hazeworks.schemas import MEASUREMENTS, MEASUREMENTS_RAW
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_star_tables, read_table
from hazeworks.sources.warehouse import Warehouse


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations per day, month and year from stored daily sketches."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "sketches"))
    sketches.store_station_sketches(
        warehouse, read_table(spark, data_dir, MEASUREMENTS)
    )
    return sketches.estimate_distinct_stations(
        warehouse.read(sketches.STATION_SKETCHES)
    )


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the raw readings."""
    return sketches.compute_reading_percentiles(
        read_table(spark, data_dir, MEASUREMENTS_RAW)
    )


def approx_busiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sensors by ingested row count for each day."""
    return sketches.get_top_sensors_by_volume(
        read_table(spark, data_dir, MEASUREMENTS_RAW)
    )


def stratified_fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 100 facts per state and pollutant."""
    return sampling.stratified_sample(*read_star_tables(spark, data_dir))
