"""Model queries over a data directory or warehouse star schema. Models are saved to scratch."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.models import lines, next_day, site_kinds, source_factors
from hazeworks.schemas import MEASUREMENTS, POLLUTANTS
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_star_tables, read_table, read_tables


def forecast_next_day_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-day PM2.5 level over the holdout period."""
    facts = read_table(spark, data_dir, MEASUREMENTS)
    return next_day.forecast_levels(facts, new_scratch_path(spark, "model"))


def predict_limit_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's next-day PM2.5 exceedance probability over the holdout period."""
    inputs = read_tables(spark, data_dir, MEASUREMENTS, POLLUTANTS)
    return next_day.predict_exceedances(*inputs, new_scratch_path(spark, "model"))


def estimate_pm25_from_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 for station-days that have a PM10 level but no PM2.5 level."""
    return lines.estimate_fine_particles(
        *read_star_tables(spark, data_dir), new_scratch_path(spark, "model")
    )


def detect_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each PM2.5 sensor's drift and bias relative to the other stations in its state."""
    return lines.compute_sensor_drift(*read_star_tables(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four site types by pollutant profile."""
    facts = read_table(spark, data_dir, MEASUREMENTS)
    return site_kinds.cluster_stations(facts, new_scratch_path(spark, "model"))


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the traffic, industry and dust shares of each state's pollution."""
    return source_factors.estimate_source_shares(
        *read_star_tables(spark, data_dir), new_scratch_path(spark, "model")
    )
