"""Trend queries over the daily facts in a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.trends import levels, limits, network
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, POLLUTANTS
from hazeworks.sources.tables import read_star_tables, read_table, read_tables


def city_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily means with 7-day and 30-day trailing averages."""
    return levels.compute_moving_averages(*read_star_tables(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly means with the prior year, using the same stations."""
    return levels.compute_year_over_year(*read_star_tables(spark, data_dir))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise Pearson correlations between pollutants in each state."""
    return levels.compute_pollutant_correlations(*read_star_tables(spark, data_dir))


def unit_converted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means in a common unit alongside the unconverted mixed-unit means."""
    return levels.compute_unit_converted_means(
        *read_tables(spark, data_dir, MEASUREMENTS, POLLUTANTS)
    )


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly reporting completeness per station, including stations with no data."""
    return levels.compute_monthly_completeness(*read_star_tables(spark, data_dir))


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to three days in each daily time series."""
    return levels.fill_gaps(read_table(spark, data_dir, MEASUREMENTS))


def limit_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days above the daily limit per station, pollutant and year."""
    return limits.compute_exceedance_days(
        *read_tables(spark, data_dir, MEASUREMENTS, POLLUTANTS)
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive days in which a city exceeded a daily limit."""
    return limits.detect_pollution_episodes(
        *read_tables(spark, data_dir, MEASUREMENTS, LOCATIONS, POLLUTANTS)
    )


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national monthly levels adjusted for stations joining and leaving the network."""
    return network.compute_adjusted_trend(read_table(spark, data_dir, MEASUREMENTS))
