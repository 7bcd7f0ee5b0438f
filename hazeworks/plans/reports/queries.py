"""Reports, views and dashboard tables over the star schema in a data directory or warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeworks.plans.reports import air_quality_index, dashboard, publishing, statements
from hazeworks.plans.reports.totals import PM10, PM25
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, POLLUTANTS, STATE_RULES
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_star_tables, read_table, read_tables
from hazeworks.sources.warehouse import Warehouse


def top_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cities with the highest mean PM2.5 level."""
    return statements.top_polluted_cities(*read_star_tables(spark, data_dir))


def pm25_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum daily PM2.5 level for each known state."""
    return statements.pm25_by_state(*read_star_tables(spark, data_dir))


def pollutant_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of monthly means for each pollutant."""
    return statements.pollutant_monthly_trend(read_table(spark, data_dir, MEASUREMENTS))


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national daily mean and reporting station count for each pollutant."""
    return statements.daily_averages(read_table(spark, data_dir, MEASUREMENTS))


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national monthly mean and reporting station count for each pollutant."""
    return statements.monthly_averages(read_table(spark, data_dir, MEASUREMENTS))


def top_polluted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 station-pollutant pairs with the highest mean."""
    return statements.top_polluted_stations(*read_star_tables(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard KPIs as a single row."""
    return statements.kpi_cards(*read_star_tables(spark, data_dir))


def kpi_national_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean PM2.5 level."""
    return statements.compute_national_mean(
        read_table(spark, data_dir, MEASUREMENTS), PM25
    )


def kpi_national_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean PM10 level."""
    return statements.compute_national_mean(
        read_table(spark, data_dir, MEASUREMENTS), PM10
    )


def kpi_total_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stations in the network."""
    return statements.count_stations(read_table(spark, data_dir, LOCATIONS))


def kpi_most_polluted_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest mean PM2.5 level."""
    return statements.get_most_polluted_city(*read_star_tables(spark, data_dir))


def kpi_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest measurement dates in the fact table."""
    return statements.get_date_range(read_table(spark, data_dir, MEASUREMENTS))


def flat_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily facts to their stations and register the `flat_fact_view` temp view."""
    df = statements.denormalize_facts(*read_star_tables(spark, data_dir))
    return publishing.register_temp_view(df, publishing.FLAT_FACT_VIEW)


def city_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by city, pollutant and month, and register the `city_monthly_summary` temp view."""
    df = statements.build_city_monthly_summary(*read_star_tables(spark, data_dir))
    return publishing.register_temp_view(df, publishing.CITY_MONTHLY_SUMMARY)


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known states per pollutant and register the `state_ranking` temp view."""
    df = statements.rank_states(*read_star_tables(spark, data_dir))
    return publishing.register_temp_view(df, publishing.STATE_RANKING)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all standard reports and views atomically and return their row counts."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "reports"))
    return publishing.publish(*read_star_tables(spark, data_dir), warehouse)


def station_day_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily AQI and dominant pollutant."""
    inputs = read_tables(spark, data_dir, MEASUREMENTS, POLLUTANTS)
    return air_quality_index.compute_station_day_aqi(*inputs)


def aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national AQI by day and by month."""
    return air_quality_index.compute_aqi_trend(
        *read_tables(spark, data_dir, MEASUREMENTS, POLLUTANTS)
    )


def pm_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly PM2.5 and PM10 means and their ratio for each city."""
    return dashboard.compare_pm25_pm10(*read_star_tables(spark, data_dir))


def pollutant_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's share of fact rows and the exact quantiles of its values."""
    return dashboard.compute_pollutant_distribution(
        read_table(spark, data_dir, MEASUREMENTS)
    )


def state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean value and map coordinates per known state and pollutant."""
    return dashboard.build_state_map(*read_star_tables(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all known cities per pollutant."""
    return dashboard.rank_cities(*read_star_tables(spark, data_dir))


def sliced_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return autumn 2024 PM2.5 and PM10 facts for the cities and states in the city rules."""
    city_rules = read_table(spark, data_dir, STATE_RULES).filter(col("kind") == "city")
    filtered_facts = dashboard.filter_facts(
        *read_star_tables(spark, data_dir),
        first_date=date(2024, 10, 1),
        last_date=date(2024, 12, 15),
        states=city_rules.select("state"),
        cities=city_rules.select("term"),
        pollutants=[PM25, PM10],
    )
    station_columns = ("location_id", "location_name", "city", "state")
    return filtered_facts.select(
        "id", *station_columns, "pollutant", "measurement_date", "value", "units"
    )


def drill_through_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's totals at national, state, city and station level."""
    return dashboard.compute_drill_through_totals(*read_star_tables(spark, data_dir))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's mean by year and season."""
    return dashboard.compute_seasonal_trend(read_table(spark, data_dir, MEASUREMENTS))


def state_pollutant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of the six main pollutants per known state, one column per pollutant."""
    return dashboard.build_state_pollutant_matrix(*read_star_tables(spark, data_dir))
