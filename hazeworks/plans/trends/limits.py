"""Detect exceedances of each pollutant's daily limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    min_by,
    row_number,
    sort_array,
    struct,
    unix_date,
    year,
)

from hazeworks.functions.numbers import round_float_noise
from hazeworks.operators.joins import broadcast_if_small
from hazeworks.plans.trends.levels import CITY_SERIES_KEY, compute_city_daily_means


def get_daily_limits(pollutants: DataFrame) -> DataFrame:
    return broadcast_if_small(pollutants).select("pollutant", "daily_limit")


def compute_exceedance_days(facts: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Compute exceedance days, 98th percentile and peak date per station, pollutant and year.

    The daily level is the maximum across the station's sensors, so each group collects at most
    366 values.
    """
    level = col("level")
    nearest_rank = ceil(count("*") * 98 / 100).cast("int")
    return (
        facts.join(get_daily_limits(pollutants), "pollutant")
        .groupBy("location_id", "pollutant", "daily_limit", "measurement_date")
        .agg(F.max("value").alias("level"))
        .groupBy("location_id", "pollutant", year("measurement_date").alias("year"))
        .agg(
            count("*").alias("days_reported"),
            count_if(level > col("daily_limit")).alias("days_over"),
            avg(level).alias("annual_mean"),
            element_at(sort_array(collect_list(level)), nearest_rank).alias("p98"),
            min_by("measurement_date", struct(-level, "measurement_date")).alias(
                "worst_date"
            ),
        )
    )


def detect_pollution_episodes(
    facts: DataFrame, stations: DataFrame, pollutants: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find episodes of at least `min_days` consecutive days with a city's mean above the limit."""
    series_window = Window.partitionBy(*CITY_SERIES_KEY).orderBy("measurement_date")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_id = unix_date("measurement_date") - row_number().over(series_window)
    return (
        compute_city_daily_means(
            facts.join(get_daily_limits(pollutants), "pollutant", "semi"), stations
        )
        .withColumn("level", round_float_noise("daily_mean"))
        .join(get_daily_limits(pollutants), "pollutant")
        .filter(col("level") > col("daily_limit"))
        .withColumn("spell", episode_id)
        .groupBy(*CITY_SERIES_KEY, "spell")
        .agg(
            F.min("measurement_date").alias("start_date"),
            F.max("measurement_date").alias("end_date"),
            count("*").alias("days"),
            avg("level").alias("avg_value"),
            F.max("level").alias("peak_value"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )
