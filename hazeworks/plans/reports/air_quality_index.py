"""Air quality index (AQI) calculations, which put all pollutants on a common scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    element_at,
    inline,
    lit,
    min_by,
    size,
    stack,
    struct,
    trunc,
    try_divide,
    when,
)

from hazeworks.operators.joins import broadcast_if_small


def compute_sub_indexes(facts: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return the non-negative facts of pollutants that have AQI bands, with a `sub_index` column.

    The sub-index is linearly interpolated within the matching band. Values above the highest band
    are capped at its maximum index.
    """
    bands = broadcast_if_small(pollutants).select(
        "pollutant", element_at("bands", -1)["hi"].alias("top"), inline("bands")
    )
    value = col("value")
    lo = col("lo")
    hi = col("hi")
    index_lo = col("index_lo")
    index_hi = col("index_hi")
    interpolated_index = index_lo + try_divide(
        (value - lo) * (index_hi - index_lo), hi - lo
    )
    return (
        facts.filter(value >= 0)
        .join(bands, "pollutant")
        .filter((value >= lo) & ((value < hi) | (hi == col("top"))))
        .withColumn(
            "sub_index", when(value < hi, interpolated_index).otherwise(index_hi)
        )
    )


def compute_station_day_aqi(facts: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Compute the AQI (maximum sub-index) and dominant pollutant for each station-day."""
    dominant_sort_key = struct(-F.round("sub_index", 9), "pollutant")
    return (
        compute_sub_indexes(facts, pollutants)
        .groupBy("location_id", "measurement_date")
        .agg(
            F.max("sub_index").alias("aqi"),
            min_by("pollutant", dominant_sort_key).alias("dominant_pollutant"),
            size(collect_set("pollutant")).cast("bigint").alias("pollutant_count"),
        )
    )


def compute_aqi_trend(facts: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Compute the mean and maximum station-day AQI at daily and monthly grain."""
    date = col("measurement_date")
    periods = stack(lit(2), lit("day"), date, lit("month"), trunc(date, "month"))
    return (
        compute_sub_indexes(facts, pollutants)
        .groupBy("location_id", date)
        .agg(F.max("sub_index").alias("aqi"))
        .select("location_id", "aqi", periods.alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            count_distinct("location_id").alias("stations"),
        )
    )
