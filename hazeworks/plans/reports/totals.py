"""Mergeable partial aggregates used by most reports.

Facts are pre-aggregated per station before joining the station dimension. This avoids join skew,
since each station contributes only a few rows regardless of its fact count, and turns distinct
station counts into plain row counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hazeworks.operators.joins import join_dimension

PM25 = "pm25"
PM10 = "pm10"


def filter_by_pollutant(facts: DataFrame, *pollutants: str) -> DataFrame:
    return facts.filter(col("pollutant").isin(*pollutants))


def join_stations(
    facts: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to the station dimension, for results that need row-level detail."""
    return join_dimension(
        facts, stations, "location_id", ["sensor_id", "measurement_date"], how
    )


def aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the sum, fact count, minimum, maximum and date range per key.

    `df` holds either daily facts or totals at a finer grain. In the result, `facts` counts the
    underlying daily facts and `parts` counts the input rows in each group.
    """
    if "total" not in df.columns:
        value = col("value")
        date = col("measurement_date")
        df = df.withColumns(
            {
                "total": value,
                "facts": lit(1),
                "lowest": value,
                "highest": value,
                "first_date": date,
                "last_date": date,
            }
        )
    return df.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        F.sum("facts").alias("facts"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").alias("parts"),
    )


def aggregate_station_totals(
    facts: DataFrame, stations: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate per station and key, then join station attributes, dropping unmatched facts."""
    return aggregate_totals(facts, "location_id", *keys).join(stations, "location_id")


def mean() -> Column:
    """Return the unweighted mean of the facts aggregated into a totals row."""
    return col("total") / col("facts")


def pollutant_mean(pollutant: str) -> Column:
    """Return an aggregate over totals rows for one pollutant's mean, null if it has no facts."""
    matches_pollutant = col("pollutant") == pollutant
    return F.sum(when(matches_pollutant, col("total"))) / F.sum(
        when(matches_pollutant, col("facts"))
    )
