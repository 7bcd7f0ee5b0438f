"""Tables for the dashboard's charts, map, slicers and drill-through."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, grouping, when, year

from hazeworks.functions.numbers import safe_divide, reported, round_float_noise
from hazeworks.functions.text import is_known
from hazeworks.functions.times import month_start
from hazeworks.operators.joins import broadcast_if_small
from hazeworks.operators.ordering import exact_quantiles, rank_per_key
from hazeworks.plans.reports.statements import denormalize_facts
from hazeworks.plans.reports.totals import (
    PM10,
    PM25,
    mean,
    pollutant_mean,
    filter_by_pollutant,
    aggregate_station_totals,
    aggregate_totals,
)

MAIN_POLLUTANTS = (PM25, PM10, "no2", "so2", "co", "o3")

# Calendar months in each season.
SEASONS = {
    "winter": (12, 1, 2),
    "summer": (3, 4, 5),
    "monsoon": (6, 7, 8, 9),
    "post_monsoon": (10, 11),
}

# Values selected in a slicer: a collection, a single-column DataFrame, or None for no filter.
FilterValues = Collection[str] | DataFrame | None


def compare_pm25_pm10(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the monthly PM2.5 and PM10 means and their ratio for each city."""
    return (
        aggregate_station_totals(
            filter_by_pollutant(facts, PM25, PM10), stations, "pollutant", month_start()
        )
        .groupBy(
            "city",
            "state",
            year("month_start").alias("year"),
            F.month("month_start").alias("month"),
        )
        .agg(
            pollutant_mean(PM25).alias("avg_pm25"),
            pollutant_mean(PM10).alias("avg_pm10"),
        )
        .withColumn("pm_ratio", safe_divide(col("avg_pm25"), col("avg_pm10")))
    )


def compute_pollutant_distribution(facts: DataFrame) -> DataFrame:
    """Compute each pollutant's share of fact rows and its minimum, maximum and exact quartiles."""
    quantiles = {
        "min_value": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_value": 1.0,
    }
    share = col("row_count") / facts.agg(count("*")).scalar()
    distribution = exact_quantiles(facts, ["pollutant"], "value", quantiles)
    return distribution.select(
        "pollutant", "row_count", share.alias("share"), *quantiles
    )


def build_state_map(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean value and mean station coordinates per known state and pollutant."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    return (
        aggregate_station_totals(facts, stations.filter(is_known("state")), "pollutant")
        .groupBy("state", "pollutant")
        .agg(
            (F.sum("total") / F.sum("facts")).alias("avg_value"),
            count("*").alias("stations"),
            *(
                avg(when(has_coordinates, col(name))).alias(name)
                for name in ("latitude", "longitude")
            ),
        )
    )


def rank_cities(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank all known cities per pollutant, using the mean before it is rounded for reporting."""
    known_stations = stations.filter(is_known("city") & is_known("state"))
    keys = ("pollutant", "city", "state")
    city_means = aggregate_totals(
        aggregate_station_totals(facts, known_stations, "pollutant"), *keys
    ).select(
        *keys,
        reported(mean()).alias("avg_value"),
        round_float_noise(mean()).alias("level"),
    )
    ranked_cities = rank_per_key(
        city_means, ["pollutant"], [desc("level")], "pollution_rank"
    )
    return ranked_cities.select(*keys, "avg_value", col("pollution_rank").cast("int"))


def _filter_by_values(
    df: DataFrame, column_name: str, values: FilterValues
) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return df.join(
            broadcast_if_small(values).toDF(column_name), column_name, "semi"
        )
    return df.filter(col(column_name).isin(list(values)))


def filter_facts(
    facts: DataFrame,
    stations: DataFrame,
    first_date: date | None = None,
    last_date: date | None = None,
    states: FilterValues = None,
    cities: FilterValues = None,
    pollutants: FilterValues = None,
) -> DataFrame:
    """Return the denormalized facts that match all given filters. Date bounds are inclusive."""
    if first_date is not None:
        facts = facts.filter(col("measurement_date") >= first_date)
    if last_date is not None:
        facts = facts.filter(col("measurement_date") <= last_date)
    filtered_stations = _filter_by_values(
        _filter_by_values(stations, "state", states), "city", cities
    )
    return denormalize_facts(
        _filter_by_values(facts, "pollutant", pollutants), filtered_stations
    )


def compute_drill_through_totals(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up each pollutant's mean and counts by `level`: national, state, city and station."""
    hierarchy = ["state", "city", "location_id"]
    grouping_sets = [
        ["pollutant", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    level = (
        when(grouping("state") == 1, "national")
        .when(grouping("city") == 1, "state")
        .when(grouping("location_id") == 1, "city")
        .otherwise("station")
    )
    return (
        aggregate_station_totals(facts, stations, "pollutant")
        .groupingSets(grouping_sets, "pollutant", *hierarchy)
        .agg(
            level.alias("level"),
            (F.sum("total") / F.sum("facts")).alias("avg_value"),
            F.sum("facts").alias("row_count"),
            count("*").alias("stations"),
        )
        .select("pollutant", "level", *hierarchy, "avg_value", "row_count", "stations")
    )


def compute_seasonal_trend(
    facts: DataFrame, seasons: Mapping[str, Sequence[int]] = SEASONS
) -> DataFrame:
    """Compute each pollutant's mean by calendar year and season."""
    month = F.month("month_start")
    season = coalesce(
        *(when(month.isin(*months), name) for name, months in seasons.items())
    )
    monthly_totals = aggregate_totals(facts, "pollutant", month_start())
    keys = (year("month_start").alias("year"), season.alias("season"), "pollutant")
    return aggregate_totals(monthly_totals, *keys).select(
        "year",
        "season",
        "pollutant",
        mean().alias("avg_value"),
        col("facts").alias("row_count"),
    )


def build_state_pollutant_matrix(
    facts: DataFrame, stations: DataFrame, pollutants: Sequence[str] = MAIN_POLLUTANTS
) -> DataFrame:
    """Pivot means into one row per known state with measurements and one column per pollutant."""
    return (
        aggregate_station_totals(facts, stations.filter(is_known("state")), "pollutant")
        .groupBy("state")
        .agg(*(pollutant_mean(pollutant).alias(pollutant) for pollutant in pollutants))
    )
