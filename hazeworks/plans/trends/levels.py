"""Moving averages, comparisons and gap filling for daily pollutant time series.

Window partitions hold at most one row per day, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_add,
    datediff,
    dayofmonth,
    explode,
    last_day,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from hazeworks.functions.numbers import safe_divide
from hazeworks.functions.text import is_known
from hazeworks.functions.times import month_start
from hazeworks.operators.joins import broadcast_if_small
from hazeworks.plans.reports.totals import join_stations, mean, aggregate_totals

CITY_SERIES_KEY = ("city", "state", "pollutant")

# Conversion factors to micrograms per cubic metre (mass units) and parts per billion (volume units).
MASS_UNITS = {"µg/m³": 1.0, "ug/m3": 1.0, "mg/m³": 1000.0}
VOLUME_UNITS = {"ppb": 1.0, "ppm": 1000.0}

# Minimum coverage percentage for a station-day to count as complete.
GOOD_COVERAGE = 75.0


def unit_factor(factors: dict[str, float]) -> Column:
    """Look up the conversion factor for the `units` column, or null if it is not in `factors`."""
    units = col("units")
    return coalesce(*(when(units == name, factor) for name, factor in factors.items()))


def compute_city_daily_means(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the `daily_mean` per city, pollutant and date."""
    return (
        join_stations(facts, stations)
        .groupBy(*CITY_SERIES_KEY, "measurement_date")
        .agg(avg("value").alias("daily_mean"))
    )


def compute_moving_averages(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute city daily means with 7- and 30-day trailing averages, ignoring missing days."""

    def trailing_window(days: int) -> WindowSpec:
        series_window = Window.partitionBy(*CITY_SERIES_KEY).orderBy("day_number")
        return series_window.rangeBetween(1 - days, 0)

    return (
        compute_city_daily_means(facts, stations)
        .withColumn("day_number", unix_date("measurement_date"))
        .withColumns(
            {
                "mean_7d": avg("daily_mean").over(trailing_window(7)),
                "mean_30d": avg("daily_mean").over(trailing_window(30)),
                "days_30d": count("*").over(trailing_window(30)),
            }
        )
        .drop("day_number")
    )


def compute_year_over_year(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each state's monthly mean year over year, using stations present in both periods."""
    prior_year_window = (
        Window.partitionBy("location_id", "pollutant", month("month_start"))
        .orderBy(year("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        aggregate_totals(facts, "location_id", "pollutant", month_start())
        .withColumn("earlier", F.max(mean()).over(prior_year_window))
        .filter(col("earlier").isNotNull())
        .join(stations, "location_id")
        .groupBy("state", "pollutant", "month_start")
        .agg(
            count("*").alias("stations"),
            avg(mean()).alias("avg_value"),
            avg("earlier").alias("previous_value"),
        )
        .withColumn("ratio", safe_divide(col("avg_value"), col("previous_value")))
    )


def compute_pollutant_correlations(
    facts: DataFrame, stations: DataFrame, min_days: int = 10
) -> DataFrame:
    """Compute the Pearson correlation per known state and pollutant pair over shared station-days.

    Sensor values are averaged first, so each station-day has one level per pollutant.
    """
    station_days = (
        facts.groupBy("location_id", "measurement_date", "pollutant")
        .agg(avg("value").alias("level"))
        .groupBy("location_id", "measurement_date")
        .agg(sort_array(collect_list(struct("pollutant", "level"))).alias("levels"))
        .join(stations.filter(is_known("state")), "location_id")
    )
    remaining_levels = F.slice("levels", col("index") + 2, size("levels"))
    a, b = col("a.level"), col("b.level")
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        station_days.select("state", "levels", posexplode("levels").alias("index", "a"))
        .select("state", "a", explode(remaining_levels).alias("b"))
        .groupBy(
            "state",
            col("a.pollutant").alias("pollutant_a"),
            col("b.pollutant").alias("pollutant_b"),
        )
        .agg(
            count("*").alias("station_days"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(col("station_days") >= min_days)
    )


def compute_unit_converted_means(facts: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Compute monthly means in micrograms per cubic metre alongside the unconverted means."""
    volume_to_mass_factor = unit_factor(VOLUME_UNITS) * col("ppb_factor")
    factor = coalesce(unit_factor(MASS_UNITS), volume_to_mass_factor)
    converted_rows = F.sum(when(factor.isNotNull(), col("facts")).otherwise(0))
    return (
        aggregate_totals(facts, "pollutant", "units", month_start())
        .join(broadcast_if_small(pollutants), "pollutant")
        .groupBy("pollutant", "month_start")
        .agg(
            (F.sum("total") / F.sum("facts")).alias("stored_mean"),
            try_divide(F.sum(col("total") * factor), converted_rows).alias(
                "converted_mean"
            ),
            converted_rows.alias("converted_rows"),
            (F.sum("facts") - converted_rows).alias("unconvertible_rows"),
        )
    )


def compute_monthly_completeness(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute reporting completeness for every station and every month present in the facts."""
    has_good_coverage = col("coverage_percent") >= GOOD_COVERAGE
    monthly_counts = (
        facts.groupBy("location_id", "measurement_date")
        .agg(F.max(has_good_coverage).alias("good"))
        .groupBy("location_id", month_start())
        .agg(count("*").alias("days_reported"), count_if("good").alias("good_days"))
    )
    months = (
        facts.select(month_start()).distinct().agg(collect_list("month_start")).scalar()
    )
    return (
        stations.select("location_id", months.alias("months"))
        .select("location_id", explode("months").alias("month_start"))
        .join(monthly_counts, ["location_id", "month_start"], "left")
        .fillna(0, ["days_reported", "good_days"])
        .withColumn(
            "completeness", col("good_days") / dayofmonth(last_day("month_start"))
        )
    )


def fill_gaps(facts: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_days`, flagging the added rows as `filled`."""
    series_key = ("location_id", "sensor_id", "pollutant")
    series_window = Window.partitionBy(*series_key).orderBy("measurement_date")
    step = col("step")
    offset = col("offset")
    value = col("value")
    days_to_fill = when(step.between(2, max_gap_days + 1), step - 1).otherwise(0)
    interpolated_value = value + (col("next_value") - value) * offset / step
    return (
        facts.withColumns(
            {
                "step": datediff(
                    lead("measurement_date").over(series_window), "measurement_date"
                ),
                "next_value": lead(value).over(series_window),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), days_to_fill)))
        .select(
            *series_key,
            date_add("measurement_date", offset).alias("measurement_date"),
            when(offset > 0, interpolated_value).otherwise(value).alias("value"),
            (offset > 0).alias("filled"),
        )
    )
