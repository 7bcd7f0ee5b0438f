"""National trends adjusted for stations joining and leaving the network.

A station's monthly mean log level is modelled as a station effect plus a month effect (two-way
fixed effects), fitted by alternating least squares. Eliminating the station effects leaves a
recurrence on the month effects alone:

    effect[m] = anomaly[m] + sum over months n of overlap[m, n] * effect[n]

`anomaly[m]` is the mean deviation of the stations reporting in month m from their own means.
`overlap[m, n]` is the mean, over those stations, of month n's share of a station's reporting
months. Both are computed in one pass over the facts, so each iteration operates on a matrix whose
size depends only on the number of months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from hazeworks.functions.times import month_start
from hazeworks.operators.rows import with_computed
from hazeworks.sources.scratch import checkpoint

NUM_ITERATIONS = 20


def _build_station_series(facts: DataFrame) -> DataFrame:
    """Collect the monthly mean log levels, and their average, per pollutant and station."""
    return (
        facts.filter(col("value") > 0)
        .groupBy("pollutant", "location_id", month_start())
        .agg(avg(log("value")).alias("level"))
        .groupBy("pollutant", "location_id")
        .agg(
            sort_array(collect_list(struct("month_start", "level"))).alias("months"),
            avg("level").alias("station_level"),
        )
    )


def _compute_monthly_means(series: DataFrame) -> DataFrame:
    return (
        series.select("pollutant", "station_level", inline("months"))
        .groupBy("pollutant", "month_start")
        .agg(
            count("*").alias("stations"),
            avg("level").alias("plain"),
            avg(col("level") - col("station_level")).alias("anomaly"),
        )
    )


def _build_month_overlap_matrix(series: DataFrame) -> DataFrame:
    """Build the overlap matrix rows, pre-aggregating stations with the same reporting months."""
    return (
        series.groupBy("pollutant", col("months.month_start").alias("calendar"))
        .agg(F.sum(1 / size("months")).alias("share"))
        .withColumn("month_start", explode("calendar"))
        .withColumn("other_month", explode("calendar"))
        .groupBy("pollutant", "month_start", "other_month")
        .agg(F.sum("share").alias("share"))
        .groupBy("pollutant", "month_start")
        .agg(
            map_from_entries(collect_list(struct("other_month", "share"))).alias(
                "shares"
            )
        )
    )


def _update_month_effects(effects: Column, _: Column) -> Column:
    def compute_effect(anomaly: Column, overlaps: Column) -> Column:
        terms = zip_with(overlaps, effects, lambda overlap, effect: overlap * effect)
        return aggregate(terms, anomaly, lambda acc, term: acc + term)

    return zip_with("months.anomaly", "overlaps", compute_effect)


def compute_adjusted_trend(
    facts: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Compute the geometric mean across stations and the fitted level per pollutant and month."""
    series = checkpoint(_build_station_series(facts))

    def build_overlap_row(month: Column) -> Column:
        return transform(
            "months.month_start",
            lambda other_month: zeroifnull(try_element_at(month.shares, other_month))
            / month.stations,
        )

    month_stats = struct("month_start", "stations", "plain", "anomaly", "shares")
    # The first iteration starts from zero station effects, so it yields the unadjusted means.
    effects = aggregate(
        array_repeat(lit(0), num_iterations - 1),
        col("months.plain"),
        _update_month_effects,
    )
    return (
        _compute_monthly_means(series)
        .join(_build_month_overlap_matrix(series), ["pollutant", "month_start"])
        .groupBy("pollutant")
        .agg(collect_list(month_stats).alias("months"))
        .transform(with_computed, {"overlaps": transform("months", build_overlap_row)})
        .select("pollutant", inline(arrays_zip("months", effects.alias("effect"))))
        .select(
            "pollutant",
            "months.month_start",
            "months.stations",
            exp("months.plain").alias("plain_level"),
            exp("effect").alias("adjusted_level"),
        )
    )
