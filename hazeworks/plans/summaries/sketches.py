"""Approximate distinct counts and percentiles, and exact heavy hitters, without a full sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from hazeworks.functions.numbers import parse_number
from hazeworks.functions.times import utc_date
from hazeworks.operators.rows import top_n_per_key, with_computed
from hazeworks.schemas import Table
from hazeworks.sources.scratch import checkpoint
from hazeworks.sources.warehouse import Warehouse

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

STATION_SKETCHES = Table(
    "station_sketches",
    {
        "pollutant": "string",
        "measurement_date": "date",
        "row_count": "bigint",
        "sketch": "binary",
    },
    key=("pollutant", "measurement_date"),
    dated_by="trunc(measurement_date, 'year')",
    sorted_by=("pollutant", "measurement_date"),
)


def store_station_sketches(warehouse: Warehouse, facts: DataFrame) -> None:
    """Upsert a HyperLogLog sketch of the reporting stations per pollutant and day."""
    daily_sketches = facts.groupBy(*STATION_SKETCHES.key).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("location_id", SKETCH_PRECISION).alias("sketch"),
    )
    with warehouse.change() as transaction:
        transaction.upsert(STATION_SKETCHES, checkpoint(daily_sketches))


def estimate_distinct_stations(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct stations per day, month and year by merging daily sketches."""
    date = col("measurement_date")
    period_starts = {
        "day": date,
        "month": trunc(date, "month"),
        "year": trunc(date, "year"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("pollutant", "grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"),
        )
    )


def compute_reading_percentiles(raw: DataFrame) -> DataFrame:
    """Compute exact count, min and max, and approximate percentiles, per parameter and units."""
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_computed(raw, {"value": parse_number("value")})
        .filter(col("value").isNotNull())
        .groupBy("parameter", "units")
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("value").alias("max_value"),
        )
    )


def get_top_sensors_by_volume(raw: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` sensors by row count for each UTC landing date, with the daily total.

    Counts are exact. Partial aggregation before the shuffle makes them about as cheap as a
    frequent-items sketch, and unlike a sketch they fill every rank on days without heavy hitters.
    """
    sensor_counts = raw.groupBy(
        utc_date("landed_at").alias("landing_date"), "sensor_id"
    ).agg(count("*").alias("sensor_rows"))
    daily_totals = sensor_counts.groupBy("landing_date").agg(
        F.sum("sensor_rows").alias("day_rows")
    )
    sort_order = [desc("sensor_rows"), "sensor_id"]
    return (
        top_n_per_key(sensor_counts, ["landing_date"], sort_order, top_n, "place")
        .join(daily_totals, "landing_date")
        .select("landing_date", "place", "sensor_id", "sensor_rows", "day_rows")
    )
