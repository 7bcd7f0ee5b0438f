"""Straight lines fitted per state and per sensor, as regression aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    when,
)

from hazeworks.functions.text import is_known
from hazeworks.operators.joins import (
    broadcast_if_small,
    join_dimension,
    join_null_safe,
    with_group_totals,
)
from hazeworks.plans.reports.totals import (
    PM10,
    PM25,
    join_stations,
    filter_by_pollutant,
)
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tables import write_table

PM_REGRESSION_MODEL = "particle_lines"

# Drift is stated as the relative change over this many days.
DRIFT_PERIOD_DAYS = 30


def estimate_fine_particles(
    facts: DataFrame, stations: DataFrame, output: str, min_days: int = 30
) -> DataFrame:
    """Estimate the fine level on station-days that only have a coarse one.

    Each state gets a line ln(pm25) = intercept + slope * ln(pm10), stored in `output`, if at
    least `min_days` of its station-days have both levels.
    """

    def level(pollutant: str) -> Column:
        return avg(when(col("pollutant") == pollutant, col("value"))).alias(pollutant)

    station_days = stage_to_parquet(
        filter_by_pollutant(facts, PM25, PM10)
        .filter(col("value") > 0)
        .groupBy("location_id", "measurement_date")
        .agg(level(PM25), level(PM10))
        .filter(col(PM10).isNotNull())
        .join(stations.select("location_id", "state"), "location_id"),
        "particle-days",
    )
    can_fit = (count("*") >= min_days) & (F.min(PM10) < F.max(PM10))
    fitted = (
        station_days.filter(col(PM25).isNotNull())
        .groupBy("state")
        .agg(
            count("*").alias("training_days"),
            when(can_fit, regr_intercept(log(PM25), log(PM10))).alias("intercept"),
            when(can_fit, regr_slope(log(PM25), log(PM10))).alias("slope"),
        )
    )
    lines = broadcast_if_small(write_table(fitted, output, PM_REGRESSION_MODEL))
    return join_null_safe(
        station_days.filter(col(PM25).isNull()), lines, ["state"], "left"
    ).select(
        "location_id",
        "measurement_date",
        "state",
        PM10,
        coalesce("training_days", lit(0)).alias("training_days"),
        exp(col("intercept") + col("slope") * log(PM10)).alias("estimated_pm25"),
    )


def compute_sensor_drift(
    facts: DataFrame, stations: DataFrame, min_days: int = 14
) -> DataFrame:
    """Each fine-particle sensor's trend and bias against the other stations of its state.

    The other stations' mean is the state's total less the station's own, so stations are never
    compared pair by pair.
    """
    fine = filter_by_pollutant(facts, PM25).filter(col("value") > 0)
    levels = stage_to_parquet(
        join_stations(fine, stations.filter(is_known("state"))).select(
            "state",
            "location_id",
            "sensor_id",
            unix_date("measurement_date").alias("day"),
            log("value").alias("level"),
        ),
        "log-levels",
    )
    levels = levels.withColumn("state_day", struct("state", "day"))
    states = levels.groupBy("state_day").agg(
        F.sum("level").alias("state_sum"), count("*").alias("state_count")
    )
    with_own = with_group_totals(
        levels,
        ["location_id", "day"],
        "sensor_id",
        own_sum=F.sum("level"),
        own_count=count("*"),
    )
    others = try_divide(
        col("state_sum") - col("own_sum"), col("state_count") - col("own_count")
    )
    states = stage_to_parquet(states, "state-days")
    return (
        join_dimension(
            with_own, states, "state_day", ["sensor_id"], "left", counted=levels
        )
        .withColumn("residual", col("level") - others)
        .groupBy("location_id", "sensor_id")
        .agg(
            count("residual").alias("days"),
            exp(DRIFT_PERIOD_DAYS * regr_slope("residual", "day")).alias(
                "drift_factor"
            ),
            exp(avg("residual")).alias("bias_factor"),
        )
        .filter(col("days") >= min_days)
    )
