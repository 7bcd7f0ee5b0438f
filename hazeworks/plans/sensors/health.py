"""Data quality checks and anomaly detection for sensors and their feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lag,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from hazeworks.functions.numbers import parse_number
from hazeworks.functions.text import true_condition_names
from hazeworks.functions.times import (
    DAY,
    HOUR,
    parse_instant,
    parse_wall_clock,
    time_bucket,
)
from hazeworks.operators.joins import join_dimension, with_latest_value
from hazeworks.operators.rows import with_computed
from hazeworks.operators.runs import find_equal_value_runs
from hazeworks.plans.reports.totals import PM10, PM25
from hazeworks.plans.sensors.series import (
    get_latest_revisions,
    build_sensor_series,
    parse_utc_readings,
)
from hazeworks.plans.transform.cleaning import (
    READING_COLUMNS,
    deduplicate_stations,
    explode_distinct_sensors,
)
from hazeworks.session import run_concurrently
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tables import write_table

QUARANTINED_READINGS = "quarantined_readings"
SENSOR_QUALITY = "sensor_quality"

# A reading is late if it is ingested more than this many seconds after its event time.
MAX_DELAY = 48 * HOUR

# Maps each fault type to its per-sensor count column.
FAULT_COUNT_COLUMNS = {
    "bad_value": "bad_values",
    "negative_value": "negative_values",
    "bad_utc_time": "bad_utc_times",
    "bad_local_time": "bad_local_times",
    "late": "late_rows",
    "future": "future_rows",
}
QUARANTINE_REASONS = ("bad_value", "bad_utc_time", "bad_local_time")


def timing_fault_conditions(event_time: Column) -> dict[str, Column]:
    """Return conditions that flag rows ingested too long after `event_time`, or before it."""
    delay_micros = unix_micros("landed_at") - unix_micros(event_time)
    return {"late": delay_micros > MAX_DELAY * 1_000_000, "future": delay_micros < 0}


def find_faulty_readings(raw: DataFrame) -> DataFrame:
    """Return the raw rows with any fault in `FAULT_COUNT_COLUMNS`, listing each in `reasons`."""
    parsed_columns = {
        "number": parse_number("value"),
        "instant": parse_instant("datetime_utc"),
        "wall_clock": parse_wall_clock("datetime_local"),
    }
    fault_conditions = {
        "bad_value": col("number").isNull(),
        "negative_value": col("number") < 0,
        "bad_utc_time": col("instant").isNull(),
        "bad_local_time": col("wall_clock").isNull(),
        **timing_fault_conditions(col("instant")),
    }
    return (
        with_computed(raw, parsed_columns)
        .filter(greatest(*fault_conditions.values()))
        .select(*raw.columns, true_condition_names(fault_conditions).alias("reasons"))
    )


def profile_readings(raw: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine invalid rows, and write and return duplicate and fault counts per sensor.

    Rows are parsed only once: the small faulty subset is staged and reused for both outputs.
    """
    faulty_readings = stage_to_parquet(find_faulty_readings(raw), "faulty-readings")
    fault_counts = faulty_readings.groupBy("sensor_id").agg(
        *(
            count_if(array_contains("reasons", fault)).alias(name)
            for fault, name in FAULT_COUNT_COLUMNS.items()
        )
    )
    quality_metrics = (
        raw.groupBy(*READING_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("sensor_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeats"),
        )
        .join(fault_counts, "sensor_id", "left")
        .fillna(0, list(FAULT_COUNT_COLUMNS.values()))
    )
    quarantined_readings = faulty_readings.filter(
        arrays_overlap("reasons", lit(list(QUARANTINE_REASONS)))
    )
    profile, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_table(quality_metrics, output_dir, SENSOR_QUALITY),
        lambda: write_table(quarantined_readings, output_dir, QUARANTINED_READINGS),
    )
    return profile


def detect_outages(raw: DataFrame, max_gap: int = 3 * HOUR) -> DataFrame:
    """Find gaps longer than `max_gap` seconds between a sensor's consecutive readings.

    Such a gap cannot fit inside a `max_gap`-second time bucket, so each bucket is pre-aggregated
    to its first and last timestamp before any shuffle or sort.
    """
    previous_timestamp = lag("last_in_bucket").over(
        Window.partitionBy("sensor_id").orderBy("back_at")
    )
    return (
        parse_utc_readings(raw)
        .groupBy("sensor_id", time_bucket("datetime_utc", max_gap))
        .agg(
            F.min("datetime_utc").alias("back_at"),
            F.max("datetime_utc").alias("last_in_bucket"),
        )
        .select("sensor_id", previous_timestamp.alias("last_seen"), "back_at")
        .withColumn("gap_seconds", unix_seconds("back_at") - unix_seconds("last_seen"))
        .filter(col("gap_seconds") > max_gap)
    )


def stuck_runs(raw: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least `min_points` consecutive identical values per sensor."""
    day_bucket = time_bucket("datetime_utc", DAY)
    runs = find_equal_value_runs(
        build_sensor_series(raw),
        ["sensor_id"],
        "datetime_utc",
        "value",
        day_bucket,
        min_points,
    )
    return runs.select(
        "sensor_id",
        col("run_start").alias("started_at"),
        col("run_end").alias("ended_at"),
        "value",
        col("run_rows").alias("points"),
    )


def _median(sorted_values: Column | str) -> Column:
    size = F.size(sorted_values)
    lower_index = shiftright(size - 1, 1)
    upper_index = shiftright(size, 1)
    return (get(sorted_values, lower_index) + get(sorted_values, upper_index)) / 2


def detect_spikes(
    raw: DataFrame, min_points: int = 12, mad_multiplier: float = 8.0
) -> DataFrame:
    """Find outliers per sensor and UTC day using the median absolute deviation (MAD).

    A reading is a spike if it is more than `mad_multiplier` MADs from the daily median.
    """

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("day_median"))

    threshold = mad_multiplier * col("day_mad")
    sensor_days = (
        build_sensor_series(raw)
        .groupBy("sensor_id", time_bucket("datetime_utc", DAY).alias("day"))
        .agg(sort_array(collect_list(struct("value", "datetime_utc"))).alias("points"))
        .filter(F.size("points") >= min_points)
        .withColumn("day_median", _median("points.value"))
    )
    sorted_deviations = sort_array(transform("points.value", abs_deviation))
    return (
        with_computed(sensor_days, {"distances": sorted_deviations})
        .withColumn("day_mad", _median("distances"))
        .filter((col("day_mad") > 0) & (array_max("distances") > threshold))
        .select("sensor_id", inline("points"), "day_median", "day_mad")
        .filter(abs_deviation(col("value")) > threshold)
        .filter(F.round(abs_deviation(col("value")), 9) > F.round(threshold, 9))
        .select("sensor_id", "datetime_utc", "value", "day_median", "day_mad")
    )


def find_revised_readings(raw: DataFrame) -> DataFrame:
    """Find sensor timestamps with conflicting values, returning the original and final value."""
    first_revision = F.min(struct("first_landed_at", "value"))
    last_revision = F.max(struct("last_landed_at", "value"))
    return (
        parse_utc_readings(raw)
        .groupBy("sensor_id", "datetime_utc", "value")
        .agg(
            count("*").alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .groupBy("sensor_id", "datetime_utc")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_values"),
            first_revision["value"].alias("original_value"),
            last_revision["value"].alias("final_value"),
            first_revision["first_landed_at"].alias("first_landed_at"),
            last_revision["last_landed_at"].alias("last_landed_at"),
        )
        .filter(col("distinct_values") > 1)
    )


def check_pm_consistency(
    raw: DataFrame, raw_stations: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """Count the readings per station where PM2.5 exceeds PM10.

    PM10 includes PM2.5, so it should never be lower. Each PM2.5 reading is compared with the
    station's latest PM10 reading from the preceding `max_age` seconds (an as-of join).
    """
    raw_pm = raw.filter(col("parameter").isin(PM25, PM10))
    readings = parse_utc_readings(raw_pm).filter(col("value") >= 0)
    latest_revisions = get_latest_revisions(
        readings, "sensor_id", "parameter", "datetime_utc"
    )
    sensor_stations = explode_distinct_sensors(
        deduplicate_stations(raw_stations)
    ).select("sensor_id", "location_id")
    station_readings = join_dimension(
        latest_revisions, sensor_stations, "sensor_id", ["datetime_utc"], counted=raw_pm
    )
    pm10_value = when(col("parameter") == PM10, col("value"))
    paired_readings = with_latest_value(
        station_readings, ["location_id"], "datetime_utc", pm10_value, max_age, PM10
    )
    return paired_readings.groupBy("location_id").agg(
        count("*").alias("pm25_points"),
        count(PM10).alias("matched"),
        count_if(col("value") > col(PM10)).alias("violations"),
    )
