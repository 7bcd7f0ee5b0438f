"""Shared helpers for event-time jobs: validation, deduplication and station lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from hazeworks.functions.numbers import parse_number
from hazeworks.functions.text import true_condition_names
from hazeworks.functions.times import parse_instant
from hazeworks.operators.joins import find_hot_keys, join_salted
from hazeworks.operators.rows import deduplicate_within_batches, with_computed
from hazeworks.plans.sensors.health import MAX_DELAY, timing_fault_conditions
from hazeworks.plans.transform.cleaning import clean_stations, explode_distinct_sensors
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import new_scratch_path, stage_to_parquet

# Maximum Parquet size for broadcasting the static side of a join. Larger tables are shuffled.
MAX_BROADCAST_BYTES = 8 * 2**20


def _with_parsed_fields(raw: DataFrame) -> DataFrame:
    parsed_columns = {
        "number": parse_number("value"),
        "instant": parse_instant("datetime_utc"),
    }
    return with_computed(raw, parsed_columns)


def _fault_conditions() -> dict[str, Column]:
    return {
        "bad_value": col("number").isNull(),
        "bad_utc_time": col("instant").isNull(),
        **timing_fault_conditions(col("instant")),
    }


def _has_fault() -> Column:
    return greatest(*_fault_conditions().values())


def filter_on_time_readings(raw: DataFrame) -> DataFrame:
    """Return parsed readings, excluding unparseable, late and future-dated rows."""
    # Adding zero normalizes -0.0 to 0.0; streaming state would otherwise treat them as distinct.
    parsed_columns = {"value": col("number") + 0.0, "datetime_utc": col("instant")}
    return (
        _with_parsed_fields(raw)
        .filter(~_has_fault())
        .withColumns(parsed_columns)
        .select(*raw.columns)
    )


def get_rejected_readings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail parsing or timing checks, with their rejection `reasons`."""
    reasons = true_condition_names(_fault_conditions()).alias("reasons")
    return _with_parsed_fields(raw).filter(_has_fault()).select(*raw.columns, reasons)


def deduplicate_within_watermark(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on-time readings, retaining state only while a duplicate could arrive on time.

    Rows with clock errors are filtered upstream, so they cannot advance the watermark. Its delay
    is `MAX_DELAY` plus one second, because Spark also drops rows exactly at the watermark.
    """
    dedup_keys = ["sensor_id", "datetime_utc", "value", *extra_keys]
    if not readings.isStreaming:
        return readings.select(*dedup_keys).distinct()
    batch_deduped_df = deduplicate_within_batches(readings.select(*dedup_keys))
    return batch_deduped_df.withWatermark(
        "datetime_utc", f"{MAX_DELAY + 1} seconds"
    ).dropDuplicates()


class StationLinks:
    """A sensor-to-station lookup table, materialized once and joined to every micro-batch.

    Spark does not optimize skewed joins in stateful streams, so hot keys are salted when the table
    is too large to broadcast. They are detected from `landed`, the readings available at startup.
    """

    def __init__(
        self,
        station_extract: DataFrame,
        landed: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        spark = station_extract.sparkSession
        columns = ("sensor_id", "location_id", "location_name", "locality", "state")
        lookup_df = explode_distinct_sensors(clean_stations(station_extract)).select(
            *columns
        )
        path = new_scratch_path(spark, "links")
        lookup_df.write.parquet(path)
        self._links = spark.read.schema(lookup_df.schema).parquet(path)
        self._hot = None
        if SharedPath(spark, path).size() > max_broadcast_bytes:
            self._hot = stage_to_parquet(
                find_hot_keys(landed, "sensor_id"), "hot-sensors"
            )

    def attach(self, readings: DataFrame, how: str = "inner") -> DataFrame:
        """Join readings to stations on `sensor_id`, returning one row per reading and station."""
        if self._hot is None:
            return readings.join(broadcast(self._links), "sensor_id", how)
        salt_columns = ["datetime_utc", "value"]
        return join_salted(
            readings, self._links, "sensor_id", salt_columns, how, self._hot
        )
