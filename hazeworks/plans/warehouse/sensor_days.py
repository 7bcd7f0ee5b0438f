"""Daily aggregates per sensor that account for late-arriving and revised readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from hazeworks.functions.numbers import round_float_noise
from hazeworks.plans.sensors.series import get_latest_revisions, parse_local_readings
from hazeworks.plans.warehouse.star import coverage_percent
from hazeworks.schemas import Table
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.warehouse import Transaction, Warehouse

DAY_KEY = ["sensor_id", "measurement_date"]

# Append-only history of all ingested revisions, used to recompute affected days.
SENSOR_READINGS = Table(
    "sensor_readings",
    {
        "sensor_id": "bigint",
        "measurement_date": "date",
        "datetime_local": "timestamp_ntz",
        "value": "double",
        "landed_at": "timestamp",
    },
    dated_by="measurement_date",
    sorted_by=("datetime_local", "sensor_id"),
)
SENSOR_DAYS = Table(
    "sensor_days",
    {
        "sensor_id": "bigint",
        "measurement_date": "date",
        "readings": "bigint",
        "value": "double",
        "min_value": "double",
        "max_value": "double",
        "coverage_percent": "double",
    },
    key=tuple(DAY_KEY),
    dated_by="measurement_date",
    sorted_by=("measurement_date", "sensor_id"),
)

# High watermark: the latest ingested `landed_at`, in microseconds since the epoch.
INGEST_WATERMARK_KEY = "sensor_days.taken_in_through"


def take_in(draft: Transaction, raw: DataFrame) -> DataFrame:
    """Ingest raw rows, recompute the affected sensor-days and return their keys.

    The aggregates do not depend on ingestion order and are unaffected by re-ingesting rows.
    """
    return _recompute_days(draft, _get_dated_revisions(raw))


def _get_dated_revisions(raw: DataFrame) -> DataFrame:
    latest = get_latest_revisions(
        parse_local_readings(raw), "sensor_id", "datetime_local"
    )
    return latest.withColumn("measurement_date", to_date("datetime_local"))


def _recompute_days(draft: Transaction, revisions: DataFrame) -> DataFrame:
    draft.append(SENSOR_READINGS, revisions)
    affected_days = stage_to_parquet(
        draft.read_written(SENSOR_READINGS).select(*DAY_KEY).distinct(), "days"
    )
    partitions = draft.partitions_of(SENSOR_DAYS, affected_days)

    # Rows were deduplicated on ingest, so one shuffle by day can serve all the steps below.
    readings = draft.read(SENSOR_READINGS, partitions).join(
        affected_days, DAY_KEY, "semi"
    )
    daily_aggregates = (
        get_latest_revisions(readings.repartition(*DAY_KEY), *DAY_KEY, "datetime_local")
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("readings"),
            avg("value").alias("value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            coverage_percent(count("*")).alias("coverage_percent"),
        )
    )
    draft.replace_rows(SENSOR_DAYS, partitions, affected_days, daily_aggregates)
    return affected_days


def load_incremental(
    warehouse: Warehouse,
    raw: DataFrame,
    landed_before: datetime | None = None,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Ingest rows that landed since the last run and return the keys of the recomputed days.

    A row may become visible after the watermark has passed its `landed_at`, so the `lookback`
    window before the watermark is re-read and any rows not yet stored are ingested.
    """
    if landed_before is not None:
        raw = raw.filter(col("landed_at") < landed_before)
    with warehouse.change() as txn:
        if (watermark := txn.notes.get(INGEST_WATERMARK_KEY)) is None:
            new_revisions = _get_dated_revisions(raw)
        else:
            is_recent = col("landed_at") >= timestamp_micros(lit(watermark)) - lookback
            raw = raw.filter(is_recent)
            recent = stage_to_parquet(_get_dated_revisions(raw), "revisions")
            existing = txn.read(
                SENSOR_READINGS, txn.partitions_of(SENSOR_READINGS, recent)
            )
            new_revisions = recent.join(
                existing.filter(is_recent), recent.columns, "anti"
            )
        new_watermark = raw.agg(
            greatest(unix_micros(F.max("landed_at")), lit(watermark))
        ).first()[0]
        if new_watermark is not None:
            txn.notes[INGEST_WATERMARK_KEY] = new_watermark
        return _recompute_days(txn, new_revisions)


def reconcile(raw: DataFrame, facts: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compare each sensor-day's mean in the raw readings with its mean in the daily facts.

    `tolerance` is the maximum allowed difference, as a fraction of the mean in the facts.
    """
    raw_daily = (
        parse_local_readings(raw)
        .select("sensor_id", "datetime_local", "value")
        .distinct()
        .groupBy("sensor_id", to_date("datetime_local").alias("measurement_date"))
        .agg(count("*").alias("raw_readings"), avg("value").alias("raw_value"))
    )
    fact_daily = facts.groupBy(*DAY_KEY).agg(avg("value").alias("fact_value"))
    raw_value = col("raw_value")
    fact_value = col("fact_value")
    exceeds_tolerance = round_float_noise(
        F.abs(raw_value - fact_value)
    ) > round_float_noise(tolerance * F.abs(fact_value))
    status = (
        when(fact_value.isNull(), "raw_only")
        .when(raw_value.isNull(), "fact_only")
        .when(exceeds_tolerance, "differs")
        .otherwise("agrees")
    )
    comparison = raw_daily.join(fact_daily, DAY_KEY, "full").fillna({"raw_readings": 0})
    return comparison.withColumn("status", status)
