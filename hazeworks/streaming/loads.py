"""Streaming loads whose results do not depend on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from hazeworks.operators.joins import broadcast_if_small
from hazeworks.plans.ingest.pages import explode_page_records, parse_responses
from hazeworks.plans.ingest.records import READING_RECORD, reading_columns
from hazeworks.plans.sensors.series import parse_utc_readings
from hazeworks.plans.warehouse.constraints import (
    REJECTED_FACTS,
    has_violations,
    validate_rows,
)
from hazeworks.plans.warehouse.sensor_days import SENSOR_DAYS, take_in
from hazeworks.schemas import FACT_COLUMNS, MEASUREMENT_PAGES, MEASUREMENTS, Table
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.warehouse import Transaction
from hazeworks.streaming.output import StreamOutput

PAGE_READINGS = Table(
    "page_readings",
    {
        "response_id": "bigint",
        "position": "int",
        "sensor_id": "bigint",
        "parameter": "string",
        "units": "string",
        "value": "double",
        "datetime_utc": "string",
        "datetime_local": "string",
        "coverage": "double",
    },
)
FAILED_RESPONSES = Table(
    "failed_replies", {**MEASUREMENT_PAGES.columns, "reason": "string"}
)
LATEST_FACTS = Table(
    "newest_facts",
    {"row_id": "bigint", **FACT_COLUMNS, "versions": "bigint"},
    key=MEASUREMENTS.key,
    dated_by="measurement_date",
    sorted_by=MEASUREMENTS.sorted_by,
)
LATEST_READINGS = Table(
    "latest_readings",
    {
        "sensor_id": "bigint",
        "parameter": "string",
        "units": "string",
        "datetime_utc": "timestamp",
        "value": "double",
        "landed_at": "timestamp",
    },
    key=("sensor_id",),
)


def flatten_pages(pages: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Append records from valid responses to the raw zone, and quarantine the other responses."""
    is_failed = col("record_count").isNull()
    reason = when(col("status") == 200, "malformed").otherwise("failed")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        responses = stage_to_parquet(batch_df, "replies")
        records = explode_page_records(responses).select(
            "response_id", "position", *reading_columns()
        )
        txn.append(PAGE_READINGS, records)
        txn.append(
            FAILED_RESPONSES, responses.filter(is_failed).withColumn("reason", reason)
        )

    parsed_df = parse_responses(pages, READING_RECORD).withColumn(
        "body", when(is_failed, col("body"))
    )
    return [output.commit_each_batch(PAGE_READINGS, parsed_df, write_batch)]


def roll_up_days(raw: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Incrementally maintain daily aggregates for each sensor.

    Revisions can arrive arbitrarily late, so streaming state could never be evicted. Readings
    are stored in a table instead, from which each batch recomputes the affected days.
    """
    readings = raw.select("sensor_id", "datetime_local", "value", "landed_at")
    return [output.commit_each_batch(SENSOR_DAYS, readings, take_in)]


def upsert_facts(
    batches: DataFrame, stations: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Upsert the valid row with the highest `row_id` for each key, and quarantine invalid rows."""
    value_columns = [name for name in FACT_COLUMNS if name not in LATEST_FACTS.key]

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        checked_df = stage_to_parquet(validate_rows(batch_df, stations), "checked")
        txn.append(REJECTED_FACTS, checked_df.filter(has_violations()))
        valid_df = checked_df.filter(~has_violations()).withColumn("versions", lit(1))
        keys = valid_df.select(*LATEST_FACTS.key)
        partitions = txn.partitions_of(LATEST_FACTS, valid_df)
        merged_df = (
            txn.read(LATEST_FACTS, partitions)
            .join(broadcast_if_small(keys), keys.columns, "semi")
            .unionByName(LATEST_FACTS.conform(valid_df))
            .groupBy(*LATEST_FACTS.key)
            .agg(
                max_by(struct("row_id", *value_columns), "row_id").alias("newest"),
                F.sum("versions").alias("versions"),
            )
            .select(*LATEST_FACTS.key, "newest.*", "versions")
        )
        txn.replace_rows(LATEST_FACTS, partitions, keys, merged_df)

    return [output.commit_each_batch(LATEST_FACTS, batches, merge_batch)]


def track_latest(raw: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Maintain a table of the latest non-negative reading for each sensor.

    Readings timestamped after `landed_at` are ignored, so a clock error cannot block later updates.
    """
    latest = F.max(struct("datetime_utc", "landed_at", "value", "parameter", "units"))
    latest_readings = (
        parse_utc_readings(raw)
        .filter((col("value") >= 0) & (col("datetime_utc") <= col("landed_at")))
        .groupBy("sensor_id")
        .agg(latest.alias("newest"))
        .select("sensor_id", "newest.*")
    )
    return [output.upsert(LATEST_READINGS, latest_readings)]
