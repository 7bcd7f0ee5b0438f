"""Idempotent star schema updates. Each is one atomic commit, so a failed run changes nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from hazeworks.functions.text import true_condition_names
from hazeworks.operators.joins import broadcast_if_small, is_broadcastable
from hazeworks.plans.reports.totals import join_stations
from hazeworks.plans.warehouse.constraints import (
    REJECTED_FACTS,
    STATION_TEXT_LIMITS,
    has_violations,
    validate_rows,
    get_latest_valid_rows,
    length_violation_rules,
)
from hazeworks.plans.warehouse.star import (
    build_station_dimension,
    upsert_facts,
    upsert_stations,
    with_stored_station,
)
from hazeworks.plans.warehouse.summary import (
    MONTHLY_SUMMARY,
    get_affected_groups,
    refresh_groups,
)
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, Table
from hazeworks.session import run_concurrently
from hazeworks.sources.scratch import checkpoint, stage_to_parquet
from hazeworks.sources.tasks import bounded_tasks, estimate_shuffle_partitions
from hazeworks.sources.warehouse import Snapshot, Warehouse

REJECTED_STATIONS = Table(
    "rejected_stations", {**LOCATIONS.columns, "rules": "array<string>"}
)


def upsert_staged_facts(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert the latest valid staged row per key and quarantine invalid rows not already rejected.

    Returns the `id` of each merged fact and whether it was 'inserted' or 'updated'.
    """
    with warehouse.change() as txn:
        txn.create(REJECTED_FACTS)
        stations = txn.read(LOCATIONS)
        with bounded_tasks(batches, stations, txn.read(MEASUREMENTS)):
            validated = checkpoint(validate_rows(batches, stations))
            rejected = validated.filter(has_violations()).join(
                txn.read(REJECTED_FACTS), ["batch_no", "row_id"], "anti"
            )
            merged, _ = run_concurrently(
                warehouse.spark,
                lambda: upsert_facts(txn, get_latest_valid_rows(validated)),
                lambda: txn.append(REJECTED_FACTS, rejected),
            )
            return stage_to_parquet(merged.select("id", "action"), "actions")


def with_merge_actions(facts: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the merge `action` to each stored fact, defaulting to 'kept' for unaffected rows."""
    if not is_broadcastable(actions):
        facts = facts.repartition(estimate_shuffle_partitions(facts), "id")
    return facts.join(broadcast_if_small(actions), "id", "left").fillna(
        {"action": "kept"}
    )


def merge_stations(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Upsert a station extract into the dimension without deleting any rows.

    The existing state is preserved if the extract's is unknown. Stations that exceed the text
    length limits are quarantined. Returns each changed id and its action, 'inserted' or 'updated'.
    """
    columns = list(LOCATIONS.columns)
    is_new = col("stored").isNull()
    is_changed = ~struct(*columns).eqNullSafe(col("stored"))
    with warehouse.change() as txn:
        txn.create(LOCATIONS)
        validated = checkpoint(
            with_stored_station(
                build_station_dimension(extract), txn.read(LOCATIONS)
            ).select(
                *columns,
                true_condition_names(length_violation_rules(STATION_TEXT_LIMITS)).alias(
                    "rules"
                ),
                when(is_new, "inserted").when(is_changed, "updated").alias("action"),
            )
        )
        changes = validated.filter(~has_violations() & col("action").isNotNull())
        upsert_stations(txn, changes)
        txn.overwrite(REJECTED_STATIONS, validated.filter(has_violations()))
    return changes.select("location_id", "action")


def delete_stations(warehouse: Warehouse, station_ids: DataFrame) -> None:
    """Delete stations and cascade to their facts, rewriting only the affected fact partitions."""
    with warehouse.change() as txn:
        stations = txn.read(LOCATIONS)
        to_delete = stage_to_parquet(
            stations.join(station_ids, "location_id", "semi"), "leaving"
        )
        if to_delete.isEmpty():
            return
        partition_date = (
            txn.partition(MEASUREMENTS).cast("date").alias("measurement_date")
        )
        station_partitions = (
            txn.read(MEASUREMENTS).select("location_id", partition_date).distinct()
        )
        partitions = txn.partitions_of(
            MEASUREMENTS, station_partitions.join(to_delete, "location_id", "semi")
        )
        facts = txn.read(MEASUREMENTS, partitions)
        if is_broadcastable(to_delete.select("location_id")):
            txn.replace_rows(MEASUREMENTS, partitions, to_delete.select("location_id"))
        else:
            txn.replace_partitions(
                MEASUREMENTS, join_stations(facts, to_delete, "anti"), partitions
            )
        txn.overwrite(LOCATIONS, stations.join(to_delete, "location_id", "anti"))
        if txn.has(MONTHLY_SUMMARY):
            refresh_groups(txn, get_affected_groups(facts, to_delete))


def delete_delisted(warehouse: Warehouse, extract: DataFrame) -> None:
    """Delete stations that are missing from the latest station extract."""
    listed_ids = extract.select("location_id").distinct()
    delete_stations(
        warehouse, warehouse.read(LOCATIONS).join(listed_ids, "location_id", "anti")
    )


def build_deletion_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each station in `before` with a `deleted` flag and fact counts in both snapshots."""
    remaining = after.read(LOCATIONS).select("location_id", lit(False).alias("deleted"))
    stats_before = (
        before.read(MEASUREMENTS)
        .groupBy("location_id")
        .agg(count("*").alias("facts_before"))
    )
    stats_after = (
        after.read(MEASUREMENTS)
        .groupBy("location_id")
        .agg(
            count("*").alias("facts_after"),
            F.max("measurement_date").alias("last_date_after"),
        )
    )
    return (
        before.read(LOCATIONS)
        .select("location_id")
        .join(remaining, "location_id", "left")
        .join(stats_before, "location_id", "left")
        .join(stats_after, "location_id", "left")
        .fillna({"deleted": True, "facts_before": 0, "facts_after": 0})
    )
