"""Warehouse jobs that run on the tables in a data directory.

The input directory is never modified. Each job uses a new warehouse in the session's shared
scratch space and returns results read back from it.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeworks.functions.numbers import finite_or_null
from hazeworks.operators.ordering import assign_row_numbers
from hazeworks.plans.warehouse import (
    constraints,
    layout,
    maintenance,
    sensor_days,
    star,
)
from hazeworks.plans.warehouse.sensor_days import DAY_KEY, SENSOR_DAYS
from hazeworks.plans.warehouse.summary import MONTHLY_SUMMARY, ensure_summary
from hazeworks.schemas import (
    FLAT_READINGS,
    LOCATIONS,
    LOCATIONS_RAW,
    MEASUREMENT_BATCHES,
    MEASUREMENTS,
    MEASUREMENTS_RAW,
    POLLUTANTS,
    PROCESSED_FILES,
)
from hazeworks.session import is_single_process
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_table, read_tables
from hazeworks.sources.tasks import run_in_bounded_tasks
from hazeworks.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.hazeworks.jdbc.url"


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _copy_star_schema(spark: SparkSession, data_dir: str) -> Warehouse:
    tables = read_tables(spark, data_dir, MEASUREMENTS, LOCATIONS)
    return star.import_star(_create_empty_warehouse(spark), *tables)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the flat extracts and return its daily facts."""
    warehouse = _create_empty_warehouse(spark)
    inputs = read_tables(spark, data_dir, LOCATIONS_RAW, MEASUREMENTS_RAW, POLLUTANTS)
    star.build_star(warehouse, *inputs, limit_facts=False)
    return warehouse.read(MEASUREMENTS)


def load_star_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load extracts into a populated warehouse, enforcing length limits, and report per station."""
    warehouse = _copy_star_schema(spark, data_dir)
    inputs = read_tables(spark, data_dir, LOCATIONS_RAW, MEASUREMENTS_RAW, POLLUTANTS)
    loaded_facts = star.build_star(warehouse, *inputs)
    return star.build_load_report(warehouse.snapshot(), loaded_facts)


def upsert_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged facts and return all facts, marked 'inserted', 'updated' or 'kept'."""
    warehouse = _copy_star_schema(spark, data_dir)
    batches = read_table(spark, data_dir, MEASUREMENT_BATCHES)
    actions = maintenance.upsert_staged_facts(warehouse, batches)
    return maintenance.with_merge_actions(warehouse.read(MEASUREMENTS), actions)


def validate_fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every constraint violation that a plain insert of the staged facts would cause."""
    inputs = read_tables(spark, data_dir, MEASUREMENT_BATCHES, MEASUREMENTS, LOCATIONS)
    return constraints.validate_batches(*inputs, new_scratch_path(spark, "validation"))


def merge_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest station extract and return the dimension with each row's merge action."""
    stations, extract = read_tables(spark, data_dir, LOCATIONS, LOCATIONS_RAW)
    warehouse = _create_empty_warehouse(spark)
    with warehouse.change() as txn:
        txn.append(LOCATIONS, stations)
    actions = maintenance.merge_stations(warehouse, extract)
    merged = warehouse.read(LOCATIONS).join(actions, "location_id", "left")
    return merged.fillna({"action": "unchanged"})


def delete_delisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete delisted stations and return each station's fact counts before and after."""
    warehouse = _copy_star_schema(spark, data_dir)
    before = warehouse.snapshot()
    maintenance.delete_delisted(warehouse, read_table(spark, data_dir, LOCATIONS_RAW))
    return maintenance.build_deletion_report(before, warehouse.snapshot())


def layout_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star tables in a layout tuned for dashboard filters and return a fact inventory."""
    output_path = new_scratch_path(spark, "layout")
    layout.write_layout(
        *read_tables(spark, data_dir, MEASUREMENTS, LOCATIONS), output_path
    )
    return layout.build_inventory(layout.read_facts(spark, output_path))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged facts and return the refreshed monthly city summary."""
    warehouse = _copy_star_schema(spark, data_dir)
    ensure_summary(warehouse)
    maintenance.upsert_staged_facts(
        warehouse, read_table(spark, data_dir, MEASUREMENT_BATCHES)
    )
    return warehouse.read(MONTHLY_SUMMARY)


def recompute_late_days(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Compare affected sensor-days before and after ingesting rows landed at or after `cut_off`."""
    warehouse = _create_empty_warehouse(spark)
    raw = read_table(spark, data_dir, MEASUREMENTS_RAW)

    def read_daily_metrics(suffix: str) -> DataFrame:
        metric_columns = (
            col(name).alias(f"{name}_{suffix}") for name in ("readings", "value")
        )
        return warehouse.read(SENSOR_DAYS).select(*DAY_KEY, *metric_columns)

    sensor_days.load_incremental(warehouse, raw, landed_before=cut_off)
    before = read_daily_metrics("before")
    affected_days = sensor_days.load_incremental(warehouse, raw)
    comparison = affected_days.join(before, DAY_KEY, "left").join(
        read_daily_metrics("after"), DAY_KEY
    )
    return comparison.fillna({"readings_before": 0})


def reconcile_raw_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sensor-day's mean in the raw readings with the daily facts."""
    return sensor_days.reconcile(
        *read_tables(spark, data_dir, MEASUREMENTS_RAW, MEASUREMENTS)
    )


# Individual load steps.


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the staged facts with null."""
    batches = read_table(spark, data_dir, MEASUREMENT_BATCHES)
    double_columns = [name for name, dtype in batches.dtypes if dtype == "double"]
    return batches.withColumns(
        {name: finite_or_null(col(name)) for name in double_columns}
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the extracts into daily facts without storing them or assigning surrogate keys."""
    inputs = read_tables(spark, data_dir, LOCATIONS_RAW, MEASUREMENTS_RAW, POLLUTANTS)
    return run_in_bounded_tasks(star.daily_facts, *inputs)


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension rows from the station extract."""
    return star.build_station_dimension(read_table(spark, data_dir, LOCATIONS_RAW))
