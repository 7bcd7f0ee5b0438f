"""Tests for physical plan properties that determine whether jobs scale to large clusters."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from hazeworks.catalog import QUERIES
from hazeworks.operators import joins, spatial
from hazeworks.plans.transform import cleaning
from hazeworks.schemas import PROCESSED_FILES
from hazeworks.session import using_settings
from hazeworks.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan, tuples

ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2]
    in ("transform", "reports", "trends", "sensors", "maps")
]

# Disable auto-broadcast to simulate large tables, and AQE so Spark does not mitigate skew itself.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_no_cross_join_python_udf_or_unbounded_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    # Only the hot-key list may still be broadcast, as its size is bounded by the partition count.
    assert all(
        "_salts" in exchange
        for exchange in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )


def test_small_lookup_is_broadcast_without_shuffling_facts_by_pollutant(
    spark, awkward_dir
):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(QUERIES["station_day_aqi"](spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(pollutant" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(QUERIES["top_polluted_cities"](spark, awkward_dir))
    assert "EqualTo(pollutant,pm25)" in plan and "TakeOrderedAndProject" in plan
    assert (
        "ReadSchema: struct<location_id:bigint,pollutant:string,value:double>" in plan
    )

    plan = physical_plan(QUERIES["sliced_facts"](spark, awkward_dir))
    assert "GreaterThanOrEqual(measurement_date,2024-10-01)" in plan

    plan = physical_plan(QUERIES["sensor_outages"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<sensor_id:bigint,value:string,datetime_utc:string>" in plan
    )


def test_kpi_cards_scan_fact_table_once(spark, awkward_dir):
    assert (
        physical_plan(QUERIES["kpi_cards"](spark, awkward_dir)).count(
            "/measurements.parquet"
        )
        == 1
    )


def test_response_body_is_parsed_once(spark, awkward_dir):
    assert (
        physical_plan(QUERIES["filter_country"](spark, awkward_dir)).count("from_json")
        == 1
    )


def test_partial_window_group_limit_runs_before_shuffle(spark, awkward_dir):
    for name in ("dedup_by_key", "rolling_sensor_means", "stratified_fact_sample"):
        plan = physical_plan(QUERIES[name](spark, awkward_dir))
        assert re.search(r"row_number\(\), \d+, Partial", plan)


@pytest.fixture
def a_third_on_one_sensor(spark):
    sensor_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(60_000, numPartitions=8)
    return df.select(sensor_id.alias("sensor_id"), xxhash64("id").alias("value"))


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in tuples(df.select(spark_partition_id(), "*"))
    )
    assert len(partition_sizes) == 40
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salting_mitigates_skew_in_station_join(spark, a_third_on_one_sensor):
    readings_df = a_third_on_one_sensor
    stations_df = spark.range(900).selectExpr(
        "id AS location_id", "string(id % 899) AS sensor_ids"
    )
    with using_settings(spark, LARGE_TABLE_CONF):
        salted_df = cleaning.with_stations(readings_df, stations_df, readings_df)
        unsalted_df = readings_df.join(
            cleaning.explode_sensors(stations_df), "sensor_id", "left"
        )
        assert_same_rows(salted_df, unsalted_df)
        assert (
            largest_task_share(salted_df) < 0.06
            and largest_task_share(unsalted_df) > 0.33
        )


def test_salting_mitigates_skew_in_group_aggregate_join(spark, a_third_on_one_sensor):
    readings_df = a_third_on_one_sensor
    min_value = F.min("value")
    with using_settings(spark, LARGE_TABLE_CONF):
        salted_df = joins.with_group_totals(
            readings_df, ["sensor_id"], "value", least=min_value
        )
        unsalted_df = readings_df.withColumn(
            "least", min_value.over(Window.partitionBy("sensor_id"))
        )
        assert_same_rows(salted_df, unsalted_df)
        assert (
            largest_task_share(salted_df) < 0.06
            and largest_task_share(unsalted_df) > 0.33
        )


def test_spatial_join_mitigates_skew_from_dense_grid_cell(spark, a_third_on_one_sensor):
    def with_coordinates(df):
        coordinates = {
            "latitude": col("sensor_id") % 40.0,
            "longitude": col("sensor_id") / 10,
        }
        return df.withColumns(coordinates).drop("sensor_id")

    centres_df = with_coordinates(spark.range(1000).withColumn("sensor_id", col("id")))
    with using_settings(spark, LARGE_TABLE_CONF):
        joined_df = spatial.join_within_radius(
            with_coordinates(a_third_on_one_sensor), centres_df, radius_km=1
        )
        assert joined_df.count() == 60_000 and largest_task_share(joined_df) < 0.06
