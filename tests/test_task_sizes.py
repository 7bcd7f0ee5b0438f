"""Test that large inputs increase task count rather than task size, with unchanged results."""

import re
from contextlib import ExitStack
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hazeworks.catalog import QUERIES, get_equivalent_sql
from hazeworks.operators import joins
from hazeworks.session import using_settings
from hazeworks.sources import tasks
from hazeworks.sources.warehouse import Transaction
from tests import awkward
from tests.records import make_fact, line, make_reading, make_station
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    utc,
    write_data_folder,
)

SENSORS, STEPS = 40, 100
ROW_COUNT = SENSORS * STEPS

# Simulate a cluster with far more data than cores, where only the byte limits bound task size.
LOW_PARALLELISM_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write a synthetic sensor network dataset as Parquet files with many small row groups."""
    start = utc("2024-01-01")
    sensor_steps = [
        (sensor_id, step) for step in range(STEPS) for sensor_id in range(SENSORS)
    ]
    readings = [
        make_reading(
            sensor_id,
            (start + timedelta(hours=step)).isoformat(),
            step // 7 * sensor_id % 90,
        )
        for sensor_id, step in sensor_steps
    ]
    days = [
        (start + timedelta(days=step)).date().isoformat() for step in range(2 * STEPS)
    ]
    tables = {
        "measurements_raw": readings + readings[::20],
        "locations_raw": [
            line(n, n, f"{2 * n};{2 * n + 1}") for n in range(SENSORS // 2 - 1)
        ],
        "locations": [make_station(n) for n in range(SENSORS)],
        "measurements": [
            make_fact(n, station_id, days[step], n)
            for n, (station_id, step) in enumerate(sensor_steps)
        ],
        "measurement_batches": [
            make_fact(n, station_id, days[2 * step], -n)
            for n, (station_id, step) in enumerate(sensor_steps[::7])
        ],
        "pollutants": awkward.make_pollutants(),
    }
    data_dir = tmp_path_factory.mktemp("network")
    write_data_folder(data_dir, tables)
    for path in (data_dir / f"{name}.parquet" for name in tables):
        pq.write_table(pq.read_table(path), path, row_group_size=100)
    return str(data_dir)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 0


@pytest.fixture
def run_watched(spark, network, monkeypatch):
    """Yield a query runner that checks SQL parity and the given steps' output partition sizes."""
    monkeypatch.setattr(tasks, "TASK_BYTES", 4096)
    max_row_counts = []

    def track_partition_size(func):
        def wrapper(*args):
            df = func(*args)
            max_row_counts.append(max_partition_rows(df))
            return df

        return wrapper

    def run_query(query_name, patch_target, *step_names):
        for step_name in step_names:
            monkeypatch.setattr(
                patch_target,
                step_name,
                track_partition_size(getattr(patch_target, step_name)),
            )
        original_conf = spark.conf.getAll
        result_df = QUERIES[query_name](spark, network)
        assert spark.conf.getAll == original_conf
        assert_same_rows(
            result_df, run_sql(get_equivalent_sql(QUERIES[query_name]), network)
        )
        assert 0 < max(max_row_counts) <= ROW_COUNT / 4
        return result_df

    with using_settings(spark, LOW_PARALLELISM_CONF):
        yield run_query


def test_intraday_runs_avoid_hash_aggregation(spark, network):
    plan = physical_plan(QUERIES["stuck_sensor_runs"](spark, network))
    grouping_keys = re.findall(r"^Keys .*", plan, re.MULTILINE)
    assert grouping_keys and not any("_bucket" in keys for keys in grouping_keys)


def test_bounded_tasks_preserves_stricter_session_conf(spark, network, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 4096)
    raw_df = spark.read.parquet(f"{network}/measurements_raw.parquet")
    session_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.shuffle.partitions": "900",
    }
    with using_settings(spark, session_conf), tasks.bounded_tasks(raw_df):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert tasks.estimate_shuffle_partitions(raw_df) == 900


def test_overlapping_jobs_restore_session_conf(spark, network, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 4096)
    raw_df = spark.read.parquet(f"{network}/measurements_raw.parquet")
    original_conf = spark.conf.getAll
    with ExitStack() as first_job_stack:
        first_job_stack.enter_context(tasks.bounded_tasks(raw_df))
        with tasks.bounded_tasks(raw_df):
            first_job_stack.close()
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4096"
    assert spark.conf.getAll == original_conf


def test_fact_upsert_keeps_partition_sizes_bounded(run_watched, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    assert (
        max_partition_rows(run_watched("upsert_daily_facts", Transaction, "_sorted"))
        <= ROW_COUNT / 4
    )
