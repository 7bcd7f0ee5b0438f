import math
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from hazeworks.plans.reports.statements import build_city_monthly_summary
from hazeworks.plans.warehouse import (
    constraints,
    layout,
    maintenance,
    sensor_days,
    star,
)
from hazeworks.plans.warehouse.summary import (
    MONTHLY_SUMMARY,
    build_month_filter,
    ensure_summary,
)
from hazeworks.schemas import (
    LOCATIONS,
    LOCATIONS_RAW,
    MEASUREMENT_BATCHES,
    MEASUREMENTS,
    MEASUREMENTS_RAW,
    POLLUTANTS,
)
from hazeworks.session import using_settings
from hazeworks.sources.files import SharedPath
from hazeworks.sources.tables import read_star_tables
from hazeworks.sources.warehouse import Transaction
from tests import awkward
from tests.records import make_fact, line, make_reading, make_station
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    frame,
    physical_plan,
    sorted_tuples,
    stopped_at,
    tuples,
    utc,
)

STATIONS = [make_station(1), make_station(2, "Elmton", None), make_station(3)]
FACTS = [
    make_fact(10, 1, "2023-05-01", 1.0),
    make_fact(20, 1, "2024-06-01", 90.0, max_value=99.0),
    make_fact(30, 1, "2024-06-02", 10.0),
    make_fact(40, 2, "2024-07-01", 5.0),
]
STAGED = [
    make_fact(1, 1, "2024-06-01", 7.0),
    make_fact(2, 1, "2024-06-01", 2.0),
    make_fact(3, 1, "2024-06-01", math.nan),
    make_fact(4, 2, "2025-01-01", 4.0),
    make_fact(5, 9, "2025-01-01", 4.0, units="u" * 31),
]


@pytest.fixture
def stocked(spark, warehouse):
    star_tables = frame(spark, MEASUREMENTS, FACTS), frame(spark, LOCATIONS, STATIONS)
    return star.import_star(warehouse, *star_tables)


def build(spark, warehouse, readings):
    star.build_star(
        warehouse,
        frame(spark, LOCATIONS_RAW, [line(1, 1, "5;5", locality=" Ashby"), line(2, 2)]),
        frame(spark, MEASUREMENTS_RAW, readings),
        frame(spark, POLLUTANTS, awkward.make_pollutants()),
    )


def test_build_aggregates_by_local_date_and_is_idempotent(spark, warehouse):
    readings = [
        make_reading(
            5, "2024-01-01T20:00", 1, datetime_local="2024-01-02T01:30:00+05:30"
        ),
        make_reading(5, "2024-01-02T10:00", -4, parameter="PM2.5", units="ug/m3"),
        make_reading(5, "2024-01-02T11:00", 9),
        make_reading(5, "2024-01-02T11:00", 9, delay_hours=30),
        make_reading(5, "2024-01-02T11:00", 20, parameter="Wind speed"),
        make_reading(6, "2024-01-02T11:00", 1),
    ]
    for _ in range(2):
        build(spark, warehouse, readings)
        facts = sorted_tuples(warehouse.read(MEASUREMENTS))
        expected_values = ("pm25", "PM2.5", 2.0, "ug/m3", -4.0, 9.0, 12.5)
        assert facts[0] == (
            1,
            1,
            5,
            *expected_values,
            date(2024, 1, 2),
            2024,
            1,
            "January",
            2,
            "Tuesday",
        )
        assert [row[:5] for row in facts[1:]] == [(2, 1, 5, "windspeed", "WINDSPEED")]
        assert sorted_tuples(warehouse.read(LOCATIONS), "city") == [
            ("Ashby",),
            ("Unknown",),
        ]


def test_build_commits_nothing_on_constraint_violation(spark, warehouse):
    invalid_facts_df = frame(
        spark, MEASUREMENTS, [make_fact(1, 9, "2024-01-01", None)] * 2
    ).drop("id")
    with patch.object(star, "daily_facts", return_value=invalid_facts_df):
        with pytest.raises(constraints.ConstraintError) as exc_info:
            build(spark, warehouse, [])
    for rule in ("unknown_station", "null_value", "repeated_key"):
        assert rule in str(exc_info.value)
    assert not warehouse.snapshot().has(LOCATIONS)


def test_build_preserves_known_states_and_truncates_or_quarantines_long_text(
    spark, stocked
):
    long_name = "😀" * 254 + " and more"
    long_units = "u" * 31
    extract_df = frame(
        spark, LOCATIONS_RAW, [line(1, 1, "5", location_name=long_name, state="nan")]
    )
    readings = [
        make_reading(5, "2024-01-02", 3, units=long_units),
        make_reading(5, "2024-01-02", 4, parameter="p" * 51),
    ]
    for _ in range(2):
        star.build_star(
            stocked,
            extract_df,
            frame(spark, MEASUREMENTS_RAW, readings),
            POLLUTANTS.empty(spark),
        )
        station_df = stocked.read(LOCATIONS).filter("location_id = 1")
        assert tuples(station_df, "location_name", "state") == [
            (long_name[:255], "North")
        ]
        inserted_df = stocked.read(MEASUREMENTS).filter("id > 40")
        assert tuples(inserted_df, "id", "units") == [(41, long_units[:30])]
        assert tuples(stocked.read(star.TRUNCATED_STATION_TEXTS)) == [
            (1, "location_name", long_name)
        ]
        assert tuples(stocked.read(star.TRUNCATED_FACT_TEXTS), "column", "text") == [
            ("units", long_units)
        ]
        assert tuples(stocked.read(star.QUARANTINED_FACTS), "pollutant", "value") == [
            ("p" * 51, 4.0)
        ]


@pytest.fixture
def fact_writes():
    """Capture the physical plan of each DataFrame written to the fact table during a test."""
    plans, original_write = [], Transaction._write

    def spy_write(txn, table, df):
        if table.name == MEASUREMENTS.name:
            plans.append(physical_plan(df))
        return original_write(txn, table, df)

    with patch.object(Transaction, "_write", spy_write):
        yield plans


def test_initial_build_does_not_shuffle_facts_after_id_assignment(
    spark, warehouse, fact_writes
):
    build(spark, warehouse, [make_reading(5, "2024-01-02", 3)])
    assert len(fact_writes) == 1 and ") Exchange" not in fact_writes[0]


def test_upsert_and_delete_do_not_shuffle_retained_facts(spark, stocked, fact_writes):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        maintenance.upsert_staged_facts(
            stocked, frame(spark, MEASUREMENT_BATCHES, STAGED)
        )
        maintenance.delete_delisted(stocked, frame(spark, LOCATIONS_RAW, [line(1, 1)]))
    rewrite_plans = [
        plan for plan in fact_writes if f"{stocked.root}/measurements" in plan
    ]
    assert len(rewrite_plans) == 2 and not any(
        ") Exchange" in plan for plan in rewrite_plans
    )


def test_find_existing_keys_pushes_down_date_filter_and_avoids_shuffle(spark, stocked):
    batches_df = frame(spark, MEASUREMENT_BATCHES, STAGED)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            constraints.find_existing_keys(batches_df, stocked.read(MEASUREMENTS))
        )
    assert (
        "In(measurement_date, [2024-06-01,2025-01-01])" in plan
        and ") Exchange" not in plan
    )


def test_month_filter_selects_exact_months_across_year_boundary(spark):
    months_df = spark.range(24).selectExpr(
        "int(2023 + id / 12) AS year", "int(1 + id % 12) AS month"
    )
    groups_df = spark.createDataFrame([(2023, 12), (2024, 1)], months_df.schema)
    assert sorted_tuples(months_df.filter(build_month_filter(groups_df))) == [
        (2023, 12),
        (2024, 1),
    ]


def test_fact_upsert_is_atomic_and_idempotent(spark, stocked):
    batches_df = frame(spark, MEASUREMENT_BATCHES, STAGED)
    with stopped_at(SharedPath, "rename"):
        maintenance.upsert_staged_facts(stocked, batches_df)
    assert_same_rows(stocked.read(MEASUREMENTS), frame(spark, MEASUREMENTS, FACTS))

    unaffected_folders = {
        f for f in stocked.snapshot().folders() if not f.endswith("2024-06-01")
    }
    for expected_action in ("inserted", "updated"):
        actions_df = maintenance.upsert_staged_facts(stocked, batches_df)
        assert sorted_tuples(actions_df) == [(20, "updated"), (41, expected_action)]
        facts_df = stocked.read(MEASUREMENTS)
        assert dict(tuples(facts_df, "id", "value")) == {
            10: 1,
            20: 2,
            30: 10,
            40: 5,
            41: 4,
        }
        assert tuples(facts_df, "max_value") == [(None,)] * 5
        assert sorted_tuples(
            stocked.read(constraints.REJECTED_FACTS), "row_id", "rules"
        ) == [
            (3, ["not_finite_value"]),
            (5, ["unknown_station", "long_units"]),
        ]
    assert unaffected_folders <= stocked.snapshot().folders()


def test_validation_splits_accepted_and_rejected_rows_and_counts_violations(
    spark, stocked, tmp_path
):
    batches_df = frame(spark, MEASUREMENT_BATCHES, STAGED)
    output_dir = tmp_path / "checked"
    constraints.validate_batches(
        batches_df, *read_star_tables(spark, stocked.root), str(output_dir)
    )

    def read_output(name, *columns):
        return sorted_tuples(
            spark.read.parquet(f"{output_dir}/{name}.parquet"), *columns
        )

    assert read_output("accepted_facts", "row_id") == [(4,)]
    assert read_output("rejected_facts", "row_id") == [(1,), (2,), (3,), (5,)]
    assert dict(read_output("violation_counts")) == {
        "stored_key": 3,
        "repeated_key": 2,
        "not_finite_value": 1,
        "unknown_station": 1,
        "long_units": 1,
    }


def test_merge_stations_preserves_known_states_and_is_idempotent(spark, stocked):
    extract_rows = [
        line(1, 1, state="nan"),
        line(2, 2, state=""),
        line(3, 3, locality="c" * 151),
        line(4, 4),
    ]
    extract_df = frame(spark, LOCATIONS_RAW, extract_rows)
    actions_df = maintenance.merge_stations(stocked, extract_df)
    assert sorted_tuples(actions_df) == [
        (1, "updated"),
        (2, "updated"),
        (4, "inserted"),
    ]
    assert maintenance.merge_stations(stocked, extract_df).isEmpty()

    state_by_location = dict(tuples(stocked.read(LOCATIONS), "location_id", "state"))
    assert state_by_location == {1: "North", 2: None, 3: "North", 4: "Unknown"}
    rejected_df = stocked.read(maintenance.REJECTED_STATIONS)
    assert tuples(rejected_df, "location_id", "rules") == [(3, ["long_city"])]


def test_delete_delisted_cascades_to_facts_atomically(spark, stocked):
    extract_df = frame(spark, LOCATIONS_RAW, [line(1, 1), line(2, None)])
    with stopped_at(SharedPath, "rename"):
        maintenance.delete_delisted(stocked, extract_df)
    assert [df.count() for df in read_star_tables(spark, stocked.root)] == [4, 3]

    maintenance.delete_delisted(stocked, extract_df)
    assert_same_rows(stocked.read(MEASUREMENTS), frame(spark, MEASUREMENTS, FACTS[:3]))
    assert tuples(stocked.read(LOCATIONS), "location_id") == [(1,)]
    mtimes_before = get_file_mtimes(stocked.root)
    maintenance.delete_delisted(stocked, extract_df)
    assert get_file_mtimes(stocked.root) == mtimes_before


def test_materialized_summary_stays_in_sync_after_upserts_and_deletes(spark, stocked):
    def upsert_facts(*staged_rows):
        maintenance.upsert_staged_facts(
            stocked, frame(spark, MEASUREMENT_BATCHES, staged_rows)
        )

    def verify_summary_and_get_folders():
        expected_df = build_city_monthly_summary(*read_star_tables(spark, stocked.root))
        assert_same_rows(stocked.read(MONTHLY_SUMMARY), expected_df)
        return {
            f
            for f in stocked.snapshot().folders()
            if f.startswith(MONTHLY_SUMMARY.name)
        }

    ensure_summary(stocked)
    initial_folders = verify_summary_and_get_folders()
    group_key_update = make_fact(6, 2, "2024-07-01", 5.0, year=None)
    upsert_facts(*STAGED, group_key_update)
    refreshed_folders = verify_summary_and_get_folders()
    assert [folder[-10:] for folder in initial_folders & refreshed_folders] == [
        "2023-01-01"
    ]
    upsert_facts(*STAGED, group_key_update)
    assert verify_summary_and_get_folders() == refreshed_folders

    extract_df = frame(spark, LOCATIONS_RAW, [line(1, 1, locality="Oakham")])
    maintenance.merge_stations(stocked, extract_df)
    verify_summary_and_get_folders()
    maintenance.delete_delisted(stocked, extract_df)
    verify_summary_and_get_folders()
    summary_rows = sorted_tuples(stocked.read(MONTHLY_SUMMARY), "city", "max_value")
    assert summary_rows == [("Oakham", 1.0), ("Oakham", 10.0)]


def test_import_star_rejects_initialized_warehouse(spark, stocked):
    with pytest.raises(FileExistsError):
        star.import_star(stocked, *read_star_tables(spark, stocked.root))


def test_late_arriving_readings_recompute_only_affected_days(spark, warehouse):
    readings = [
        make_reading(1, "2024-05-01T01:00", 1),
        make_reading(1, "2024-06-01T01:00", 50),
        make_reading(1, "2024-06-01T02:00", 20),
        make_reading(1, "2024-06-02T01:00", 7),
        make_reading(1, "2024-06-01T01:00", 10, delay_hours=2000),
    ]
    raw_df = frame(spark, MEASUREMENTS_RAW, readings)
    sensor_days.load_incremental(warehouse, raw_df, landed_before=utc("2024-07-01"))
    may_folders = {
        folder
        for folder in warehouse.snapshot().folders()
        if folder.endswith("2024-05-01")
    }

    assert tuples(sensor_days.load_incremental(warehouse, raw_df)) == [
        (1, date(2024, 6, 1))
    ]
    daily_rows = sorted_tuples(warehouse.read(sensor_days.SENSOR_DAYS))
    assert [row[2:4] for row in daily_rows] == [(1, 1.0), (2, 15.0), (1, 7.0)]
    assert may_folders and may_folders <= warehouse.snapshot().folders()

    mtimes_before = get_file_mtimes(warehouse.root)
    assert sensor_days.load_incremental(warehouse, raw_df).isEmpty()
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_incremental_load_includes_rows_at_or_just_before_watermark(spark, warehouse):
    initial_readings = [
        make_reading(1, "2024-06-01T05:00", 1),
        make_reading(2, "2024-06-01T05:00", 1),
    ]
    sensor_days.load_incremental(
        warehouse, frame(spark, MEASUREMENTS_RAW, initial_readings)
    )
    late_readings = [
        make_reading(1, "2024-06-01T04:00", 2, delay_hours=2),
        make_reading(1, "2024-06-01T03:00", 6),
    ]
    raw_df = frame(spark, MEASUREMENTS_RAW, initial_readings + late_readings)

    assert tuples(sensor_days.load_incremental(warehouse, raw_df)) == [
        (1, date(2024, 6, 1))
    ]
    daily_rows = sorted_tuples(
        warehouse.read(sensor_days.SENSOR_DAYS), "sensor_id", "readings", "value"
    )
    assert daily_rows == [(1, 3, 3.0), (2, 1, 1.0)]
    assert sensor_days.load_incremental(warehouse, raw_df).isEmpty()


def test_layout_preserves_data_and_supports_partition_pruning(
    spark, stocked, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "layout")
    layout.write_layout(*read_star_tables(spark, stocked.root), output_dir)
    facts_df, stations_df = read_star_tables(spark, awkward_dir)
    layout.write_layout(facts_df, stations_df, output_dir)

    assert_same_rows(layout.read_facts(spark, output_dir), facts_df)
    assert_same_rows(read_star_tables(spark, output_dir)[1], stations_df)
    filtered_df = layout.read_facts(spark, output_dir, ["pm25"]).filter("month = 12")
    assert_same_rows(filtered_df, facts_df.filter("pollutant = 'pm25' AND month = 12"))
    partition_filters = (
        physical_plan(filtered_df).partition("PartitionFilters")[2].partition("]")[0]
    )
    assert "= pm25" in partition_filters and "= 12" in partition_filters
    for path in get_file_mtimes(f"{output_dir}/measurements.parquet"):
        dates = pq.ParquetFile(path).read()["measurement_date"].to_pylist()
        assert dates == sorted(dates)
