"""Tests for the extraction jobs. All API responses, including malformed ones, are synthetic."""

import json

import pytest

from hazeworks.plans.ingest import downloads, extracts
from hazeworks.plans.ingest.pages import (
    select_valid_pages,
    explode_page_records,
    parse_responses,
    stage_responses,
)
from hazeworks.plans.ingest.records import (
    READING_RECORD,
    SENSOR_RECORD,
    reading_columns,
)
from hazeworks.schemas import (
    LOCATION_PAGES,
    LOCATIONS_RAW,
    MEASUREMENT_PAGES,
    SENSOR_PAGES,
)
from tests.records import (
    line,
    make_reading_record,
    make_api_response,
    make_station_record,
)
from tests.support import (
    read_csv_records,
    get_file_mtimes,
    frame,
    read_json_records,
    sorted_tuples,
    tuples,
    utc,
)

FULL, SHORT = [{"id": 1}, {"id": 2}], [{"id": 3}]


@pytest.mark.parametrize(
    ("replies", "kept", "next_page"),
    [
        (
            [
                make_api_response(1, 1, FULL),
                make_api_response(2, 2, SHORT),
                make_api_response(3, 3, FULL),
            ],
            [1, 2],
            None,
        ),
        (
            [
                make_api_response(1, 1, FULL),
                make_api_response(2, 2, FULL, status=500),
                make_api_response(3, 3, FULL),
            ],
            [1],
            2,
        ),
        (
            [
                make_api_response(1, 1, '{"results":[{"id":1}'),
                make_api_response(2, 1, FULL),
                make_api_response(3, 1, SHORT),
            ],
            [2],
            2,
        ),
        (
            [
                make_api_response(1, 1, FULL),
                make_api_response(2, 2, "{}"),
                make_api_response(3, 3, FULL),
            ],
            [1, 2],
            None,
        ),
        ([make_api_response(1, 0, SHORT), make_api_response(2, 2, SHORT)], [], 1),
    ],
    ids=["short page", "failed page", "retries", "no results", "no first page"],
)
def test_pagination_stop_conditions_and_resume_points(spark, replies, kept, next_page):
    parsed_df = parse_responses(frame(spark, LOCATION_PAGES, replies), SENSOR_RECORD)
    assert [
        row[0] for row in sorted_tuples(select_valid_pages(parsed_df), "response_id")
    ] == kept
    progress = tuples(
        downloads.find_resume_points(parsed_df), "pages_kept", "complete", "next_page"
    )
    assert progress == [(len(kept), next_page is None, next_page)]


def test_stations_are_exported_as_flat_csv_and_archived_as_nested_json(spark, tmp_path):
    sensors = [
        {"id": 3, "parameter": {"name": "pm25"}},
        {"id": None, "parameter": {"name": "co"}},
        {"id": 1, "parameter": {}},
        {"id": 3},
    ]
    first_station = make_station_record(9, name="Mühle", sensors=sensors)
    responses = [
        make_api_response(1, 2, [make_station_record(4)]),
        make_api_response(2, 1, [first_station, make_station_record(5, "NP")]),
    ]
    for _ in range(2):
        extracts.extract_stations(
            frame(spark, LOCATION_PAGES, responses), str(tmp_path)
        )

    exported = read_csv_records(tmp_path / "locations_raw.csv")
    assert [(r["location_id"], r["sensor_ids"], r["parameters"]) for r in exported] == [
        ("9", "3;1;3", ";co;pm25"),
        ("4", "", ""),
    ]
    assert read_json_records(tmp_path / "locations_raw.json") == [
        first_station,
        make_station_record(4),
    ]


def test_nothing_is_written_when_all_records_are_filtered_out(spark, tmp_path):
    stations_df = frame(spark, LOCATIONS_RAW, [line(1, 1, "7")])
    output_dir = str(tmp_path)
    excluded = [
        make_api_response(
            1, 1, [make_station_record(5, "NP")], location_id=2, sensor_id=8
        )
    ]
    results = [
        extracts.extract_stations(frame(spark, LOCATION_PAGES, excluded), output_dir),
        extracts.extract_sensors(
            frame(spark, SENSOR_PAGES, excluded), stations_df, output_dir
        ),
        extracts.extract_readings(
            frame(spark, MEASUREMENT_PAGES, excluded), stations_df, output_dir
        ),
    ]
    assert all(result.isEmpty() for result in results)
    assert list(tmp_path.iterdir()) == []


def test_duplicate_sensors_keep_first_station_and_failures_are_reported(
    spark, tmp_path
):
    stations = [
        line(1, 20),
        line(2, 10),
        line(3, 30),
        line(4, 40),
        line(5, 50),
        line(6, 60),
    ]
    responses = [
        make_api_response(
            1, 1, [{"id": 7, "name": "later"}], fetch_id=1, location_id=10
        ),
        make_api_response(
            2, 1, [{"id": 7, "name": "first"}, {"id": 7}], fetch_id=2, location_id=20
        ),
        make_api_response(3, 1, [], fetch_id=3, location_id=30),
        make_api_response(4, 1, SHORT, fetch_id=4, status=500, location_id=40),
        make_api_response(5, 1, SHORT, fetch_id=5, location_id=60),
    ]
    inputs = frame(spark, SENSOR_PAGES, responses), frame(
        spark, LOCATIONS_RAW, stations
    )
    extracts.extract_sensors(*inputs, str(tmp_path), denied=[60])

    exported = read_csv_records(tmp_path / "sensors_raw.csv")
    assert [(r["location_id"], r["sensor_name"]) for r in exported] == [("20", "first")]
    archived = read_json_records(tmp_path / "sensors_raw.json")
    assert {r["location_id"]: len(r["sensors"]) for r in archived} == {10: 1, 20: 2}
    failure_reasons = {
        r["location_id"]: r["reason"]
        for r in read_csv_records(tmp_path / "failed_locations.csv")
    }
    assert failure_reasons == {
        "30": "empty",
        "40": "error",
        "50": "not_fetched",
        "60": "denied",
    }


def test_failure_report_is_created_only_on_failure_and_cleared_on_success(
    spark, tmp_path
):
    pages_df = frame(
        spark, SENSOR_PAGES, [make_api_response(1, 1, SHORT, location_id=1)]
    )
    failures_path = tmp_path / "failed_locations.csv"

    def run_extract(*station_ids):
        stations_df = frame(
            spark,
            LOCATIONS_RAW,
            [line(station_id, station_id) for station_id in station_ids],
        )
        extracts.extract_sensors(pages_df, stations_df, str(tmp_path), denied=[])

    run_extract(1)
    assert not failures_path.exists()
    run_extract(1, 2)
    assert len(read_csv_records(failures_path)) == 1
    run_extract(1)
    assert read_csv_records(failures_path) == []


def test_station_with_many_sensors_is_archived_per_page_in_order(spark):
    responses = [
        make_api_response(page, page, FULL, location_id=1) for page in range(40, 0, -1)
    ]
    parsed_df = stage_responses(
        frame(spark, SENSOR_PAGES, responses), SENSOR_RECORD, whole=True
    )
    assert [
        json.loads(text) for (text,) in tuples(extracts.build_sensor_archive(parsed_df))
    ] == [
        {"location_id": 1, "fetch_id": 1, "page": page, "sensors": FULL}
        for page in range(1, 41)
    ]


def test_readings_export_is_deduplicated_and_sorted_but_archive_keeps_duplicates(
    spark, tmp_path
):
    last_ts = "2024-12-31T23:59:59Z"
    first_ts = "2024-01-01T00:00:00Z"
    records = [
        make_reading_record(1.5, last_ts, coverage=None),
        make_reading_record(1.5, last_ts),
        make_reading_record(None, first_ts),
        make_reading_record(9, "2025-01-01T00:00:00Z"),
        make_reading_record(9, "2024-01-01T05:29:59+05:30"),
    ]
    responses = [
        make_api_response(1, 1, records, page_limit=10, sensor_id=7),
        make_api_response(2, 1, "<html>", fetch_id=2, sensor_id=8),
        make_api_response(3, 1, records, fetch_id=3, sensor_id=9),
    ]
    stations_df = frame(spark, LOCATIONS_RAW, [line(1, None, " 007;8;9.0")])
    pages_df = frame(spark, MEASUREMENT_PAGES, responses)
    readings_df = extracts.extract_readings(pages_df, stations_df, str(tmp_path))

    assert sorted_tuples(readings_df, "sensor_id", "value") == [(7, None), (7, 1.5)]
    exported = read_csv_records(tmp_path / "measurements_raw.csv")
    assert [(r["datetime_utc"], r["value"]) for r in exported] == [
        (first_ts, ""),
        (last_ts, "1.5"),
    ]
    assert len(read_json_records(tmp_path / "measurements_raw.json")) == 3


def test_type_mismatch_nulls_field_but_malformed_json_invalidates_response(spark):
    bodies = [
        [make_reading_record("high", coverage=5), make_reading_record(2.0)],
        '{"results": [{"value": 1, "coverage": {"percentCoverage": tru}}, {"value": 2}]}',
        '{"results": [{"value": 1} {"value": 2}]}',
    ]
    responses = [
        make_api_response(i, 1, body, sensor_id=7) for i, body in enumerate(bodies)
    ]
    parsed_df = parse_responses(
        frame(spark, MEASUREMENT_PAGES, responses), READING_RECORD
    )
    assert dict(tuples(parsed_df, "response_id", "record_count")) == {
        0: 2,
        1: None,
        2: None,
    }
    readings_df = explode_page_records(parsed_df).select(*reading_columns())
    assert tuples(readings_df, "parameter", "value") == [("pm25", None), ("pm25", 2.0)]


def test_trial_extract_is_limited_to_lowest_sensor_ids_and_first_pages(spark, tmp_path):
    responses = [
        make_api_response(
            page + sensor_id,
            page,
            [make_reading_record(page)],
            sensor_id,
            page_limit=1,
            sensor_id=sensor_id,
        )
        for sensor_id in (20, 100)
        for page in (1, 2, 3)
    ]
    stations_df = frame(spark, LOCATIONS_RAW, [line(1, 1, "100;20;3")])
    pages_df = frame(spark, MEASUREMENT_PAGES, responses)
    summary_df = extracts.extract_trial(
        pages_df, stations_df, str(tmp_path), max_sensors=2, max_pages=2
    )

    assert sorted_tuples(summary_df) == [(3, 1, 0, 0, False), (20, 2, 2, 2, True)]
    assert [
        r["value"] for r in read_csv_records(tmp_path / "measurements_raw.csv")
    ] == ["1.0", "2.0"]
    assert get_file_mtimes(tmp_path / "measurements_raw.parquet")


def test_reverting_station_name_creates_new_version(spark):
    names = ["Old", "Old", None, "Old"]
    responses = [
        make_api_response(day, 5, [make_station_record(1, name=name)])
        for day, name in enumerate(names)
    ]
    history_df = downloads.build_station_history(
        frame(spark, LOCATION_PAGES, responses)
    )
    assert sorted_tuples(
        history_df, "version", "location_name", "valid_to", "sightings"
    ) == [
        (1, "Old", utc("2025-01-03"), 2),
        (2, None, utc("2025-01-04"), 1),
        (3, "Old", None, 1),
    ]
