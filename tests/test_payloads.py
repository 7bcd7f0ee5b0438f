"""Tests for raw archiving, field inventory and backfill planning, using synthetic responses."""

import json
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from hazeworks.plans.ingest import extracts, payloads, queries
from hazeworks.schemas import LOCATION_PAGES, LOCATIONS_RAW, SENSOR_PAGES
from tests.records import line, make_api_response, make_station_record
from tests.support import frame, read_json_records, sorted_tuples, tuples, utc
from tests.worked import make_daily_facts, january

UNDECLARED_FIELDS = {
    "distance": None,
    "summary": {
        "min": -1.5e-7,
        "count": 2**70,
        "notes": ["two\nlines", 'µ "😀"', [], {}],
    },
    "Id": "not the id",
}


def test_extracts_archive_source_records_unchanged(spark, tmp_path):
    records = [make_station_record(1, **UNDECLARED_FIELDS), make_station_record(2)]
    body = json.dumps({"results": records}, indent=2)
    responses = [make_api_response(1, 1, body, page_limit=9, location_id=7)]
    extracts.extract_stations(frame(spark, LOCATION_PAGES, responses), str(tmp_path))
    stations_df = frame(spark, LOCATIONS_RAW, [line(1, 7)])
    extracts.extract_sensors(
        frame(spark, SENSOR_PAGES, responses), stations_df, str(tmp_path)
    )

    assert read_json_records(tmp_path / "locations_raw.json") == records
    expected_page = {"location_id": 7, "fetch_id": 1, "page": 1, "sensors": records}
    assert read_json_records(tmp_path / "sensors_raw.json") == [expected_page]


def test_raw_archive_is_idempotent_and_preserves_existing_pages(spark, tmp_path):
    first_batch = [
        make_api_response(1, 1, [UNDECLARED_FIELDS, {"id": 2}], location_id=7),
        make_api_response(2, 3, [{"id": 9}]),
    ]
    second_batch = [make_api_response(3, 1, [{"id": 3}], fetch_id=2)]
    for responses in (first_batch, first_batch, second_batch):
        sources = {SENSOR_PAGES.name: frame(spark, SENSOR_PAGES, responses)}
        payloads.archive_records(spark, sources, str(tmp_path / "archive"))

    archived = sorted_tuples(
        payloads.read_raw_records(spark, str(tmp_path / "archive"))
    )
    assert [(*metadata, json.loads(record)) for *metadata, record in archived] == [
        ("sensor_pages", 1, 1, 1, 1, 7, utc("2025-01-02"), UNDECLARED_FIELDS),
        ("sensor_pages", 1, 1, 2, 1, 7, utc("2025-01-02"), {"id": 2}),
        ("sensor_pages", 2, 1, 1, 3, None, utc("2025-01-04"), {"id": 3}),
    ]


def test_archive_preserves_numbers_beyond_double_precision(spark, tmp_path):
    record = '{"a":[0.12345678901234567890123,-1e400,true],"b-1":"\\"7"}'
    pages_df = frame(
        spark,
        LOCATION_PAGES,
        [make_api_response(1, 1, f'{{"found": 1, "results": [{record}]}}')],
    )
    payloads.archive_records(spark, {LOCATION_PAGES.name: pages_df}, str(tmp_path))
    assert tuples(payloads.read_raw_records(spark, str(tmp_path)), "record") == [
        (record,)
    ]


def test_archived_records_match_source_records_on_sample_data(spark, sample_dir):
    bodies = {
        (table.name, row["response_id"]): row["body"]
        for table, _ in payloads.PAGE_SOURCES
        for row in pq.read_table(f"{sample_dir}/{table.name}.parquet").to_pylist()
    }
    archived = {}
    archive_df = queries.archive_raw_records(spark, sample_dir).orderBy("position")
    for *response_key, record in tuples(archive_df, "source", "response_id", "record"):
        archived.setdefault(tuple(response_key), []).append(
            json.loads(record, parse_float=Decimal)
        )
    for response_key, records in archived.items():
        assert (
            records == json.loads(bodies[response_key], parse_float=Decimal)["results"]
        )
    valid_pages = tuples(
        queries.scan_page_stop_rule(spark, sample_dir), "response_id", "record_count"
    )
    assert {n for n, count in valid_pages if count} == {
        n for s, n in archived if s == "measurement_pages"
    }


def test_field_inventory_counts_values_and_records_at_any_nesting_depth(example):
    responses = [
        make_api_response(0, 7, [{"a": [{"b": 1}, {"b": 2.5}, [None]]}, {"a": "1"}]),
        make_api_response(1, 1, '{"results": [{"a": 1, "a": "x", "A.b": true}, {}]}'),
        make_api_response(2, 1, [{"failed": 1}], status=500),
        make_api_response(3, 1, '{"results": [{"cut": 1}'),
    ]
    first_ts = utc("2025-01-01")
    second_ts = utc("2025-01-02")
    example(location_pages=responses).expect(
        queries.payload_field_inventory,
        [
            ("location_pages", "A.b", "boolean", 1, 1, 0.25, second_ts, second_ts),
            ("location_pages", "a", "array", 1, 1, 0.25, first_ts, first_ts),
            ("location_pages", "a", "string", 2, 2, 0.5, first_ts, second_ts),
            ("location_pages", "a[]", "array", 1, 1, 0.25, first_ts, first_ts),
            ("location_pages", "a[]", "object", 2, 1, 0.25, first_ts, first_ts),
            ("location_pages", "a[].b", "number", 2, 1, 0.25, first_ts, first_ts),
            ("location_pages", "a[][]", "null", 1, 1, 0.25, first_ts, first_ts),
        ],
    )


def test_backfill_requests_active_days_with_missing_facts(example):
    def make_sensor(sensor_id, first_ts=None, last_ts=None):
        return {
            "id": sensor_id,
            "datetimeFirst": {"utc": first_ts},
            "datetimeLast": {"utc": last_ts},
        }

    sensors = [
        make_sensor(1, "2024-01-03T02:00:00+05:30", "2024-01-08T23:59:59Z"),
        make_sensor(2, "junk"),
        make_sensor(3, "2024-01-02T00:00:00Z", "2024-01-01T00:00:00Z"),
        make_sensor(4, "2020-01-01T00:00:00Z", "2024-01-01T00:00:00Z"),
        make_sensor(None),
    ]
    example(
        sensor_pages=[make_api_response(1, 1, sensors, page_limit=9, location_id=7)],
        locations_raw=[line(1, 7)],
        measurements=make_daily_facts(99, [1, None, 1, 1, None, None, 1])
        + make_daily_facts(7, [1], sensor_id=4),
    ).expect(
        queries.plan_backfill_requests,
        [
            (1, 7, january(2), january(2), 1),
            (1, 7, january(5), january(6), 2),
            (1, 7, january(8), january(8), 1),
            (2, 7, january(1), date(2024, 12, 31), 366),
        ],
    )
