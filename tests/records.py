"""Builders for synthetic input records, with defaults for any fields a test omits."""

import json
from datetime import date, timedelta

from tests.support import utc


def make_api_response(
    response_id, page, results, fetch_id=1, page_limit=2, status=200, **columns
) -> dict:
    """Build a landed API response. `results` is a list of records or the raw body string."""
    body = (
        results
        if isinstance(results, str)
        else json.dumps({"meta": {}, "results": results})
    )
    return {
        "response_id": response_id,
        "fetch_id": fetch_id,
        "page": page,
        "page_limit": page_limit,
        "status": status,
        "fetched_at": utc("2025-01-01") + timedelta(days=response_id),
        "body": body,
        **columns,
    }


def make_station_record(station_id, code="IN", **fields) -> dict:
    return {"id": station_id, "country": {"code": code}, **fields}


def make_reading_record(value, timestamp="2024-06-01T00:00:00Z", **fields) -> dict:
    return {
        "value": value,
        "parameter": {"name": "pm25", "units": "µg/m³"},
        "period": {"datetimeFrom": {"utc": timestamp, "local": timestamp}},
        **fields,
    }


def line(line_no, location_id, sensor_ids=None, **columns) -> dict:
    """Build a row of the station extract."""
    return {
        "line_no": line_no,
        "location_id": location_id,
        "sensor_ids": sensor_ids,
        **columns,
    }


def make_reading(
    sensor_id, timestamp, value, delay_hours=1.0, parameter="pm25", **columns
) -> dict:
    """Build a landed reading for a station in the UTC time zone."""
    iso_timestamp = utc(timestamp).isoformat()
    return {
        "sensor_id": sensor_id,
        "parameter": parameter,
        "units": "µg/m³",
        "value": str(value),
        "datetime_utc": iso_timestamp,
        "datetime_local": iso_timestamp,
        "landed_at": utc(timestamp) + timedelta(hours=delay_hours),
        **columns,
    }


def make_station(location_id, city="Ashby", state="North", **columns) -> dict:
    return {"location_id": location_id, "city": city, "state": state, **columns}


def make_fact(number, location_id, day, value, pollutant="pm25", **columns) -> dict:
    """Build a daily fact row. `number` is its `id` when stored and its `row_id` when staged."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "id": number,
        "row_id": number,
        "batch_no": 1,
        "location_id": location_id,
        "sensor_id": 1,
        "pollutant": pollutant,
        "pollutant_display": pollutant.upper(),
        "value": value,
        "units": "µg/m³",
        "measurement_date": day,
        "year": day.year,
        "month": day.month,
        **columns,
    }
