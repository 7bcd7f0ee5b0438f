"""Test data for a small sensor network in which nearly every row is an edge case.

All names, API responses and files, including the corrupted ones, are synthetic. Values are sampled
from short lists so that ties, duplicates and exact boundary values are common.
"""

import csv
import io
import json
import math
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import count, product
from random import Random

from hazeworks.schemas import CLEAN_READINGS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

STATION_IDS = [*range(1, 25), 3409327, -4, 2**62]
SENSOR_IDS = list(range(1, 13))

NAMES = [
    None,
    "",
    "   ",
    "NA",
    "Ash Vale Monitor",
    "ASH",
    "Cashmere Works",
    "ash2 depot, (Elm)",
    'The "Old" Mill,\nÉlan',
    f"\t{NO_BREAK_SPACE}St. Elm{NO_BREAK_SPACE}\n",
    "Stx Elmwood \\E back\\slash",
    "\N{FACTORY} q works",
    "long " * 80 + "oak",
]
CITIES = [
    None,
    "",
    "Ashby",
    "Ashby",
    "ashby",
    " Ashby ",
    "Elmton",
    "Unknown",
    "Ōak",
    "c" * 151,
]
STATES = [
    None,
    "",
    "nan",
    " UNKNOWN ",
    "Unknown",
    "None",
    "North",
    "North",
    " South ",
    "Été",
]
POSITIONS = [
    *[(20.0, 78.0)] * 9,
    (20.000001, 78.000001),
    (20.1, 78.0),
    (19.9, 78.0),
    (20.0, 78.3),
    (20.5, 78.5),
    (21.0, 79.0),
    (21.0, 78.2),
    (6.0, 66.0),
    (38.4, 98.4),
    (0.0, 0.0),
    (-0.1, -0.1),
    (10.0, 179.95),
    (10.0, -179.95),
    (89.9, 10.0),
    (89.9, -170.0),
    (95.0, 78.0),
    (20.0, None),
    (None, None),
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "1d",
    "12,5",
    "<5",
    "1e999",
    "0x10",
    ".",
    "٣",
    "4.5\n6",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2024-02-30T00:00:00Z",
    "2024-11-30T24:00:00Z",
    "2024-11-30T10:00:60Z",
    "2024-11-30T10:00:00",
    "2024-11-30T10:00:00.5Z",
    "2024-11-30T10:00:00+18:01",
    "2024-11-30T10:00:00Z\n",
    " 2024-11-30T10:00:00Z",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"results":[]}]',
    '{"results":[]} tail',
    "{'a':1}",
]
READING_VALUES = [
    -3.0,
    0.0,
    1.005,
    2.675,
    28.0,
    45.0,
    59.5,
    60.0,
    60.25,
    75.0,
    120.0,
    400.0,
]
UNITS = ["µg/m³"] * 6 + ["ug/m3", "mg/m³", "ppb", "ppm", "%", None]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    facts = _generate_facts(rng)
    return {
        "location_pages": _generate_pages(rng, _generate_station_record, None, []),
        "sensor_pages": _generate_pages(
            rng, _generate_sensor_record, "location_id", STATION_IDS[6:] + [99]
        ),
        "measurement_pages": _generate_pages(
            rng, _generate_reading_record, "sensor_id", SENSOR_IDS + [99]
        ),
        "locations_raw": _generate_raw_stations(rng),
        "measurements_raw": _generate_readings(rng),
        "processed_files": _generate_files(rng),
        "locations": _generate_station_dimension(rng),
        "measurements": facts,
        "measurement_batches": _generate_batches(rng, facts),
        "state_rules": _make_state_rules(),
        "gazetteer": _generate_gazetteer(rng),
        "pollutants": make_pollutants(),
    }


def _maybe_edge_case(
    rng: Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_missing_fields(rng: Random, record: dict) -> dict:
    """Return a copy of the record with random fields dropped or set to null."""
    retained = {name: value for name, value in record.items() if rng.random() > 0.05}
    return {
        name: _maybe_edge_case(rng, 0.05, [None], value)
        for name, value in retained.items()
    }


def _random_number_string(rng: Random, number: float | None) -> str | None:
    if number is None:
        return None
    variants = [f"{number:.7f}", f" {number}{NO_BREAK_SPACE}", f"{number:+.9e}"]
    return _maybe_edge_case(
        rng, 0.05, INVALID_NUMBERS, _maybe_edge_case(rng, 0.3, variants, str(number))
    )


def _random_timestamp_string(
    rng: Random, timestamp: datetime, utc_offset_minutes: int
) -> str | None:
    text = timestamp.astimezone(
        timezone(timedelta(minutes=utc_offset_minutes))
    ).isoformat()
    variants = [text.replace("T", " "), text.replace("+00:00", "Z")]
    return _maybe_edge_case(
        rng, 0.05, INVALID_TIMESTAMPS, _maybe_edge_case(rng, 0.3, variants, text)
    )


def _generate_station_record(rng: Random) -> dict:
    station_id = rng.choice(STATION_IDS[:6])
    # Usually seed by station ID, so a station's history has consecutive unchanged records.
    rng = Random(station_id) if rng.random() < 0.6 else rng
    latitude, longitude = rng.choice(POSITIONS)
    parameters = [{"name": "pm25"}, {"name": "Co"}, {}]
    sensors = [
        _with_missing_fields(
            rng, {"id": sensor_id, "parameter": rng.choice(parameters)}
        )
        for sensor_id in rng.choices(SENSOR_IDS, k=rng.randrange(5))
    ]
    record = {
        "id": station_id,
        "name": rng.choice(NAMES),
        "locality": rng.choice(CITIES),
        "timezone": "UTC+05:30",
        "country": {
            "code": _maybe_edge_case(rng, 0.2, ["in", "NP", None], "IN"),
            "name": "Land",
        },
        "coordinates": {"latitude": latitude, "longitude": longitude},
        "provider": {"id": rng.randrange(2), "name": "Board"},
        "isMobile": False,
        "isMonitor": True,
        "datetimeFirst": {"utc": "2020-01-01T00:00:00Z"},
        "datetimeLast": {"utc": "soon"},
        "sensors": sensors,
        "extra": [1, {"deep": None}],
    }
    return _with_missing_fields(rng, record)


def _generate_sensor_record(rng: Random) -> dict:
    parameter = {
        "id": 2,
        "name": "no2",
        "displayName": "NO₂",
        "units": rng.choice(UNITS),
    }
    record = {
        "id": rng.randrange(40),
        "name": rng.choice(NAMES),
        "parameter": _with_missing_fields(rng, parameter),
        "datetimeFirst": {"utc": "2020-01-01T00:00:00Z"},
        "datetimeLast": {},
    }
    return _with_missing_fields(rng, record)


def _generate_reading_record(rng: Random) -> dict:
    new_year = datetime(rng.choice([2024, 2025]), 1, 1, tzinfo=UTC)
    event_time = new_year + timedelta(seconds=rng.choice([-3600, -1, 0, 1, 3600]))
    period_start = {
        "utc": _random_timestamp_string(rng, event_time, rng.choice([0, 0, -480])),
        "local": _random_timestamp_string(rng, event_time, 330),
    }
    record = {
        "value": rng.choice([0, 4.5, -1, 1e-7, 123456789.25]),
        "parameter": {
            "name": rng.choice(["pm25", "pm25", "PM2.5", "NA"]),
            "units": "µg/m³",
        },
        "period": {"datetimeFrom": period_start},
        "coverage": {"percentCoverage": 100},
    }
    return _with_missing_fields(rng, record)


def _generate_pages(
    rng: Random, make_record, id_column: str | None, requested_ids: list[int]
) -> list[dict]:
    rows, response_ids = [], count(1)
    for fetch_id in range(40):
        request_params = {id_column: rng.choice(requested_ids)} if id_column else {}
        is_long_fetch = fetch_id < 2
        for page in range(1, 13 if is_long_fetch else 5):
            for _ in range(1 if is_long_fetch else rng.choice([0, 1, 1, 1, 1, 2, 3])):
                size = 2 if is_long_fetch else rng.choice([0, 1, 2, 2, 2, 2, 3])
                body = json.dumps(
                    {"meta": None, "results": [make_record(rng) for _ in range(size)]}
                )
                if not is_long_fetch:
                    truncated = [body[:-1], body[:-2], body[: rng.randrange(len(body))]]
                    edge_cases = [
                        *MALFORMED_BODIES,
                        *truncated,
                        "{}",
                        '{"results":null}',
                        f" {body}\n",
                    ]
                    body = _maybe_edge_case(rng, 0.25, edge_cases, body)
                rows.append(
                    {
                        "response_id": next(response_ids),
                        "fetch_id": fetch_id,
                        **request_params,
                        "page": page,
                        "page_limit": 2,
                        "status": (
                            200
                            if is_long_fetch
                            else _maybe_edge_case(rng, 0.15, [None, 500], 200)
                        ),
                        "fetched_at": datetime(
                            2025, 1, rng.randrange(1, 6), tzinfo=UTC
                        ),
                        "body": body,
                    }
                )
    return rng.sample(rows, len(rows))


def _generate_raw_stations(rng: Random) -> list[dict]:
    edge_case_ids = [
        "",
        "x",
        "-5",
        "12.0",
        "007",
        f"{NO_BREAK_SPACE}3\t",
        "9" * 19,
        "٣",
    ]
    rows = []
    for line_no in rng.sample(range(1000), 60):
        latitude, longitude = rng.choice(POSITIONS[8:])
        sensor_ids = [
            rng.choice([rng.choice(SENSOR_IDS[:-1]), rng.randrange(20, 400)])
            for _ in "abc"
        ]
        delimited_ids = ";".join(
            _maybe_edge_case(rng, 0.3, edge_case_ids, str(sensor_id))
            for sensor_id in sensor_ids
        )
        rows.append(
            {
                "line_no": line_no,
                "location_id": rng.choice([None, 77, *STATION_IDS[3:]]),
                "location_name": rng.choice(NAMES),
                "locality": rng.choice(CITIES),
                "country_name": rng.choice(["Land", " Land", None]),
                "latitude": _random_number_string(rng, latitude),
                "longitude": _random_number_string(rng, longitude),
                "sensor_ids": _maybe_edge_case(
                    rng, 0.3, [None, "", "1;2;2", "3;4;1"], delimited_ids
                ),
                "state": rng.choice(STATES),
            }
        )
    return rows


def _generate_readings(rng: Random) -> list[dict]:
    intervals = [0, 1, 599, 600, 600, 600, 601, 1800, 3600, 3600, 10800, 10801]
    delays = [
        0,
        60,
        60,
        60,
        7200,
        100_000,
        172_800,
        172_800.000001,
        -0.000001,
        3_000_000,
    ]
    rows = []
    # The first start date is just before daylight saving time begins in North America.
    for sensor_id, start in product(SENSOR_IDS, [date(2024, 3, 9), date(2024, 11, 28)]):
        event_time = datetime(start.year, start.month, start.day, tzinfo=UTC)
        level = 0.0
        for _ in range(130):
            event_time += timedelta(
                seconds=600 if sensor_id <= 2 else rng.choice(intervals)
            )
            level = _maybe_edge_case(
                rng,
                0.2 if sensor_id % 3 == 0 else 0.9,
                [*READING_VALUES, -0.0, 9e3],
                level,
            )
            reported_time = _maybe_edge_case(
                rng, 0.02, [event_time.replace(year=2031)], event_time
            )
            edge_case_parameters = [
                "PM2.5",
                "no2",
                "pm10",
                " - ",
                None,
                "\N{KELVIN SIGN}1",
            ]
            row = {
                "sensor_id": sensor_id,
                "parameter": _maybe_edge_case(
                    rng, 0.1, edge_case_parameters, ["pm10", "pm25"][sensor_id % 2]
                ),
                "units": _maybe_edge_case(rng, 0.1, UNITS, "µg/m³"),
                "value": _random_number_string(rng, level),
                "datetime_utc": _random_timestamp_string(
                    rng, reported_time, rng.choice([0, 0, 0, 1080, -210])
                ),
                "datetime_local": _random_timestamp_string(
                    rng, reported_time, rng.choice([330, 330, 330, 320])
                ),
                "coverage": _random_number_string(rng, rng.choice([100.0, None])),
            }
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                landed_at = event_time + timedelta(seconds=rng.choice(delays))
                value = _maybe_edge_case(rng, 0.1, ["45", "0"], row["value"])
                rows.append({**row, "value": value, "landed_at": landed_at})
    return rng.sample(rows, len(rows))


def _generate_files(rng: Random) -> list[dict]:
    null_like_values = [
        "",
        "NA",
        "N/A",
        "NULL",
        "null",
        "None",
        "NaN",
        "nan",
        " NA",
        "n/a",
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, tzinfo=UTC)
    generators = {
        "string": lambda: rng.choice([*NAMES[1:], '"', ",", "a\r\nb", "\n\n", "end\\"]),
        "bigint": lambda: rng.choice(
            ["17", "17.0", "1.7e1", "17.5", " 8 ", "9" * 18, "9" * 19]
        ),
        "int": lambda: rng.choice(["0", "1", "1.0", "-2", "0.5", "3000000000", "True"]),
        "double": lambda: _random_number_string(rng, rng.choice(READING_VALUES)),
        "timestamp": lambda: _random_timestamp_string(rng, timestamp, 0),
        "timestamp_ntz": lambda: _random_timestamp_string(
            rng, timestamp, rng.choice([0, 330])
        ),
    }
    column_types = {**CLEAN_READINGS.columns, "Value": "double", "a,b": "string"}
    files = []
    for file_id in rng.sample(range(100), 14):
        header = rng.sample(list(column_types), rng.choice([3, 12, len(column_types)]))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(rng.choice([0, 5, 20])):
            record = [
                _maybe_edge_case(
                    rng, 0.15, null_like_values, generators[column_types[name]]()
                )
                for name in header
            ]
            writer.writerow(
                _maybe_edge_case(rng, 0.2, [[], record[:-1], [*record, ""]], record)
            )
        content = buffer.getvalue()
        files.append(
            {
                "file_id": file_id,
                "content": rng.choice([content, content.rstrip("\r\n")]),
            }
        )
    return files


def _generate_station_dimension(rng: Random) -> list[dict]:
    return [
        {
            "location_id": station_id,
            "location_name": rng.choice([None, "Mill", "Mill", "Park"]),
            "city": rng.choice(CITIES[:-1]),
            "state": rng.choice(
                [None, "Unknown", "", "North", "North", "North", "South"]
            ),
            "country": "Land",
            "latitude": latitude,
            "longitude": longitude,
        }
        for station_id, (latitude, longitude) in zip(
            STATION_IDS, rng.sample(POSITIONS, 27)
        )
    ]


def _generate_facts(rng: Random) -> list[dict]:
    edge_case_codes = ["", "PM25", "a/b=c", "__HIVE_DEFAULT_PARTITION__", "x" * 300]
    days = [date(2023, 11, 25) + timedelta(offset) for offset in range(10)]
    days += [date(2024, 11, 15) + timedelta(offset) for offset in range(35)]
    rows, ids = [], count(5, 3)
    for station_id in STATION_IDS[1:]:
        extra_codes = rng.sample(["pm25", "no2", "so2", "co"], 3)
        codes = ["pm25", "pm10", *extra_codes, rng.choice(edge_case_codes)]
        is_constant = rng.random() < 0.2
        for sensor_id, code in enumerate(codes, start=1):
            units = rng.choice(UNITS)
            for day in rng.sample(days, rng.choice([3, 12, 40])):
                date_parts = {
                    "year": day.year,
                    "month": day.month,
                    "month_name": f"{day:%B}",
                    "day": day.day,
                    "weekday": f"{day:%A}",
                }
                rows.append(
                    {
                        "id": next(ids),
                        "location_id": station_id,
                        "sensor_id": sensor_id,
                        "pollutant": code,
                        "pollutant_display": _maybe_edge_case(
                            rng, 0.1, [None, ""], code[:9].upper()
                        ),
                        "value": 60.0 if is_constant else rng.choice(READING_VALUES),
                        "units": units,
                        "min_value": None,
                        "max_value": 999.0,
                        "coverage_percent": rng.choice([None, 74.9, 75.0, 10.0]),
                        "measurement_date": day,
                        **_with_missing_fields(rng, date_parts),
                    }
                )
    return rng.sample(rows, len(rows))


def _generate_batches(rng: Random, facts: list[dict]) -> list[dict]:
    overrides = [
        {},
        {"value": 0.5},
        {"value": None},
        {"value": math.nan},
        {"value": -math.inf},
        {"min_value": math.nan},
        {"location_id": None},
        {"location_id": 999},
        {"sensor_id": None},
        {"pollutant": None},
        {"measurement_date": None},
        {"measurement_date": date(2025, 1, 2)},
        {"measurement_date": date(2025, 1, 2), "year": 2025, "month": 1},
        {"year": None, "month": 77},
        {"pollutant_display": "moved"},
        {"pollutant_display": " " * 51},
        {"units": "\N{FACTORY}" * 30},
        {"units": "u" * 31, "month_name": "m" * 21, "weekday": "w" * 21},
    ]
    return [
        {
            **rng.choice(facts[:90]),
            **rng.choice(overrides),
            "row_id": row_id,
            "batch_no": row_id % 3,
        }
        for row_id in rng.sample(range(1000), 300)
    ]


def _make_state_rules() -> list[dict]:
    rules = [
        (5, "keyword", "ash", "North"),
        (3, "keyword", "st. elm", "South"),
        (9, "keyword", "(elm)", "East"),
        (7, "keyword", "ito", "West"),
        (8, "keyword", "élan", "Été"),
        (11, "keyword", "oak", "Far"),
        (12, "keyword", "q", "Single"),
        (13, "keyword", "\\e", "Slash"),
        (2, "city", "Ashby", "North"),
        (1, "city", "Ashby", "South"),
        (4, "city", "Elmton", "North"),
        (0, "other", "works", "Nowhere"),
    ]
    return [dict(zip(("priority", "kind", "term", "state"), rule)) for rule in rules]


def _generate_gazetteer(rng: Random) -> list[dict]:
    addresses = [
        None,
        "{}",
        '{"state":"North"}',
        '{"state":"North","town":"Ashby"}',
        '{"state":"Unknown"}',
        '{"state":"","union_territory":null,"state_district":" ","region":"R"}',
        '{"union_territory":"Isles","region":"R"}',
        '{"state":"South","town":"cut',
    ]
    return [
        {
            "place_id": place_id,
            "latitude": latitude,
            "longitude": longitude,
            "address": rng.choice(addresses),
        }
        for place_id, (latitude, longitude) in enumerate(
            rng.choices(POSITIONS[10:], k=16)
        )
    ]


def make_pollutants() -> list[dict]:
    bands = [
        {"lo": 0.0, "hi": 28.0, "index_lo": 0.0, "index_hi": 50.0},
        {"lo": 28.0, "hi": 120.0, "index_lo": 51.0, "index_hi": 300.0},
    ]
    pollutants = [("pm25", "PM2.5", None), ("pm10", "PM10", None), ("no2", "NO₂", 1.88)]
    return [
        {
            "pollutant": code,
            "pollutant_display": label,
            "daily_limit": 60.0,
            "ppb_factor": factor,
            "bands": bands,
        }
        for code, label, factor in pollutants
    ]
