"""Example-based boundary tests for sensor checks, audits and streaming queries."""

import json
from datetime import timedelta

from hazeworks.plans.sensors import queries as sensors
from hazeworks.plans.stations import queries as stations
from hazeworks.plans.summaries import queries as summaries
from hazeworks.plans.transform import queries as transform
from hazeworks.plans.warehouse import queries as warehouse
from hazeworks.streaming import queries as streaming
from tests.records import line, make_reading, make_station
from tests.support import utc
from tests.worked import make_daily_facts, january

MICROGRAMS = "µg/m³"


def time_at(hours=0, minutes=0, seconds=0):
    return utc("2024-01-01") + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_reading_at(sensor_id, timestamp, value, **overrides):
    return make_reading(sensor_id, timestamp.isoformat(), value, **overrides)


def make_hourly_readings(sensor_id, values):
    return [
        make_reading_at(sensor_id, time_at(hour), value)
        for hour, value in enumerate(values)
    ]


def make_rule(priority, kind, term, state):
    return {"priority": priority, "kind": kind, "term": term, "state": state}


def make_place(place_id, latitude, **address):
    coordinates = {"latitude": latitude, "longitude": 0.0}
    return {"place_id": place_id, **coordinates, "address": json.dumps(address)}


def test_hourly_profile_weights_sensors_equally(example):
    saturday = "2024-01-06T00:10:00+05:30"
    readings = [
        *(
            make_reading_at(1, time_at(0, minute), value)
            for minute, value in [(0, 0), (1, 20), (1, "20.0")]
        ),
        make_reading_at(2, time_at(0), 40, parameter="PM2.5"),
        make_reading_at(2, time_at(0, 1), -1),
        make_reading(1, "2024-01-05T18:40", 7, datetime_local=saturday),
    ]
    example(measurements_raw=readings).expect(
        sensors.hourly_weekend_profile,
        [
            ("pm25", MICROGRAMS, False, 0, 25.0, 2, 2),
            ("pm25", MICROGRAMS, True, 0, 7.0, 1, 1),
        ],
    )


def test_rolling_means_require_6_of_8_and_18_of_24_hours(example):
    means_8h = [None] * 5 + [2.5, 3.0] + [hour - 3.5 for hour in range(7, 18)]
    means_24h = [None] * 17 + [8.5]
    invalidated_readings = [
        make_reading_at(1, time_at(18), 5),
        make_reading_at(1, time_at(18), -999, delay_hours=2),
    ]
    example(
        measurements_raw=make_hourly_readings(1, range(18)) + invalidated_readings
    ).expect(
        sensors.rolling_sensor_means,
        [(1, time_at(n), n, means_8h[n], means_24h[n], n + 1) for n in range(18)],
    )


def test_reading_quality_counts_each_issue_type(example):
    readings = [
        make_reading_at(1, time_at(0), 1, delay_hours=48),
        make_reading_at(1, time_at(0), 1, delay_hours=48.01),
        make_reading_at(1, time_at(0), "1.0", delay_hours=0),
        make_reading_at(1, time_at(1), -5, delay_hours=-0.01),
        make_reading_at(1, time_at(2), "NaN", datetime_utc="2024-02-30T00:00:00Z"),
        make_reading_at(1, time_at(2), "12,5", datetime_local=None),
    ]
    example(measurements_raw=readings).expect(
        sensors.reading_quality_by_sensor, [(1, 6, 1, 2, 1, 1, 1, 1, 1)]
    )


def test_outage_requires_gap_over_three_hours(example):
    readings = [
        make_reading_at(1, time_at(19), 1),
        make_reading_at(1, time_at(22), 1),
        make_reading_at(1, time_at(23), "junk"),
    ]
    example(
        measurements_raw=[*readings, make_reading_at(1, time_at(25, 0, 1), 1)]
    ).expect(sensors.sensor_outages, [(1, time_at(22), time_at(25, 0, 1), 10_801)])


def test_stuck_run_requires_six_consecutive_equal_readings(example):
    readings = make_hourly_readings(1, [0] * 5 + ["4.5", "4.50"] * 2 + [4.5]) + [
        make_reading_at(1, time_at(900), 4.5)
    ]
    example(measurements_raw=readings + readings[:5]).expect(
        sensors.stuck_sensor_runs, [(1, time_at(5), time_at(900), 4.5, 6)]
    )


def test_spike_requires_over_eight_mads_and_twelve_readings_per_day(example):
    baseline = [9] * 5 + [10, 10] + [11] * 3
    readings = (
        make_hourly_readings(1, [*baseline, 18, 18.1])
        + make_hourly_readings(2, [*baseline, 500])
        + make_hourly_readings(3, [5] * 11 + [500])
    )
    example(measurements_raw=readings).expect(
        sensors.reading_spikes, [(1, time_at(11), 18.1, 10.0, 1.0)]
    )


def test_revised_readings_include_reverted_values(example):
    revisions = [
        make_reading_at(1, time_at(0), value, delay_hours=n)
        for n, value in enumerate([5, 9, "5.0"], 1)
    ]
    example(
        measurements_raw=[
            *revisions,
            make_reading_at(2, time_at(0), 4),
            make_reading_at(2, time_at(0), "4e0"),
        ]
    ).expect(
        sensors.revised_readings,
        [(1, time_at(0), 3, 2, 5.0, 5.0, time_at(1), time_at(3))],
    )


def test_pm_consistency_asof_join_has_inclusive_60_minute_tolerance(example):
    pm10_readings = [
        make_reading_at(2, time_at(1), 20, parameter="pm10"),
        make_reading_at(3, time_at(1), 30, parameter="pm10"),
    ]
    pm25_readings = [
        make_reading_at(1, time_at(0, 59), 99),
        make_reading_at(1, time_at(1), 30),
        make_reading_at(1, time_at(2), 31),
        make_reading_at(1, time_at(2, 0, 1), 99),
    ]
    example(
        measurements_raw=pm10_readings + pm25_readings,
        locations_raw=[line(1, 9, "1;2;3")],
    ).expect(sensors.pm_consistency_check, [(9, 4, 2, 1)])


def test_pm_stream_join_has_inclusive_10_minute_tolerance(example):
    timestamps = time_at(0, 49, 59), time_at(0, 50), time_at(1, 10), time_at(1, 10, 1)
    readings = [make_reading_at(2, ts, 40, parameter="pm10") for ts in timestamps] + [
        make_reading_at(1, time_at(1), 10)
    ] * 2
    example(measurements_raw=readings, locations_raw=[line(1, 9, "1;2")]).expect(
        streaming.stream_pm_pairs,
        [(9, 1, time_at(1), 10.0, 2, ts, 40.0, 0.25) for ts in timestamps[1:3]],
    )


def test_city_window_includes_start_and_excludes_end(example):
    readings = [
        make_reading_at(1, time_at(2, 59, 59), 10),
        make_reading_at(1, time_at(3), 30),
        make_reading_at(1, time_at(3), "30.0"),
    ]
    readings += [
        make_reading_at(1, time_at(3), -1),
        make_reading_at(1, time_at(3), 77, delay_hours=49),
        make_reading_at(5, time_at(3), 77),
    ]
    extract = [line(1, 9, "1", locality=" Ashby ")]
    expected_stats = [
        (1, 10.0, 10.0),
        (2, 20.0, 30.0),
        (2, 20.0, 30.0),
        (1, 30.0, 30.0),
    ]
    example(measurements_raw=readings, locations_raw=extract).expect(
        streaming.stream_city_windows,
        [("Ashby", time_at(n), *row) for n, row in enumerate(expected_stats)],
    )


def test_reconciliation_has_inclusive_10_percent_tolerance(example):
    readings = [
        make_reading_at(1, time_at(24 * day), value)
        for day, value in enumerate([11, 11.01, 5])
    ]
    example(
        measurements_raw=readings * 2,
        measurements=make_daily_facts(1, [10, 10, None, 3]),
    ).expect(
        warehouse.reconcile_raw_with_facts,
        [
            (1, january(1), 1, 11.0, 10.0, "agrees"),
            (1, january(2), 1, 11.01, 10.0, "differs"),
            (1, january(3), 1, 5.0, None, "raw_only"),
            (1, january(4), 0, None, 3.0, "fact_only"),
        ],
    )


def test_busiest_sensors_returns_top_five_per_ingestion_date(example):
    readings = [
        make_reading_at(sensor_id, time_at(23, 30), "junk")
        for sensor_id in range(1, 7)
        for _ in range(sensor_id)
    ]
    example(measurements_raw=readings).expect(
        summaries.approx_busiest_sensors,
        [(january(2), n, 7 - n, 7 - n, 21) for n in range(1, 6)],
    )


def test_sensor_map_audit_flags_shared_repeated_and_unlisted_sensors(example):
    extract = [line(1, 20, "1;2; 02;3.0"), line(2, 10, "1;4"), line(3, 10, "5")]
    example(
        locations_raw=extract, measurements_raw=make_hourly_readings(3, ["junk", 1])
    ).expect(
        transform.sensor_map_audit,
        [
            (1, 2, 2, 10, 0, "shared"),
            (2, 2, 1, 20, 0, "repeated"),
            (3, 0, 0, None, 2, "unlisted"),
            (4, 1, 1, 10, 0, "ok"),
        ],
    )


def test_pollutant_label_audit_maps_each_spelling_to_its_label(example):
    spellings = [(1, "PM 2.5"), (1, "PM 2.5"), (2, "PM 2.5"), (3, "wind"), (4, "µ!")]
    readings = [
        make_reading_at(sensor_id, time_at(0), 1, parameter=spelling)
        for sensor_id, spelling in spellings
    ]
    example(measurements_raw=readings).expect(
        transform.pollutant_label_audit,
        [
            ("PM 2.5", MICROGRAMS, "pm25", "PM2.5", True, 3, 2),
            ("wind", MICROGRAMS, "wind", "WIND", False, 1, 1),
            ("µ!", MICROGRAMS, None, None, False, 1, 1),
        ],
    )


def test_keyword_state_audit_flags_partial_word_matches(example):
    rules = [
        make_rule(1, "keyword", "ash", "North"),
        make_rule(2, "keyword", "washford", "South"),
    ]
    names = ["WASHFORD park", "Ash-lane", "Cashé", "Elm"]
    extract = [line(n, n, location_name=name) for n, name in enumerate(names)]
    example(locations_raw=extract, state_rules=rules).expect(
        stations.keyword_state_audit,
        [
            (0, 0, "ash", "North", "washford", "South", True),
            (1, 1, "ash", "North", "ash", "North", False),
            (2, 2, "ash", "North", None, None, True),
        ],
    )


def test_state_by_city_uses_first_exact_match_by_priority(example):
    rules = [
        make_rule(3, "city", "Ashby", "South"),
        make_rule(2, "city", "Ashby", "North"),
    ]
    extract = [
        line(1, None, locality="Ashby"),
        line(2, 5, locality="ashby", state="West"),
    ]
    rules.append(make_rule(1, "keyword", "ashby", "East"))
    example(locations_raw=extract, state_rules=rules).expect(
        stations.state_by_city,
        [(1, None, "Ashby", "North"), (2, 5, "ashby", "Unknown")],
    )


def test_reverse_geocoding_uses_nearest_place_within_radius(example):
    places = [
        make_place(2, 0.1, state="South"),
        make_place(1, -0.1, state="", region="North"),
        make_place(3, 0.3),
    ]
    latitudes = enumerate([0.0, 0.1, 0.3, 0.75, None], start=1)
    locations = [
        make_station(n, latitude=latitude, longitude=0.0) for n, latitude in latitudes
    ]
    example(locations=locations, gazetteer=places).expect(
        stations.reverse_geocode_stations,
        [
            (1, 1, 11.119493, "North", True),
            (2, 2, 0.0, "South", False),
            (3, 3, 0.0, "Unknown", None),
            (4, None, None, "Unknown", None),
            (5, None, None, "Unknown", None),
        ],
    )


def test_missing_or_invalid_coordinates_yield_unknown_state(example):
    latitudes = enumerate(["0.1", None, "north", "91"])
    extract = [
        line(n, n, latitude=latitude, longitude="0") for n, latitude in latitudes
    ]
    example(
        locations_raw=extract, gazetteer=[make_place(1, 0.0, state="North")]
    ).expect(
        stations.state_coordinate_memo,
        [
            (0, "North"),
            (1, "Unknown"),
            (2, "Unknown"),
            (3, "Unknown"),
        ],
    )
