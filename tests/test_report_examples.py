"""Test reports and dashboard tables against hand-computed results for a small station network."""

import pytest

from hazeworks.plans.reports import queries as reports
from tests.records import make_fact, make_station
from tests.worked import QueryRunner, make_daily_facts, january

JANUARY = january(1)

# Stations 1 and 2 share a name. Station 4 is the most polluted, but is one fact below the
# minimum count for the top-N reports.
STATIONS = [
    make_station(1, location_name="Park", latitude=10.0, longitude=70.0),
    make_station(2, location_name="Park", latitude=20.0, longitude=80.0),
    make_station(3, None, "Unknown", location_name="Mill"),
    make_station(4, "Elmton", "South", location_name="Dock", latitude=5.0),
    make_station(5),
]
FACTS = [
    *make_daily_facts(1, [10, 20, 30]),
    *make_daily_facts(2, [40, 0.025], max_value=999),
    *make_daily_facts(3, [-5, 25, 25, 25, 30.025]),
    *make_daily_facts(4, [120] * 4),
    *make_daily_facts(1, [74], pollutant="pm10"),
]
PM25_MEAN = 680.05 / 14

EXPECTED_ORDERED = {
    reports.top_polluted_cities: [
        ("Ashby", "North", 20.01, 2, 5),
        (None, "Unknown", 20.01, 1, 5),
    ],
    reports.pm25_by_state: [
        ("South", 120.0, 120.0, 120.0, 1),
        ("North", 20.01, 0.03, 40.0, 2),
    ],
    reports.top_polluted_stations: [
        ("Mill", None, "Unknown", "PM25", 20.01, 30.03, 5),
        ("Park", "Ashby", "North", "PM25", 20.01, 40.0, 5),
    ],
    reports.pollutant_monthly_trend: [
        ("PM10", 2024, 1, None, 74.0, 1),
        ("PM25", 2024, 1, None, 48.58, 14),
    ],
    reports.monthly_averages: [
        (2024, 1, None, "PM10", 74.0, 1),
        (2024, 1, None, "PM25", 48.58, 4),
    ],
    reports.daily_averages: [
        (january(5), "PM25", 30.03, 1),
        (january(4), "PM25", 72.5, 2),
        (january(3), "PM25", 58.33, 3),
        (january(2), "PM25", 41.26, 4),
        (january(1), "PM10", 74.0, 1),
        (january(1), "PM25", 41.25, 4),
    ],
    reports.kpi_cards: [(48.58, 74.0, 5, "Ashby", "North", 20.01, JANUARY, january(5))],
    reports.kpi_national_pm25: [(48.58,)],
    reports.kpi_national_pm10: [(74.0,)],
    reports.kpi_total_stations: [(5,)],
    reports.kpi_most_polluted_city: [("Ashby", "North", 20.01)],
    reports.kpi_date_range: [(JANUARY, january(5))],
}
EXPECTED_UNORDERED = {
    reports.city_monthly_summary: [
        (None, "Unknown", "PM25", 2024, 1, None, 20.01, 30.03, 5),
        ("Ashby", "North", "PM10", 2024, 1, None, 74.0, 74.0, 1),
        ("Ashby", "North", "PM25", 2024, 1, None, 20.01, 40.0, 5),
        ("Elmton", "South", "PM25", 2024, 1, None, 120.0, 120.0, 4),
    ],
    reports.pm_deep_dive: [
        (None, "Unknown", 2024, 1, 20.005, None, None),
        ("Ashby", "North", 2024, 1, 20.005, 74.0, 20.005 / 74),
        ("Elmton", "South", 2024, 1, 120.0, None, None),
    ],
    reports.pollutant_distribution: [
        ("pm10", 1, 1 / 15, 74.0, 74.0, 74.0, 74.0, 74.0),
        ("pm25", 14, 14 / 15, -5.0, 21.25, 27.5, 100.0, 120.0),
    ],
    reports.state_map: [
        ("North", "pm10", 74.0, 1, 10.0, 70.0),
        ("North", "pm25", 20.005, 2, 15.0, 75.0),
        ("South", "pm25", 120.0, 1, None, None),
    ],
    reports.state_pollutant_matrix: [
        ("North", 20.005, 74.0, None, None, None, None),
        ("South", 120.0, None, None, None, None, None),
    ],
    reports.drill_through_totals: [
        ("pm10", "city", "North", "Ashby", None, 74.0, 1, 1),
        ("pm10", "national", None, None, None, 74.0, 1, 1),
        ("pm10", "state", "North", None, None, 74.0, 1, 1),
        ("pm10", "station", "North", "Ashby", 1, 74.0, 1, 1),
        ("pm25", "city", "North", "Ashby", None, 20.005, 5, 2),
        ("pm25", "city", "South", "Elmton", None, 120.0, 4, 1),
        ("pm25", "city", "Unknown", None, None, 20.005, 5, 1),
        ("pm25", "national", None, None, None, PM25_MEAN, 14, 4),
        ("pm25", "state", "North", None, None, 20.005, 5, 2),
        ("pm25", "state", "South", None, None, 120.0, 4, 1),
        ("pm25", "state", "Unknown", None, None, 20.005, 5, 1),
        ("pm25", "station", "North", "Ashby", 1, 20.0, 3, 1),
        ("pm25", "station", "North", "Ashby", 2, 20.0125, 2, 1),
        ("pm25", "station", "South", "Elmton", 4, 120.0, 4, 1),
        ("pm25", "station", "Unknown", None, 3, 20.005, 5, 1),
    ],
}


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    return QueryRunner(
        spark, tmp_path_factory.mktemp("worked"), measurements=FACTS, locations=STATIONS
    )


@pytest.mark.parametrize("query", [*EXPECTED_ORDERED, *EXPECTED_UNORDERED])
def test_report_returns_expected_rows(network, query):
    network.expect(
        query,
        (EXPECTED_ORDERED | EXPECTED_UNORDERED)[query],
        in_order=query in EXPECTED_ORDERED,
    )


def test_rankings_use_unrounded_means_and_share_rank_on_ties(example):
    means = {"A": 5.001, "B": 5.001, "C": 5.0, "Unknown": 9.0}
    stations = [make_station(n, name, name) for n, name in enumerate(means)]
    facts = [make_fact(0, n, JANUARY, mean) for n, mean in enumerate(means.values())]
    runner = example(measurements=facts, locations=stations)
    expected_ranks = [("A", 1), ("B", 1), ("C", 3)]
    runner.expect(
        reports.state_ranking,
        [(name, "PM25", 5.0, rank) for name, rank in expected_ranks],
    )
    runner.expect(
        reports.city_ranking,
        [("pm25", name, name, 5.0, rank) for name, rank in expected_ranks],
    )


def test_aqi_handles_breakpoints_out_of_range_values_and_ties(example):
    facts = (
        make_daily_facts(1, [14, 28, -1])
        + make_daily_facts(1, [14], pollutant="no2")
        + make_daily_facts(2, [500])
    )
    runner = example(measurements=facts)
    runner.expect(
        reports.station_day_aqi,
        [
            (1, JANUARY, 25.0, "no2", 2),
            (1, january(2), 51.0, "pm25", 1),
            (2, JANUARY, 300.0, "pm25", 1),
        ],
    )
    runner.expect(
        reports.aqi_trend,
        [
            ("day", JANUARY, 162.5, 300.0, 2),
            ("day", january(2), 51.0, 51.0, 1),
            ("month", JANUARY, 376 / 3, 300.0, 2),
        ],
    )


def test_seasonal_trend_assigns_december_to_winter_of_same_year(example):
    values_by_day = {
        "02-29": 1,
        "03-01": 2,
        "05-31": 4,
        "06-01": 5,
        "09-30": 7,
        "10-01": 8,
        "12-01": 9,
    }
    example(
        measurements=[
            make_fact(0, 1, f"2024-{day}", value)
            for day, value in values_by_day.items()
        ]
    ).expect(
        reports.seasonal_trend,
        [
            (2024, "monsoon", "pm25", 6.0, 2),
            (2024, "post_monsoon", "pm25", 8.0, 1),
            (2024, "summer", "pm25", 3.0, 2),
            (2024, "winter", "pm25", 5.0, 2),
        ],
    )


def test_sliced_facts_date_range_is_inclusive(example):
    days = [f"2024-{day}" for day in ("09-30", "10-01", "12-15", "12-16")]
    facts = [make_fact(0, 1, day, 1.0) for day in days]
    facts += [make_fact(0, 1, days[1], 1.0, "co"), make_fact(0, 2, days[1], 1.0)]
    rules = [
        {"priority": n, "kind": "city", "term": city, "state": state}
        for n, (city, state) in enumerate(
            [("Ashby", "South"), ("Ashby", "West"), ("Oak", "North")]
        )
    ]
    stations = [make_station(1), make_station(2, "Elmton")]
    expected = [(n, facts[n - 1]["measurement_date"]) for n in (2, 3)]
    example(measurements=facts, locations=stations, state_rules=rules).expect(
        reports.sliced_facts,
        [
            (n, 1, None, "Ashby", "North", "pm25", day, 1.0, "µg/m³")
            for n, day in expected
        ],
    )
