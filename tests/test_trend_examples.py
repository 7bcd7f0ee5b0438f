"""Test boundary conditions of the trend and map queries against hand-computed results."""

from hazeworks.plans.maps import queries as maps
from hazeworks.plans.trends import queries as trends
from tests.records import make_fact, make_station
from tests.worked import make_daily_facts, january

JANUARY, FEBRUARY = january(1), january(32)


def test_moving_averages_use_trailing_7_and_30_day_windows(example):
    facts = (
        make_daily_facts(1, [10])
        + make_daily_facts(2, [30])
        + make_daily_facts(1, [40, 60], 7)
        + make_daily_facts(1, [0, -4], 30)
    )
    group_key = "Ashby", "North", "pm25"
    example(measurements=facts, locations=[make_station(1), make_station(2)]).expect(
        trends.city_moving_averages,
        [
            (*group_key, january(1), 20.0, 20.0, 20.0, 1),
            (*group_key, january(7), 40.0, 30.0, 30.0, 2),
            (*group_key, january(8), 60.0, 50.0, 40.0, 3),
            (*group_key, january(30), 0.0, 0.0, 30.0, 4),
            (*group_key, january(31), -4.0, -2.0, 24.0, 4),
        ],
    )


def test_year_over_year_excludes_stations_without_prior_year_data(example):
    prior_year_facts = [
        make_fact(0, 1, "2023-01-09", 10),
        make_fact(0, 2, "2023-01-09", 30),
        make_fact(0, 4, "2023-01-09", 0),
    ]
    current_year_facts = (
        make_daily_facts(1, [10, 20, 60])
        + make_daily_facts(2, [50])
        + make_daily_facts(3, [900])
        + make_daily_facts(4, [5])
    )
    stations = [
        make_station(1),
        make_station(2),
        make_station(3),
        make_station(4, state="Unknown"),
    ]
    example(
        measurements=prior_year_facts + current_year_facts, locations=stations
    ).expect(
        trends.year_over_year_change,
        [
            ("North", "pm25", JANUARY, 2, 40.0, 20.0, 2.0),
            ("Unknown", "pm25", JANUARY, 1, 5.0, 0.0, None),
        ],
    )


def test_correlation_requires_ten_overlapping_days_and_nonzero_variance(example):
    facts = [
        *make_daily_facts(1, range(10)),
        *make_daily_facts(1, range(30, 0, -3), pollutant="no2"),
        *make_daily_facts(1, [7] * 10, pollutant="so2"),
        *make_daily_facts(1, range(9), pollutant="co"),
    ]
    example(measurements=facts, locations=[make_station(1)]).expect(
        trends.pollutant_correlations,
        [
            ("North", "no2", "pm25", 10, -1.0),
            ("North", "no2", "so2", 10, None),
            ("North", "pm25", "so2", 10, None),
        ],
    )


def test_units_are_converted_when_conversion_factor_is_known(example):
    values_by_unit = {"ug/m3": 1.2, "mg/m³": 0.1, "ppb": 10, "ppm": 1, "PPB": 2.7}
    facts = [
        make_fact(0, 1, JANUARY, value, "no2", units=units)
        for units, value in values_by_unit.items()
    ]
    facts += make_daily_facts(1, [4], units="ppb") + make_daily_facts(
        1, [4], pollutant="wind"
    )
    example(measurements=facts).expect(
        trends.unit_converted_means,
        [("no2", JANUARY, 3.0, 500.0, 4, 1), ("pm25", JANUARY, 4.0, None, 0, 1)],
    )


def test_completeness_counts_days_with_at_least_75_percent_coverage(example):
    facts = [
        *make_daily_facts(1, [1], 32, coverage_percent=75),
        *make_daily_facts(1, [1, 1], 32, pollutant="co", coverage_percent=74.9),
        *make_daily_facts(1, [1], 34),
    ]
    example(measurements=facts, locations=[make_station(1), make_station(2)]).expect(
        trends.monthly_completeness,
        [(1, FEBRUARY, 3, 1, 1 / 29), (2, FEBRUARY, 0, 0, 0.0)],
    )


def test_interpolates_gaps_of_at_most_three_days(example):
    facts = make_daily_facts(1, [0, None, None, None, -8, None, None, None, None, 5])
    expected_days = [
        (1, 0.0, False),
        (2, -2.0, True),
        (3, -4.0, True),
        (4, -6.0, True),
        (5, -8.0, False),
    ]
    example(measurements=facts).expect(
        trends.fill_daily_gaps,
        [
            (1, 1, "pm25", january(day), *rest)
            for day, *rest in [*expected_days, (10, 5.0, False)]
        ],
    )


def test_exceedance_requires_max_sensor_value_strictly_above_limit(example):
    facts = (
        make_daily_facts(1, [10] * 48 + [60, 20])
        + make_daily_facts(1, [110], 50, sensor_id=2)
        + make_daily_facts(2, [70, 70])
    )
    example(measurements=facts).expect(
        trends.limit_exceedance_days,
        [
            (1, "pm25", 2024, 50, 1, 13.0, 60.0, january(50)),
            (2, "pm25", 2024, 2, 2, 70.0, 70.0, JANUARY),
        ],
    )


def test_episode_requires_three_consecutive_days_above_limit(example):
    facts = make_daily_facts(1, [61, 62, 60, 70, 90, 80, None, 99, 99], first=27)
    example(measurements=facts, locations=[make_station(1)]).expect(
        trends.pollution_episodes,
        [("Ashby", "North", "pm25", january(30), FEBRUARY, 3, 80.0, 90.0)],
    )


def test_adjusted_trend_stays_flat_when_high_pollution_station_is_added(example):
    facts = make_daily_facts(1, [10, 10], 31) + make_daily_facts(2, [160, 0], 32)
    example(measurements=facts).expect(
        trends.network_adjusted_trend,
        [
            ("pm25", JANUARY, 1, 10.0, 10 * 16 ** (1 / 3)),
            ("pm25", FEBRUARY, 2, 40.0, 10 * 16 ** (1 / 3)),
        ],
    )


def test_interpolated_map_weights_stations_by_inverse_squared_distance(example):
    # The stations are due south of the grid corner, at 67 km, 89 km and just over 100 km.
    stations = [
        make_station(n, latitude=lat, longitude=66.0)
        for n, lat in enumerate([5.4, 5.2, 5.1])
    ]
    facts = (
        make_daily_facts(0, [10])
        + make_daily_facts(1, [30, 40])
        + make_daily_facts(2, [500])
    )
    example(measurements=facts, locations=stations).expect(
        maps.interpolated_pm25_map,
        [(JANUARY, 6.0, 66.0, 2, 19.0), (JANUARY, 6.0, 66.5, 1, 10.0)],
    )


def test_selects_five_nearest_neighbours_within_50_km_breaking_ties_by_lowest_id(
    example,
):
    # Stations 1-6 are colocated. Station 7 is 49.9 km north of them; station 8 is 50.04 km south.
    latitudes = {**dict.fromkeys(range(1, 7), 0.0), 7: 0.449, 8: -0.45}
    stations = [
        make_station(n, latitude=lat, longitude=0.0) for n, lat in latitudes.items()
    ]
    facts = [make_fact(0, n, JANUARY, 5.0 * n) for n in latitudes]
    colocated_rows = [
        (n, JANUARY, 5.0 * n, 5, 2 if n == 1 else 1, 21.0 - n) for n in range(1, 7)
    ]
    example(measurements=facts, locations=stations).expect(
        maps.neighbour_comparison,
        [
            *colocated_rows,
            (7, JANUARY, 35.0, 5, 1, 15.0),
            (8, JANUARY, 40.0, 0, None, None),
        ],
    )


def test_diagonally_adjacent_hotspot_cells_form_one_region(example):
    values_by_coord = {-0.1: 61, 0.0: 70, 0.5: 60, 1.0: 80}
    stations = [
        make_station(n, latitude=coord, longitude=coord)
        for n, coord in enumerate(values_by_coord)
    ]
    facts = [
        make_fact(0, n, JANUARY, value)
        for n, value in enumerate(values_by_coord.values())
    ]
    example(measurements=facts, locations=stations).expect(
        maps.hotspot_regions,
        [
            (JANUARY, -1, -1, 61.0, -1, -1, 2),
            (JANUARY, 0, 0, 70.0, -1, -1, 2),
            (JANUARY, 2, 2, 80.0, 2, 2, 1),
        ],
    )
