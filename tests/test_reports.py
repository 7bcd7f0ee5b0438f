from datetime import date

import pytest

from hazeworks.catalog import QUERIES, get_equivalent_sql
from hazeworks.plans.reports import air_quality_index, dashboard, publishing, statements
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, POLLUTANTS
from hazeworks.sources.tables import read_star_tables
from hazeworks.sources.warehouse import Transaction
from tests import awkward
from tests.records import make_fact, make_station
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    sorted_tuples,
    stopped_at,
    tuples,
)


@pytest.mark.parametrize(
    ("name", "sort_columns"),
    [
        ("top_polluted_cities", ["avg_pm25", "city", "state"]),
        ("top_polluted_stations", ["avg_value", "location_name", "city", "state"]),
        ("pm25_by_state", ["avg_pm25"]),
        ("pollutant_monthly_trend", ["pollutant_display", "year", "month"]),
        ("daily_averages", ["measurement_date", "pollutant_display"]),
        ("monthly_averages", ["year", "month", "pollutant_display"]),
        ("state_value_counts", ["row_count", "state"]),
        ("sort_by_time", ["datetime_utc"]),
    ],
)
def test_sort_order_matches_equivalent_sql(spark, awkward_dir, name, sort_columns):
    expected = run_sql(get_equivalent_sql(QUERIES[name]), awkward_dir).select(
        sort_columns
    )
    actual = QUERIES[name](spark, awkward_dir).toArrow().select(sort_columns)
    assert actual.to_pylist() == expected.to_pylist()


def test_top_polluted_cities_requires_five_facts_per_city(spark):
    facts = [make_fact(day, 1, date(2024, 1, day), 1.005) for day in range(1, 6)]
    facts += [make_fact(10 + day, 2, date(2024, 1, day), 500.0) for day in range(1, 5)]
    stations = [make_station(1, "Ashby", "Unknown"), make_station(2, "Elmton")]
    star_tables = frame(spark, MEASUREMENTS, facts), frame(spark, LOCATIONS, stations)
    assert tuples(statements.top_polluted_cities(*star_tables)) == [
        ("Ashby", "Unknown", 1.01, 1, 5)
    ]


def test_states_are_ranked_by_unrounded_means(spark):
    means = {
        "A": 20.0,
        "B": 20.0,
        "C": 10.004,
        "D": 10.001,
        "Unknown": 99.0,
        None: 99.0,
    }
    facts = [
        make_fact(n, n, "2024-01-01", mean) for n, mean in enumerate(means.values())
    ]
    stations = [make_station(n, state=state) for n, state in enumerate(means)]
    ranking_df = statements.rank_states(
        frame(spark, MEASUREMENTS, facts), frame(spark, LOCATIONS, stations)
    )
    assert sorted_tuples(ranking_df, "state", "avg_value", "pollution_rank") == [
        ("A", 20.0, 1),
        ("B", 20.0, 1),
        ("C", 10.0, 3),
        ("D", 10.0, 4),
    ]


def test_aqi_follows_breakpoints_and_is_capped_at_maximum(spark):
    values = [-1.0, 0.0, 14.0, 28.0, 120.0, 9000.0]
    facts = [make_fact(n, n, "2024-01-01", value) for n, value in enumerate(values)]
    aqi_df = air_quality_index.compute_station_day_aqi(
        frame(spark, MEASUREMENTS, facts),
        frame(spark, POLLUTANTS, awkward.make_pollutants()),
    )
    assert dict(tuples(aqi_df, "location_id", "aqi")) == {
        1: 0,
        2: 25,
        3: 51,
        4: 300,
        5: 300,
    }


def test_filter_facts_applies_only_provided_filters(spark, awkward_dir):
    star_tables = read_star_tables(spark, awkward_dir)
    unfiltered_df = statements.denormalize_facts(*star_tables)
    assert_same_rows(dashboard.filter_facts(*star_tables), unfiltered_df)
    assert dashboard.filter_facts(*star_tables, states=[]).isEmpty()
    assert_same_rows(
        dashboard.filter_facts(
            *star_tables, last_date=date(2023, 12, 1), cities=["Ashby", "Ashby"]
        ),
        unfiltered_df.filter("measurement_date <= '2023-12-01' AND city = 'Ashby'"),
    )


def test_published_tables_match_reports_and_survive_failed_publish(
    spark, awkward_dir, empty_dir, warehouse
):
    publishing.publish(*read_star_tables(spark, empty_dir), warehouse, "default")
    row_counts = dict(
        tuples(
            publishing.publish(
                *read_star_tables(spark, awkward_dir), warehouse, "default"
            )
        )
    )
    with stopped_at(Transaction, "overwrite", call=10):
        publishing.publish(*read_star_tables(spark, empty_dir), warehouse)

    for view in publishing.VIEWS:
        assert (
            spark.table(view).count()
            == spark.newSession().table(view).count()
            == row_counts[view]
        )
    assert len(row_counts) == 10
    for name in row_counts:
        assert_same_rows(warehouse.read(name), QUERIES[name](spark, awkward_dir))
