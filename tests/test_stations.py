import pytest

from hazeworks.plans.stations import identity, india, states
from hazeworks.schemas import GAZETTEER, LOCATIONS_RAW
from tests.records import line
from tests.support import read_csv_records, frame, sorted_tuples


def make_coordinates(latitude, longitude=78.0):
    return {"latitude": str(latitude), "longitude": str(longitude)}


@pytest.fixture
def gazetteer(spark):
    places = [
        (1, 20.0, '{"state": "South"}'),
        (2, 20.2, '{"region": "North"}'),
        (3, 25.0, "{"),
    ]
    return frame(
        spark,
        GAZETTEER,
        [
            {
                "place_id": place_id,
                "latitude": latitude,
                "longitude": 78.0,
                "address": address,
            }
            for place_id, latitude, address in places
        ],
    )


def resolve_station_states(spark, gazetteer, records, **options):
    stations_df = frame(spark, LOCATIONS_RAW, records)
    enriched_df = states.with_states(
        stations_df, india.state_rules(spark), gazetteer, **options
    )
    return [
        row[1:]
        for row in sorted_tuples(enriched_df, "line_no", "state", "state_source")
    ]


def test_state_precedence_is_given_then_keyword_then_coordinates(spark, gazetteer):
    records = [
        line(1, 1, location_name="Mumbai", state="Goa", **make_coordinates(20)),
        line(
            2, 1, location_name="Sector 62, NOIDA", state="nan", **make_coordinates(20)
        ),
        line(
            3,
            None,
            location_name="Hill Top",
            state=" UNKNOWN ",
            **make_coordinates(20.15)
        ),
        line(4, 4, **make_coordinates(25)),
        line(5, 5, **make_coordinates(21)),
        line(6, 6, **make_coordinates("20N")),
    ]
    assert resolve_station_states(spark, gazetteer, records) == [
        ("Goa", "given"),
        ("Uttar Pradesh", "keyword"),
        ("North", "coordinates"),
        *[("Unknown", "none")] * 3,
    ]


def test_search_radius_is_configurable(spark, gazetteer):
    actual = resolve_station_states(
        spark, gazetteer, [line(1, 1, **make_coordinates(21))], radius_km=100
    )
    assert actual == [("North", "coordinates")]


def test_keywords_match_substrings_unless_whole_words_is_set(spark, gazetteer):
    names = ["GVM, Visakhapatnam", "Pune Monitor 2"]
    records = [line(i, i, location_name=name) for i, name in enumerate(names)]
    assert [
        state for state, _ in resolve_station_states(spark, gazetteer, records)
    ] == ["Bihar", "Delhi"]
    whole_word_matches = resolve_station_states(
        spark, gazetteer, records, whole_words=True
    )
    assert [state for state, _ in whole_word_matches] == [
        "Andhra Pradesh",
        "Maharashtra",
    ]


def test_colocated_rows_share_geocoded_state_of_first_unresolved_row(spark, gazetteer):
    records = [
        line(1, 1, state="Goa", **make_coordinates(20.099999)),
        line(2, 2, **make_coordinates(20.100002)),
        line(3, 3, **make_coordinates(20.099998)),
        line(4, 4, **make_coordinates(20.09999)),
    ]
    actual = [state for state, _ in resolve_station_states(spark, gazetteer, records)]
    assert actual == ["Goa", "North", "North", "South"]


def test_extract_without_state_column_is_fully_exported_with_state_counts(
    spark, gazetteer, tmp_path
):
    records = [
        line(1, 1, "5;6", **make_coordinates(20.2)),
        line(2, 2, **make_coordinates(20)),
        line(3, 3, **make_coordinates(20)),
    ]
    stations_df = frame(spark, LOCATIONS_RAW, records).drop("state")
    states.enrich_extract(
        stations_df, india.state_rules(spark), gazetteer, str(tmp_path)
    )

    exported = read_csv_records(tmp_path / "locations_with_state.csv")
    assert list(exported[0]) == [*stations_df.columns, "state", "state_source"]
    assert [record["state"] for record in exported] == ["North", "South", "South"]
    state_counts = [
        tuple(record.values())
        for record in read_csv_records(tmp_path / "state_counts.csv")
    ]
    assert state_counts == [("South", "2"), ("North", "1")]


def test_stations_are_linked_transitively_by_sensor_or_nonzero_coordinates(spark):
    records = [
        line(1, 4, "007"),
        line(2, 3, "7", **make_coordinates(20)),
        line(3, 9, **make_coordinates("20.0")),
        line(4, 9, "8"),
        line(5, 2, "8"),
        line(6, 5, **make_coordinates(0, 0)),
        line(7, 6, **make_coordinates(0, 0)),
        line(8, None, "7", **make_coordinates(1)),
        line(9, 1, **make_coordinates(1)),
    ]
    identities_df = identity.resolve_station_identities(
        frame(spark, LOCATIONS_RAW, records)
    )
    linked_stations = [(station_id, 2, 4) for station_id in (2, 3, 4, 9)]
    assert sorted_tuples(identities_df) == sorted(
        [(1, 1, 1), (5, 5, 1), (6, 6, 1), *linked_stations]
    )
