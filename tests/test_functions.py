import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, concat_ws, explode, lit

from hazeworks.functions import geo, numbers, text, times
from hazeworks.session import using_settings
from tests.support import tuples, utc


@pytest.fixture(
    params=[("true", "UTC"), ("false", "America/New_York")], ids=["ansi", "legacy"]
)
def check(spark, request):
    """Assert a column function's output for each input, in ANSI/UTC and legacy/New York sessions."""

    def assert_outputs(function, cases, input_type="string"):
        df = spark.range(1).select(
            explode(array(*(lit(c).cast(input_type) for c in cases)))
        )
        results = [row[0] for row in tuples(df.select(function(col("col"))))]
        assert dict(zip(cases, results)) == cases

    ansi_enabled, time_zone = request.param
    settings = {
        "spark.sql.ansi.enabled": ansi_enabled,
        "spark.sql.session.timeZone": time_zone,
    }
    with using_settings(spark, settings):
        yield assert_outputs


def test_clean_text_trims_whitespace_and_maps_only_null_to_unknown(check):
    padded = "\t\N{NO-BREAK SPACE}Two Words\N{IDEOGRAPHIC SPACE}\r\n"
    check(text.clean_text, {None: "Unknown", "   ": "", padded: "Two Words"})


def test_unpack_ids_keeps_digit_only_tokens_in_order(check):
    cases = {
        "10; 11 ;x;;-5;12.0;007;10": [10, 11, 7, 10],
        "9" * 19: [],
        "": [],
        None: None,
    }
    check(text.unpack_ids, cases)


def test_join_non_null_skips_nulls_and_round_trips_ids(check):
    def round_trip(id_list):
        return text.join_non_null(
            array_append(text.unpack_ids(id_list), lit(None).cast("bigint"))
        )

    check(round_trip, {"3;1;3": "3;1;3", "": "", None: ""})


def test_pollutant_codes_keep_ascii_letters_and_digits(check):
    cases = {
        "PM2.5": "pm25",
        " o_3 ": "o3",
        "NO₂": "no",
        "\N{KELVIN SIGN}": None,
        None: None,
    }
    check(text.pollutant_code, cases)


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "4.50": 4.5,
        " -1\n": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "12,5",
        "<5",
        "1e999",
        "1e",
        "1 2",
        "٣",
        None,
    ]
    check(numbers.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_parse_number_handles_long_input_without_backtracking(check):
    check(numbers.parse_number, {"1" * 200_000 + "x": None, " " * 200_000 + "7": 7.0})


def test_parse_whole_number_rejects_fractions_and_overflow(check):
    max_long = 2**63 - 1
    cases = {"17.0": 17, "1.7e1": 17, "-3": -3, "17.5": None, f"{max_long}.0": max_long}
    check(numbers.parse_whole_number, {**cases, str(max_long + 1): None})
    check(
        lambda column: numbers.parse_whole_number(column, "int"),
        {"3000000000": None, "8": 8},
    )


def test_parse_whole_number_preserves_precision_in_scientific_notation(check):
    valid = {
        "1e16": 10**16,
        "1e+18": 10**18,
        "9.223372036854775807e18": 2**63 - 1,
        "0e99": 0,
    }
    invalid = ["9.223372036854775808e18", "10000000000000000.5", "1e-30", "1e999999999"]
    check(numbers.parse_whole_number, {**valid, **dict.fromkeys(invalid)})


def test_flags_are_true_for_non_zero_numbers(check):
    cases = {
        "1": True,
        "2.0": True,
        "0": False,
        "-0.0": False,
        "yes": False,
        None: False,
    }
    check(numbers.parse_flag, cases)


def test_reported_numbers_round_half_away_from_zero(check):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        2.67499999999999: 2.68,
        1e300: 1e300,
    }
    check(numbers.reported, {**cases, None: None}, "double")


def test_nan_and_infinities_become_null(check):
    check(numbers.finite_or_null, {math.nan: None, -math.inf: None, 0.0: 0.0}, "double")


def test_timestamps_parse_as_utc_instant_and_local_time(check):
    timestamp = "2024-01-06 00:15:00+05:30"
    check(times.parse_instant, {timestamp: utc("2024-01-05T18:45:00")})
    # The second timestamp falls in New York's daylight saving time gap.
    local_times = {
        timestamp: datetime(2024, 1, 6, 0, 15),
        "2024-03-10T02:30:00-18:00": datetime(2024, 3, 10, 2, 30),
    }
    check(times.parse_wall_clock, local_times)


@pytest.mark.parametrize("parse", [times.parse_instant, times.parse_wall_clock])
def test_incomplete_or_invalid_timestamps_parse_to_null(check, parse):
    suffixes = [
        "",
        "T10:00Z",
        "T10:00:00",
        "T24:00:00Z",
        "T10:00:00.1Z",
        "T10:00:00+18:01",
    ]
    invalid = [f"2024-01-06{suffix}" for suffix in suffixes] + [
        "2023-02-29T00:00:00Z",
        "now",
        None,
    ]
    check(parse, dict.fromkeys(invalid))


def test_calendar_features_use_local_time(check):
    def format_features(timestamp):
        columns = times.calendar_features(times.parse_wall_clock(timestamp))
        return concat_ws(" ", *(column.cast("string") for column in columns.values()))

    check(
        format_features,
        {"2024-01-06T00:15:00+05:30": "2024 1 January 6 Saturday 0 1", "bad": "0"},
    )


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        "2024-01-06T00:00:00Z": date(2024, 1, 6),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    check(lambda timestamp: times.utc_date(times.parse_instant(timestamp)), cases)


def test_utc_offset_is_extracted_verbatim(check):
    cases = {
        "2024-01-01T05:30:00-03:30": "-03:30",
        "2024-01-01 00:00:00Z": "Z",
        None: None,
    }
    check(times.written_offset, cases)


def test_address_state_returns_first_non_empty_state_field(check):
    cases = {
        '{"region": "R", "state": "S"}': "S",
        '{"state": "", "union_territory": null, "region": "R"}': "R",
        "{}": None,
        '{"state": "S", "town": "cu': None,
        '{"state": "S"} tail': None,
        '[{"state": "S"}]': None,
        None: None,
    }
    check(geo.address_state, cases)


def test_placeholder_states_become_null(check):
    placeholders = dict.fromkeys([None, " ", "nan", "None", " UNKNOWN "])
    check(geo.given_state, {**placeholders, " Goa": " Goa"})


def test_great_circle_distance_on_equator_and_across_date_line(check):
    def distance_to(longitude):
        return F.round(
            geo.great_circle_km(lit(0.0), lit(179.5), lit(0.0), longitude), 2
        )

    check(
        distance_to,
        {178.5: 111.19, -179.5: 111.19, -0.5: 20015.09, None: None},
        "double",
    )
