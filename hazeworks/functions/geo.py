"""Column expressions for coordinates, distances and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    conv,
    cos,
    floor,
    lit,
    lower,
    nullif,
    radians,
    sin,
    sqrt,
    when,
)

from hazeworks.functions.text import parse_json_object, trim_whitespace

EARTH_RADIUS_KM = 6371.0

# Address keys that may contain a state, in priority order.
ADDRESS_STATE_KEYS = ("state", "union_territory", "state_district", "region")

# Placeholders for a missing state in an extract, trimmed and lowercased.
STATE_PLACEHOLDERS = ("", "nan", "none", "unknown")


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are both non-null and in range."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return col("latitude").isNotNull() & col("longitude").isNotNull() & in_range


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    sin_half_dlat = sin(radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = sin(radians(longitude_b - longitude_a) / 2)
    cos_lat_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Return geocentric x, y and z in km. Chord distance never exceeds great-circle distance."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(latitude))
    return [
        xy_radius * cos(radians(longitude)),
        xy_radius * sin(radians(longitude)),
        EARTH_RADIUS_KM * sin(radians(latitude)),
    ]


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a point's Z-order (Morton) index. Nearby points usually have similar indices."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between the bits, ready for interleaving.
        return conv(F.bin(floor(degrees * 2**21)), 4, 10).cast("bigint")

    return 2 * spread_bits(latitude + 90) + spread_bits(longitude + 180)


def address_state(address: Column | str) -> Column:
    """Extract the state from a JSON address, or null if it is missing or the JSON is malformed."""
    parsed = parse_json_object(
        address, ", ".join(f"{key}:string" for key in ADDRESS_STATE_KEYS)
    )
    return coalesce(*(nullif(parsed[key], lit("")) for key in ADDRESS_STATE_KEYS))


def given_state(state: Column) -> Column:
    """Return the state unchanged, or null if it is a placeholder."""
    return when(~lower(trim_whitespace(state)).isin(*STATE_PLACEHOLDERS), state)
