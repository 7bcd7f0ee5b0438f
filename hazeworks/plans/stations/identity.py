"""Entity resolution for sites registered under multiple station IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from hazeworks.functions.geo import has_valid_coordinates
from hazeworks.functions.numbers import parse_number
from hazeworks.functions.text import unpack_ids
from hazeworks.operators.components import with_components
from hazeworks.operators.joins import with_group_totals
from hazeworks.operators.rows import union_all, with_computed
from hazeworks.operators.spatial import COORDINATE_COLUMNS
from hazeworks.sources.scratch import stage_to_parquet


def resolve_station_identities(stations: DataFrame) -> DataFrame:
    """Group station IDs into connected components by shared sensors or identical coordinates.

    Coordinates (0, 0) are ignored because devices report them when they have no GPS fix. To avoid
    all-pairs edges, each station links only to the lowest ID sharing that sensor or position.
    """
    valid_stations = stations.filter(col("location_id").isNotNull())
    sensors = valid_stations.select(
        "location_id", explode(unpack_ids("sensor_ids")).alias("sensor_id")
    )
    coordinates = (
        with_computed(
            valid_stations, {name: parse_number(name) for name in COORDINATE_COLUMNS}
        )
        .filter(
            has_valid_coordinates() & ((col("latitude") != 0) | (col("longitude") != 0))
        )
        .select("location_id", *COORDINATE_COLUMNS)
    )
    match_keys = stage_to_parquet(
        union_all([sensors, coordinates]).distinct(), "holders"
    )
    edges = with_group_totals(
        match_keys,
        ["sensor_id", *COORDINATE_COLUMNS],
        "location_id",
        lowest=F.min("location_id"),
    ).select("location_id", "lowest")
    components = with_components(
        valid_stations.select("location_id").distinct(), "location_id", edges
    )
    return components.withColumnsRenamed(
        {"component": "group_id", "component_size": "group_size"}
    )
