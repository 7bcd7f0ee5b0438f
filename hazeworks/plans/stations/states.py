"""Resolve a station's state from its name, city or coordinates."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    lower,
    min_by,
    regexp_like,
    regexp_replace,
    struct,
    when,
)

from hazeworks.functions.geo import address_state, given_state, has_valid_coordinates
from hazeworks.functions.numbers import parse_number
from hazeworks.functions.text import UNKNOWN, is_known
from hazeworks.operators.joins import (
    broadcast_if_small,
    join_on_substring,
    join_dimension,
)
from hazeworks.operators.rows import first_per_key
from hazeworks.operators.spatial import (
    COORDINATE_COLUMNS,
    distance_sort_order,
    join_within_radius,
)
from hazeworks.session import run_concurrently
from hazeworks.sources.csv import write_csv
from hazeworks.sources.scratch import checkpoint, stage_to_parquet
from hazeworks.sources.tables import table_path, write_table

logger = logging.getLogger(__name__)

LOCATIONS_WITH_STATE = "locations_with_state"
STATE_COUNTS = "state_counts"

SEARCH_RADIUS_KM = 50.0

# Coordinates that match when rounded to this many decimals (about 1 m) share a single lookup.
SHARED_LOOKUP_DECIMALS = 5


def declared_state(stations: DataFrame) -> Column:
    """Return the state provided in the station extract, or null if it is missing."""
    return given_state(col("state") if "state" in stations.columns else lit(""))


def match_state_keywords(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the first keyword rule matching each station name, in ascending `priority` order.

    Returns one row per matched input row. `keyword` and `state` use substring matching;
    `word_keyword` and `word_state` use whole-word matching.
    """
    station_names = stations.select(
        "line_no", "location_id", lower("location_name").alias("name")
    )
    keyword_rules = broadcast_if_small(rules).filter(col("kind") == "keyword")
    escaped_term = regexp_replace("term", r"\p{Punct}", r"\\$0")
    word_pattern = concat(
        lit(r"(?<![\p{L}\p{Nd}])"), escaped_term, lit(r"(?![\p{L}\p{Nd}])")
    )
    rule = struct("priority", "term", "state")
    substring_match = F.min(rule)
    word_match = F.min(when(regexp_like("name", word_pattern), rule))
    return (
        join_on_substring(station_names, "name", keyword_rules, "term")
        .groupBy("line_no", "location_id")
        .agg(
            substring_match["term"].alias("keyword"),
            substring_match["state"].alias("state"),
            word_match["term"].alias("word_keyword"),
            word_match["state"].alias("word_state"),
        )
    )


def audit_keyword_matches(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Flag keyword matches where whole-word matching gives a different state or no match."""
    is_mismatch = ~col("state").eqNullSafe(col("word_state"))
    return match_state_keywords(stations, rules).withColumn("differs", is_mismatch)


def lookup_states_by_city(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each row's state by exact city match on `locality`, defaulting to 'Unknown'."""
    city_lookup = (
        broadcast_if_small(rules)
        .filter(col("kind") == "city")
        .groupBy(col("term").alias("locality"))
        .agg(min_by("state", "priority").alias("state"))
    )
    localities = stations.select("line_no", "location_id", "locality")
    state = coalesce("state", lit(UNKNOWN)).alias("state")
    return localities.join(city_lookup, "locality", "left").select(
        *localities.columns, state
    )


def parse_place_states(gazetteer: DataFrame) -> DataFrame:
    """Return gazetteer places with `place_state` parsed from the address, where present."""
    return gazetteer.select(
        "place_id", *COORDINATE_COLUMNS, address_state("address").alias("place_state")
    )


def find_nearest_places(
    points: DataFrame, key: str, gazetteer: DataFrame, radius_km: float
) -> DataFrame:
    """Return the ID, distance and state of the nearest place within `radius_km` for each `key`."""
    places = parse_place_states(
        broadcast_if_small(gazetteer).filter(has_valid_coordinates())
    )
    candidates = join_within_radius(
        points.filter(has_valid_coordinates()).select(key, *COORDINATE_COLUMNS),
        places,
        radius_km,
    )
    nearest = first_per_key(candidates, [key], distance_sort_order("place_id"))
    return nearest.select(key, "place_id", "distance_km", "place_state")


def reverse_geocode(
    stations: DataFrame, gazetteer: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Find each warehouse station's nearest place; `agrees` flags whether their states match."""
    both_states_known = is_known("state") & is_known("place_state")
    return (
        stations.select("location_id", "state")
        .join(
            find_nearest_places(stations, "location_id", gazetteer, radius_km),
            "location_id",
            "left",
        )
        .fillna({"place_state": UNKNOWN})
        .withColumn(
            "agrees", when(both_states_known, col("state") == col("place_state"))
        )
        .drop("state")
    )


def lookup_states_by_position(
    stations: DataFrame, gazetteer: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Look up `place_state` for each row with valid coordinates, leaving it null if not found.

    Rows with the same rounded coordinates reuse the first row's result, so a position shared by
    thousands of stations needs only one lookup.
    """
    coordinate_key = struct(
        *(
            F.round(name, SHARED_LOOKUP_DECIMALS).alias(name)
            for name in COORDINATE_COLUMNS
        )
    )
    valid_points = checkpoint(
        stations.select(
            "line_no", *(parse_number(name).alias(name) for name in COORDINATE_COLUMNS)
        )
    ).filter(has_valid_coordinates())
    keyed_points = valid_points.withColumn("spot", coordinate_key)
    distinct_points = keyed_points.groupBy("spot").agg(
        *(min_by(name, "line_no").alias(name) for name in COORDINATE_COLUMNS)
    )
    state_lookup = stage_to_parquet(
        find_nearest_places(distinct_points, "spot", gazetteer, radius_km),
        "spot-states",
    )
    geocoded = join_dimension(keyed_points, state_lookup, "spot", ["line_no"], "left")
    return geocoded.select("line_no", "place_state")


def with_states(
    stations: DataFrame,
    rules: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = SEARCH_RADIUS_KM,
    whole_words: bool = False,
) -> DataFrame:
    """Resolve `state` for every row of a station extract and record its origin in `state_source`.

    Sources are tried cheapest first: the declared state, a keyword in the station name, then the
    nearest gazetteer place. Each step processes only the rows that are still unresolved.
    """
    stations_without_state = stations.filter(declared_state(stations).isNull())
    keyword_matches = checkpoint(
        match_state_keywords(stations_without_state, rules)
        .select(
            "line_no",
            col("word_state" if whole_words else "state").alias("keyword_state"),
        )
        .filter(col("keyword_state").isNotNull())
    )
    unmatched = stations_without_state.join(keyword_matches, "line_no", "anti")
    state_source = (
        when(declared_state(stations).isNotNull(), "given")
        .when(col("keyword_state").isNotNull(), "keyword")
        .when(col("place_state").isNotNull(), "coordinates")
        .otherwise("none")
    )
    state = coalesce(
        declared_state(stations), "keyword_state", "place_state", lit(UNKNOWN)
    )
    return (
        stations.join(keyword_matches, "line_no", "left")
        .join(
            lookup_states_by_position(unmatched, gazetteer, radius_km),
            "line_no",
            "left",
        )
        .withColumns({"state": state, "state_source": state_source})
        .drop("keyword_state", "place_state")
    )


def count_by_state(stations: DataFrame) -> DataFrame:
    """Count rows per non-null state, sorted by descending count."""
    return (
        stations.filter(col("state").isNotNull())
        .groupBy("state")
        .agg(count("*").alias("row_count"))
        .orderBy(desc("row_count"), "state")
    )


def enrich_extract(
    stations: DataFrame,
    rules: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    radius_km: float = SEARCH_RADIUS_KM,
    whole_words: bool = False,
) -> DataFrame:
    """Write and return the state-enriched station extract, and export row counts per state."""
    resolved = with_states(stations, rules, gazetteer, radius_km, whole_words)
    enriched = write_table(resolved, output_dir, LOCATIONS_WITH_STATE)
    sorted_stations = enriched.orderBy("line_no")
    run_concurrently(
        stations.sparkSession,
        lambda: write_csv(
            sorted_stations, table_path(output_dir, LOCATIONS_WITH_STATE, "csv")
        ),
        lambda: write_csv(
            count_by_state(enriched), table_path(output_dir, STATE_COUNTS, "csv")
        ),
    )
    logger.info(
        "Lines per state are in %s", table_path(output_dir, STATE_COUNTS, "csv")
    )
    return enriched
