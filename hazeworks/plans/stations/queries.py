"""State enrichment and entity resolution queries over the stations in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.functions.text import UNKNOWN
from hazeworks.plans.stations import identity, states
from hazeworks.schemas import GAZETTEER, LOCATIONS, LOCATIONS_RAW, STATE_RULES
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_table, read_tables


def enrich_station_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing station states by name keyword, falling back to coordinates."""
    inputs = read_tables(spark, data_dir, LOCATIONS_RAW, STATE_RULES, GAZETTEER)
    enriched = states.enrich_extract(*inputs, new_scratch_path(spark, "states"))
    return enriched.select(
        "line_no", "location_id", "location_name", "state", "state_source"
    )


def state_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw station's state by city name."""
    return states.lookup_states_by_city(
        *read_tables(spark, data_dir, LOCATIONS_RAW, STATE_RULES)
    )


def reverse_geocode_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each warehouse station's stored state against its nearest gazetteer place."""
    return states.reverse_geocode(*read_tables(spark, data_dir, LOCATIONS, GAZETTEER))


def keyword_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the states found by substring and whole-word matching on station names."""
    return states.audit_keyword_matches(
        *read_tables(spark, data_dir, LOCATIONS_RAW, STATE_RULES)
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs into sites based on shared sensors or coordinates."""
    return identity.resolve_station_identities(
        read_table(spark, data_dir, LOCATIONS_RAW)
    )


# Individual enrichment steps.


def filter_state_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw station rows whose state is missing or a placeholder."""
    stations = read_table(spark, data_dir, LOCATIONS_RAW)
    stations_without_state = stations.filter(states.declared_state(stations).isNull())
    return stations_without_state.select(
        "line_no", "location_id", "location_name", "state"
    )


def state_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority keyword in each station's name and the state it maps to."""
    matches = states.match_state_keywords(
        *read_tables(spark, data_dir, LOCATIONS_RAW, STATE_RULES)
    )
    return matches.select("line_no", "location_id", "keyword", "state")


def state_coordinate_memo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode raw stations to states, with one lookup per rounded coordinate pair."""
    stations, gazetteer = read_tables(spark, data_dir, LOCATIONS_RAW, GAZETTEER)
    geocoded = states.lookup_states_by_position(stations, gazetteer)
    station_states = stations.select("line_no").join(geocoded, "line_no", "left")
    return station_states.fillna({"place_state": UNKNOWN})


def state_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched station rows per state, sorted by descending count."""
    inputs = read_tables(spark, data_dir, LOCATIONS_RAW, STATE_RULES, GAZETTEER)
    return states.count_by_state(states.with_states(*inputs))
