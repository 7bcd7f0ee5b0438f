"""Download audits: resume points, failed stations and station change history."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from hazeworks.operators.ordering import SLICE_COLUMN, assign_range_slices, rank_per_key
from hazeworks.operators.rows import union_all
from hazeworks.operators.runs import find_equal_value_runs
from hazeworks.plans.ingest.pages import (
    select_valid_pages,
    explode_page_records,
    parse_responses,
)
from hazeworks.plans.ingest.records import STATION_RECORD, station_columns
from hazeworks.plans.ingest.selection import DENIED_STATIONS, get_distinct_stations
from hazeworks.sources.scratch import checkpoint

TRACKED_COLUMNS = ("location_name", "locality", "latitude", "longitude", "provider_id")


def count_response_records(pages: DataFrame, record_schema: str) -> DataFrame:
    """Add `record_count` to each response and drop its body and parsed records."""
    return checkpoint(parse_responses(pages, record_schema).drop("body", "results"))


def _summarize_progress(responses: DataFrame, key: str) -> DataFrame:
    """Count responses, valid pages and their records per `key`, and flag completion."""
    valid_pages = select_valid_pages(responses).select(
        key, "record_count", "page_limit"
    )
    return (
        union_all([responses.select(key, "response_id"), valid_pages])
        .groupBy(key)
        .agg(
            count("response_id").alias("responses"),
            count("record_count").alias("pages_kept"),
            coalesce(F.sum("record_count"), lit(0)).alias("records_kept"),
            (count_if(col("record_count") < col("page_limit")) > 0).alias("complete"),
        )
    )


def find_resume_points(responses: DataFrame) -> DataFrame:
    """Return each download's completion status and, if incomplete, the `next_page` to request."""
    next_page = when(~col("complete"), col("pages_kept") + 1)
    return _summarize_progress(responses, "fetch_id").withColumn(
        "next_page", next_page.cast("int")
    )


def find_failed_stations(
    stations: DataFrame,
    sensor_responses: DataFrame,
    denied: Collection[int] = DENIED_STATIONS,
) -> DataFrame:
    """Return denylisted stations and those without sensors, with a `reason` and response count."""
    reason = (
        when(col("denied"), "denied")
        .when(col("responses") == 0, "not_fetched")
        .when(col("pages_kept") > 0, "empty")
        .otherwise("error")
    )
    return (
        get_distinct_stations(stations, denied)
        .join(
            _summarize_progress(sensor_responses, "location_id"), "location_id", "left"
        )
        .fillna(0, ["responses", "records_kept"])
        .filter(col("denied") | (col("records_kept") == 0))
        .select("location_id", reason.alias("reason"), "responses")
    )


def build_station_history(location_pages: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of stations from all successful responses.

    A new `version` starts whenever a tracked column differs from the previous snapshot, and is
    valid until the next version starts.
    """
    snapshots = checkpoint(
        explode_page_records(parse_responses(location_pages, STATION_RECORD))
        .select(
            struct("fetched_at", "response_id", "position").alias("seen"),
            *station_columns()
        )
        .filter(col("location_id").isNotNull())
        .select("location_id", "seen", struct(*TRACKED_COLUMNS).alias("tracked"))
    )
    sliced = assign_range_slices(snapshots, ["location_id", "seen"])
    runs = find_equal_value_runs(
        sliced, ["location_id"], "seen", "tracked", col(SLICE_COLUMN)
    )
    versions = rank_per_key(runs, ["location_id"], ["run_start"], "version").withColumn(
        "valid_from", col("run_start.fetched_at")
    )
    next_versions = versions.select(
        "location_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["location_id", "version"], "left").select(
        "location_id",
        col("version").cast("int"),
        "tracked.*",
        "valid_from",
        "valid_to",
        col("run_rows").alias("sightings"),
    )
