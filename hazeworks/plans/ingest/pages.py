"""Parse API responses and select the valid pages of each download."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    zip_with,
)

from hazeworks.functions.text import extract_json_items, parse_json_object
from hazeworks.operators.joins import join_dimension
from hazeworks.operators.rows import with_computed
from hazeworks.sources.scratch import stage_to_parquet

# Sort keys for the records in a page table.
RECORD_ORDER = ("fetch_id", "page", "position")


def parse_responses(pages: DataFrame, record_schema: str) -> DataFrame:
    """Parse each `body` into a `results` array of `record_schema`, and add `record_count`.

    Both are null if the request failed or the body is not a single well-formed JSON object. A
    successful response without results gets an empty array.
    """
    parsed_body = when(
        col("status") == 200,
        parse_json_object("body", f"results:array<{record_schema}>"),
    )
    results = when(col("reply").isNotNull(), coalesce("reply.results", array()))
    return (
        with_computed(pages, {"reply": parsed_body})
        .withColumn("results", results)
        .withColumn("record_count", array_size("results"))
        .drop("reply")
    )


def with_record_json(responses: DataFrame) -> DataFrame:
    """Add a `json` field with each record's full JSON text, including keys not in the schema."""

    def add_json_field(record: Column, json_text: Column) -> Column:
        field_names = responses.schema["results"].dataType.elementType.fieldNames()
        fields = (record[name].alias(name) for name in field_names)
        return struct(*fields, json_text.alias("json"))

    results = zip_with(
        "results",
        coalesce(extract_json_items("body", "results"), array()),
        add_json_field,
    )
    return responses.withColumn("results", results)


def stage_responses(
    pages: DataFrame, record_schema: str, whole: bool = False
) -> DataFrame:
    """Stage parsed responses as Parquet so pagination can read page sizes without the records.

    If `whole` is set, each record also includes its full JSON text.
    """
    responses = parse_responses(pages, record_schema)
    return stage_to_parquet(
        (with_record_json(responses) if whole else responses).drop("body"), "replies"
    )


def select_valid_pages(responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Filter parsed responses to the valid, consecutive pages of each download.

    Retries are deduplicated by keeping each page's first successful response. A download runs from
    page 1 through the first page that is not full, and stops before any page that is missing or
    beyond `max_pages`.
    """
    page = col("page")
    successful = responses.filter(col("record_count").isNotNull() & (page >= 1))
    if max_pages is not None:
        successful = successful.filter(page <= max_pages)
    first_responses = successful.groupBy("fetch_id", "page").agg(
        F.min("response_id").alias("response_id"),
        min_by(col("record_count") < col("page_limit"), "response_id").alias("short"),
    )

    # Find the stop page by aggregation so that a very long download is not forced into one task.
    markers = array(
        _page_marker(1),
        _page_marker(page, present=True),
        _page_marker(page.cast("bigint") + 1, after_end=col("short")),
    )
    stop_pages = (
        first_responses.select("fetch_id", inline(markers))
        .groupBy("fetch_id", "page")
        .agg((F.max("after_end") | ~F.max("present")).alias("stops"))
        .filter("stops")
        .groupBy("fetch_id")
        .agg(F.min("page").alias("stop"))
    )
    with_stop_page = join_dimension(
        first_responses, stop_pages, "fetch_id", ["page"], counted=successful
    )
    return responses.join(
        with_stop_page.filter(page < col("stop")), "response_id", "semi"
    )


def _page_marker(
    page: Column | int, present: bool = False, after_end: Column | bool = False
) -> Column:
    """Build a struct that marks a page number as expected, present or past the last page."""
    return struct(
        lit(page).cast("bigint").alias("page"),
        lit(present).alias("present"),
        lit(after_end).alias("after_end"),
    )


def explode_page_records(responses: DataFrame) -> DataFrame:
    """Explode `results` to one row per `record`, with a 1-based `position` and response columns."""
    return (
        responses.select("*", posexplode("results").alias("position", "record"))
        .withColumn("position", col("position") + 1)
        .drop("results", "body")
    )
