"""Schema-agnostic archiving and field profiling of raw API records.

`sources` maps the name of each landed page table to its DataFrame.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit

from hazeworks.operators.rows import union_all
from hazeworks.plans.ingest.pages import (
    select_valid_pages,
    explode_page_records,
    parse_responses,
    stage_responses,
)
from hazeworks.plans.ingest.records import PAGE_SOURCES
from hazeworks.schemas import Table
from hazeworks.session import run_concurrently
from hazeworks.sources.archives import json_line, read_archive, write_json_lines
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tables import read_table

# Pickle this module by value so that executors need Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_RECORDS = Table(
    "raw_records",
    {
        "source": "string",
        "fetch_id": "bigint",
        "page": "int",
        "position": "int",
        "response_id": "bigint",
        "parent_id": "bigint",
        "fetched_at": "timestamp",
        "record": "string",
    },
)

_PAGE_KEY = ["source", "fetch_id", "page"]
_MINIMAL_RECORD_SCHEMA = "struct<id:string>"

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "kind": pa.string(),
            "value_count": pa.int64(),
            "record_count": pa.int64(),
        }
    )
)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table, _ in PAGE_SOURCES}


def read_raw_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived records as JSON text, each with its download, page and position."""
    return read_archive(spark, archive_dir, RAW_RECORDS.ddl)


def archive_records(
    spark: SparkSession, sources: Mapping[str, DataFrame], archive_dir: str
) -> None:
    """Append the records of valid pages to a JSON Lines archive, skipping archived pages.

    Each page is written to a single file, so an interrupted run never partially archives a page.
    """

    def load_valid_pages(source: str) -> DataFrame:
        valid_pages = select_valid_pages(
            stage_responses(sources[source], _MINIMAL_RECORD_SCHEMA, whole=True)
        )
        with_parent_id = valid_pages.withColumnsRenamed(
            {"location_id": "parent_id", "sensor_id": "parent_id"}
        )
        return with_parent_id.withColumn("source", lit(source))

    SharedPath(spark, archive_dir).make_folder()
    archived_keys = read_raw_records(spark, archive_dir).select(*_PAGE_KEY).distinct()
    pages = union_all(
        run_concurrently(
            spark, *(partial(load_valid_pages, source) for source in sources)
        )
    )
    new_records = explode_page_records(pages.join(archived_keys, _PAGE_KEY, "anti"))
    records = RAW_RECORDS.conform(new_records.withColumn("record", col("record.json")))
    line = json_line(*records.drop("record").columns, record=col("record"))
    write_json_lines(records.select(line), archive_dir, mode="append")


def _fields(record: object) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value in a record, at any depth."""
    stack = list(record.items()) if isinstance(record, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPE_NAMES.get(type(value), "null")
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def _count_fields(body: str) -> list[tuple]:
    """Count the values and records for each path and JSON type in a response body.

    The entry with a null path holds the total record count.
    """
    records = json.loads(body, parse_int=float)["results"]
    value_counts, record_counts = Counter(), Counter()
    for record in records:
        fields = list(_fields(record))
        value_counts.update(fields)
        record_counts.update(set(fields))
    counts = [
        (
            path.encode(errors="replace"),
            json_type,
            count,
            record_counts[path, json_type],
        )
        for (path, json_type), count in value_counts.items()
    ]
    return [(None, None, 0, len(records)), *counts]


def build_field_inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the frequency and time span of each field path and type in successful responses.

    This reveals schema drift: fields that the API adds, drops or changes the type of. Values can
    be nested to any depth, so each response is traversed and reduced to counts in a Python UDF.
    """

    @arrow_udf(
        "array<struct<path:string, kind:string, value_count:bigint, record_count:bigint>>"
    )
    def count_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_count_fields(body.as_py()) for body in bodies], _FIELD_COUNTS_TYPE
        )

    responses = union_all(
        parse_responses(pages, _MINIMAL_RECORD_SCHEMA)
        .filter("record_count > 0")
        .select(lit(source).alias("source"), "fetched_at", "body")
        for source, pages in sources.items()
    )
    field_stats = stage_to_parquet(
        responses.select("source", "fetched_at", inline(count_fields_udf("body")))
        .groupBy("source", "path", "kind")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("record_count").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        ),
        "fields",
    )
    totals = field_stats.filter("path IS NULL").select(
        "source", col("record_count").alias("records")
    )
    share = (col("record_count") / col("records")).alias("share")
    with_totals = field_stats.filter("path IS NOT NULL").join(totals, "source")
    return with_totals.select(
        *field_stats.columns[:-2], share, *field_stats.columns[-2:]
    )
