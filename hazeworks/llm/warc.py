"""Web archives as seekable Zstandard bundles of WARC records, with an index for random access.

An archive is a directory. `bundles` contains `.warc.zst` files written directly by the tasks, and
`index` is a Parquet table mapping each record id to a bundle, a frame and an offset in that frame.
Every task attempt writes bundles under new names, and Spark commits the index rows of only one
attempt. The index is therefore the source of truth for the archive's contents, and a lost executor
leaves at worst an orphaned file.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeworks.llm.seekable import SeekableReader, SeekableWriter
from hazeworks.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from hazeworks.operators.joins import join_lookup
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import stage_to_parquet

_INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
_LOCATION_COLUMNS = ("bundle", "frame", "offset", "length")

_BATCH_ROWS = 128


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(offset, _BATCH_ROWS).columns)
            )


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda pair: pair[0] // _BATCH_ROWS
    ):
        yield pa.record_batch(list(zip(*(row for _, row in indexed_rows))), schema)


def _bundle_folder_uri(spark: SparkSession, archive_dir: str) -> str:
    return quote((SharedPath(spark, archive_dir) / "bundles").absolute(), safe=":/@")


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its payload and the id of the page it `revisits`, if any."""
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("bigint")
    digest = when(length(payload) >= min_bytes, unhex(sha2(payload, 256)))
    hashed_df = pages.select(
        page_id, "url", payload.alias("payload"), digest.alias("digest")
    )
    digest_stats_df = hashed_df.groupBy("digest").agg(
        F.max("page_id").alias("latest"), count("*").alias("copies")
    )
    duplicates_df = stage_to_parquet(
        digest_stats_df.where("digest IS NOT NULL AND copies > 1"), "payloads"
    )
    revisited_page_id = when(~col("latest").eqNullSafe(page_id), col("latest"))
    return join_lookup(hashed_df, duplicates_df, "digest", ["page_id"], "left").select(
        "page_id", "url", "payload", revisited_page_id.alias("revisits")
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into a new archive.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as the response and the others as revisits. A null `html` is an empty payload. Spaces,
    control characters and non-ASCII characters in a URL are percent-encoded, and an empty URL
    reads back as null.

    A page with a null id revisits a duplicate that has an id, if one exists. Rows with the same id
    and payload are all written, with the same record id and type. Empty input produces an empty
    archive.
    """
    spark = pages.sparkSession
    (SharedPath(spark, archive_dir) / "bundles").make_folder()
    bundles_uri = _bundle_folder_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            fs, path = FileSystem.from_uri(bundles_uri)
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as sink:
                writer = SeekableWriter(sink, frame_bytes)
                writer.append(build_warcinfo_record(bundle_name, warc_date))
                for page in chain([first_row], rows):
                    record_id, record = build_page_record(*page, warc_date)
                    yield record_id, page[0], bundle_name, *writer.append(record), len(
                        record
                    )
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    index_df = _with_revisits(pages, min_revisit_bytes).mapInArrow(
        lambda batches: _tuples_to_batches(
            write_bundles(_batches_to_tuples(batches)), schema
        ),
        _INDEX_SCHEMA,
    )
    index_df.write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index of record locations: bundle, frame, and offset and length within the frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(
    spark: SparkSession, archive_dir: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read records as stored, optionally only those whose `record_id` is in `record_ids_df`.

    Only the frames containing those records are read. A corrupt frame or record raises an error.
    """
    index_df = read_index(spark, archive_dir)
    if record_ids_df is not None:
        matched_df = index_df.join(
            record_ids_df.select("record_id").distinct(), "record_id"
        )
        index_df = matched_df.repartition("bundle", "frame").sortWithinPartitions(
            *_LOCATION_COLUMNS
        )
    bundles_uri = _bundle_folder_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_bundles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bundle_name, entries in groupby(rows, itemgetter(0)):
            fs, path = FileSystem.from_uri(bundles_uri)
            with fs.open_input_file(f"{path}/{bundle_name}") as source:
                reader = SeekableReader(source)
                yield from (parse_record(reader.read(*entry[1:])) for entry in entries)

    return index_df.select(*_LOCATION_COLUMNS).mapInArrow(
        lambda batches: _tuples_to_batches(
            read_bundles(_batches_to_tuples(batches)), schema
        ),
        RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill the `columns` of each revisit from its response, and add that page's id as `refers_to`.

    Pass `payload`, or pass columns derived from it to avoid shuffling the payloads.
    """
    records_df = stage_to_parquet(records_df, "records")
    revisits_df = records_df.where(col("record_type") != RESPONSE)
    responses_df = records_df.where(col("record_type") == RESPONSE)
    referenced_ids_df = revisits_df.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals_df = responses_df.join(referenced_ids_df, "record_id").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    lookup_df = stage_to_parquet(
        originals_df.dropDuplicates(["refers_to_record"]), "originals"
    )
    resolved_df = join_lookup(
        revisits_df.drop(*columns), lookup_df, "refers_to_record", ["record_id"], "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)
