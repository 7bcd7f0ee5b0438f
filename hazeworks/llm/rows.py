"""Helpers for joining results computed on a subset of columns back to the input rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, xxhash64

from hazeworks.operators.joins import join_lookup
from hazeworks.sources.scratch import stage_to_parquet

DOCUMENT_KEY_TYPE = "struct<place: bigint, version: bigint>"


def document_key() -> Column:
    """Build a key that sorts by id and distinguishes documents with duplicate or null ids.

    Rows with the same id and text share a key. Null ids sort last.
    """
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return struct(sort_id.alias("place"), xxhash64("text").alias("version"))


def _left_join_results(
    df: DataFrame, key: Column, results: DataFrame, salt: Column
) -> DataFrame:
    """Left join `results`, nesting the input columns in a `row` struct to avoid name collisions."""
    packed = df.select(struct("*").alias("row"), key.alias("key"), salt.alias("salt"))
    return join_lookup(packed, results, "key", ["salt"], "left")


def _unpack_row_columns(names: Iterable[str]) -> list[Column]:
    return [col("row")[name].alias(name) for name in names]


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    columns: Mapping[str, Column],
    salt_col: str,
) -> DataFrame:
    """Left join `results` on `key` and add the derived `columns` to every input row.

    `results` must be materialized, with at most one row per `key`; its columns are null for
    unmatched rows. Expressions can access the input row through the `row` struct. Skewed keys are
    salted with `salt_col` to spread them across tasks.
    """
    passthrough_cols = _unpack_row_columns(
        name for name in df.columns if name.lower() not in columns
    )
    new_cols = [column.alias(name) for name, column in columns.items()]
    joined = _left_join_results(df, key, results, col(salt_col)).select(
        "row", *new_cols
    )
    return joined.select(*passthrough_cols, *columns)


def _flag_matching_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    id_lookup = ids.toDF("key").withColumn("listed", lit(True))
    return _left_join_results(
        docs, col("doc_id").cast("bigint"), id_lookup, xxhash64("text")
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose id is not in `ids`, a materialized column of distinct ids."""
    return (
        _flag_matching_ids(docs, ids)
        .filter("listed IS NULL")
        .select(*_unpack_row_columns(docs.columns))
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. All rows with a null id are kept.

    Only rows with duplicate ids go through the full-row aggregation.
    """
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = stage_to_parquet(
        counts.filter("count > 1").select("doc_id"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return docs
    flagged = _flag_matching_ids(docs, duplicate_ids)
    max_text_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
    deduplicated = (
        flagged.filter("listed").groupBy("key").agg(max_text_row).select("row")
    )
    return deduplicated.union(flagged.filter("listed IS NULL").select("row")).select(
        "row.*"
    )
