"""Row and column selection helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive ones in downstream filters.

    Spark pushes a filter below a projection by inlining the expression, so text would be parsed
    once per predicate and again for the output. A generator blocks that pushdown, and this one
    yields exactly one row per input row. Filters on other columns are still pushed to the scan.
    """
    fields = struct(*(column.alias(f"_new_{name}") for name, column in columns.items()))
    generated_df = rows.select("*", inline(array(fields)))
    computed_cols = {name: col(f"_new_{name}") for name in columns}
    return generated_df.withColumns(computed_cols).drop(
        *(f"_new_{name}" for name in columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at
    most `n` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Null is treated as a regular key value."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch (a few thousand rows), without a shuffle or state.

    A batch `distinct` already deduplicates before the shuffle, but a streaming one does not, and
    would send every copy of a heavily duplicated row to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def select_existing_columns(rows: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that are missing from `rows`."""
    existing_cols = set(rows.columns)
    return rows.select(*(name for name in column_names if name in existing_cols))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
