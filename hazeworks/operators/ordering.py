"""Row numbers, ranks and exact quantiles computed without sorting a whole group in one task.

Rows are range-partitioned into slices: contiguous ranges of the sort order, of roughly equal size
regardless of key distribution. Each slice is processed independently and then offset by the totals
of the preceding slices. There are at most as many slices as shuffle partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
)

from hazeworks.operators.joins import join_null_safe
from hazeworks.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a slice id, `SLICE_COLUMN`, that is non-decreasing in `order_by`. Ties share a slice.

    The range bounds come from a sample, so the result is checkpointed to keep them fixed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    offset: int = 0,
    condition: Column | bool = True,
) -> NumberedRows:
    """Assign consecutive row numbers in `order_by` order, starting at `offset` + 1.

    Rows that do not satisfy `condition` are kept with a null row number and are not counted.
    """
    # The id increments only when evaluated, so rows that fail the condition leave no gaps.
    row_index = when(lit(condition), monotonically_increasing_id() % 2**_ROW_INDEX_BITS)
    sorted_df = df.orderBy(*order_by)
    sliced_df = checkpoint(
        sorted_df.withColumns(
            {SLICE_COLUMN: spark_partition_id(), output_col: row_index}
        )
    )
    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).agg(count(output_col)).collect())
    preceding_sizes = (
        slice_sizes.get(slice_id, 0) for slice_id in range(max(slice_sizes, default=0))
    )
    slice_starts_sql = ", ".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=offset + 1)
    )
    row_number = expr(f"array({slice_starts_sql})[{SLICE_COLUMN}]") + col(output_col)
    return NumberedRows(
        sliced_df.withColumn(output_col, row_number).drop(SLICE_COLUMN),
        sum(slice_sizes.values()),
    )


def _with_slice_totals(
    sliced_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's total weight in preceding slices (`_earlier`) and all slices (`_whole`)."""
    group_window = Window.partitionBy(*keys)
    totals_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            SLICE_COLUMN,
            (
                F.sum("_weight").over(group_window.orderBy(SLICE_COLUMN))
                - col("_weight")
            ).alias("_earlier"),
            F.sum("_weight").over(group_window).alias("_whole"),
        )
    )
    return join_null_safe(sliced_df, totals_df, [*keys, SLICE_COLUMN], "left")


def rank_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Rank rows within each key. Ties share a rank and leave a gap."""
    sliced_df = _with_slice_totals(
        assign_range_slices(df, [*keys, *order_by]), keys, lit(1)
    )
    rank_in_slice = rank().over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    return sliced_df.select(
        *df.columns, (col("_earlier") + rank_in_slice).alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return, per key, `row_count` and one column per quantile of the non-null `value_col`.

    Quantile p is at position p * (row_count - 1) of the sorted values, with linear interpolation.
    Spark's built-in `percentile` holds all of a group's distinct values in memory. Here they are
    counted and range-partitioned, and only the values at the required positions are selected.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    sliced_df = _with_slice_totals(
        assign_range_slices(value_counts_df, [*keys, value_col]), keys, col("_copies")
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(value_col)
    )
    cumulative_df = sliced_df.withColumn("_end", col("_earlier") + running_count)

    def get_value_at(position: Column) -> Column:
        in_range = position.between(col("_end") - col("_copies"), col("_end") - 1)
        return F.max(when(in_range, col(value_col)))

    def compute_quantile(probability: float) -> Column:
        position = probability * (col("_whole") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*keys).agg(
        F.max("_whole").alias("row_count"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
