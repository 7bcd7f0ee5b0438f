"""Gaps-and-islands operators that collapse consecutive equal rows into runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, when


def _assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a `_run` id that increments at each row that does not continue the previous run."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn("_starts", when(continues_run, 0).otherwise(1))
    return flagged_df.withColumn("_run", F.sum("_starts").over(running_window))


def find_equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    min_rows: int = 1,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with equal `value_col` (null-safe).

    Returns the keys, `value_col`, `run_start` and `run_end` (the first and last `order_col`, which
    must be unique within a key) and `run_rows`, for runs of at least `min_rows` rows.

    `bucket` must be non-decreasing in `order_col`. Runs are found within each bucket, and only a
    bucket's first and last runs are candidates for merging across buckets. There can be nearly as
    many runs as rows, so runs are derived from their first and last rows instead of aggregated.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_col)

    def differs_from(neighbour: Column) -> Column:
        return ~neighbour.over(bucket_window).eqNullSafe(col(value_col))

    def get_run_start_value(name: str) -> Column:
        return when(col("_first"), col(name)).otherwise(lag(name).over(bucket_window))

    row_number = F.row_number().over(bucket_window)
    is_bucket_end = lead(order_col).over(bucket_window).isNull()
    boundary_cols = {
        "_place": row_number.cast("bigint"),
        "_closes": is_bucket_end,
        "_first": (row_number == 1) | differs_from(lag(value_col)),
        "_last": is_bucket_end | differs_from(lead(value_col)),
    }
    run_cols = {
        "run_start": get_run_start_value(order_col),
        "run_end": col(order_col),
        "run_rows": col("_place") - get_run_start_value("_place") + 1,
    }
    at_bucket_boundary = col("_opens") | col("_closes")
    has_min_rows = col("run_rows") >= min_rows
    partial_runs_df = (
        df.withColumn("_bucket", bucket)
        .withColumns(boundary_cols)
        .filter("_first OR _last")
        .withColumns(run_cols)
        .withColumn("_opens", col("run_rows") == col("_place"))
        .filter(col("_last") & (at_bucket_boundary | has_min_rows))
        .withColumn("_inside", when(~at_bucket_boundary, col("_bucket")))
    )

    merge_window = Window.partitionBy(*keys, "_inside").orderBy("run_start")
    continues_run = col("_opens") & lag(value_col).over(merge_window).eqNullSafe(
        col(value_col)
    )
    spans_buckets = (col("_starts") == 0) | (lead("_starts").over(merge_window) == 0)
    return (
        _assign_run_ids(partial_runs_df, merge_window, continues_run)
        .withColumn("_joined", spans_buckets)
        .filter(col("_joined") | has_min_rows)
        .groupBy(*keys, "_inside", "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
        .filter(has_min_rows)
        .drop("_inside", "_run")
    )


def merge_latched_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive intervals while their latched state is unchanged.

    An interval has a `start`, a count of `points`, their `peak`, and a `signal` that sets the state
    (true), resets it (false) or carries it forward (null). A single point is also an interval. The
    output has the same schema, so a long series can be merged in chunks first and then globally.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    signal = col("signal")
    continues_run = signal.isNull() | (
        signal == last(signal, ignorenulls=True).over(preceding_window)
    )
    return (
        _assign_run_ids(intervals_df, window, continues_run)
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max(signal).alias("signal"),
            F.sum("points").alias("points"),
            F.max("peak").alias("peak"),
        )
        .drop("_run")
    )
