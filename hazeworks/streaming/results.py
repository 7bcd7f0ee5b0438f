"""Transform on-time readings and write the results with minimal streaming state.

A backfill micro-batch may span months, but a reading can only be duplicated or joined within two
days. When the cutoffs between batches are known, a result far from every cutoff depends on a single
batch and is computed within it. Only results near a cutoff go through the state store, which costs
several lookups and writes per row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from hazeworks.operators.rows import union_all
from hazeworks.plans.sensors.health import MAX_DELAY
from hazeworks.schemas import Table
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tasks import bounded_tasks
from hazeworks.sources.warehouse import Transaction
from hazeworks.streaming.output import StreamOutput

_READING_COLUMNS = ("sensor_id", "parameter", "units", "datetime_utc", "value")


def _is_near_cutoff(
    cutoffs: Sequence[int], timestamp: Column, before: Column | int, after: Column | int
) -> Column:
    """Check whether a timestamp is within `before` seconds before or `after` seconds after a cutoff."""
    epoch_seconds = unix_seconds(timestamp)
    return greatest(
        lit(False),
        *((epoch_seconds - cutoff).between(-before, after) for cutoff in cutoffs)
    )


def store_results(
    output: StreamOutput,
    table: Table,
    readings_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    time_col: str,
    max_offset: Column | int = 0,
) -> StreamingQuery:
    """Transform on-time readings, then upsert the results if the table has a key, else append them.

    `transform` must support both streaming and batch DataFrames. Each output row may depend only
    on readings whose event time is within `max_offset` seconds of the row's `time_col`.
    """
    if not output.cuts:
        return (output.upsert if table.key else output.append)(
            table, transform(readings_df)
        )

    spans_cutoff = _is_near_cutoff(
        output.cuts, col(time_col), MAX_DELAY + max_offset, max_offset
    )
    landed_at = coalesce("landed_at", "datetime_utc")
    margin = MAX_DELAY + 2 * max_offset
    cross_batch_df = transform(
        readings_df.filter(_is_near_cutoff(output.cuts, landed_at, margin, margin))
    ).filter(spans_cutoff)
    result_struct_df = table.conform(cross_batch_df).select(struct("*").alias("result"))

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = stage_to_parquet(batch_df, "batch")
        in_batch_df = transform(
            batch_df.filter("result IS NULL").drop("result")
        ).filter(~spans_cutoff)
        stateful_results_df = batch_df.filter("result IS NOT NULL").select("result.*")
        results_df = table.conform(in_batch_df).unionByName(stateful_results_df)
        with bounded_tasks(batch_df):
            if table.key:
                txn.upsert(table, stage_to_parquet(results_df, "changes"))
            else:
                txn.append(table, results_df)

    stream_df = union_all([readings_df.select(*_READING_COLUMNS), result_struct_df])
    return output.commit_each_batch(
        table, stream_df, write_batch, "update" if table.key else "append"
    )
