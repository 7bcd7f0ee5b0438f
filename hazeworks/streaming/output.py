"""Output sinks and checkpoint management for streaming jobs."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeworks.schemas import Table
from hazeworks.session import using_settings
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import released, stage_to_parquet
from hazeworks.sources.tables import read_table, table_path
from hazeworks.sources.warehouse import Transaction, Period, Warehouse

_AQE_SETTING = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Marker file written to the checkpoint directory when a query has dropped rows.
_DATA_LOSS_MARKER = "lost-rows"

# Defaults that the session config can override. RocksDB keeps state on disk instead of the heap.
# No output here waits for the watermark to advance, so no-data micro-batches are disabled.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class LandingOrderError(RuntimeError):
    """Raised when a job receives rows out of landing order. Replay its input into a new output."""


class StreamOutput:
    """Manages one streaming job's output tables and checkpoints in shared storage.

    With an `interval` such as '1 minute', queries keep running on a processing-time trigger.
    Without one they process the available data and stop. Each micro-batch rewrites the partitions
    it touches, so use a daily `period` for a live feed and a monthly one for a backfill.

    `state_partitions` cannot change after the first start, so size it for the expected load. It
    defaults to the session's shuffle partition count if set, otherwise one partition per core.

    In a replay, the possible micro-batch boundaries are known in advance. Passing them as `cuts`
    (landing times in epoch seconds) greatly reduces the job's state. They must also stay the same
    across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        period: Period = "day",
        state_partitions: int | None = None,
        cuts: Sequence[int] = (),
    ):
        self.spark = spark
        self.cuts = cuts
        self.warehouse = Warehouse(spark, root, period)
        self._state_partitions = state_partitions
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def append(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a table using Spark's file sink, with exactly-once semantics."""
        path = table_path(self.warehouse.root, table)
        writer = (
            table.conform(stream_df).writeStream.format("parquet").option("path", path)
        )
        return self._start(writer, table.name)

    def upsert(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into a table."""

        def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
            txn.upsert(table, stage_to_parquet(updates_df, "changes"))

        return self.commit_each_batch(table, stream_df, upsert_batch, "update")

    def commit_each_batch(
        self,
        table: Table,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run `process_batch` in one transaction per micro-batch to update `table` and any others.

        The batch ID is committed with the changes, making writes idempotent: a batch that Spark
        redelivers after a failure is skipped. Data staged by `process_batch` is cleaned up after
        each batch.
        """
        last_batch_key = f"{table.name}.last_batch"
        # Spark disables AQE in streaming queries. Restore it for the jobs in `process_batch`.
        aqe_conf = {_AQE_SETTING: self.spark.conf.get(_AQE_SETTING)}

        def commit(batch_df: DataFrame, batch_id: int) -> None:
            with using_settings(
                batch_df.sparkSession, aqe_conf
            ), self.warehouse.change() as txn:
                if batch_id > txn.notes.get(last_batch_key, -1):
                    txn.create(table)
                    with released(self.spark):
                        process_batch(txn, batch_df)
                    txn.notes[last_batch_key] = batch_id
                else:
                    # A skipped batch must still be evaluated so that Spark commits its state.
                    batch_df.write.format("noop").mode("append").save()

        return self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(commit), table.name
        )

    def read(self, table: Table) -> DataFrame:
        """Read an output table, returning an empty DataFrame before the first batch is written."""
        root = self.warehouse.root
        file_sink_path = SharedPath(self.spark, table_path(root, table))
        if self.warehouse.snapshot().has(table) or file_sink_path.exists():
            return read_table(self.spark, root, table)
        return table.empty(self.spark)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        default_parallelism = str(self.spark.sparkContext.defaultParallelism)
        defaults = {
            **_STREAM_DEFAULTS,
            _SHUFFLE_PARTITIONS_SETTING: default_parallelism,
        }
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        if self._state_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(self._state_partitions)
        checkpoint = f"{self.warehouse.root}/_checkpoints/{name}"
        if (
            data_loss_marker := SharedPath(self.spark, checkpoint) / _DATA_LOSS_MARKER
        ).exists():
            raise LandingOrderError(data_loss_marker.read_text())
        with using_settings(self.spark, settings):
            configured_writer = writer.queryName(checkpoint).trigger(**self._trigger)
            return configured_writer.start(checkpointLocation=checkpoint)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not _has_terminated(query)]
    finally:
        for query in running:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    terminated = query.awaitTermination(1)
    # Only on-time rows reach a watermark here, so any that Spark drops are silent data loss.
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if dropped_count := sum(op.numRowsDroppedByWatermark for op in operators):
        # The batch is already committed. The marker stops a restart from resuming without the rows.
        message = f"{dropped_count} on-time rows arrived behind the watermark"
        (SharedPath(SparkSession.active(), query.name) / _DATA_LOSS_MARKER).write_text(
            message
        )
        raise LandingOrderError(message)
    return terminated
