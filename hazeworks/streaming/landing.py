"""Read a landing folder as a stream, and replay historical data through one."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, percentile_approx, size, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from hazeworks.functions.times import parse_instant
from hazeworks.schemas import MEASUREMENTS_RAW, Table
from hazeworks.session import using_settings
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_parquet
from hazeworks.sources.tasks import bounded_tasks
from hazeworks.sources.warehouse import Period
from hazeworks.streaming.output import await_all

# Parquet bytes per core in one micro-batch.
BATCH_BYTES_PER_CORE = 128 * 2**20

# Above this many replay batches, a shuffle is cheaper than one small file per task and batch.
_MAX_FILES_PER_TASK = 4

# Concurrent writers let a task keep all its output files open and skip sorting by `delivery`.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_FILES_PER_TASK + 1)
}


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def choose_partition_period(spark: SparkSession, path: str) -> Period:
    """Choose the output partition granularity based on the size of the backlog at `path`.

    Daily partitions keep successive batches from rewriting each other's output. A backlog that
    fits in one batch has no such rewrites, so it uses monthly partitions to avoid small files.
    """
    return (
        "month" if SharedPath(spark, path).size() <= _max_batch_bytes(spark) else "day"
    )


def read_stream(
    spark: SparkSession, path: str, table: Table, bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first, using the declared schema.

    If `bounded`, micro-batch size is capped in proportion to the cluster's parallelism.
    """
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if bounded:
        reader = reader.option("maxBytesPerTrigger", _max_batch_bytes(spark))
    # Use a glob pattern so that the path can be either a single file or a folder.
    folder, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}{slash}{{{name}}}")


def compute_replay_boundaries(
    spark: SparkSession, path: str, deliveries: int | None = None
) -> list[int]:
    """Return inclusive `landed_at` upper bounds, in epoch seconds, for evenly sized replay batches.

    `deliveries` is the batch count: by default enough to fit each in one micro-batch, minimum two.
    """
    if deliveries is None:
        deliveries = 1 + max(
            1, math.floor(SharedPath(spark, path).size() / _max_batch_bytes(spark))
        )
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    readings = read_parquet(spark, path, MEASUREMENTS_RAW)
    return (
        readings.agg(percentile_approx(unix_seconds("landed_at"), quantiles)).first()[0]
        or []
    )


def replay_readings(
    spark: SparkSession,
    path: str,
    start_job: Callable[[DataFrame], Iterable[StreamingQuery]],
    deliveries: Sequence[int] | int | None = None,
) -> None:
    """Replay unordered stored readings to backfill a job that requires arrival order.

    Rows are split into batches by consecutive `landed_at` ranges, using event time where it is
    null. `deliveries` is the batch count or the boundaries from `compute_replay_boundaries`.
    Batches land one at a time, and the job restarts from its checkpoint after each, as it would
    under a scheduler.
    """
    boundaries = (
        deliveries
        if isinstance(deliveries, Sequence)
        else compute_replay_boundaries(spark, path, deliveries)
    )
    readings = read_parquet(spark, path, MEASUREMENTS_RAW)
    arrival_time = unix_seconds(coalesce("landed_at", parse_instant("datetime_utc")))
    earlier_boundaries = F.filter(
        lit(list(boundaries)).cast("array<bigint>"),
        lambda boundary: boundary < arrival_time,
    )

    staging_path = SharedPath(spark, new_scratch_path(spark, "deliveries"))
    batched_df = readings.withColumn("delivery", size(earlier_boundaries))
    if len(boundaries) > _MAX_FILES_PER_TASK:
        batched_df = batched_df.hint("rebalance", "delivery")
    with bounded_tasks(readings), using_settings(spark, _UNSORTED_WRITE_SETTINGS):
        batched_df.write.partitionBy("delivery").parquet(str(staging_path))

    landing_path = SharedPath(spark, new_scratch_path(spark, "landing"))
    landing_path.make_folder()
    with bounded_tasks(readings):
        for batch_index in range(len(boundaries) + 1):
            if (batch_path := staging_path / f"delivery={batch_index}").exists():
                batch_path.rename(landing_path / str(batch_index))
                await_all(
                    start_job(
                        read_stream(
                            spark, str(landing_path), MEASUREMENTS_RAW, bounded=False
                        )
                    )
                )
