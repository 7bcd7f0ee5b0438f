"""Tune partitioning so that task size stays bounded as the input grows.

Spark sizes tasks by compressed bytes. A reading takes about ten bytes in Parquet and twenty times
as many in a sort or a hash table, so a default 128 MB split would need gigabytes of memory.
"""

import math
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazeworks.session import using_settings
from hazeworks.sources.scratch import stage_to_parquet

# Target Parquet bytes per task. A single larger row group can exceed this.
TASK_BYTES = 4 * 2**20

# Beyond this many tasks in a stage, tracking their shuffle blocks costs more than a spill.
_MAX_TASKS = 20_000

_active_scope_counts: Counter[SparkSession] = Counter()
_changed_settings: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)
_lock = threading.Lock()


def _parquet_bytes(*tables: DataFrame) -> int:
    """Sum the Parquet source sizes. Text is less compact, so Spark's own limits suffice for it."""
    plan_leaves = (
        table._jdf.queryExecution().analyzed().collectLeaves() for table in tables
    )
    sources = (leaves.apply(i) for leaves in plan_leaves for i in range(leaves.size()))
    parquet_sources = (
        source for source in sources if source.simpleString(1).endswith(" parquet")
    )
    return sum(int(str(source.stats().sizeInBytes())) for source in parquet_sources)


def _exceeds_size_threshold(*tables: DataFrame) -> bool:
    return _parquet_bytes(*tables) > 2 * TASK_BYTES


def estimate_shuffle_partitions(*tables: DataFrame) -> int:
    """Estimate the shuffle partition count for `tables`, with the session setting as a minimum."""
    session_partitions = (
        tables[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .numShufflePartitions()
    )
    return max(
        session_partitions,
        min(math.ceil(_parquet_bytes(*tables) / TASK_BYTES), _MAX_TASKS),
    )


def _build_task_settings(*tables: DataFrame) -> dict[str, str]:
    if not _exceeds_size_threshold(*tables):
        return {}
    spark = tables[0].sparkSession
    bytes_per_task = max(TASK_BYTES, _parquet_bytes(*tables) // _MAX_TASKS)
    limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": bytes_per_task // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * bytes_per_task,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in limits.items()
    }
    settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
        estimate_shuffle_partitions(*tables)
    )
    return {key: str(value) for key, value in settings.items()}


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark to process `tables` with more tasks instead of larger ones.

    Applies to actions run inside the context on the first table's session. Existing settings
    that yield smaller tasks take precedence. Contexts may overlap across threads; the original
    settings are restored when the last one exits.
    """
    spark = tables[0].sparkSession
    with _lock:
        _changed_settings[spark].enter_context(
            using_settings(spark, _build_task_settings(*tables))
        )
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _changed_settings.pop(spark).close()


def run_in_bounded_tasks(
    step: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Apply `step` to `tables`. For large inputs, eagerly stage the result in `bounded_tasks`."""
    if not _exceeds_size_threshold(*tables):
        return step(*tables)
    with bounded_tasks(*tables):
        return stage_to_parquet(step(*tables), "result")
