"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hazeworks.session import is_single_process
from hazeworks.sources.files import SharedPath

_application_folders: WeakKeyDictionary = WeakKeyDictionary()
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only single-process sessions fall back to the temp dir."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_process(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def _get_application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    with _lock:
        if context not in _application_folders:
            folder = (
                SharedPath(spark, get_checkpoint_folder(spark))
                / f"hazeworks-{uuid.uuid4().hex}"
            )
            folder.make_temporary_folder()
            _application_folders[context] = str(folder)
        return _application_folders[context]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, valid until the application or `released` block exits."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so long-running jobs do not leak storage."""
    folder = new_scratch_path(spark, "block")
    token = _scoped_folder.set(folder)
    try:
        with SharedPath(spark, folder).made_for_a_block():
            yield
    finally:
        _scoped_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, preserving partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_application_folder(spark))
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in scratch storage and read it back.

    Prefer this to a checkpoint for wide or large results: downstream steps benefit from column
    pruning, and joins are planned with accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
