"""Pairwise comparison within groups of any size, without collecting groups or materializing pairs.

Each group is split into blocks of bounded weight, and each task receives tiles of one or two
blocks. Comparisons run inside the task, which returns at most a few values per member.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hazeworks.operators.joins import join_lookup
from hazeworks.sources.scratch import stage_to_parquet

TILE_KEYS = ("group", "first_block", "second_block")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each within-group pair with an `active` member is compared in one tile.

    `members` has the columns `group`, `member`, `active` and `weight` (the fraction of a block that
    the member occupies). The result is partitioned and sorted by `TILE_KEYS`. Within a tile, rows
    flagged `second` sort last and should be compared with the remaining rows. If a tile's two block
    ids are equal, its rows should be compared with each other. Inactive members are never paired
    with each other, so a group with few active members takes time linear in its size.
    """
    active, weight = col("active"), col("weight")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(active, weight).otherwise(0))).alias("active_blocks"),
        ceil(F.sum(when(~active, weight).otherwise(0))).alias("other_blocks"),
    )
    non_default_counts = stage_to_parquet(
        block_counts.filter("active_blocks != 1 OR other_blocks != 0"), "loads"
    )
    joined = join_lookup(members, non_default_counts, "group", ["member"], "left")

    active_blocks = coalesce("active_blocks", lit(1))
    inactive_blocks = coalesce("other_blocks", lit(0))
    member_hash = xxhash64("member")
    block = when(active, pmod(member_hash, active_blocks)).otherwise(
        active_blocks + pmod(member_hash, inactive_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(active, active_blocks + inactive_blocks).otherwise(active_blocks) - 1,
    )
    return (
        joined.filter(active_blocks > 0)
        .withColumn("partner", explode(paired_blocks))
        .select(
            *members.drop("active", "weight").columns,
            least(block, "partner").alias("first_block"),
            greatest(block, "partner").alias("second_block"),
            (block > col("partner")).alias("second"),
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "second", "member")
    )


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
    is_boundary = np.any(
        [column.to_numpy(zero_copy_only=False) for column in key_changes], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their offsets, from input sorted by non-null `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = _find_group_starts(rows, keys)
        pending = [rows[int(starts[-1]) :]]
        if len(starts) > 1:
            yield rows[: int(starts[-1])], starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])
