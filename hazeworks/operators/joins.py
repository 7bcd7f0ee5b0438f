"""Skew-aware, null-safe, as-of and substring joins.

A side is broadcast only if its size is bounded or has been checked. For larger inputs,
`join_dimension` salts hot keys itself, and the other joins rely on adaptive query execution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    floor,
    last,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    unix_seconds,
    when,
    xxhash64,
)

MAX_LOOKUP_BYTES = 4 * 2**20

# Salts hash to arbitrary partitions, so split a hot key into chunks below the mean partition size.
_SALTS_PER_SHARE = 8

# Time bucket width as a multiple N of the as-of tolerance. One in N source rows is shuffled twice.
_TOLERANCES_PER_BUCKET = 6

# Length of the term prefix used as the join key in substring joins.
_ANCHOR_LENGTH = 3


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table, or a subset of one, is small enough to broadcast."""
    return _estimate_size_bytes(df) <= MAX_LOOKUP_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it is small, even when automatic broadcast joins are disabled.

    Such a table has few keys, and shuffling the other side by them would leave most tasks idle.
    """
    return broadcast(df) if is_broadcastable(df) else df


def join_dimension(
    rows: DataFrame,
    dimension_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a large table to a dimension whose size scales with it.

    Uses a regular join if the dimension is within the session's broadcast threshold, and
    `join_salted` otherwise.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if _estimate_size_bytes(dimension_df) <= sql_conf.autoBroadcastJoinThreshold():
        return rows.join(dimension_df, key, how)
    hot_keys_df = find_hot_keys(rows if counted is None else counted, key)
    return join_salted(rows, dimension_df, key, salt_by, how, hot_keys_df)


def find_hot_keys(
    rows: DataFrame, key: str, weight_col: str | None = None
) -> DataFrame:
    """Return keys with more rows than the average shuffle partition, and their `_salts` counts.

    There are fewer such keys than shuffle partitions. Rows are weighted by `weight_col`, if given.
    """
    num_partitions = (
        rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    key_counts_df = rows.groupBy(key).agg(F.sum(weight_col or lit(1)).alias("count"))
    partitions_needed = ceil(
        col("count") / key_counts_df.agg(F.sum("count")).scalar() * num_partitions
    )
    salt_counts_df = key_counts_df.select(
        key, (partitions_needed * _SALTS_PER_SHARE).alias("_salts")
    )
    return salt_counts_df.filter(col("_salts") > _SALTS_PER_SHARE)


def join_salted(
    rows: DataFrame,
    dimension_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys of `rows` with a hash of `salt_by`.

    Only the hot keys' rows in `dimension_df` are replicated. Pass `hot` to reuse a result of
    `find_hot_keys`.
    """
    hot = broadcast(find_hot_keys(rows, key) if hot is None else hot)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot, [key], "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(rows, pmod(xxhash64(*salt_by), num_salts))
    replicated_df = add_salt(dimension_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a stored table of any size, broadcasting it if small or else using `join_dimension`."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return join_dimension(rows, lookup_df, key, salt_by, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, treating nulls as equal like `groupBy`. Supports inner and left joins."""
    keyed_df = right.withColumn("_key", struct(*keys)).drop(*keys)
    return left.join(keyed_df, struct(*keys) == col("_key"), how).drop("_key")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], member: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window's shuffle of a whole group to one task.

    `member` is a column that distinguishes rows within a group and is used to salt hot groups.
    """
    keyed_df = rows.withColumn("_group", struct(*keys))
    aggregated_df = keyed_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_dimension(keyed_df, aggregated_df, "_group", [member], "left").drop(
        "_group"
    )


def with_latest_value(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    tolerance_seconds: int,
    name: str,
) -> DataFrame:
    """Perform an as-of self-join in a single pass.

    Rows with a non-null `value` are sources; only the other rows are returned. Column `name` holds
    the latest source value for the row's key, at the same time or up to `tolerance_seconds`
    earlier. Timestamp ties resolve to the largest value. Rows are matched within time buckets,
    and sources near the end of a bucket are replicated into the next.
    """
    bucket_seconds = max(tolerance_seconds, 1) * _TOLERANCES_PER_BUCKET
    epoch_seconds = unix_seconds(time_col)
    valid_until = when(value.isNull(), epoch_seconds).otherwise(
        epoch_seconds + tolerance_seconds
    )
    buckets = sequence(
        floor(epoch_seconds / bucket_seconds), floor(valid_until / bucket_seconds)
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_col, value.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_value = last(value, ignorenulls=True).over(running_window)
    latest_seconds = F.max(when(value.isNotNull(), epoch_seconds)).over(running_window)
    return (
        rows.withColumn("_bucket", explode(buckets))
        .withColumn(
            name,
            when(epoch_seconds - latest_seconds <= tolerance_seconds, latest_value),
        )
        .filter(value.isNull())
        .drop("_bucket")
    )


def join_on_substring(
    texts_df: DataFrame, text: str, terms_df: DataFrame, term: str
) -> DataFrame:
    """Return one row per text and term pair where the text contains the term.

    The text's character n-grams are matched against the term prefixes. This makes it an equi-join,
    whose cost scales with the number of candidate matches instead of the full cross product.
    """
    prefixed_terms_df = terms_df.withColumn(
        "_anchor", substring(term, 1, _ANCHOR_LENGTH)
    )
    prefix_lengths = prefixed_terms_df.agg(collect_set(F.length("_anchor"))).first()[
        0
    ] or [_ANCHOR_LENGTH]

    def extract_ngrams(length: int) -> Column:
        return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{length}}})).?"), 1)

    ngrams = array_distinct(concat(*map(extract_ngrams, prefix_lengths)))
    return (
        texts_df.withColumn("_anchor", explode(ngrams))
        .join(prefixed_terms_df, "_anchor")
        .filter(contains(text, col(term)))
        .drop("_anchor")
    )
