"""Non-negative matrix factorisation (NMF) of a tall, narrow table with missing values.

Each row is approximated by a non-negative combination of a few profiles, using alternating least
squares. In each iteration, tasks solve for their own rows' weights and return only the partial sums
needed to update the profiles, so neither rows nor weights are shuffled or stored.
"""

import sys
import warnings
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ridge penalty: selects the minimum-norm weights when a row has too few values to determine them.
_RIDGE = 1e-7


def solve_nnls(gram_matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems, given as normal equations.

    With few unknowns, enumerating every active set is both exact and fast.
    """
    num_variables = rhs.shape[1]
    best_solution = np.zeros_like(rhs)
    best_gain = np.zeros(len(rhs))
    for free_flags in product((0.0, 1.0), repeat=num_variables):
        free_mask = np.array(free_flags)
        if free_mask.any():
            lhs = gram_matrices * np.outer(free_mask, free_mask) + np.diag(
                1 - free_mask + _RIDGE
            )
            solution = np.linalg.solve(lhs, (rhs * free_mask)[..., None])[..., 0]
            gain = (solution * rhs).sum(axis=1)
            is_better = (solution >= 0).all(axis=1) & (gain > best_gain)
            best_solution[is_better], best_gain[is_better] = (
                solution[is_better],
                gain[is_better],
            )
    return best_solution


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return (vectors[:, :, None] * vectors[:, None, :]).reshape(
        -1, vectors.shape[1] ** 2
    )


def _solve_batch(
    batch: pa.RecordBatch, columns: Sequence[str], profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's zero-filled values, its observed-value mask and each row's weights."""
    values = np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    )
    observed_mask = 1.0 - np.isnan(values)
    values = np.nan_to_num(values)
    rank = len(profiles)
    gram_matrices = (observed_mask @ _outer_products(profiles.T)).reshape(
        -1, rank, rank
    )
    return values, observed_mask, solve_nnls(gram_matrices, values @ profiles.T)


def _update_profiles(
    df: DataFrame, columns: Sequence[str], profiles: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one iteration and return the updated profiles and the input profiles' squared error."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, observed_mask, weights = _solve_batch(batch, columns, profiles)
            error = np.sum(observed_mask * (values - weights @ profiles) ** 2)
            stats = (
                error,
                values.T @ weights,
                observed_mask.T @ _outer_products(weights),
            )
            sums = np.concatenate([np.ravel(stat) for stat in stats])
            yield pa.record_batch({"slot": np.arange(len(sums)), "part": sums})

    rank, num_columns = profiles.shape
    sums = np.zeros(1 + num_columns * rank * (1 + rank))
    partial_sums_df = df.select(*columns).mapInArrow(
        compute_partial_sums, "slot bigint, part double"
    )
    for index, total in partial_sums_df.groupBy("slot").agg(F.sum("part")).collect():
        sums[index] = total

    error, rhs, gram_matrices = np.split(sums, [1, 1 + num_columns * rank])
    solution = solve_nnls(
        gram_matrices.reshape(num_columns, rank, rank), rhs.reshape(num_columns, rank)
    )
    # Leave a profile unchanged if no row uses it.
    new_profiles = np.where(solution.any(axis=0)[:, None], solution.T, profiles)
    return new_profiles / new_profiles.sum(axis=1, keepdims=True), float(error[0])


def fit_profiles(
    df: DataFrame,
    columns: Sequence[str],
    initial_profiles: np.ndarray,
    tolerance: float = 1e-3,
    max_passes: int = 50,
) -> np.ndarray:
    """Refine `initial_profiles` until they converge.

    Stops when the relative error improvement or the largest profile change is within `tolerance`.
    Each profile has one entry per column and sums to 1. `df` should be checkpointed. If
    `max_passes` is reached first, the latest profiles are returned with a warning.
    """
    profiles, prev_error = initial_profiles, np.inf
    for _ in range(max_passes):
        new_profiles, error = _update_profiles(df, columns, profiles)
        if (
            prev_error - error <= tolerance * error
            or abs(new_profiles - profiles).max() < tolerance
        ):
            return new_profiles
        profiles, prev_error = new_profiles, error
    warnings.warn(
        f"The profiles had not settled after {max_passes} passes.", stacklevel=2
    )
    return profiles


def with_weights(
    df: DataFrame,
    columns: Sequence[str],
    profiles: np.ndarray,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add one weight column per profile, named by `output_cols`."""

    def append_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _solve_batch(batch, columns, profiles)[2]
            arrays = [*batch.columns, *map(pa.array, weights.T)]
            yield pa.record_batch(arrays, names=[*batch.schema.names, *output_cols])

    placeholders = {name: lit(None).cast("double") for name in output_cols}
    return df.mapInArrow(append_weights, df.withColumns(placeholders).schema)
