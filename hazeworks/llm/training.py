"""Deterministic, size-limited sampling of training data, and linear model fitting."""

import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from hazeworks.llm import arrays
from hazeworks.sources.scratch import stage_to_parquet

SPARSE_ROW_TYPE = "struct<columns: array<int>, values: array<float>>"

# Maps margins to the total loss and its gradient with respect to the margins.
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if a row is in `fold`, using the CRC-32 of `doc_id` as a string. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def hash_to_uniform(key: str) -> Column:
    """Hash the `key` column to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(key), lit(2**52)) / 2**52


def sampling_rate(sample_size: int, total_rows: int) -> float:
    """Return a rate that oversamples slightly to yield `sample_size` rows with high probability."""
    return (sample_size + 6 * sample_size**0.5 + 20) / max(total_rows, 1)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows by hashing `key`, independent of partitioning."""
    sampled = df.filter(hash_to_uniform(key) < sampling_rate(limit, df.count()))
    return sampled.distinct().orderBy(hash_to_uniform(key), key).limit(limit)


def join_sample_texts(
    docs: DataFrame, sample: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Broadcast-join a bounded sample to `docs`, returning one `text` per `doc_id` and `label`."""
    joined = docs.select(*join_keys, "text").join(broadcast(sample), join_keys)
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `limit` documents labelled 0 or 1, not both."""
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
        .filter("label = other")
        .drop("other")
    )
    matched_labels = stage_to_parquet(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    return join_sample_texts(
        docs, bounded_sample(matched_labels, "doc_id", limit), ["doc_id"]
    )


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "SparseRows":
        columns, values = rows.combine_chunks().flatten()
        offsets = arrays.sizes_to_offsets(columns.value_lengths().to_numpy())
        return cls(columns.flatten().to_numpy(), values.flatten().to_numpy(), offsets)

    def to_arrow(self) -> pa.Array:
        offsets = self.offsets.astype(np.int32)
        fields = self.columns.astype(np.int32), self.values.astype(np.float32)
        lists = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.offsets)[rows]
        indices = arrays.concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.columns[indices], self.values[indices], arrays.sizes_to_offsets(sizes)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Score each row with a linear model. The last element of `weights` is the bias."""
        terms = weights.take(self.columns) * self.values
        return arrays.reduce_segments(np.add, terms, self.offsets) + weights[-1]


def logistic_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    return np.logaddexp(0, -margins).sum(), -arrays.sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack @ slack, -2 * slack


def fit_linear(
    features: SparseRows,
    is_positive: np.ndarray,
    num_features: int,
    loss_fn: LossFunction,
    cost: float,
) -> np.ndarray:
    """Fit weights and bias by minimising half their squared L2 norm plus `cost` times the loss."""
    signs = np.where(is_positive, 1.0, -1.0)
    sizes = np.diff(features.offsets)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grad = loss_fn(signs * features.margins(weights))
        margin_grad = cost * signs * margin_grad
        weight_grad = np.bincount(
            features.columns, margin_grad.repeat(sizes) * features.values, num_features
        )
        return weights @ weights / 2 + cost * loss, weights + np.append(
            weight_grad, margin_grad.sum()
        )

    return minimise(objective, np.zeros(num_features + 1))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 1000,
) -> np.ndarray:
    """Minimise a strongly convex function with L-BFGS. Warn if not converged after `max_steps`."""
    value, gradient = objective(point)
    history: deque = deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_lbfgs_direction(gradient, history)
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        improvement, point, (value, gradient) = (
            value - trial[0],
            point + direction,
            trial,
        )
        if improvement <= tolerance * value:
            return point
    warnings.warn(
        f"The fit had not settled after {max_steps} steps.",
        RuntimeWarning,
        stacklevel=2,
    )
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
