"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets.

Segment `i` of a ragged array is `values[offsets[i]:offsets[i + 1]]`, and may be empty.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + mix64(np.array([seed]))
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `ufunc`. Empty segments reduce to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def hash_segments(values: np.ndarray, offsets: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each segment's values."""
    hash_inputs = concat_ranges(1 + (seed << 40), np.diff(offsets)).view(np.uint64)
    hash_inputs *= GOLDEN_GAMMA
    hash_inputs += values.astype(np.uint64, copy=False)
    return reduce_segments(np.add, mix64(hash_inputs), offsets)


def count_by_segment(
    values: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values per segment, their counts, and the segment offsets into both.

    Values must be below 2**40. `segment_ids` gives the segment of each value.
    """
    keys = np.sort(segment_ids << 40 | values.astype(np.int64, copy=False))
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts]
    offsets = np.searchsorted(distinct_keys, np.arange(n_segments + 1) << 40)
    return distinct_keys & (2**40 - 1), np.diff(run_starts, append=len(keys)), offsets


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
