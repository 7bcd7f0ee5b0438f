"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009).
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeworks.llm.arrays import hash_segments, mix64

_KEYS_PER_BUCKET = 2
_TRIAL_BATCH_SIZE = 64


def _hash_keys(keys: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = keys.buffers()
    offsets = np.frombuffer(offsets, np.int32)[keys.offset :][: len(keys) + 1].astype(
        np.int64
    )
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return hash_segments(content, offsets - offsets[0])


class PerfectHash:
    """Maps each of n distinct keys to a unique slot from 0 to n - 1 in a single probe.

    Each bucket stores the displacement that hashes its keys to free slots. A single-key bucket
    instead stores the slot directly, as its bitwise complement (a negative number).
    """

    def __init__(self, keys: Sequence[bytes]):
        key_array = pa.array(keys, pa.binary())
        hashes = _hash_keys(key_array)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "The keys must be distinct, and there must be at least one."
            )
        self._size = len(keys)
        self._displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)

        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(self._displacements))
        bucket_hashes = np.split(hashes[np.argsort(buckets)], sizes.cumsum())
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self._displacements[bucket], slots = self._place(
                bucket_hashes[bucket], is_free
            )
            is_free[slots] = False
        self._displacements[sizes == 1] = ~np.flatnonzero(is_free)
        self._keys = key_array.take(np.argsort(self._probe(hashes)))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (mix64(hashes + displacements.view(np.uint64)) % self._size).astype(
            np.int64
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
        for start in count(step=_TRIAL_BATCH_SIZE):
            trials = self._displaced(
                hashes, np.arange(start, start + _TRIAL_BATCH_SIZE)[:, None]
            )
            for trial in np.flatnonzero(is_free[trials].all(axis=1)):
                if len(set(trials[trial].tolist())) == len(hashes):
                    return start + trial, trials[trial]

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def slots(self, keys: pa.BinaryArray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        slots = self._probe(_hash_keys(keys))
        is_known = pc.equal(self._keys.take(slots), keys).to_numpy(zero_copy_only=False)
        return np.where(is_known, slots, -1)
