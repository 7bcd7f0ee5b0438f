"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance computation.

Uses the embedding from Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding
and Computing Edit Distance in the Low Distance Regime" (2016). At each step, a random walk emits
the symbol at its pointer and advances if a random bit for that step and symbol is set. Two walks
misaligned by an edit drift until they realign and then stay aligned, so a small edit distance maps
to a small Hamming distance. Sampling output positions then gives an LSH for Hamming distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazeworks.llm.arrays import mix64, random_uint64

# Sentinel for positions past the end of a sequence.
PADDING = 0

_NUM_SAMPLED_POSITIONS = 3
_CALIBRATION_TRIALS = 2_000
_TABLE_BATCH_SIZE = 8
_MAX_TABLES = 2_048


@dataclass(frozen=True)
class RandomWalkHashes:
    """LSH functions for sequences of `size` symbols. Each table has its own walk and sample."""

    size: int
    tables: range

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return a key per sequence (row) and table (column). Symbols are 64-bit hashes."""
        num_sequences = len(sequences)
        num_steps = 2 * self.size
        seeds = random_uint64(self.tables.stop, self.size)[self.tables.start :]
        # Walks end after `num_steps` steps on average, so late samples would often be padding.
        draws = mix64(
            seeds + np.arange(1, _NUM_SAMPLED_POSITIONS + 1, dtype=np.uint64)[:, None]
        )
        sampled_steps = (draws % max(num_steps * 3 // 4, 1)).astype(np.int64)
        multipliers = mix64(seeds - np.arange(num_steps, dtype=np.uint64)[:, None]) | 1

        padded = np.pad(sequences, ((0, 0), (0, num_steps)), constant_values=PADDING)
        pointers = np.repeat(
            np.arange(num_sequences) * padded.shape[1], len(seeds)
        ).reshape(num_sequences, -1)
        keys = np.tile(seeds, (num_sequences, 1))
        for step in range(sampled_steps.max() + 1):
            step_hashes = padded.take(pointers) * multipliers[step]
            active_tables = np.flatnonzero((sampled_steps == step).any(axis=0))
            keys[:, active_tables] += step_hashes[:, active_tables]
            pointers += (step_hashes >> 63).view(np.int64)
        return keys


def _apply_random_edits(
    sequences: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, truncating or padding to length."""
    num_sequences, size = sequences.shape
    positions = np.arange(size)
    for _ in range(edits):
        new_symbols = rng.integers(1, 2**64, (num_sequences, 1), np.uint64)
        edit_pos = rng.integers(size, size=(num_sequences, 1))
        shift = rng.integers(-1, 2, (num_sequences, 1))
        source_idx = np.where(
            (positions == edit_pos) & (shift <= 0),
            size,
            positions + shift * (positions >= edit_pos),
        )
        sequences = np.take_along_axis(
            np.hstack([sequences, new_symbols]), source_idx, axis=1
        )
    return sequences


def calibrate_hashes(size: int, edits: int, recall: float) -> RandomWalkHashes:
    """Choose enough tables for sequences `edits` edits apart to collide with probability `recall`.

    The known bounds on the embedding's distortion are loose, so recall is measured on random edits.
    """
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(1, 2**64, (_CALIBRATION_TRIALS, size), np.uint64)
    edited = _apply_random_edits(originals, edits, rng)
    for start in range(0, _MAX_TABLES, _TABLE_BATCH_SIZE):
        batch_hashes = RandomWalkHashes(size, range(start, start + _TABLE_BATCH_SIZE))
        missed = (batch_hashes.keys(originals) != batch_hashes.keys(edited)).all(axis=1)
        originals = originals[missed]
        edited = edited[missed]
        if len(originals) <= (1 - recall) * _CALIBRATION_TRIALS / 2:
            return RandomWalkHashes(size, range(batch_hashes.tables.stop))
    raise ValueError(
        f"A recall of {recall} is out of reach for {edits} edits in {size} words."
    )


def fewest_edits(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses the bit-vector algorithm of Myers (1999): each column of the distance matrix is stored as
    bitmasks of its positive and negative vertical deltas (`vp`, `vn`). `hp` and `hn` hold the
    horizontal deltas, and `d0` marks the rows whose diagonal delta is zero.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = (1 << len(pattern)) >> 1
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance
