"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. Sketch each text in one pass: a fingerprint of its shingle set, LSH band keys, and the packed low
   bits of its MinHash values. Documents with identical sets collapse to one representative.
2. Treat documents that share a band as candidates. Estimate their similarity from the packed
   signatures alone, and transitively group the pairs that may reach the threshold.
3. Verify the remaining candidates in each group against their full shingle sets. Text is shuffled
   only in this step, and only for documents in a candidate group.

Bucket sizes are not capped, and pairs are materialized only inside tasks. With the default
settings, the false negative rate is about 1 in 100,000 for a pair exactly at the threshold, and
far lower for more similar pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, octet_length

from hazeworks.llm import arrays
from hazeworks.llm.classes import (
    find_connected_components,
    find_linked_components,
    with_component,
)
from hazeworks.llm.rows import deduplicate_by_id, exclude_ids
from hazeworks.llm.texts import Characters, iter_text_chunks
from hazeworks.operators.joins import join_lookup
from hazeworks.sources.scratch import stage_to_parquet

_SKETCH_SCHEMA = (
    "member bigint, n_shingles bigint, fingerprint binary, "
    "bands array<bigint>, signature array<bigint>"
)

# Number of standard errors by which a candidate's estimate may fall below the threshold.
_SAFETY_MARGIN = 5

_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketching scheme for near-duplicate detection.

    A signature keeps the low `bits` (1, 2, 4 or 8) bits of each of `minima` MinHash values. LSH
    bands use the first `bands * band_size` values in full. A block has about `block_rows`
    documents.
    """

    shingle_words: int = 5
    min_percent: int = 75
    minima: int = 256
    bits: int = 2
    bands: int = 32
    band_size: int = 4
    block_rows: int = 512
    seed: int = 1

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "The signature must fill whole 64-bit words with 1, 2, 4 or 8 bits."
            )
        if self.bands * self.band_size > self.minima:
            raise ValueError("The bands need more minima than there are.")

    def shingle_sets(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        codes, text_offsets = Characters.of(texts)
        lowered = Characters(
            codes + 32 * ((codes >= ord("A")) & (codes <= ord("Z"))), text_offsets
        )
        words = lowered.words((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))

        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        ends = words.offsets[1:].repeat(counts)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            word_hashes = words.hashes.take(starts + i, mode="clip") * (
                starts + i < ends
            )
            shingles = arrays.mix64(shingles + word_hashes)

        offsets = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = arrays.run_start_mask(shingles) | arrays.run_start_mask(ends)
        return shingles[distinct], arrays.sizes_to_offsets(distinct)[offsets]

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and packed signatures, one row per shingle set."""
        n_sets = len(offsets) - 1
        non_empty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][non_empty]
        salts = arrays.random_uint64(self.minima, self.seed)
        multipliers = salts.astype(np.uint32) | 1
        raw_minima = np.zeros((n_sets, self.minima), np.uint32)
        per_permutation = [np.minimum.reduceat(values * m, starts) for m in multipliers]
        raw_minima[non_empty] = np.transpose(per_permutation)
        # Mixing makes the low bits of different MinHash values independent of each other.
        minima = arrays.mix64(raw_minima + salts)

        banded = minima[:, : self.bands * self.band_size].reshape(
            n_sets, self.bands, self.band_size
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & (2**self.bits - 1)).reshape(
            n_sets, self.minima // len(shifts), len(shifts)
        )
        return banded.sum(axis=2), (low_bits << shifts).sum(axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for signature pairs, correcting for chance collisions."""
        mismatches = left ^ right
        for level in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> 2**level
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatch_rate = np.bitwise_count(mismatches).sum(axis=1) / self.minima
        return 1 - mismatch_rate / (1 - 2.0**-self.bits)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.min_percent / 100) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )
        return self.min_percent / 100 - _SAFETY_MARGIN * std_error

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two sorted non-empty sets against the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _compute_sketches(corpus: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            shingles, offsets = minhash.shingle_sets(texts)
            bands, signatures = minhash.sketch(shingles, offsets)
            fingerprint_halves = [
                arrays.hash_segments(shingles, offsets, seed) for seed in (1, 2)
            ]
            fingerprints = [
                pair.tobytes() for pair in np.column_stack(fingerprint_halves)
            ]
            yield pa.record_batch(
                {
                    "member": batch["member"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "bands": _to_list_array(bands),
                    "signature": _to_list_array(signatures),
                }
            )

    return corpus.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_candidate_groups(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `member` of a potentially similar pair and its connected component as `group`."""

    def make_estimate_predicate(batch: pa.RecordBatch) -> Callable:
        signatures = (
            batch["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        return (
            lambda a, b: minhash.estimate(signatures[a], signatures[b])
            >= minhash.least_estimate
        )

    band_entries = sketches.select("member", explode("bands").alias("group"))
    shared_buckets = stage_to_parquet(
        band_entries.groupBy("group").count().filter("count > 1").select("group"),
        "buckets",
    )
    members = (
        join_lookup(band_entries, shared_buckets, "group", ["member"])
        .join(sketches.select("member", "signature"), "member")
        .withColumn("weight", lit(1 / minhash.block_rows))
    )
    components = find_linked_components(
        members, make_estimate_predicate
    ).withColumnRenamed("component", "group")
    roots = components.select(col("group").alias("member"), "group").distinct()
    return stage_to_parquet(components.union(roots), "neighbourhoods")


def _verify_candidates(
    corpus: DataFrame, candidate_groups: DataFrame, minhash: MinHash
) -> DataFrame:
    def make_exact_predicate(batch: pa.RecordBatch) -> Callable:
        chunks = [minhash.shingle_sets(texts) for _, texts in iter_text_chunks([batch])]
        sets = [
            part
            for shingles, offsets in chunks
            for part in np.split(shingles, offsets[1:-1])
        ]
        bands, signatures = map(
            np.concatenate, zip(*(minhash.sketch(*chunk) for chunk in chunks))
        )

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            linked = (bands[left] == bands[right]).any(axis=1)
            linked &= (
                minhash.estimate(signatures[left], signatures[right])
                >= minhash.least_estimate
            )
            pairs = zip(left[linked].tolist(), right[linked].tolist())
            linked[linked] = [minhash.are_similar(sets[a], sets[b]) for a, b in pairs]
            return linked

        return are_linked

    weight = greatest(octet_length("text") / _BLOCK_BYTES, lit(1 / minhash.block_rows))
    members = join_lookup(corpus, candidate_groups, "member", ["text"]).distinct()
    non_blank = members.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    return find_linked_components(
        non_blank.withColumn("weight", weight), make_exact_predicate
    )


def _compute_sketches_and_components(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per row and a mapping from `member` id to `component`.

    The mapping omits the smallest id in each component.
    """
    corpus = docs.select(col("doc_id").cast("bigint").alias("member"), "text")
    sketches = stage_to_parquet(_compute_sketches(corpus, minhash), "sketches")
    valid_sketches = sketches.filter("member IS NOT NULL AND n_shingles > 0")

    groups = valid_sketches.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("rows")
    )
    duplicate_fingerprints = stage_to_parquet(
        groups.filter("rows > 1").drop("rows"), "copies"
    )
    joined = join_lookup(
        valid_sketches, duplicate_fingerprints, "fingerprint", ["member"], "left"
    )
    sketch_cols = "member", "bands", "signature"
    representatives = joined.filter("member = first").select(*sketch_cols).distinct()
    unique_sketches = stage_to_parquet(
        joined.filter("first IS NULL").select(*sketch_cols).union(representatives),
        "sets",
    )

    verified = _verify_candidates(
        corpus, _find_candidate_groups(unique_sketches, minhash), minhash
    )
    duplicate_edges = joined.filter("member > first").select("member", "first")
    return sketches, find_connected_components(verified.union(duplicate_edges))


def find_near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    distinct shingles; a text shorter than the shingle size forms a single shingle. Documents are
    linked if their Jaccard similarity is at least `min_percent` percent, and `component_id` is the
    smallest id in the connected component.

    Null or blank texts have no shingles and no links. Rows with the same id are treated as one
    document and share their links and `kept` flag. Rows with a null id are not compared, have a
    null `component_id` and are kept. Empty input gives an empty result.
    """
    sketches, components = _compute_sketches_and_components(docs, minhash)
    return with_component(sketches, components, "fingerprint").select(
        col("member").alias("doc_id"),
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("member")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_components`, with all columns, one per id."""
    _, components = _compute_sketches_and_components(docs, minhash)
    return deduplicate_by_id(exclude_ids(docs, components.select("member")))
