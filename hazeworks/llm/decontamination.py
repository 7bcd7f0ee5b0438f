"""Detect documents that contain a benchmark item, either verbatim or with word-level edits.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. Item-sized windows
slide over each full text, one word at a time. Each window is hashed with random walks (see
`edit_hashing`) and looked up in the item index, and every collision is verified by exact edit
distance. A window is pruned only if it shares too few bigrams with the benchmark to be within the
allowed edit distance of any item.

The benchmark is sent to the executors in bounded-size blocks, so document text is never shuffled.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from hazeworks.llm import arrays
from hazeworks.llm.edit_hashing import (
    PADDING,
    RandomWalkHashes,
    calibrate_hashes,
    fewest_edits,
)
from hazeworks.llm.rows import DOCUMENT_KEY_TYPE, document_key, join_results
from hazeworks.llm.texts import (
    Characters,
    Words,
    is_word_character,
    to_python_strings,
    iter_text_chunks,
)
from hazeworks.sources.scratch import stage_to_parquet

_MATCH_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, item_id bigint, edits int"

# Longer items are split into equal parts. By pigeonhole, one has at most its share of the edits.
_MAX_WINDOW = 64

_PAIR_BITS = 20
_KEY_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class MatchTolerance:
    """Match an item if at most `max_edit_percent` of its words are replaced, inserted or deleted.

    Exact matches are always found. Matches at the edit limit are found with probability `recall`.
    """

    max_edit_percent: int = 20
    recall: float = 0.99

    def edits(self, size: int) -> int:
        return size * self.max_edit_percent // 100


def tokenize_words(texts: Sequence[str]) -> Words:
    characters = Characters.of(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    )
    return characters.words(characters.classify(is_word_character))


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Return a `_PAIR_BITS`-bit hash of each word bigram along the last axis."""
    return (
        words[..., :-1] * arrays.GOLDEN_GAMMA + words[..., 1:] >> 64 - _PAIR_BITS
    ).view(np.int64)


class _HashTables:
    """Hash tables for items, or item parts, of the same length."""

    def __init__(self, hashes: RandomWalkHashes, parts: np.ndarray):
        self.hashes = hashes
        keys = hashes.keys(parts).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._parts = (order // len(hashes.tables)).astype(np.int32)

    def collisions(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct (window, part) index pairs that share a key in any table."""
        keys = self.hashes.keys(windows).ravel()
        starts = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(starts, mode="clip") == keys)
        counts = np.searchsorted(self._keys, keys[hits], side="right") - starts[hits]
        window_ids = np.repeat(hits // len(self.hashes.tables), counts)
        pairs = np.unique(
            window_ids << 32 | self._parts[arrays.concat_ranges(starts[hits], counts)]
        )
        return np.column_stack(np.divmod(pairs, 2**32))


class BenchmarkIndex:
    """Index for fuzzy matching a block of benchmark items against texts."""

    def __init__(
        self, items: Sequence[str], tolerance: MatchTolerance = MatchTolerance()
    ):
        words = tokenize_words(items)
        self._tolerance = tolerance
        self._items = np.split(words.hashes, words.offsets[1:-1])
        self._origins: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item_idx, length in enumerate(np.diff(words.offsets).tolist()):
            num_parts = -(-length // _MAX_WINDOW)
            for part_idx in range(num_parts):
                start, end = (
                    length * part_idx // num_parts,
                    length * (part_idx + 1) // num_parts,
                )
                self._origins[end - start].append((item_idx, start))

        self._tables: dict[int, _HashTables] = {}
        # Bit n - 1 of a slot is set if a bigram with that hash occurs in a part of n words.
        self._sizes_of_pair = np.zeros(2**_PAIR_BITS, np.uint64)
        for size, origins in self._origins.items():
            parts = np.array(
                [
                    self._items[item_idx][start : start + size]
                    for item_idx, start in origins
                ]
            )
            hashes = calibrate_hashes(size, tolerance.edits(size), tolerance.recall)
            self._tables[size] = _HashTables(hashes, parts)
            self._sizes_of_pair[_hash_bigrams(parts)] |= np.uint64(1 << size - 1)

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, minimum edit distance) for each item found in a text."""
        words = tokenize_words(texts)
        text_ids = arrays.offsets_to_segment_ids(words.offsets)
        size_masks = self._sizes_of_pair.take(_hash_bigrams(words.hashes))
        bigram_hits = np.flatnonzero(
            (size_masks != 0) & (text_ids[:-1] == text_ids[1:])
        )
        size_masks = size_masks[bigram_hits]

        candidates: dict[tuple[int, int], list[int]] = defaultdict(list)
        for size in self._tables:
            bigram_positions = bigram_hits.compress(
                size_masks & np.uint64(1 << size - 1) != 0
            )
            starts = self._possible_starts(
                size, bigram_positions, words.offsets, text_ids
            )
            for start, part_idx in self._collisions(size, starts, words, text_ids):
                item_idx, offset = self._origins[size][part_idx]
                candidates[int(text_ids[start]), item_idx].append(start - offset)

        for (text_idx, item_idx), starts in candidates.items():
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            edits = self._verify(
                self._items[item_idx],
                words.hashes[text_start:text_end],
                starts - text_start,
            )
            if edits <= self._tolerance.edits(len(self._items[item_idx])):
                yield text_idx, item_idx, edits

    def _possible_starts(
        self,
        size: int,
        bigram_positions: np.ndarray,
        offsets: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Return window starts with enough matching bigrams; each edit breaks at most two."""
        max_edits = self._tolerance.edits(size)
        min_bigrams = size - 1 - 2 * max_edits
        max_length = size + max_edits
        if min_bigrams < 1:
            return np.arange(len(text_ids))
        last = bigram_positions[min_bigrams - 1 :]
        dense_spans = np.flatnonzero(
            last - bigram_positions[: len(last)] <= max_length - 2
        )
        if not len(dense_spans):
            return dense_spans
        dense_spans = dense_spans[
            text_ids[bigram_positions[dense_spans]] == text_ids[last[dense_spans]]
        ]
        first = bigram_positions[dense_spans]
        last = last[dense_spans]
        min_starts = np.maximum(last + 2 - max_length, offsets[text_ids[first]])
        min_starts[1:] = np.maximum(min_starts[1:], first[:-1] + 1)
        return arrays.concat_ranges(min_starts, first + 1 - min_starts)

    def _collisions(
        self, size: int, starts: np.ndarray, words: Words, text_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        tables = self._tables[size]
        batch_size = _KEY_BATCH_SIZE // len(tables.hashes.tables)
        for batch_starts in (
            starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
        ):
            positions = batch_starts[:, None] + np.arange(size)
            windows = words.hashes.take(positions, mode="clip")
            windows[positions >= words.offsets[text_ids[batch_starts] + 1, None]] = (
                PADDING
            )
            window_ids, part_ids = tables.collisions(windows).T
            yield from zip(batch_starts[window_ids].tolist(), part_ids.tolist())

    def _verify(self, item: np.ndarray, text: np.ndarray, starts: np.ndarray) -> int:
        """Return the item's minimum edit distance to the text around any candidate start."""
        margin = 2 * self._tolerance.edits(len(item)) + 1
        starts = np.unique(starts)
        runs = np.split(
            starts, np.flatnonzero(np.diff(starts) > len(item) + 2 * margin) + 1
        )
        spans = (
            text[max(run[0] - margin, 0) : run[-1] + len(item) + margin] for run in runs
        )
        return min(fewest_edits(item.tolist(), span.tolist()) for span in spans)


def _find_matches(
    docs: DataFrame, items: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    index = BenchmarkIndex(to_python_strings(items["text"]), tolerance)
    item_ids = items["item_id"].to_numpy()

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            if batch_matches := list(index.search(texts)):
                text_idx, item_idx, edits = np.array(batch_matches, np.int32).T
                keys = batch["key"].take(text_idx)
                yield pa.record_batch(
                    {"key": keys, "item_id": item_ids[item_idx], "edits": edits}
                )

    matches = docs.select(document_key().alias("key"), "text").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )
    return stage_to_parquet(matches, "matches")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add a `contaminated` flag, the matched `item_ids` and their `fewest_edits` to each document.

    `benchmark` must have an integer `item_id` and a `text`. The documents are scanned once per
    `block_bytes` of benchmark data. Items with a null id or no words never match, and items too
    short to allow an edit must match exactly. Duplicate items count once.

    Null and empty texts are not contaminated: they get empty `item_ids` and null `fewest_edits`,
    as do all documents if the benchmark is empty. Duplicate rows and rows with a null id are
    evaluated on their own text.
    """
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna().distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = (
        _find_matches(docs, items.filter(block_id == i).toArrow(), tolerance)
        for i in range(num_blocks)
    )
    doc_matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.min("edits").alias("edits"),
        )
    )
    columns = {
        "contaminated": col("items").isNotNull(),
        "item_ids": coalesce("items", array()),
        "fewest_edits": col("edits"),
    }
    return join_results(
        docs,
        document_key(),
        stage_to_parquet(doc_matches, "matches"),
        columns,
        "doc_id",
    )
