"""Deduplicate passages across a corpus using a sliding window of sentences.

Each span of consecutive sentences is hashed and joined to the first occurrence of its hash in the
corpus. Sentences covered by a later occurrence are removed. Duplicates within a document are
resolved first, and finding cross-document duplicates shuffles only hashes and offsets. Skew, such
as a passage shared by a third of all documents, is handled by map-side aggregation and a salted
join.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
)

from hazeworks.llm import arrays
from hazeworks.llm.rows import DOCUMENT_KEY_TYPE, document_key, join_results
from hazeworks.llm.spans import merge_spans, replace_spans
from hazeworks.llm.texts import Characters, Words, is_word_character, iter_text_chunks
from hazeworks.operators.joins import find_hot_keys, join_salted
from hazeworks.sources.scratch import stage_to_parquet

_SPAN_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, hash bigint, check int, start int, end int, repeats_itself boolean"

_SENTENCE_TERMINATORS = ".!?…।؟"
_UNSPACED_SENTENCE_TERMINATORS = "。！？"
_CLOSING_PUNCTUATION = "\"')]»”’"

# Unicode name prefixes for ideographs and kana.
_UNSPACED_SCRIPTS = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA")


def _is_in_charset(codes: np.ndarray, charset: str) -> np.ndarray:
    return np.any([codes == ord(character) for character in charset], axis=0)


def _is_unspaced(character: str) -> bool:
    name = unicodedata.name(character, "")
    return name.startswith(_UNSPACED_SCRIPTS) and is_word_character(character)


def _count_words(characters: Characters, words: Words) -> np.ndarray:
    """Count the words in each token: one per ideograph or kana, with a minimum of one."""
    positions = np.flatnonzero(characters.classify(_is_unspaced))
    return np.maximum(
        np.diff(np.searchsorted(positions, words.starts), append=len(positions)), 1
    )


class Spans(NamedTuple):
    """Spans ordered by text index and offset, each with a 64-bit hash and a 32-bit check hash."""

    text: np.ndarray
    hash: np.ndarray
    check: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray) -> "Spans":
        return Spans(*(column[selection] for column in self))

    def first_in_text(self) -> np.ndarray:
        order = np.argsort(self.hash, kind="stable")
        key_columns = self.text, self.hash, self.check
        changes = [arrays.run_start_mask(column[order]) for column in key_columns]
        is_first = np.empty(len(order), bool)
        is_first[order] = np.any(changes, axis=0)
        return is_first

    def joined_up(self) -> "Spans":
        """Merge overlapping or adjacent spans within each text."""
        # Running maximum of `end`. Packing the text index into the high bits resets it per text.
        max_ends = np.maximum.accumulate(self.text << 32 | self.end).astype(np.int32)
        is_run_start = arrays.run_start_mask(self.text) | (
            self.start > np.roll(max_ends, 1)
        )
        return self.take(is_run_start)._replace(end=max_ends[np.roll(is_run_start, -1)])


@dataclass(frozen=True)
class SentenceSpanSplitter:
    """Splits texts into overlapping sentence spans for deduplication.

    A span starts at every sentence and covers `sentences` sentences. It is extended until it has
    `min_words` words, since a few short sentences can repeat by chance. It stops early once it has
    `enough_words` words, so that passages of a few long sentences are also detected.

    Chinese and Japanese have no spaces, so each ideograph or kana counts as a word. These spans
    reach `enough_words` quickly, so both the truncated and the full-length span are emitted to
    avoid missing a short sentence at the end of a passage.

    A sentence ends at a newline, at an ideographic full stop, or at whitespace following terminal
    punctuation and an optional closing quote or bracket. Spans are compared by their words,
    ignoring the amount of whitespace between them.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 32

    def of(self, texts: Sequence[str]) -> Spans:
        characters = Characters.of(texts)
        codes = characters.codes
        is_full_stop = _is_in_charset(codes, _UNSPACED_SENTENCE_TERMINATORS)
        words = characters.words(~(characters.classify(str.isspace) | is_full_stop))

        last_pos = words.ends - 1
        last_pos -= _is_in_charset(codes[last_pos], _CLOSING_PUNCTUATION) & (
            last_pos > words.starts
        )
        breaks = np.flatnonzero((codes == ord("\n")) | is_full_stop)
        is_sentence_start = np.append(
            True, _is_in_charset(codes[last_pos], _SENTENCE_TERMINATORS)
        )
        is_sentence_start[np.searchsorted(words.starts, breaks)] = True
        bounds = np.flatnonzero(is_sentence_start)
        sentence_hashes = arrays.hash_segments(words.hashes, bounds)

        def find_stops(totals: np.ndarray, num_words: int) -> np.ndarray:
            return np.searchsorted(totals, totals[:-1] + num_words)

        word_totals = arrays.sizes_to_offsets(_count_words(characters, words))[bounds]
        first = np.arange(len(sentence_hashes))
        max_stop = np.maximum(
            first + self.sentences, find_stops(word_totals, self.min_words)
        )
        stops = [
            np.minimum(max_stop, find_stops(totals, self.enough_words))
            for totals in (word_totals, bounds)
        ]
        first = first.repeat(2)
        stop = np.column_stack(stops).ravel()
        text_bounds = np.searchsorted(bounds, words.offsets)
        text_ids = arrays.offsets_to_segment_ids(text_bounds)[first]
        is_distinct = arrays.run_start_mask(first) | arrays.run_start_mask(stop)
        keep_mask = is_distinct & (stop <= text_bounds[text_ids + 1])
        first = first[keep_mask]
        stop = stop[keep_mask]
        text_ids = text_ids[keep_mask]

        # Include trailing whitespace in the span so that removing it leaves no gap.
        next_start = np.append(words.starts, len(codes))[bounds[stop]]
        end = np.minimum(next_start, characters.offsets[text_ids + 1] - 1)
        segments = sentence_hashes[
            arrays.concat_ranges(first, stop - first)
        ], arrays.sizes_to_offsets(stop - first)
        return Spans(
            text_ids,
            arrays.hash_segments(*segments, seed=1).view(np.int64),
            arrays.hash_segments(*segments, seed=2).astype(np.int32),
            (words.starts[bounds[first]] - characters.offsets[text_ids]).astype(
                np.int32
            ),
            (end - characters.offsets[text_ids]).astype(np.int32),
        )


def _extract_spans(docs: DataFrame, splitter: SentenceSpanSplitter) -> DataFrame:
    """Return each document's distinct spans and its merged duplicates, flagged `repeats_itself`."""

    def to_batch(keys: pa.Array, spans: Spans, repeats_itself: bool) -> pa.RecordBatch:
        columns = [
            keys.take(spans.text),
            *spans[1:],
            np.full(len(spans.text), repeats_itself),
        ]
        return pa.record_batch(
            columns, names=["key", *Spans._fields[1:], "repeats_itself"]
        )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            spans = splitter.of(texts)
            is_first = spans.first_in_text()
            yield to_batch(rows["key"], spans.take(is_first), False)
            yield to_batch(rows["key"], spans.take(~is_first).joined_up(), True)

    return docs.select(document_key().alias("key"), "text").mapInArrow(
        extract_partition, _SPAN_SCHEMA
    )


def _find_cross_document_duplicates(spans: DataFrame) -> DataFrame:
    """Return the spans that also occur in an earlier document."""
    span_stats = spans.groupBy("hash", col("check").alias("first_check")).agg(
        F.min("key").alias("first_key"), count("*").alias("documents")
    )
    shared = stage_to_parquet(span_stats.filter("documents > 1"), "shared-spans")
    joined = join_salted(
        spans, shared, "hash", ["key"], hot=find_hot_keys(shared, "hash", "documents")
    )
    return joined.filter("check = first_check AND key > first_key").select(
        *spans.columns
    )


def remove_repeated_spans(
    docs: DataFrame, splitter: SentenceSpanSplitter = SentenceSpanSplitter()
) -> DataFrame:
    """Remove from `text` all sentences covered by any occurrence of a span after its first.

    Occurrences are ordered by `doc_id` and then by offset, so duplicates within a document are also
    removed. Adds `repeats_others` (whether the document shares a span with an earlier one),
    `removed` (the removed ranges of the original text) and `removed_chars` (their total length).

    Null texts and texts shorter than one span are unchanged. A later copy of an entire document
    becomes empty. Rows with the same id and text are treated as one document and get the same
    result; other rows with equal or null ids are ordered by `document_key`. No rows are added or
    dropped.
    """
    spans = stage_to_parquet(_extract_spans(docs, splitter), "spans")
    cross_doc_duplicates = _find_cross_document_duplicates(
        spans.filter("NOT repeats_itself")
    )
    duplicates = spans.filter("repeats_itself").union(cross_doc_duplicates)
    removals = duplicates.groupBy("key").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("cuts"),
        F.max(~col("repeats_itself")).alias("borrows"),
    )

    removed = coalesce("cuts", array())
    columns = {
        "text": replace_spans(col("row.text"), col("cuts"), ""),
        "repeats_others": coalesce("borrows", lit(False)),
        "removed": removed,
        "removed_chars": aggregate(
            removed, lit(0), lambda acc, s: acc + s["end"] - s["start"]
        ),
    }
    return join_results(
        docs, document_key(), stage_to_parquet(removals, "cuts"), columns, "doc_id"
    )
