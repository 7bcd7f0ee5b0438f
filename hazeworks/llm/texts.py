"""Convert texts to NumPy arrays of characters, words and n-grams in small chunks."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hazeworks.llm.arrays import (
    GOLDEN_GAMMA,
    hash_segments,
    sizes_to_offsets,
    run_start_mask,
)

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 2**17

# Per-row overhead, which keeps chunks bounded even when the texts are empty.
_ROW_BYTES = 64


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into one or more slices of about `chunk_bytes`, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_bytes))
    return [
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(texts)])
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches into chunks and yield each with its `text` column as Python strings."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            yield batch[rows], to_python_strings(batch["text"][rows])


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def map_texts(
    text: Column | str,
    function: Callable[[list[str]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to chunks of texts in an Arrow UDF of SQL type `return_type`."""

    @arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        chunks = (
            to_python_strings(texts[rows]) for rows in chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(list(map(function, chunks)))

    return map_chunks(text)


def is_letter(character: str) -> bool:
    """Return whether a character is a letter or a combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


class Words(NamedTuple):
    """Word hashes and positions for a batch of texts. `offsets` delimits each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Characters(NamedTuple):
    """Code points for a batch of texts, with a newline appended to each text."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(
            codes.astype(np.int64), sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def classify(
        self, classifier: Callable[[str], int], dtype: type = bool
    ) -> np.ndarray:
        """Classify every character, calling `classifier` once per distinct character."""
        counts = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(counts)
        lookup = np.zeros(len(counts), dtype)
        lookup[distinct_codes] = [
            classifier(chr(code)) for code in distinct_codes.tolist()
        ]
        return lookup.take(self.codes)

    def words(self, word_mask: np.ndarray) -> Words:
        """Tokenize into maximal runs of characters in `word_mask`, which must exclude newlines."""
        bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = bounds[::2], bounds[1::2]
        hashes = hash_segments(
            self.codes.compress(word_mask), sizes_to_offsets(ends - starts)
        )
        return Words(hashes, starts, ends, np.searchsorted(starts, self.offsets))


def normalize_characters(
    texts: Sequence[str], predicate: Callable[[str], bool]
) -> Characters:
    """Case-fold texts and keep characters matching `predicate`, with one space around each run."""
    characters = Characters.of([f" {text.casefold()}" for text in texts])
    word_mask = characters.classify(predicate)
    keep_mask = word_mask | np.roll(word_mask, 1)
    keep_mask[characters.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    codes = np.where(word_mask, characters.codes, ord(" ")).take(positions)
    return Characters(codes, np.searchsorted(positions, characters.offsets))


def ngram_buckets(
    characters: Characters, sizes: range, bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket of the n-gram starting at each character.

    Valid buckets are below `2**bits`, which is the sentinel for n-grams that extend past the end of
    their text.
    """
    num_chars = len(characters.codes)
    codes = np.pad(characters.codes, (0, sizes.stop)).view(np.uint64)
    hashes = np.zeros(num_chars, np.uint64)
    out_of_bounds = np.empty(0, np.int64)
    for size in range(1, sizes.stop):
        hashes += codes[size - 1 : size - 1 + num_chars]
        hashes *= GOLDEN_GAMMA
        if size in sizes:
            buckets = (hashes >> (64 - bits)).view(np.int64)
            buckets[out_of_bounds] = 2**bits
            yield buckets
        out_of_bounds = np.append(
            out_of_bounds, np.maximum(characters.offsets[1:] - size, 0)
        )
