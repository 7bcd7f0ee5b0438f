"""Byte-level byte-pair encoding (BPE) and decoding from a ranks file, matching tiktoken's ids.

Each text is split into pre-tokens, and each distinct pre-token in a chunk is resolved in two tiers.
A vectorized minimal perfect hash lookup handles those already in the vocabulary. The rest go
through BPE merging, using a linked list of their bytes and a heap of mergeable pairs.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hazeworks.llm.arrays import sizes_to_offsets, concat_ranges
from hazeworks.llm.perfect_hash import PerfectHash
from hazeworks.llm.texts import map_texts
from hazeworks.sources.files import SharedPath

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks contain more repeated pre-tokens, which share a single lookup.
CHUNK_BYTES = 2**20

# Per-task merge cache limits: maximum number of entries and maximum pre-token size in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 500_000, 48


class Tokenizer:
    """BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token.")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._whole = PerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._whole.slots(pa.array(ranks.keys(), pa.binary()))] = [
            *ranks.values()
        ]
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._merged: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are not recognized."""
        matches = (self._pattern.findall(text, concurrent=False) for text in texts)
        pre_tokens = [pa.array(pieces, pa.string()) for pieces in matches]
        dict_encoded = (
            pa.chunked_array(pre_tokens, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids, starts, sizes = self._look_up(dict_encoded.dictionary.cast(pa.binary()))
        indices = dict_encoded.indices.to_numpy()
        offsets = sizes_to_offsets(sizes[indices])[
            sizes_to_offsets(list(map(len, pre_tokens)))
        ]
        flat_ids = ids[concat_ranges(starts[indices], sizes[indices])]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), flat_ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(masked_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def _look_up(
        self, pieces: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each pre-token's start offset and id count."""
        slots = self._whole.slots(pieces)
        misses = np.flatnonzero(slots < 0)
        get_cached = self._merged.get
        merged = [
            get_cached(piece) or self._merge(piece)
            for piece in pieces.take(misses).tolist()
        ]
        starts = np.arange(len(slots))
        sizes = np.ones(len(slots), np.int64)
        sizes[misses] = np.fromiter(map(len, merged), np.int64) // 4
        starts[misses] = len(slots) + sizes_to_offsets(sizes[misses])[:-1]
        ids = self._id_in_slot[slots], np.frombuffer(b"".join(merged), np.int32)
        return np.concatenate(ids), starts, sizes

    def _merge(self, piece: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair can be merged.

        Returns the token ids packed as 32-bit integers.

        Parts are indexed by start offset and doubly linked through `next_pos` and `prev_pos`; -1 in
        `next_pos` marks a part merged into its predecessor. Stale heap entries are skipped on pop.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_pos[start] != middle or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
            if (
                start > 0
                and (rank := get_rank(piece[prev_pos[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_pos[start], start, end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, next_pos[end]))
        ids = [
            get_rank(piece[start:end]) for start, end in enumerate(next_pos) if end > 0
        ]
        packed_ids = array("i", ids).tobytes()
        if size <= _REMEMBERED_BYTES and len(self._merged) < _REMEMBERED:
            self._merged[piece] = packed_ids
        return packed_ids


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file with one Base64-encoded token and its rank per line."""
    lines = map(str.split, SharedPath(spark, path).read_text().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def with_token_ids(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text and add `token_ids` and `n_tokens`. Null text encodes as empty.

    The ids are validated with a round-trip decode. The job fails if they do not reproduce the
    text, for example when the split pattern skips characters.
    """

    def encode(texts: Sequence[str]) -> pa.Array:
        ids = tokenizer.encode(texts)
        if not tokenizer.decode(ids).equals(pa.array(texts, pa.binary())):
            raise ValueError("The ids of a text do not decode to it.")
        return ids

    encoded = docs.withColumn(
        "token_ids", map_texts("text", encode, "array<int>", CHUNK_BYTES)
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def with_decoded_bytes(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is null if any id is null or unknown.

    The column is binary rather than string because a partial sequence may end mid-character.
    """

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", decode("token_ids"))
