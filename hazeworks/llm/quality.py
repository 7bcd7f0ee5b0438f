"""Text quality classification using an additive model over document-level statistics.

The features describe characters, words, repetition and lines, and are language-independent.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeworks.llm import arrays
from hazeworks.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from hazeworks.llm.texts import Characters, is_letter, map_texts
from hazeworks.llm.training import sample_labelled_texts

_SPACE, _CAPITAL, _LETTER, _DIGIT, _PAUSE, _EXCLAMATION, _SYMBOL = _KINDS = range(7)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if is_letter(character):
        return _CAPITAL if character.isupper() else _LETTER
    if unicodedata.category(character)[0] == "N":
        return _DIGIT
    if character in ".,;:。，、":
        return _PAUSE
    return _EXCLAMATION if character in "!?" else _SYMBOL


def _safe_fraction(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text fractions of items repeating any earlier item, and the most frequent one."""
    _, counts, offsets = arrays.count_by_segment(hashes >> 24, text_ids, n_texts)
    totals = np.bincount(text_ids, minlength=n_texts)
    max_repeats = arrays.reduce_segments(np.maximum, counts - 1, offsets)
    return _safe_fraction(totals - np.diff(offsets), totals), _safe_fraction(
        max_repeats, totals
    )


def compute_text_features(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Return features by name, in the order the model expects. All are zero for an empty text."""
    n_texts = len(texts)
    characters = Characters.of(texts)
    kinds = characters.classify(_classify_character, np.uint8)
    bin_ids = arrays.offsets_to_segment_ids(characters.offsets) * len(_KINDS) + kinds
    kind_counts = (
        np.bincount(bin_ids, minlength=n_texts * len(_KINDS))
        .reshape(n_texts, len(_KINDS))
        .T
    )
    non_space_counts = kind_counts[_CAPITAL:].sum(axis=0)
    letter_counts = kind_counts[_CAPITAL] + kind_counts[_LETTER]

    words = characters.words(kinds != _SPACE)
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return _safe_fraction(
            np.bincount(text_ids[: len(mask)], mask, n_texts), word_counts
        )

    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        words.hashes, text_ids, n_texts
    )
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = arrays.mix64(words.hashes[:-1]) + words.hashes[1:]

    line_ids = np.searchsorted(
        np.flatnonzero(characters.codes == ord("\n")), words.starts
    )
    line_starts = np.flatnonzero(arrays.run_start_mask(line_ids))
    line_offsets = np.append(line_starts, len(text_ids))
    line_hashes = arrays.hash_segments(words.hashes, line_offsets)
    line_text_ids = text_ids[line_starts]
    line_counts = np.bincount(line_text_ids, minlength=n_texts)
    ends_with_punct = kinds[words.ends[line_offsets[1:] - 1] - 1] == _PAUSE

    return {
        "words": word_counts,
        "word_length": _safe_fraction(non_space_counts, word_counts),
        "short_words": word_fraction(word_lengths <= 3),
        "long_words": word_fraction(word_lengths >= 15),
        "letters": _safe_fraction(letter_counts, non_space_counts),
        "capitals": _safe_fraction(kind_counts[_CAPITAL], letter_counts),
        "digits": _safe_fraction(kind_counts[_DIGIT], non_space_counts),
        "symbols": _safe_fraction(kind_counts[_SYMBOL], non_space_counts),
        "pauses_per_word": _safe_fraction(kind_counts[_PAUSE], word_counts),
        "exclamations_per_word": _safe_fraction(kind_counts[_EXCLAMATION], word_counts),
        "repeated_words": repeated_word_ratio,
        "commonest_word": top_word_ratio,
        "doubled_words": word_fraction(
            same_text & (words.hashes[1:] == words.hashes[:-1])
        ),
        "repeated_word_pairs": _repetition_ratios(
            bigrams[same_text], text_ids[1:][same_text], n_texts
        )[0],
        "words_per_line": _safe_fraction(word_counts, line_counts),
        "repeated_lines": _repetition_ratios(line_hashes, line_text_ids, n_texts)[0],
        "closed_lines": _safe_fraction(
            np.bincount(line_text_ids, ends_with_punct, n_texts), line_counts
        ),
    }


FEATURES = tuple(compute_text_features([]))


def _build_feature_matrix(texts: Sequence[str]) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict `quality` (0 or 1) in `labels` on at most `max_examples` documents.

    Features are collected to the driver only for the sampled examples. Null, invalid and
    conflicting labels are ignored, and duplicate rows count once. With no valid labels, every text
    scores 0.5.
    """

    def extract_features(texts: Sequence[str]) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    examples = sample_labelled_texts(docs, labels, "quality", max_examples)
    features = map_texts("text", extract_features, "array<double>").alias("features")
    table = examples.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(matrix, table["label"].to_numpy(), boosting)


def with_quality_score(
    docs: DataFrame, model: AdditiveModel, name: str = "score"
) -> DataFrame:
    """Add the probability that each full text is high quality. Null text is scored as empty."""

    def score(texts: Sequence[str]) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return docs.withColumn(name, map_texts("text", score, "double"))
