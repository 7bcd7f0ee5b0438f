"""Score toxicity with a linear model over character n-grams, using naive Bayes feature scaling.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a capped n-gram count
multiplied by the n-gram's log-count ratio between toxic and non-toxic texts. A long text gets the
maximum score of its passages, so toxic content is not diluted by the surrounding text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from hazeworks.llm import arrays
from hazeworks.llm.texts import (
    is_word_character,
    map_texts,
    ngram_buckets,
    normalize_characters,
    iter_text_chunks,
)
from hazeworks.llm.training import (
    SPARSE_ROW_TYPE,
    SparseRows,
    fit_linear,
    sample_labelled_texts,
    logistic_loss,
)
from hazeworks.sources.scratch import stage_to_parquet

_NGRAM_SIZES = range(4, 8)
_BUCKET_BITS = 22

# Count cap. A rare n-gram may occur once in a long non-toxic text, but seldom this many times.
_FULL_COUNT = 3

# Pseudo-examples containing every n-gram, with the same class balance as the training data.
_SMOOTHING = 10

# An n-gram is selected only if it is at least this many times as frequent in toxic texts.
_MIN_LIFT = 3

_PASSAGE_CHARS = 2_500
_PASSAGE_OVERLAP = 40
_PASSAGE_BATCH_SIZE = 128


def _split_passages(text: str) -> list[str]:
    """Split the full text into one or more overlapping passages of roughly equal length."""
    num_passages = len(text) // _PASSAGE_CHARS + 1
    bounds = [len(text) * i // num_passages for i in range(num_passages + 1)]
    return [text[start : end + _PASSAGE_OVERLAP] for start, end in pairwise(bounds)]


def _count_ngrams(
    texts: Sequence[str], bucket_mask: np.ndarray | None = None
) -> SparseRows:
    """Count n-grams per text and hash bucket, optionally restricted to `bucket_mask`."""
    characters = normalize_characters(texts, is_word_character)
    bucket_ids, positions = [], []
    for buckets in ngram_buckets(characters, _NGRAM_SIZES, _BUCKET_BITS):
        keep_mask = (
            buckets < 2**_BUCKET_BITS
            if bucket_mask is None
            else bucket_mask.take(buckets)
        )
        positions.append(np.flatnonzero(keep_mask))
        bucket_ids.append(buckets.take(positions[-1]))
    text_ids = arrays.offsets_to_segment_ids(characters.offsets).take(
        np.concatenate(positions)
    )
    return SparseRows(
        *arrays.count_by_segment(np.concatenate(bucket_ids), text_ids, len(texts))
    )


class ScaledNgrams:
    """The n-gram buckets used as features, in ascending order, with their log-count ratios."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray):
        self.buckets, self.ratios = buckets, ratios
        self._wanted = np.zeros(2**_BUCKET_BITS + 1, bool)
        self._wanted[buckets] = True

    def of(self, texts: Sequence[str]) -> SparseRows:
        buckets, counts, offsets = _count_ngrams(texts, self._wanted)
        columns = np.searchsorted(self.buckets, buckets)
        return SparseRows(
            columns, self.ratios[columns] * np.minimum(counts, _FULL_COUNT), offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: ScaledNgrams
    weights: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        passages_by_text = [_split_passages(text) for text in texts]
        passages = list(chain.from_iterable(passages_by_text))
        margins = np.empty(len(passages))
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
            margins[batch_slice] = self.features.of(passages[batch_slice]).margins(
                self.weights
            )
        offsets = arrays.sizes_to_offsets(list(map(len, passages_by_text)))
        return arrays.sigmoid(arrays.reduce_segments(np.maximum, margins, offsets))


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the `clean` and `toxic` examples that contain each n-gram `bucket`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2**_BUCKET_BITS, 2), np.int32)
        for rows, texts in iter_text_chunks(batches):
            buckets, _, offsets = _count_ngrams(texts)
            labels = rows["label"].to_numpy().repeat(np.diff(offsets))
            np.add.at(counts.ravel(), 2 * buckets + labels, np.int32(1))
        seen = np.flatnonzero(counts.view(np.int64))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket bigint, clean int, toxic int"
    )
    return partial_counts.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _select_informative_ngrams(
    examples: DataFrame, min_chi_squared: float, max_features: int
) -> ScaledNgrams:
    class_counts = dict(examples.groupBy("label").count().collect())
    total = sum(class_counts.values())
    toxic_rate = (class_counts.get(1, 0) + 0.5) / (total + 1)
    toxic, clean = col("toxic"), col("clean")
    doc_freq = toxic + clean
    variance = doc_freq * (1 - doc_freq / (total + 1)) * toxic_rate * (1 - toxic_rate)
    chi_squared = greatest(toxic - doc_freq * toxic_rate - 0.5, lit(0)) ** 2 / variance
    scaled_toxic = toxic / toxic_rate
    scaled_clean = clean / (1 - toxic_rate)
    log_ratio = log((scaled_toxic + _SMOOTHING) / (scaled_clean + _SMOOTHING))
    selected = (
        _compute_document_frequencies(examples)
        .filter(
            (chi_squared >= min_chi_squared)
            & (scaled_toxic >= _MIN_LIFT * scaled_clean)
        )
        .orderBy(chi_squared.desc(), "bucket")
        .limit(max_features)
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return ScaledNgrams(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 10_000,
    min_chi_squared: float = 6.0,
    cost: float = 3.0,
) -> ToxicityModel:
    """Fit a classifier to the `toxic` labels (0 or 1), using at most `max_examples` documents.

    N-grams are counted in Spark. Up to `max_features` of those most associated with toxicity are
    selected, and only these features are collected to the driver for logistic regression. Scores
    assume equal class priors, so thresholds do not depend on class imbalance.

    Null, invalid and conflicting labels are ignored, and duplicate rows count once. With no usable
    labels, every text scores 0.5.
    """
    examples = stage_to_parquet(
        sample_labelled_texts(docs, labels, "toxic", max_examples), "examples"
    )
    features = _select_informative_ngrams(examples, min_chi_squared, max_features)
    feature_col = map_texts(
        "text", lambda texts: features.of(texts).to_arrow(), SPARSE_ROW_TYPE
    )
    table = (
        examples.select("doc_id", "label", feature_col.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = SparseRows.from_arrow(table["row"])
    is_toxic = table["label"].to_numpy() == 1
    weights = fit_linear(matrix, is_toxic, len(features.buckets), logistic_loss, cost)
    if is_toxic.any() and not is_toxic.all():
        weights[-1] -= np.log(is_toxic.sum() / (~is_toxic).sum())
    return ToxicityModel(features, weights)


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add the toxicity probability of each full text. Nulls are scored as empty strings."""
    score = map_texts(
        "text", lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn(name, score)
