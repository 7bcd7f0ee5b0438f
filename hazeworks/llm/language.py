"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs over character n-grams. The classifier for two
closely related languages is trained on those two alone, so its weights focus on the features that
distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, row_number

from hazeworks.llm import arrays
from hazeworks.llm.texts import (
    is_letter,
    map_texts,
    ngram_buckets,
    normalize_characters,
)
from hazeworks.llm.training import (
    SPARSE_ROW_TYPE,
    SparseRows,
    hash_to_uniform,
    fit_linear,
    sampling_rate,
    squared_hinge_loss,
    join_sample_texts,
)

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

MAX_LANGUAGES = 300

_NGRAM_SIZES = range(1, 4)
_BUCKET_BITS = 14


def ngram_profiles(texts: Sequence[str]) -> SparseRows:
    """Return the square roots of each text's n-gram frequencies, giving rows of unit L2 norm."""
    characters = normalize_characters(texts, is_letter)
    buckets = np.concatenate(
        list(ngram_buckets(characters, _NGRAM_SIZES, _BUCKET_BITS))
    )
    text_ids = np.tile(
        arrays.offsets_to_segment_ids(characters.offsets), len(_NGRAM_SIZES)
    )
    columns, counts, offsets = arrays.count_by_segment(buckets, text_ids, len(texts))
    counts[columns == 2**_BUCKET_BITS] = 0
    totals = arrays.reduce_segments(np.add, counts, offsets).repeat(np.diff(offsets))
    return SparseRows(columns, np.sqrt(counts / totals), offsets)


@dataclass(frozen=True)
class Tournament:
    """One-vs-one multiclass classifier. The first class of each pair is the positive class."""

    classes: Sequence[str]
    machines: Mapping[tuple[int, int], np.ndarray]

    @classmethod
    def fit(
        cls, rows: SparseRows, class_masks: Mapping[str, np.ndarray], cost: float
    ) -> "Tournament":
        """Fit one SVM per pair of classes. `class_masks` selects the rows of each class."""
        classes, pair_weights = sorted(class_masks), {}
        for pair in combinations(range(len(classes)), 2):
            is_positive, is_negative = (class_masks[classes[index]] for index in pair)
            indices = np.flatnonzero(is_positive | is_negative)
            pair_weights[pair] = fit_linear(
                rows.take(indices),
                is_positive[indices],
                2**_BUCKET_BITS + 1,
                squared_hinge_loss,
                cost,
            ).astype(np.float32)
        return cls(classes, pair_weights)

    def decide(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and that class's minimum pairwise probability.

        The class with the most votes wins. Ties go to the highest minimum pairwise probability.
        """
        shape = len(rows.offsets) - 1, len(self.classes)
        votes, min_probs = np.zeros(shape), np.ones(shape)
        for (positive, negative), weights in self.machines.items():
            # Under the squared hinge loss, the margin estimates 2 * probability - 1.
            prob = np.clip((1 + rows.margins(weights)) / 2, 0, 1)
            for class_index, class_prob in ((positive, prob), (negative, 1 - prob)):
                votes[:, class_index] += class_prob > 0.5
                min_probs[:, class_index] = np.minimum(
                    min_probs[:, class_index], class_prob
                )
        predictions = (votes + min_probs / 2).argmax(axis=1)
        return predictions, min_probs[np.arange(shape[0]), predictions]


@dataclass(frozen=True)
class LanguageModel:
    families: Tournament
    languages: Mapping[str, Tournament]

    def identify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and the product of its family and language confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return languages, scores
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        profiles = ngram_profiles(texts)
        family_predictions, family_scores = self.families.decide(profiles)
        for family_index, family in enumerate(self.families.classes):
            indices = np.flatnonzero(has_letters & (family_predictions == family_index))
            classifier = self.languages[family]
            predictions, confidence = classifier.decide(profiles.take(indices))
            languages[indices] = np.array(classifier.classes, object)[predictions]
            scores[indices] = family_scores[indices] * confidence
        return languages, scores


def _sample_per_language(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to an equal share of `limit` documents per language, to cover rare languages."""
    sizes = dict(labels.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > min(MAX_LANGUAGES, limit):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, limit)} values of lang."
        )
    quota = limit // max(len(sizes), 1)
    rates = [sampling_rate(quota, size) for size in sizes.values()]
    rate = map_from_arrays(lit(list(sizes)).cast("array<string>"), lit(rates))[
        col("label")
    ]
    rank = row_number().over(
        Window.partitionBy("label").orderBy(hash_to_uniform("doc_id"))
    )
    sampled = labels.filter(hash_to_uniform("doc_id") < rate).distinct()
    return sampled.withColumn("place", rank).filter(col("place") <= quota).drop("place")


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4_000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on at most `max_examples` documents.

    Rows with no id, no language or no letters are ignored, and duplicate rows count once. With no
    training data, the model predicts `und` for every text.
    """
    valid_docs = docs.select("doc_id", "text", col("lang").alias("label")).dropna()
    valid_docs = valid_docs.filter(col("text").rlike(r"\p{L}"))
    sample = _sample_per_language(valid_docs.drop("text"), max_examples)
    examples = join_sample_texts(valid_docs, sample, sample.columns)
    profile = map_texts(
        "text", lambda texts: ngram_profiles(texts).to_arrow(), SPARSE_ROW_TYPE
    )
    table = (
        examples.select("doc_id", "label", profile.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    rows = SparseRows.from_arrow(table["row"])
    labels = table["label"].to_numpy()

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    language_masks: dict[str, dict[str, np.ndarray]] = {}
    for code in set(labels):
        language_masks.setdefault(family_by_code.get(code, code), {})[code] = (
            labels == code
        )
    family_masks = {
        family: np.any(list(masks.values()), axis=0)
        for family, masks in language_masks.items()
    }
    return LanguageModel(
        Tournament.fit(rows, family_masks, cost),
        {
            family: Tournament.fit(rows, masks, cost)
            for family, masks in language_masks.items()
        },
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language predicted from the full text, and its `score` from 0 to 1.

    Texts that are null or have no letters get `und` with a score of 0. Exact ties go to the
    alphabetically first family or language.
    """

    def predict(texts: Sequence[str]) -> pa.Array:
        languages, scores = model.identify(texts)
        fields = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    prediction = map_texts("text", predict, "struct<language: string, score: double>")
    prediction_col = col("lang_pred")
    return docs.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": prediction_col["language"], "score": prediction_col["score"]}
    )
