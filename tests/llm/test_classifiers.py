"""Tests for the trained operators on held-out texts. All languages are synthetic."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from hazeworks.llm import language, quality, toxicity
from hazeworks.llm.additive_model import BoostingParams, fit_additive_model
from hazeworks.llm.tables import LABELS
from tests.llm import corpus
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import sorted_tuples

# Made-up insults.
INSULTS = ["grobnik", "zwurf", "plixhead"]

# Languages in the same family share all but three syllables.
SYLLABLES = {
    "es": "la de co ra mi ta ción que ño",
    "pt": "la de co ra mi ta ção lh ão",
    "de": "en er ge be st in sch ung tz",
    "nl": "en er ge be st in ij oo aa",
    "xx": "ка ло ми ну ре",
}


def collect_scores(df):
    return np.array([score for _, score in sorted_tuples(df, "doc_id", "score")])


def make_labels_df(spark, labels):
    return corpus.table(
        spark, [(n, label, label) for n, label in enumerate(labels)], LABELS.ddl
    )


def assert_edge_case_rows_are_scored(spark, with_score, model):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    docs_df = make_documents_df(spark, rows)
    scored_df = with_score(corpus.with_conflicting_columns(docs_df), model)
    scores = collect_scores(scored_df)
    assert len(scores) == len(rows) and ((scores >= 0) & (scores <= 1)).all()
    assert scores[0] == scores[1] and scores[-1] == scores[-2]
    corpus.assert_conflicting_columns_preserved(docs_df, scored_df)


def test_models_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [language.LanguageModel, toxicity.ToxicityModel, quality.AdditiveModel]
    )
    code = "import pickle, sys; sys.modules['hazeworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", code], input=pickled, cwd=tmp_path, check=True
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingParams(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    (model, accuracy), (_, baseline_accuracy) = fit_and_evaluate(1), fit_and_evaluate(0)
    assert (
        list(model.tables)[-1] == (1, 3) and accuracy > 0.95 and baseline_accuracy < 0.6
    )


def test_text_features_match_hand_computed_values():
    features = quality.compute_text_features(
        ["", "Go go go 12!\n\nend.\nend.", "go go"]
    )
    assert not any(values[0] for values in features.values())
    assert {name: values[1] for name, values in features.items()} == pytest.approx(
        {
            "words": 6,
            "word_length": 17 / 6,
            "short_words": 4 / 6,
            "long_words": 0,
            "letters": 12 / 17,
            "capitals": 1 / 12,
            "digits": 2 / 17,
            "symbols": 0,
            "pauses_per_word": 2 / 6,
            "exclamations_per_word": 1 / 6,
            "repeated_words": 2 / 6,
            "commonest_word": 1 / 6,
            "doubled_words": 2 / 6,
            "repeated_word_pairs": 0,
            "words_per_line": 2,
            "repeated_lines": 1 / 3,
            "closed_lines": 2 / 3,
        }
    )


def test_quality_model_learns_from_labels(spark):
    generator = TextGenerator()
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: text + f" {text.split()[1]}" * 200,
    ]
    is_clean = np.arange(900) % 4 > 0
    texts = [
        generator.text() if label else corruptions[n % 3](generator.text())
        for n, label in enumerate(is_clean)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, is_clean[:600].astype(int)), max_examples=500
    )
    assert model.examples == 500
    assert (
        (collect_scores(quality.with_quality_score(docs_df, model)) >= 0.7) == is_clean
    )[600:].mean() > 0.99
    assert_edge_case_rows_are_scored(spark, quality.with_quality_score, model)


def test_toxicity_model_learns_from_labels_and_flags_end_of_long_text(spark):
    generator = TextGenerator()
    is_toxic = np.arange(900) % 8 == 0

    def make_text(num_insults):
        words = generator.words(80) + generator.random.choices(INSULTS, k=num_insults)
        return " ".join(generator.random.sample(words, len(words)))

    long_text = generator.text(5000)
    texts = [
        *(make_text(2 * int(label)) for label in is_toxic),
        long_text,
        f"{long_text} ZWURF, Grobnik!",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    model = toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, is_toxic[:600].astype(int))
    )
    *predictions, clean_flagged, toxic_flagged = (
        collect_scores(toxicity.with_toxicity_score(docs_df, model)) >= 0.7
    )
    assert (
        (predictions == is_toxic)[600:].mean() > 0.99
        and toxic_flagged
        and not clean_flagged
    )
    assert_edge_case_rows_are_scored(spark, toxicity.with_toxicity_score, model)


@pytest.mark.parametrize(
    ("fit", "with_score"),
    [
        (quality.fit_quality_model, quality.with_quality_score),
        (toxicity.fit_toxicity_model, toxicity.with_toxicity_score),
    ],
)
def test_scores_with_missing_or_single_class_labels(spark, fit, with_score):
    generator = TextGenerator()
    docs_df = make_documents_df(spark, [(n, generator.text()) for n in range(20)])
    for label, expected in [(None, 0.5), (0, 0.0), (1, 1.0)]:
        model = fit(docs_df, make_labels_df(spark, [label] * 20))
        assert collect_scores(with_score(docs_df, model)) == pytest.approx(
            [expected] * 20, abs=0.1
        )


def test_language_model_distinguishes_languages_within_family(spark):
    generators = {
        code: TextGenerator(seed, syllables)
        for seed, (code, syllables) in enumerate(SYLLABLES.items())
    }
    codes = (["es"] * 16 + list(SYLLABLES)[1:]) * 60
    rows = [(n, generators[code].text(2), code) for n, code in enumerate(codes)]
    rows += [
        (-1, None, "zz"),
        (-2, "42", "zz"),
        (-3, "la de", None),
        (None, "la de", "zz"),
    ]
    docs_df = corpus.table(spark, rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(
        docs_df.filter("(doc_id >= 800) IS NOT TRUE"), max_examples=150
    )
    families = {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    }
    assert families == {"germanic": ["de", "nl"], "romance": ["es", "pt"], "xx": ["xx"]}

    held_out = sorted_tuples(
        language.with_language(docs_df.filter("doc_id >= 800"), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert len(held_out) == 400 and all(
        label == predicted and 0.25 < score <= 1 for label, predicted, score in held_out
    )
    edge_cases_df = language.with_language(
        make_documents_df(spark, enumerate(corpus.EDGE_CASE_TEXTS)), model
    )
    assert [
        n
        for n, predicted in sorted_tuples(edge_cases_df, "doc_id", "lang_pred")
        if predicted == "und"
    ] == [0, 1, 2, 3, 5]
    assert_edge_case_rows_are_scored(spark, language.with_language, model)
