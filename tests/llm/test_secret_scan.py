"""Tests for secret scanning. All keys and passwords are dummy values, not real credentials."""

import random
import re
import string

import pytest

from hazeworks.llm import secret_scan
from hazeworks.llm.secret_samples import generate_labelled_samples
from tests.llm import corpus, plain
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import physical_plan, sorted_tuples, tuples

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef01234567"

IDENTIFIERS = """
AbstractSingletonProxyFactoryBean internationalization_settings MAXIMUM_RETRY_ATTEMPT_COUNT
getElementsByClassName usr/share/documentation/manuals quarterly-earnings-2019-03-31
UnsupportedOperationException shouldReturnEmptyListWhenNothingMatches convert_utf8_to_utf16_string
how-to-bake-sourdough-bread Donaudampfschifffahrtsgesellschaft ------------------------
""".split()


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    docs_df = make_documents_df(spark, [(n, generator.text()) for n in range(50)])
    return secret_scan.fit_randomness_model(generate_labelled_samples(docs_df))


def scan_texts(spark, model, texts):
    scanned_df = secret_scan.with_secrets(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [
        [tuple(s.values())[:3] for s in spans]
        for _, spans in sorted(tuples(scanned_df, "doc_id", "secrets"))
    ]


def test_patterns_enforce_minimum_length_and_report_code_point_offsets(spark, model):
    texts = [
        f'😀 API_key\' = "{HEX}"',
        f"{ACCESS} {ACCESS[:-1]} {HEX[:9]}",
        "token=token:abcdefgh",
    ]
    expected = [
        [("assign", 2, 38), ("hex", 14, 38)],
        [("access", 0, 20)],
        [],
        [("assign", 0, 13)],
    ]
    assert scan_texts(spark, model, [*texts, "passwd:a.b=c- secret=12345"]) == expected


def test_pattern_spans_match_reference(spark, model):
    rng = random.Random(0)
    parts = [
        *"Token secret apikey PASSWORD toKen = : ' \" é 😀 abc .".split(),
        " ",
        "\n",
        ACCESS,
        HEX,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)]
    texts += [*corpus.EDGE_CASE_TEXTS, f"é token={HEX}\n" * 20_000]
    pattern_spans = [
        [s for s in spans if s[0] != secret_scan.RANDOM_KIND]
        for spans in scan_texts(spark, model, texts)
    ]
    assert pattern_spans == [plain.find_secrets_by_pattern(text) for text in texts]


def test_detects_unseen_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    alphabets = [
        letters + string.digits,
        letters + "+/-_",
        "0123456789ABCDEF",
        letters[26:] + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    findings = scan_texts(
        spark, model, [f"use {token} here" for token in keys + IDENTIFIERS]
    )
    assert findings[: len(keys)].count([("random", 4, 36)]) >= 0.97 * len(keys)
    assert [
        name for name, spans in zip(IDENTIFIERS, findings[len(keys) :]) if spans
    ] == []


def test_randomness_model_learns_from_labels(spark):
    rows = [("ab" * 50, True), ("cd" * 50, False), (None, True), ("cdcd", None)] * 5
    samples_df = corpus.table(spark, rows, "token string, is_random boolean")
    texts = ["ab" * 10, "cd" * 10]
    trained_model, untrained_model = map(
        secret_scan.fit_randomness_model, (samples_df, samples_df.limit(0))
    )
    assert scan_texts(spark, trained_model, texts) == [[("random", 0, 20)], []]
    assert scan_texts(spark, untrained_model, texts) == [[], []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    rows = [
        (1, f'é token = "{HEX}" and {ACCESS}'),
        (2, None),
        (3, "plain"),
        (3, "plain"),
        (None, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = secret_scan.redact_secrets(
        corpus.with_conflicting_columns(docs_df), model
    )
    redacted_row = (1, 'é token = "[SECRET]" and [SECRET]')
    assert sorted_tuples(result_df, "doc_id", "text") == [
        rows[-1],
        redacted_row,
        *rows[1:-1],
    ]
    corpus.assert_conflicting_columns_preserved(docs_df, result_df)


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model):
    docs_df = spark.range(1).selectExpr("string(id) AS text")
    plan = physical_plan(secret_scan.redact_secrets(docs_df, model))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
