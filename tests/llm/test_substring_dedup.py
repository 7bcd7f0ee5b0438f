import pytest

from hazeworks.llm.substring_dedup import SentenceSpanSplitter, remove_repeated_spans
from tests.llm import corpus, plain
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import sorted_tuples, tuples


def deduplicate_texts(spark, texts):
    return dict(
        tuples(
            remove_repeated_spans(make_documents_df(spark, texts.items())),
            "doc_id",
            "text",
        )
    )


def test_keeps_only_first_occurrence_of_passage(spark):
    generator = TextGenerator()
    passage = generator.text(6)
    long_sentence = generator.sentence(60)
    a, b, c = (generator.text(2) for _ in range(3))
    texts = {
        1: f"{a} {passage} {b}\n{long_sentence}",
        2: f"{c}\n{passage.replace(' ', '  ')}\nThe end.",
        3: f"Yes. No. Maybe. {long_sentence} Yes. No. Maybe.",
        4: passage,
    }
    expected = {
        1: texts[1],
        2: f"{c}\nThe end.",
        3: "Yes. No. Maybe. Yes. No. Maybe.",
        4: "",
    }
    assert deduplicate_texts(spark, texts) == expected


def test_matches_reference_when_one_third_of_texts_share_a_passage(spark):
    generator = TextGenerator(1)
    sentence_pool = [generator.sentence(size) for size in (1, 2, 7, 9, 12, 15, 31, 32)]
    sentence_pool += ['"Go on!"', "no stop"]
    shared_passage = generator.text(5)

    def make_text(doc_id):
        parts = (
            generator.random.choices(sentence_pool, k=8)
            + [shared_passage] * (doc_id % 3 == 0)
            + [generator.text(2)]
        )
        return "".join(
            part + generator.random.choice([" ", "\n", " \n\n"]) for part in parts
        )

    texts = {doc_id: make_text(doc_id) for doc_id in range(300)}
    assert (
        deduplicate_texts(spark, texts) == plain.without_repeated_spans(texts) != texts
    )


def test_splits_sentences_on_ideographic_full_stops(spark):
    docs_df = make_documents_df(
        spark, [(1, "一二。三四。五六。"), (2, "七。一二。三四。八。")]
    )
    result_df = remove_repeated_spans(
        docs_df, SentenceSpanSplitter(sentences=2, min_words=1)
    )
    assert sorted_tuples(result_df)[1] == (
        2,
        "七。八。",
        True,
        [{"start": 2, "end": 8}],
        6,
    )


@pytest.mark.parametrize("first_letter", "一ぁァ")
def test_deduplicates_unspaced_cjk_passages_with_default_splitter(spark, first_letter):
    # Synthetic sentences of random ideographs or kana.
    letters = [chr(ord(first_letter) + n) for n in range(80)]
    rng = TextGenerator().random

    def make_text(*sizes):
        return "".join("".join(rng.choices(letters, k=size)) + "。" for size in sizes)

    passage = make_text(7, 7, 6)
    uneven_passage = make_text(20, 20, 5)
    long_sentence = make_text(32)
    short_passage = make_text(7, 6, 6)
    a, b, c, d = (make_text(9) for _ in range(4))
    originals = [passage, uneven_passage, long_sentence, short_passage]
    texts = [*originals, *originals, a + passage + b, c + long_sentence + d]
    expected = [*originals, "", "", "", short_passage, a + b, c + d]
    repeated_passage = make_text(40, 3, 35, 4)
    texts = [*texts, repeated_passage * 3]
    expected = [*expected, repeated_passage]
    assert deduplicate_texts(spark, dict(enumerate(texts))) == dict(enumerate(expected))


def test_removes_repeats_within_long_document(spark):
    passage = TextGenerator().text(5) + "\n"
    assert deduplicate_texts(spark, {1: passage * 5000}) == {1: passage}


def test_handles_edge_case_rows(spark):
    passage = TextGenerator().text()
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS * 2),
        (50, passage),
        (50, passage),
        (None, passage),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_repeated_spans(corpus.with_conflicting_columns(docs_df))
    assert sorted_tuples(result_df, "doc_id", "text") == [(None, ""), *rows[:-1]]
    corpus.assert_conflicting_columns_preserved(docs_df, result_df)
