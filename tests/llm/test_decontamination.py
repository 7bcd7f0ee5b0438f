import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazeworks.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    with_contamination,
)
from hazeworks.llm.edit_hashing import calibrate_hashes, fewest_edits
from hazeworks.llm.tables import BENCHMARK
from tests.llm import corpus, plain
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import sorted_tuples

SYMBOLS = st.integers(0, 3)


def apply_random_edits(generator, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = generator.random.randrange(
            len(words)
        ), generator.random.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_deleted] = generator.words(num_inserted)
    return words


@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert fewest_edits(pattern, text) == plain.fewest_edits(pattern, text)


def test_hash_table_count_increases_with_edits_and_recall():
    table_counts = [
        len(calibrate_hashes(40, *params).tables)
        for params in [(2, 0.9), (8, 0.9), (8, 0.99)]
    ]
    assert table_counts == sorted(set(table_counts))


@pytest.mark.parametrize("size", [5, 15, 40, 64, 200])
def test_search_meets_target_recall_at_edit_limit(size):
    generator = TextGenerator(size)
    items = [generator.words(size) for _ in range(500)]
    contaminated_docs = [
        generator.words(n % 20)
        + apply_random_edits(generator, item, size // 5)
        + generator.words(n % 7)
        for n, item in enumerate(items)
    ]
    index = BenchmarkIndex([" ".join(item) for item in items])
    true_positives = {
        text_idx
        for text_idx, item_idx, _ in index.search(
            [" ".join(words) for words in contaminated_docs]
        )
        if text_idx == item_idx
    }
    assert len(true_positives) >= MatchTolerance.recall * len(items)


def test_search_results_and_edit_distances_match_brute_force():
    generator = TextGenerator(3, "ba ke di")
    items = [generator.words(size) for size in (1, 2, 9, 20, 33, 70)]
    texts = [
        generator.words(9)
        + apply_random_edits(generator, item, num_edits)
        + generator.words(9)
        for item in items[2:]
        for num_edits in (0, 1, len(item) // 8, len(item) // 2)
    ]
    distances = [
        (text_idx, item_idx, plain.fewest_edits(item, text))
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
    ]
    expected = [match for match in distances if match[2] <= len(items[match[1]]) // 5]
    index = BenchmarkIndex([" ".join(item) for item in items])
    assert sorted(index.search([" ".join(text) for text in texts])) == expected


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_matching_is_invariant_to_case_punctuation_and_block_size(spark, block_bytes):
    generator = TextGenerator(4)
    first, second, third = (generator.text(3) for _ in range(3))
    midpoint = len(third) // 2
    texts = [
        generator.text(5000) + "\n" + first,
        "!! ".join(second.upper().split()) + " " + generator.altered(first, 2),
        generator.altered(second, 3),
        third[:midpoint],
        third[midpoint:],
    ]
    benchmark_df = corpus.table(spark, enumerate([first, second, third]), BENCHMARK.ddl)
    result_df = with_contamination(
        make_documents_df(spark, enumerate(texts)),
        benchmark_df,
        block_bytes=block_bytes,
    )
    assert sorted_tuples(
        result_df, "doc_id", "contaminated", "item_ids", "fewest_edits"
    ) == [
        (0, True, [0], 0),
        (1, True, [0, 1], 0),
        (2, True, [1], 3),
        (3, False, [], None),
        (4, False, [], None),
    ]


def test_handles_edge_case_rows(spark):
    item = TextGenerator().text(3)
    items = [(1, item), (1, item), (2, item), (3, None), (4, "?!"), (None, "1 2 3")]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(corpus.EDGE_CASE_TEXTS),
            (50, item),
            (50, item),
            (50, "a"),
            (None, item),
        ],
    )
    result_df = with_contamination(
        corpus.with_conflicting_columns(docs_df),
        corpus.table(spark, items, BENCHMARK.ddl),
    )
    clean_rows = [(n, []) for n in [*range(len(corpus.EDGE_CASE_TEXTS)), 50]]
    assert sorted_tuples(result_df, "doc_id", "item_ids") == [
        (None, [1, 2]),
        *clean_rows,
        *[(50, [1, 2])] * 2,
    ]
    corpus.assert_conflicting_columns_preserved(docs_df, result_df)
