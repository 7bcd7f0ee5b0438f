import pytest

from hazeworks.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm import corpus, plain
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import sorted_tuples


def numbered_words(prefix, count):
    return " ".join(f"{prefix}-{n}" for n in range(count))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 30, 75])
def test_jaccard_estimates_are_unbiased_after_collision_correction(bits, shared):
    minhash = MinHash(bits=bits)
    texts = [
        numbered_words(pair_id, 4 + size)
        for size in (100, shared)
        for pair_id in range(200)
    ]
    bands, signatures = minhash.sketch(*minhash.shingle_sets(texts))
    estimates = minhash.estimate(signatures[:200], signatures[200:])
    assert signatures.shape[1] * 64 == minhash.minima * bits
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.015)
    assert set(estimates >= minhash.least_estimate) == {shared == 75}
    assert (bands[:200] == bands[200:]).mean() == pytest.approx(
        (shared / 100) ** 4, abs=0.02
    )


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    shingle_counts = {n: (400, 300 - n // 2 % 2)[n % 2] for n in range(200)}
    docs_df = make_documents_df(
        spark,
        [(n, numbered_words(n // 2, size + 4)) for n, size in shingle_counts.items()],
    )
    expected = [
        (n, size, n - (n % 4 == 1), n % 4 != 1) for n, size in shingle_counts.items()
    ]
    assert sorted_tuples(find_near_duplicate_components(docs_df)) == expected


@pytest.mark.parametrize("block_rows", [16, 512])
def test_clusters_chains_and_outliers_match_brute_force(spark, block_rows):
    generator = TextGenerator(2)
    original = generator.text(12)
    boilerplate = generator.text(6)
    chain = [generator.text(12)]
    for _ in range(30):
        chain.append(generator.altered(chain[-1], 2))
    cluster = [
        generator.altered(original, generator.random.randint(1, 6)) for _ in range(150)
    ]
    boilerplate_texts = [f"{boilerplate} {generator.text(1)}" for _ in range(60)]
    texts = [
        *chain,
        *cluster,
        *boilerplate_texts,
        *[chain[9].upper()] * 100,
        *(generator.text() for _ in range(50)),
    ]
    generator.random.shuffle(texts)
    components_df = find_near_duplicate_components(
        make_documents_df(spark, enumerate(texts)), MinHash(block_rows=block_rows)
    )
    assert sorted_tuples(components_df) == plain.cluster_near_duplicates(
        dict(enumerate(texts))
    )


def test_short_and_edge_case_texts_match_brute_force(spark):
    short_texts = [
        "a b",
        "A\tB\n",
        "b a",
        "a\xa0b",
        "é",
        "É",
        "a b c d",
        "a b c d e",
        "a " * 5,
        "a " * 9,
    ]
    texts = dict(enumerate(short_texts + corpus.EDGE_CASE_TEXTS * 2))
    components_df = find_near_duplicate_components(
        make_documents_df(spark, texts.items())
    )
    assert sorted_tuples(components_df) == plain.cluster_near_duplicates(texts)


def test_handles_duplicate_rows_and_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (4, None),
        (None, "a"),
    ]
    docs_df = make_documents_df(spark, rows)
    assignments = sorted_tuples(
        find_near_duplicate_components(docs_df), "doc_id", "component_id", "kept"
    )
    canonical_rows = [(1, 1, True)] * 2
    duplicate_rows = [(2, 1, False), (2, 1, False), (3, 1, False)]
    assert assignments == [
        (None, None, True),
        *canonical_rows,
        *duplicate_rows,
        (4, 4, True),
        (4, 4, True),
    ]

    result_df = drop_near_duplicates(corpus.with_conflicting_columns(docs_df))
    assert sorted_tuples(result_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (4, "c"),
    ]
    corpus.assert_conflicting_columns_preserved(docs_df, result_df)
