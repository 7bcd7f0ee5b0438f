import math

import numpy as np
import pytest

from hazeworks.llm.embedding_dedup import (
    RandomProjectionParams,
    with_duplicate_vector_components,
)
from hazeworks.llm.tables import EMBEDDINGS
from tests.llm import corpus, plain
from tests.support import sorted_tuples

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def classes(spark, rows, params=RandomProjectionParams()):
    vectors_df = corpus.table(spark, rows, EMBEDDINGS.ddl)
    return sorted_tuples(
        with_duplicate_vector_components(vectors_df, params), *RESULT_COLUMNS
    )


def random_vector_at_cosine(vector, cosine, rng):
    """Return a randomly oriented and scaled vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return rng.uniform(1, 9) * (
        cosine * unit + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(orthogonal)
    )


def test_links_only_pairs_above_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    originals = list(rng.normal(size=(1500, 32)))
    neighbours = [
        random_vector_at_cosine(vector, (0.9801, 0.9799)[n % 2], rng)
        for n, vector in enumerate(originals)
    ]
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(originals + neighbours)]
    actual = classes(spark, rows, RandomProjectionParams(window=16))
    assert (
        actual == plain.cluster_embeddings(rows)
        and sum(row[1] for row in actual) == 1500
    )


@pytest.mark.parametrize(
    "method",
    [RandomProjectionParams(window=48, block_rows=40), RandomProjectionParams()],
)
def test_counts_all_links_in_cluster_larger_than_window(spark, method):
    rng = np.random.default_rng(1)
    centre, *others = rng.normal(size=(300, 32))
    cluster = [
        random_vector_at_cosine(centre, rng.uniform(0.988, 0.999), rng)
        for _ in range(600)
    ]
    chain = [others[0]]
    for _ in range(20):
        chain.append(random_vector_at_cosine(chain[-1], 0.985, rng))
    vectors = rng.permutation([*cluster, *chain, *others, *[cluster[0]] * 50])
    rows = [(n, vector.tolist(), int(n % 10 == 0)) for n, vector in enumerate(vectors)]
    assert classes(spark, rows, method) == plain.cluster_embeddings(rows)


def test_finds_vector_linked_to_single_member_of_dense_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = []
    for dim in (64, 96):
        centre = rng.normal(size=dim)
        cluster = [random_vector_at_cosine(centre, 0.998, rng) for _ in range(900)]
        vectors += cluster + [
            random_vector_at_cosine(member, 0.9801, rng) for member in cluster[:60]
        ]
    rows = [(n, vector.tolist(), len(vector)) for n, vector in enumerate(vectors)]
    assert classes(
        spark, rows, RandomProjectionParams(window=8)
    ) == plain.cluster_embeddings(rows)


def test_finds_near_duplicates_in_dense_cluster_of_non_duplicates(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    cluster = [random_vector_at_cosine(centre, 0.97, rng) for _ in range(3000)]
    near_duplicates = [
        random_vector_at_cosine(vector, 0.9801, rng) for vector in cluster[:300]
    ]
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate(cluster + near_duplicates)
    ]
    rows += [(-1 - n, vector, 2) for n, vector, _ in rows[:100]]
    actual = classes(spark, rows, RandomProjectionParams(window=8, block_rows=200))
    assert sum(row[1] for row in actual) == 600 and actual == plain.cluster_embeddings(
        rows
    )


def test_pass_count_increases_with_vector_count():
    passes = [
        RandomProjectionParams().passes(num_vectors)
        for num_vectors in (0, 10**4, 10**9)
    ]
    assert passes == sorted(set(passes)) and passes[0] > 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [
        (30, [1e-30, 0.0], 1),
        (31, [3e38, 1.0], 1),
        (31, [3e38, 1.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    vectors_df = corpus.table(spark, rows, EMBEDDINGS.ddl)
    result_df = with_duplicate_vector_components(
        corpus.with_conflicting_columns(vectors_df)
    )

    linked_rows = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *singletons,
        *linked_rows,
    ]
    corpus.assert_conflicting_columns_preserved(vectors_df, result_df)
