"""Tests for the helpers shared by multiple operators."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hazeworks.llm import arrays, classes, spans, texts, tiles, training
from tests.llm import plain
from tests.llm.corpus import make_documents_df, table
from tests.support import sorted_tuples, tuples


def test_segment_hash_depends_only_on_own_values_and_order():
    values = np.array([1, 2, 2, 1, 1, 2, 0, 0, 0])
    offsets = np.array([0, 2, 4, 4, 6, 7, 9])
    hashes = arrays.hash_segments(values, offsets).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5


def test_chunks_cover_all_rows_without_splitting_texts():
    column = pa.array(["x" * 500, None, "y" * 5000, "z"])
    assert texts.chunk_slices(column, 1000) == [slice(0, 3), slice(3, 4)]
    assert texts.chunk_slices(column[:0]) == [slice(0, 0)]


def test_ngrams_do_not_cross_text_boundaries():
    def get_first_text_buckets(*chunk):
        characters = texts.normalize_characters(chunk, str.isalpha)
        size = characters.offsets[1]
        return [
            buckets[:size].tolist()
            for buckets in texts.ngram_buckets(characters, range(1, 9), 20)
        ]

    assert (
        get_first_text_buckets("Ab, c!")
        == get_first_text_buckets("ab c", "", "de")
        != get_first_text_buckets("abc")
    )


def test_overlapping_spans_are_merged_and_replaced_by_code_point_offset(spark):
    rows = [("😀b﻿defgh", [(6, 7), (0, 2), (3, 6), (4, 5)]), ("abc", []), (None, None)]
    df = table(spark, rows, "text string, spans array<struct<start: int, end: int>>")
    result_df = df.select(
        spans.replace_spans(col("text"), spans.merge_spans(col("spans")), "_")
    )
    assert sorted_tuples(result_df) == [(None,), ("_﻿_h",), ("abc",)]


def test_each_pair_with_active_member_is_assigned_to_exactly_one_bounded_tile(spark):
    rows = [(min(n % 12, 3), n, n % 5 == 0 and n % 12 != 1, 0.1) for n in range(120)]
    members_df = table(
        spark, rows, "group bigint, member bigint, active boolean, weight double"
    )
    sides_by_tile = {}
    for *tile_key, second, member in tuples(
        tiles.assign_tiles(members_df), *tiles.TILE_KEYS, "second", "member"
    ):
        sides_by_tile.setdefault(tuple(tile_key), ([], []))[second].append(member)

    pairs = []
    for (_, low, high), (first, second) in sides_by_tile.items():
        assert len(first) + len(second) < 40
        pairs += (
            combinations(first, 2)
            if low == high
            else [(a, b) for a in first for b in second]
        )
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected


def test_rebatching_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3])
    ]
    actual = [
        (batch["key"].tolist(), offsets.tolist())
        for batch, offsets in tiles.rebatch_by_group(batches, ["key"])
    ]
    assert actual == [([1], [0, 1]), ([2, 2, 2], [0, 3]), ([3], [0, 1])]


@pytest.mark.parametrize("task_edges", [0, classes.MAX_TASK_EDGES])
def test_connected_components_are_independent_of_task_edge_limit(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(classes, "MAX_TASK_EDGES", task_edges)
    rng = random.Random(1)
    edges = [(rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(120)]
    expected_roots = plain.components(range(-50, 150), edges)
    components_df = classes.find_connected_components(
        table(spark, edges, "a bigint, b bigint")
    )
    assert dict(tuples(components_df)) == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_sampling_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs_df = make_documents_df(
        spark, [(n, f"text {n}") for n in [*range(300), 5, 5, None]]
    )
    label_rows = [(n, n % 2) for n in range(1, 900)] + [
        (0, None),
        (1, 0),
        (2, 7),
        (None, 1),
    ]
    labels_df = table(spark, label_rows, "doc_id bigint, toxic int")
    all_examples = sorted_tuples(
        training.sample_labelled_texts(docs_df, labels_df, "toxic", 1000)
    )
    assert all_examples == [(n, n % 2, f"text {n}") for n in range(2, 300)]
    sample = sorted_tuples(
        training.sample_labelled_texts(docs_df, labels_df, "toxic", 40)
    )
    assert sample == sorted_tuples(
        training.sample_labelled_texts(docs_df.coalesce(1), labels_df, "toxic", 40)
    )
    assert len(sample) == 40


def test_optimiser_converges_or_warns():
    scales = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 1.0])

    def quadratic_objective(point):
        return 1 + scales @ (point - target) ** 2, 2 * scales * (point - target)

    assert training.minimise(quadratic_objective, np.zeros(3)) == pytest.approx(
        target, abs=1e-2
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        training.minimise(quadratic_objective, np.zeros(3), max_steps=1)
