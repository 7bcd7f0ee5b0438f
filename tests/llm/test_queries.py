"""End-to-end tests for the named corpus queries and the corpus pipeline."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hazeworks.catalog import get_equivalent_sql
from hazeworks.llm import queries, tables
from hazeworks.operators import joins
from hazeworks.session import using_settings
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tables import read_table
from tests.llm import corpus, plain
from tests.support import assert_same_rows, sorted_tuples, tuples, write_records

TABLES = (
    tables.DOCUMENTS,
    tables.LABELS,
    tables.BENCHMARK,
    tables.PAGES,
    tables.EMBEDDINGS,
)
QUERIES = (
    queries.repeated_passages,
    queries.quality_scores,
    queries.near_duplicates,
    queries.token_round_trip,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.archive_round_trip,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicate_vectors,
    corpus_pipeline.run,
)


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def write_corpus_folder(data_dir, **rows):
    for table in TABLES:
        records = (dict(zip(table.columns, row)) for row in rows.get(table.name, []))
        write_records(data_dir / f"{table.name}.parquet", table, records)
    return str(data_dir)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so every join is planned as it would be for large tables."""
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.archive_round_trip])
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, sample_dir, nothing_is_small, query
):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table.name}.parquet").create_view(
                table.name
            )
        assert_same_rows(
            query(spark, sample_dir),
            pa.table(connection.sql(get_equivalent_sql(query))),
        )


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.archive_round_trip])
def test_executor_loss_does_not_change_results(spark, sample_dir, request, query):
    baseline = query(spark, sample_dir).toArrow()
    request.getfixturevalue("losing_executors")
    assert_same_rows(query(spark, sample_dir), baseline)


def test_repeated_passages_matches_reference_without_broadcast_joins(
    spark, sample_dir, texts, nothing_is_small
):
    deduplicated = tuples(
        queries.repeated_passages(spark, sample_dir), "doc_id", "text"
    )
    assert dict(deduplicated) == plain.without_repeated_spans(texts)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    def normalize_and_pad(text):
        return f" {' '.join(plain.tokenize_words(text))} "

    items = [
        normalize_and_pad(item)
        for item in column(sample_dir, "benchmark", "text").values()
    ]
    expected = {
        n: any(map(normalize_and_pad(text).__contains__, items))
        for n, text in texts.items()
    }
    actual = tuples(
        queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    assert dict(actual) == expected and any(expected.values())


def test_token_digests(spark, sample_dir, texts):
    encoded_texts = (
        queries.load_multilingual_tokenizer(spark)
        .encode(list(texts.values()))
        .to_pylist()
    )
    assert sorted_tuples(queries.token_round_trip(spark, sample_dir)) == sorted(
        (
            n,
            len(token_ids),
            sha256(np.array(token_ids, "<u4").tobytes()),
            sha256(text.encode()),
        )
        for (n, text), token_ids in zip(texts.items(), encoded_texts)
    )


def test_secret_digests(spark, sample_dir, texts):
    def build_expected_row(doc_id):
        spans = plain.find_secrets_by_pattern(texts[doc_id])
        counts = (
            [kind for kind, *_ in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            sha256(",".join(":".join(map(str, s)) for s in spans).encode()),
        )

    actual = sorted_tuples(queries.secret_findings(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        build_expected_row(doc_id) for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize(
    ("query", "truth", "answer", "fold", "least_accuracy"),
    [
        (queries.quality_scores, ("labels", "quality"), "predicted", (4, 2), 0.97),
        (queries.toxicity_scores, ("labels", "toxic"), "predicted", (3, 1), 0.92),
        (queries.document_languages, ("documents", "lang"), "lang_pred", (4, 2), 0.98),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, query, truth, answer, fold, least_accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    labels = column(sample_dir, *truth)
    result = sorted_tuples(
        query(spark, sample_dir), "doc_id", "held_out", answer, "score"
    )
    assert all(held_out == is_held_out(n) for n, held_out, *_ in result)
    is_correct = [
        predicted == labels[n]
        for n, held_out, predicted, _ in result
        if held_out and n in labels
    ]
    assert np.mean(is_correct) >= least_accuracy

    rows_by_table = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    }
    for row in rows_by_table[truth[0]]:
        if is_held_out(row["doc_id"]):
            row[truth[1]] = None
    masked_dir = write_corpus_folder(
        tmp_path,
        **{name: map(dict.values, table) for name, table in rows_by_table.items()},
    )
    assert (
        sorted_tuples(query(spark, masked_dir), "doc_id", "held_out", answer, "score")
        == result
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus_folder(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda query: tuples(query(spark, data_dir)), QUERIES))


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator = corpus.TextGenerator()
    item = generator.text(3)
    clean_texts = [generator.text(12) for _ in range(120)]
    low_quality_texts = [
        generator.text().upper().replace(" ", "$$$ ") for _ in range(40)
    ]
    # The password is a dummy test value.
    secret_text = generator.text(30) + " My password: opensesame is safe."
    dirty_texts = [
        generator.altered(clean_texts[0], 1),
        f"{generator.text()} {item}",
        secret_text,
    ]
    rows = [
        (n, text, None, "web", len(text))
        for n, text in enumerate(clean_texts + low_quality_texts + dirty_texts)
    ]
    labels = [(n, int(n < 120), 0) for n in range(160)]
    data_dir = write_corpus_folder(
        tmp_path, documents=[*rows, rows[5]], labels=labels, benchmark=[(1, item)]
    )

    docs_df, ids_by_stage = read_table(spark, data_dir, tables.DOCUMENTS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_to_parquet(
            stage(spark, corpus.with_conflicting_columns(docs_df), data_dir), "stage"
        )
        assert docs_df.dtypes == list(tables.DOCUMENTS.columns.items())
        ids_by_stage.append([n for (n,) in sorted_tuples(docs_df, "doc_id")])
    clean_ids = list(range(120))
    assert ids_by_stage == [
        [*sorted([*clean_ids, 5]), 160, 161, 162],
        [*clean_ids, 161, 162],
        [*clean_ids, 162],
        [*clean_ids, 162],
    ]

    redacted_text = secret_text.replace("opensesame", "[SECRET]")
    tokens = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").toArrow()
    decoded = queries.load_multilingual_tokenizer(spark).decode(
        tokens["token_ids"].combine_chunks()
    )
    assert decoded.to_pylist() == [
        text.encode() for text in [*clean_texts, redacted_text]
    ]
    assert tokens["n_chars"].to_pylist() == [
        len(text) for text in [*clean_texts, redacted_text]
    ]


def test_pipeline_without_labels_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (n, text and text[:60_000]) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ] + [(None, "a")]
    result_df = corpus_pipeline.run(
        spark, write_corpus_folder(tmp_path, documents=rows)
    )
    assert [row[0] for row in sorted_tuples(result_df, "doc_id")] == [
        None,
        *range(len(rows) - 1),
    ]
