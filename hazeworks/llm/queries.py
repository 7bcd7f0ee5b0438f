"""Queries that run each corpus operator on its full input table in a data directory."""

import hashlib
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from hazeworks.llm import warc
from hazeworks.llm.bpe import CHUNK_BYTES, Tokenizer, read_ranks
from hazeworks.llm.decontamination import with_contamination
from hazeworks.llm.embedding_dedup import with_duplicate_vector_components
from hazeworks.llm.language import fit_language_model, with_language
from hazeworks.llm.minhash import find_near_duplicate_components
from hazeworks.llm.quality import fit_quality_model, with_quality_score
from hazeworks.llm.secret_samples import generate_labelled_samples
from hazeworks.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    fit_randomness_model,
    with_secrets,
)
from hazeworks.llm.substring_dedup import remove_repeated_spans
from hazeworks.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hazeworks.llm.texts import map_texts
from hazeworks.llm.toxicity import fit_toxicity_model, with_toxicity_score
from hazeworks.llm.training import in_fold
from hazeworks.sources.scratch import new_scratch_path
from hazeworks.sources.tables import read_table, read_tables

# Decision threshold: scores at or above this value are predicted positive.
MIN_SCORE = 0.7

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(
    spark: SparkSession, vocab_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from `vocab_dir`, defaulting to the local $TOKENIZER_DIR."""
    vocab_dir = vocab_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Tokenizer(read_ranks(spark, f"{vocab_dir}/{MULTILINGUAL_RANKS_FILE}"))


def _is_held_out(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", _is_held_out(held_out), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus; return each text with removal counts."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "repeats_others",
        size("removed").alias("n_removed"),
        "removed_chars",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for text quality, holding a quarter out of training."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = in_fold(4, 2)
    model = fit_quality_model(docs, labels.filter(~held_out))
    return _select_predictions(with_quality_score(docs, model), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return find_near_duplicate_components(read_table(spark, data_dir, DOCUMENTS))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(spark)

    def round_trip(texts: Sequence[str]) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        packed_ids = (
            row.values.to_numpy().astype("<u4").tobytes() for row in token_ids
        )
        digests = [
            pa.array(
                [hashlib.sha256(content).hexdigest() for content in contents],
                pa.string(),
            )
            for contents in (packed_ids, tokenizer.decode(token_ids).to_pylist())
        ]
        fields = [token_ids.value_lengths().cast(pa.int64()), *digests]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return_type = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    docs = read_table(spark, data_dir, DOCUMENTS)
    digests = map_texts("text", round_trip, return_type, CHUNK_BYTES)
    return docs.withColumn("digests", digests).select("doc_id", "digests.*")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's secret spans, counts by kind and a digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scanned = with_secrets(docs, fit_randomness_model(generate_labelled_samples(docs)))

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    docs, benchmark = read_tables(spark, data_dir, DOCUMENTS, BENCHMARK)
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").alias("n_items"),
        array_join("item_ids", ",").alias("items"),
        "fewest_edits",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisit records, and read them back."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, PAGES), archive_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_records(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(4, 2)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", _is_held_out(held_out), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding a third out of training."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    return _select_predictions(with_toxicity_score(docs, model), held_out)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and `kept` flag, comparing within labels."""
    components = with_duplicate_vector_components(
        read_table(spark, data_dir, EMBEDDINGS)
    )
    return components.select("vec_id", "n_links", "component_id", "kept")
