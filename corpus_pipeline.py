"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and benchmark tables. Every stage except the last returns the `documents` schema and drops
extra columns. See each stage's operator for how it handles nulls, empty texts and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hazeworks.llm.bpe import with_token_ids
from hazeworks.llm.decontamination import with_contamination
from hazeworks.llm.minhash import drop_near_duplicates
from hazeworks.llm.quality import fit_quality_model, with_quality_score
from hazeworks.llm.queries import MIN_SCORE, load_multilingual_tokenizer
from hazeworks.llm.secret_samples import generate_labelled_samples
from hazeworks.llm.secret_scan import fit_randomness_model, redact_secrets
from hazeworks.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from hazeworks.llm.training import in_fold
from hazeworks.session import build_session
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Keep all of them if there are no training labels."""
    docs = DOCUMENTS.conform(docs)
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, LABELS).filter(~in_fold(4, 2))
    )
    if not model.examples:
        return docs
    return DOCUMENTS.conform(
        with_quality_score(docs, model).filter(col("score") >= MIN_SCORE)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = with_contamination(
        DOCUMENTS.conform(docs), read_table(spark, sf_dir, BENCHMARK)
    )
    return DOCUMENTS.conform(flagged_df.filter(~col("contaminated")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` from the redacted text. No documents are dropped."""
    docs = DOCUMENTS.conform(docs)
    redacted_df = redact_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs))
    )
    return DOCUMENTS.conform(redacted_df.withColumn("n_chars", length("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `n_tokens` and `token_ids`, verified by a round-trip decode."""
    return with_token_ids(
        DOCUMENTS.conform(docs), load_multilingual_tokenizer(spark)
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
