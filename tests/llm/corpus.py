"""Helpers for building small synthetic corpora and edge-case inputs for operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Covers texts with no words, unusual characters, and a single million-character word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "﻿😀 İß́ \x85",
    "1 2 3",
    "x" * 1_000_000,
]

# Names of temporary columns used internally by the operators and their joins.
CONFLICTING_COLUMNS = "key row salt _salt _salts _key count member group label cuts items listed a.b".split()


class TextGenerator:
    """Generates random text with words built from the given syllables."""

    def __init__(
        self, seed: int = 0, syllables: str = "ba ke di lo mu na re si to vu el an"
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        syllable_counts = (self.random.randint(1, 4) for _ in range(count))
        return [
            "".join(self.random.choices(self._syllables, k=n)) for n in syllable_counts
        ]

    def sentence(self, num_words: int = 10) -> str:
        return " ".join(self.words(num_words)).capitalize() + "."

    def text(self, num_sentences: int = 8) -> str:
        return " ".join(
            self.sentence(self.random.randint(5, 15)) for _ in range(num_sentences)
        )

    def altered(self, text: str, num_changes: int) -> str:
        """Return the text with `num_changes` randomly chosen words replaced by new ones."""
        words = text.split()
        for index in self.random.sample(range(len(words)), num_changes):
            words[index] = f"new{self.random.getrandbits(40)}"
        return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), ddl
    ).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_conflicting_columns_preserved(
    original_df: DataFrame, result_df: DataFrame
) -> None:
    arrow_table = result_df.toArrow()
    assert len(arrow_table)
    for name in set(CONFLICTING_COLUMNS) - set(original_df.columns):
        assert set(arrow_table[name].to_pylist()) == {name}
