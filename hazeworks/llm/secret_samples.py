"""Synthetic training data for the secret scanner's Markov chains, for corpora without labels.

Secret keys are random by construction, so hash digests in common encodings are representative
positive samples. Negative samples are identifiers built from corpus words and words common in
source code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    date_add,
    date_format,
    explode,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from hazeworks.llm.secret_scan import ALPHABET
from hazeworks.llm.training import bounded_sample
from hazeworks.sources.scratch import stage_to_parquet

# Words commonly found in identifiers, file paths and URLs.
CODE_WORDS = """
abstract access account action adapter add address analysis api application archive argument array
async attribute auth background base batch binary block body buffer build button cache callback
category change channel check child class client close cluster code collection column command common
component config connection content context controller convert count create current data database
date debug default delete description device directory display document download element empty
enable encoding engine entry environment error event example exception execute export factory field
file filter find first format frame function generate get global group handler header height helper
history host http id image import index info input instance interface item java job json key label
language layout length level library limit line link list load local lock log main manager map max
memory message method model module name network new next node number object offset open option order
output package page parameter parent parse path policy process product project property provider
public query queue read record release remove report request resource response result row run save
schema search security select server service session set settings size source start state status
storage stream string system table task test text thread time type update url user utils value
version view width window with worker write xml zone
""".split()


def _choose_by_hash(choices: list[Column], *keys: Column | str) -> Column:
    return array(*choices)[pmod(xxhash64(*keys), lit(len(choices))).cast("int")]


def _random_token(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = substring(F.base64(unhex(hex_digest)), 1, 42)
    alnum = translate(base64, "+/", "")
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
    ]
    return _choose_by_hash([*encodings, upper(alnum), F.lower(alnum)], seed)


def _format_identifier(phrase: Column) -> Column:
    """Format a phrase in a common identifier style, sometimes with a number or date suffix."""
    phrase_hash = pmod(xxhash64(phrase), lit(10_000)).cast("int")
    date = date_format(date_add(lit("2000-01-01"), phrase_hash), "yyyy MM dd")
    suffixed = [
        concat_ws(" ", phrase, n.cast("string")) for n in (phrase_hash % 100, date)
    ]
    words = _choose_by_hash([phrase] * 10 + suffixed, phrase, lit("number"))
    lower, title = F.lower(words), initcap(words)
    cased = _choose_by_hash(
        [lower, lower, title, title, upper(words)], phrase, lit("case")
    )
    separator = _choose_by_hash(
        [lit(sep) for sep in ("", "", "_", "_", "-", "/")], phrase, lit("joint")
    )
    return replace(cased, lit(" "), separator)


def generate_labelled_samples(
    docs: DataFrame, size: int = 20_000, max_documents: int = 1_000
) -> DataFrame:
    """Generate (`token`, `is_random`) rows: `size` random strings and up to `2 * size` identifiers.

    Up to half of the identifiers are built from phrases in at most `max_documents` documents. Runs
    of a single character, as in separator lines and placeholders, are added as non-random samples.
    """
    seeds = docs.sparkSession.range(size)
    words = [lit(word) for word in CODE_WORDS]
    code_phrases = seeds.select(
        concat_ws(" ", *(_choose_by_hash(words, "id", lit(n)) for n in range(3)))
    )

    sampled_ids = bounded_sample(docs.select("doc_id"), "doc_id", max_documents)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    matches = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]{2,40}(?: [A-Za-z]{2,40}){2}\b"), 0
    )
    phrases = stage_to_parquet(
        texts.select(explode(matches).alias("phrase")).distinct(), "phrases"
    )

    phrases = bounded_sample(phrases, "phrase", size).union(code_phrases)
    identifiers = phrases.select(_format_identifier(col("phrase")))
    runs = seeds.limit(1).select(
        explode(lit([character * 200 for character in ALPHABET]))
    )
    negatives = identifiers.union(runs).withColumn("is_random", lit(False))
    positives = seeds.select(_random_token(col("id")), lit(True))
    return negatives.union(positives).toDF("token", "is_random")
