"""Detect credentials in text using regex patterns and a token randomness score.

Two character-level Markov chains are trained on labelled samples: one on random strings, one on
ordinary identifiers. A long token is flagged as a secret if it is far more likely under the first
chain, which catches keys that no pattern matches. Only built-in Spark functions are used, and
scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hazeworks.llm.spans import let, merge_spans, replace_spans, prefix_scan


class SecretPattern(NamedTuple):
    """A regex for one kind of secret.

    `group` captures the secret value and must end the match. Values shorter than `min_length` are
    ignored.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# Pattern order breaks ties between spans with the same start offset.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Pseudocount added to every transition to avoid zero probabilities.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram over `ALPHABET`.

    A token is classified as random if it has at least `min_length` characters and its log ratios
    sum to at least `min_log_ratio`.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 20
    min_log_ratio: float = 12.0

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio. Bigrams outside `ALPHABET` contribute zero."""
        table = split(lit(" ".join(f"{r:.2f}" for r in self.log_ratios)), " ")
        ratios = table.cast("array<double>")
        return aggregate(
            _bigram_indices(token), lit(0.0), lambda acc, i: acc + ratios[i]
        )


def _bigram_indices(token: Column) -> Column:
    """Return the index of each bigram in a token whose characters are both in `ALPHABET`."""

    def encode_bigrams(codes: Column) -> Column:
        indices = transform(
            codes, lambda code, i: get(codes, i - 1) * len(ALPHABET) + code
        )
        return array_compact(indices)

    def encode_character(character: Column) -> Column:
        position = F.position(character, lit(ALPHABET))
        return when(position > 0, position - 1)

    return let(transform(split(token, ""), encode_character), encode_bigrams)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all rows of `samples`, using its `token` and `is_random` columns.

    Rows containing a null are ignored. With no samples, no token is classified as random. Only the
    transition counts (fewer than 9,000) are collected to the driver.
    """
    bigrams = samples.select(
        "is_random", explode(_bigram_indices(col("token"))).alias("pair")
    )
    counts = Counter()
    state_totals = Counter()
    num_states = len(ALPHABET)
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random, bigram] = count
        state_totals[is_random, bigram // num_states] += count

    def transition_prob(is_random: bool, bigram: int) -> float:
        observed = counts[is_random, bigram]
        total = state_totals[is_random, bigram // num_states]
        return (observed + _SMOOTHING) / (total + _SMOOTHING * num_states)

    ratios = (
        math.log(transition_prob(True, i) / transition_prob(False, i))
        for i in range(num_states**2)
    )
    return RandomnessModel(tuple(ratios))


def _find_match_spans(text: Column, pattern: SecretPattern, order: int) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return struct(
            (end - length(match)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern.regex)).otherwise(matches)
        leading_gaps = F.slice(gaps, 1, size(matches))
        lengths = zip_with(
            leading_gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), build_span)

    spans = let(regexp_extract_all(text, lit(pattern.regex), 0), locate_matches)
    return F.filter(spans, lambda s: length(s["value"]) >= pattern.min_length)


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return each secret's `kind`, `start` and exclusive `end` in code points, ordered by start.

    `value_start` is the offset of the secret value, after any assignment prefix. Spans from
    different patterns may overlap. A random token is included unless a pattern matched exactly the
    same span. Null text yields an empty array.
    """
    text = coalesce(text, lit(""))
    kinds = lit([pattern.kind for pattern in SECRET_PATTERNS] + [RANDOM_KIND])
    token_pattern = SecretPattern(
        RANDOM_KIND, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{model.min_length},}}"
    )
    random_spans = F.filter(
        _find_match_spans(text, token_pattern, len(SECRET_PATTERNS)),
        lambda token: model.log_ratio(token["value"]) >= model.min_log_ratio,
    )

    def format_span(span: Column) -> Column:
        bounds = (span[name].alias(name) for name in ("start", "end"))
        value_start = (span["end"] - length(span["value"])).alias("value_start")
        return struct(kinds[span["order"]].alias("kind"), *bounds, value_start)

    def deduplicate(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            # Spans with the same start are adjacent, and a random token sorts last among them.
            previous = array(
                *(get(spans, i - lag) for lag in range(1, len(SECRET_PATTERNS) + 1))
            )
            start, end = span["start"], span["end"]
            is_duplicate = exists(
                previous, lambda s: (s["start"] == start) & (s["end"] == end)
            )
            return (span["order"] < len(SECRET_PATTERNS)) | ~coalesce(
                is_duplicate, lit(False)
            )

        return F.filter(spans, should_keep)

    pattern_spans = (
        _find_match_spans(text, pattern, order)
        for order, pattern in enumerate(SECRET_PATTERNS)
    )
    return transform(
        let(sort_array(concat(*pattern_spans, random_spans)), deduplicate), format_span
    )


def with_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a `secrets` column by applying `find_secret_spans` to each full text independently."""
    return docs.withColumn("secrets", find_secret_spans(col("text"), model))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret value in `text` with `mask`, merging overlaps. Nulls are preserved."""
    text = col("text")
    value_spans = transform(
        find_secret_spans(text, model), lambda s: s.withField("start", s["value_start"])
    )
    masked = let(
        merge_spans(value_spans), lambda spans: replace_spans(text, spans, mask)
    )
    return docs.withColumn("text", masked)
