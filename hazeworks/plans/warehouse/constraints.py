"""Validate the star schema constraints, which Parquet cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    length,
    lit,
    size,
    struct,
    unix_date,
)

from hazeworks.functions.numbers import is_finite
from hazeworks.functions.text import true_condition_names
from hazeworks.operators.joins import broadcast_if_small, join_dimension
from hazeworks.operators.rows import first_per_key, union_all
from hazeworks.schemas import FACT_COLUMNS, MEASUREMENT_BATCHES, MEASUREMENTS, Table
from hazeworks.session import run_concurrently
from hazeworks.sources.scratch import checkpoint, stage_to_parquet
from hazeworks.sources.tables import write_table

FACT_KEY = list(MEASUREMENTS.key)
REQUIRED_FACT_COLUMNS = (*FACT_KEY, "value")

# Maximum length, in characters, of each warehouse text column.
FACT_TEXT_LIMITS = {
    "pollutant": 50,
    "pollutant_display": 50,
    "units": 30,
    "month_name": 20,
    "weekday": 20,
}
STATION_TEXT_LIMITS = {"location_name": 255, "city": 150, "state": 100, "country": 100}

# Filter scans with an IN list for up to this many dates, and with a range predicate beyond that.
_MAX_LISTED_DATES = 1000

ACCEPTED_FACTS = "accepted_facts"
VIOLATION_COUNTS = "violation_counts"
REJECTED_FACTS = Table(
    "rejected_facts",
    {**MEASUREMENT_BATCHES.columns, "rules": "array<string>"},
    key=("row_id",),
)


class ConstraintError(RuntimeError):
    """Raised when rows about to be committed violate a constraint."""


def length_violation_rules(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    return {f"long_{name}": length(name) > limit for name, limit in max_lengths.items()}


def has_violations() -> Column:
    return size("rules") > 0


def _integrity_rules() -> dict[str, Column]:
    return {
        **{f"null_{name}": col(name).isNull() for name in REQUIRED_FACT_COLUMNS},
        "not_finite_value": ~is_finite(col("value")),
        "unknown_station": col("location_id").isNotNull()
        & col("_has_station").isNull(),
    }


def _with_violations(
    facts: DataFrame, id_column: str, stations: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    station_keys = stations.select("location_id", lit(True).alias("_has_station"))
    joined = join_dimension(facts, station_keys, "location_id", [id_column], "left")
    return joined.select(*facts.columns, true_condition_names(rules).alias("rules"))


def validate_rows(batches: DataFrame, stations: DataFrame) -> DataFrame:
    """List each staged fact's row-level violations in `rules`. Upserts accept rows with none."""
    rules = {**_integrity_rules(), **length_violation_rules(FACT_TEXT_LIMITS)}
    return _with_violations(batches, "row_id", stations, rules)


def get_latest_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid row with the highest `row_id` for each key."""
    latest_df = first_per_key(
        validated_df.filter(~has_violations()), FACT_KEY, [desc("row_id")]
    )
    return latest_df.select(*FACT_COLUMNS)


def find_existing_keys(batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staged keys that already exist in the fact table.

    The fact scan is pruned to the staged dates. For a small batch, the keys are broadcast to
    avoid shuffling the facts.
    """
    staged_keys = stage_to_parquet(
        batches.select(*FACT_KEY).dropna().distinct(), "staged-keys"
    )
    date = col("measurement_date")
    epoch_days = sorted(
        day for (day,) in staged_keys.select(unix_date(date)).distinct().collect()
    )
    if len(epoch_days) > _MAX_LISTED_DATES:
        date_filter = date.between(
            *(date_from_unix_date(lit(epoch_days[i])) for i in (0, -1))
        )
    else:
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
        date_filter = expr(f"measurement_date IN ({dates_sql or 'NULL'})")
    return (
        facts.filter(date_filter)
        .select(*FACT_KEY)
        .join(broadcast_if_small(staged_keys), FACT_KEY, "semi")
    )


def validate_insert(
    batches: DataFrame, facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add `rules`, listing the row-level violations and key conflicts an insert would cause."""
    first_rows = (
        batches.dropna(subset=FACT_KEY)
        .groupBy(*FACT_KEY)
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", lit(True).alias("_is_first"))
    )
    key = struct(*FACT_KEY).alias("_fact_key")
    existing_keys = stage_to_parquet(
        find_existing_keys(batches, facts).select(key, lit(True).alias("_is_stored")),
        "keys",
    )
    has_key = (
        size(true_condition_names({name: col(name).isNull() for name in FACT_KEY})) == 0
    )
    key_conflicts = true_condition_names(
        {
            "repeated_key": has_key & col("_is_first").isNull(),
            "stored_key": col("_is_stored"),
        }
    )
    validated_df = validate_rows(batches, stations).select("*", key)
    return (
        join_dimension(
            validated_df,
            existing_keys,
            "_fact_key",
            ["row_id"],
            "left",
            batches.select(key),
        )
        .join(first_rows, "row_id", "left")
        .select(*batches.columns, concat("rules", key_conflicts).alias("rules"))
    )


def validate_batches(
    batches: DataFrame, facts: DataFrame, stations: DataFrame, output_dir: str
) -> DataFrame:
    """Write accepted facts, rejected facts and per-rule counts, and return one row per violation."""
    validated_df = checkpoint(validate_insert(batches, facts, stations))
    violations = validated_df.select(
        "row_id", explode("rules").alias("rule"), "batch_no"
    )
    counts_by_rule = violations.groupBy("rule").agg(count("*").alias("row_count"))
    run_concurrently(
        batches.sparkSession,
        lambda: write_table(
            validated_df.filter(~has_violations()).drop("rules"),
            output_dir,
            ACCEPTED_FACTS,
        ),
        lambda: write_table(
            validated_df.filter(has_violations()), output_dir, REJECTED_FACTS
        ),
        lambda: write_table(counts_by_rule, output_dir, VIOLATION_COUNTS),
    )
    return violations


def validate_star_schema(facts: DataFrame, stations: DataFrame) -> None:
    """Raise `ConstraintError` on uniqueness, not-null, finite-value or foreign key violations."""

    def find_duplicate_keys(df: DataFrame, key: list[str], rule: str) -> DataFrame:
        return (
            df.groupBy(*key).count().filter("count > 1").select(lit(rule).alias("rule"))
        )

    validated_df = _with_violations(facts, "id", stations, _integrity_rules())
    violations = union_all(
        [
            validated_df.select(explode("rules").alias("rule")),
            find_duplicate_keys(facts, FACT_KEY, "repeated_key"),
            find_duplicate_keys(facts, ["id"], "repeated_id"),
            find_duplicate_keys(stations, ["location_id"], "repeated_station"),
        ]
    )
    if counts_by_rule := dict(violations.groupBy("rule").count().collect()):
        raise ConstraintError(
            f"The star schema would break its constraints: {counts_by_rule}"
        )
