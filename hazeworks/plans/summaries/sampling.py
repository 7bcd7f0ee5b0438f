"""Downsample the fact table for analysis in desktop tools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number, xxhash64

from hazeworks.operators.joins import join_null_safe
from hazeworks.operators.rows import top_n_per_key
from hazeworks.plans.reports.totals import (
    join_stations,
    aggregate_station_totals,
    aggregate_totals,
)

STRATUM_KEY = ("state", "pollutant")


def stratified_sample(
    facts: DataFrame, stations: DataFrame, rows_per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `rows_per_stratum` facts per state and pollutant, adding a sampling `weight`.

    Selects the facts with the smallest seeded hash of their ID, so the sample is deterministic
    for a given seed regardless of row order or partitioning.
    """
    stratum_sizes = aggregate_totals(
        aggregate_station_totals(facts, stations, "pollutant"), *STRATUM_KEY
    ).select(*STRATUM_KEY, "facts")
    hashed_facts = join_stations(facts, stations).withColumn(
        "lot", xxhash64(lit(seed), "id")
    )
    sampled_facts = top_n_per_key(
        hashed_facts, STRATUM_KEY, ["lot", "id"], rows_per_stratum, "draw_no"
    ).withColumn(
        "draw_no", row_number().over(Window.partitionBy(*STRATUM_KEY).orderBy("id"))
    )
    weight = (col("facts") / least("facts", lit(rows_per_stratum))).alias("weight")
    return join_null_safe(sampled_facts, stratum_sizes, STRATUM_KEY, "inner").select(
        *STRATUM_KEY,
        "draw_no",
        "id",
        "location_id",
        "measurement_date",
        "value",
        weight
    )
