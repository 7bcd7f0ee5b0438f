"""Source apportionment of each station-day's pollutant composition.

Each pollutant is normalised by its network mean for the same unit type. Non-negative matrix
factorisation then decomposes the compositions into source profiles. It is initialised from known
emission profiles so that the fitted factors stay aligned with their source labels.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hazeworks.operators.factorization import fit_profiles, with_weights
from hazeworks.operators.joins import join_lookup
from hazeworks.plans.reports.totals import PM10, PM25, filter_by_pollutant
from hazeworks.plans.trends.levels import MASS_UNITS, VOLUME_UNITS, unit_factor
from hazeworks.sources.scratch import checkpoint, stage_to_parquet
from hazeworks.sources.tables import write_table

SOURCE_PROFILES = "source_profiles"

# Ozone is excluded: it forms in the atmosphere, so it cannot be attributed to an emission source.
EMITTED_POLLUTANTS = (PM25, PM10, "no2", "so2", "co")

# Initial estimate of each source's profile, in EMITTED_POLLUTANTS order.
INITIAL_PROFILES = {
    "traffic": (0.15, 0.05, 0.40, 0.00, 0.40),
    "industry": (0.10, 0.05, 0.10, 0.70, 0.05),
    "dust": (0.35, 0.65, 0.00, 0.00, 0.00),
}
SOURCES = tuple(INITIAL_PROFILES)


def build_station_day_compositions(facts: DataFrame) -> DataFrame:
    """Pivot positive levels into one row per station-day and one column per emitted pollutant.

    `measured` is the number of pollutants present. Rows are normalised so that a complete
    composition sums to 1, which gives days with extreme levels the same weight as any other.
    """
    units = col("units")
    unit_type = when(units.isin(*MASS_UNITS), "mass").when(
        units.isin(*VOLUME_UNITS), "volume"
    )
    conversion_factor = coalesce(unit_factor(MASS_UNITS | VOLUME_UNITS), lit(1.0))
    levels = (
        filter_by_pollutant(facts, *EMITTED_POLLUTANTS)
        .filter(col("value") > 0)
        .withColumn(
            "scale", struct("pollutant", unit_type.otherwise(units).alias("kind"))
        )
        .withColumn("level", col("value") * conversion_factor)
    )
    network_means = stage_to_parquet(
        levels.groupBy("scale").agg(avg("level").alias("mean")), "network-means"
    )
    relative_level = col("level") / col("mean")
    measured_count = sum(
        col(name).isNotNull().cast("int") for name in EMITTED_POLLUTANTS
    )
    extrapolated_total = (
        sum(zeroifnull(name) for name in EMITTED_POLLUTANTS)
        * len(EMITTED_POLLUTANTS)
        / col("measured")
    )
    return checkpoint(
        join_lookup(levels, network_means, "scale", ["location_id", "measurement_date"])
        .groupBy("location_id", "measurement_date")
        .agg(
            *(
                avg(when(col("pollutant") == name, relative_level)).alias(name)
                for name in EMITTED_POLLUTANTS
            )
        )
        .withColumn("measured", measured_count)
        .withColumns(
            {name: try_divide(name, extrapolated_total) for name in EMITTED_POLLUTANTS}
        )
    )


def estimate_source_shares(
    facts: DataFrame, stations: DataFrame, output: str
) -> DataFrame:
    """Fit and save the source profiles, and return each source's mean `share` per state.

    Shares sum to 1 within a state. `telling_days` counts the `station_days` with more measured
    pollutants than sources; attribution is less reliable for the rest. Each row also includes its
    source's profile.
    """
    compositions = build_station_day_compositions(facts)
    profiles = fit_profiles(
        compositions, EMITTED_POLLUTANTS, np.array(list(INITIAL_PROFILES.values()))
    )
    profile_structs = [
        struct(
            lit(source).alias("source"),
            *(
                lit(loading).alias(f"profile_{name}")
                for name, loading in zip(EMITTED_POLLUTANTS, profile)
            ),
        )
        for source, profile in zip(SOURCES, profiles.tolist())
    ]
    single_row_df = facts.sparkSession.range(1, numPartitions=1)
    saved_profiles = write_table(
        single_row_df.select(inline(array(*profile_structs))), output, SOURCE_PROFILES
    )

    total_weight = sum(col(source) for source in SOURCES)
    shares = {
        s: coalesce(try_divide(s, total_weight), lit(1 / len(SOURCES))) for s in SOURCES
    }
    station_totals = (
        with_weights(compositions, EMITTED_POLLUTANTS, profiles, SOURCES)
        .groupBy("location_id")
        .agg(
            count("*").alias("days"),
            count_if(col("measured") > len(SOURCES)).alias("telling_days"),
            *(F.sum(share).alias(source) for source, share in shares.items()),
        )
    )
    return (
        station_totals.join(stations, "location_id")
        .groupBy("state")
        .agg(
            F.sum("days").alias("station_days"),
            F.sum("telling_days").alias("telling_days"),
            *((F.sum(source) / F.sum("days")).alias(source) for source in SOURCES),
        )
        .unpivot(
            ["state", "station_days", "telling_days"], list(SOURCES), "source", "share"
        )
        .join(saved_profiles, "source")
        .select(
            "state",
            "source",
            "station_days",
            "telling_days",
            "share",
            *saved_profiles.columns[1:],
        )
    )
