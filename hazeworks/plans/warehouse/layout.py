"""Export the star schema tables as plain Parquet, partitioned and sorted for dashboard filters.

Partitioning and sort order take the place of database indexes. Filters on pollutant, year or month
prune partitions; filters on date, station, state or city skip files using Parquet statistics.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring

from hazeworks.functions.text import pollutant_code
from hazeworks.plans.reports.totals import mean, aggregate_totals
from hazeworks.schemas import LOCATIONS, MEASUREMENTS
from hazeworks.session import run_concurrently
from hazeworks.sources.tables import table_path, write_table

PARTITION_COLUMNS = ("pollutant_folder", "year", "month")


def _safe_partition_value(pollutant: Column) -> Column:
    """Return a path-safe partition value. This is lossy, so the files also store `pollutant`."""
    return coalesce(substring(pollutant_code(pollutant), 1, 50), lit("other"))


def write_layout(facts: DataFrame, stations: DataFrame, output_dir: str) -> None:
    """Write the fact and station tables to `output_dir`, overwriting any existing layout."""
    sort_columns = (*PARTITION_COLUMNS, "measurement_date", "location_id", "sensor_id")
    facts_writer = (
        facts.withColumn("pollutant_folder", _safe_partition_value(col("pollutant")))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("partitionOverwriteMode", "static")
    )
    run_concurrently(
        facts.sparkSession,
        lambda: facts_writer.parquet(
            table_path(output_dir, MEASUREMENTS), mode="overwrite"
        ),
        lambda: write_table(
            stations.orderBy("state", "city", "location_id"), output_dir, LOCATIONS
        ),
    )


def read_facts(
    spark: SparkSession, layout_dir: str, pollutants: Collection[str] | None = None
) -> DataFrame:
    """Read the facts from `layout_dir`, pruning partitions to `pollutants` if given."""
    schema = f"{MEASUREMENTS.ddl}, pollutant_folder string"
    facts = spark.read.schema(schema).parquet(table_path(layout_dir, MEASUREMENTS))
    if pollutants is not None:
        partition_values = [
            _safe_partition_value(lit(pollutant)) for pollutant in pollutants
        ]
        facts = facts.filter(col("pollutant_folder").isin(partition_values))
        facts = facts.filter(col("pollutant").isin(list(pollutants)))
    return facts.select(*MEASUREMENTS.columns)


def build_inventory(facts: DataFrame) -> DataFrame:
    """Compute row and station counts, date range and mean per pollutant and stored year and month."""
    group_keys = ("pollutant", "year", "month")
    return aggregate_totals(
        aggregate_totals(facts, "location_id", *group_keys), *group_keys
    ).select(
        *group_keys,
        col("facts").alias("row_count"),
        col("parts").alias("stations"),
        "first_date",
        "last_date",
        mean().alias("avg_value"),
    )
