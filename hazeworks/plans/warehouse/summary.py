"""The materialised monthly city summary.

Once the summary exists, every job that changes facts or stations refreshes the affected groups
in the same commit as the change.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hazeworks.operators.joins import join_null_safe
from hazeworks.plans.reports.statements import (
    CITY_MONTH_KEY,
    MONTH_COLUMNS,
    build_city_monthly_summary,
)
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, Table
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.warehouse import Transaction, Warehouse

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "city": "string",
        "state": "string",
        "pollutant_display": "string",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "avg_value": "double",
        "max_value": "double",
        "reading_count": "bigint",
    },
    key=CITY_MONTH_KEY,
    # Partition by the stored year, which may be null or out of range.
    dated_by="make_date(if(year BETWEEN 1 AND 9999, year, 1), 1, 1)",
    sorted_by=("month", "state", "city"),
)

# Filtering on more months than this would skip little data, so a full scan is used instead.
_MAX_FILTERED_MONTHS = 120


def ensure_summary(warehouse: Warehouse) -> None:
    """Compute and store the summary if it does not exist yet."""
    with warehouse.change() as txn:
        if not txn.has(MONTHLY_SUMMARY):
            summary = build_city_monthly_summary(
                txn.read(MEASUREMENTS), txn.read(LOCATIONS)
            )
            txn.overwrite(MONTHLY_SUMMARY, summary)


def get_affected_groups(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the summary group keys for these facts. The result may contain duplicates."""
    per_station = facts.select(
        "location_id", "pollutant_display", *MONTH_COLUMNS
    ).distinct()
    return per_station.join(stations, "location_id").select(*CITY_MONTH_KEY)


def refresh_groups(txn: Transaction, groups: DataFrame) -> None:
    """Recompute the given groups from the transaction's facts, deleting groups with no facts left.

    A maximum cannot be updated by subtraction, so the groups are fully recomputed, using only the
    facts for their cities and months.
    """
    groups = stage_to_parquet(groups.distinct(), "groups")
    partitions = txn.partitions_of(MONTHLY_SUMMARY, groups)
    if not partitions:
        return
    cities = groups.select("city", "state").distinct()
    stations = join_null_safe(txn.read(LOCATIONS), cities, cities.columns, "semi")
    facts = txn.read(MEASUREMENTS).filter(build_month_filter(groups))
    recomputed = join_null_safe(
        build_city_monthly_summary(facts, stations), groups, CITY_MONTH_KEY, "semi"
    )
    txn.replace_rows(MONTHLY_SUMMARY, partitions, groups, recomputed)


def build_month_filter(groups: DataFrame) -> Column:
    """Build a predicate on the stored year and month so the scan can skip other months' files."""
    months = groups.select("year", "month").distinct().take(_MAX_FILTERED_MONTHS + 1)
    if len(months) > _MAX_FILTERED_MONTHS:
        return lit(True)
    predicates = (
        col("year").eqNullSafe(y) & col("month").eqNullSafe(m) for y, m in months
    )
    return reduce(operator.or_, predicates)
