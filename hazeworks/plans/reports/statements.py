"""Standard reports and views over the star schema.

Means are unweighted averages of daily values, including negatives, with no unit conversion. Except
for `daily_averages` and `denormalize_facts`, `facts` may also be the output of
`aggregate_totals` at station-month grain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    isnull,
    lit,
    rank,
    struct,
    when,
)

from hazeworks.functions.numbers import reported, round_float_noise
from hazeworks.functions.text import is_known
from hazeworks.plans.reports.totals import (
    PM10,
    PM25,
    join_stations,
    mean,
    pollutant_mean,
    filter_by_pollutant,
    aggregate_station_totals,
    aggregate_totals,
)
from hazeworks.schemas import FACT_COLUMNS, LOCATIONS

MONTH_COLUMNS = ("year", "month", "month_name")
CITY_MONTH_KEY = ("city", "state", "pollutant_display", *MONTH_COLUMNS)

# Minimum number of daily facts for a city or station to appear in a top-N report.
MIN_FACTS = 5


def _asc_nulls_last(*names: str) -> list[Column]:
    return [asc_nulls_last(name) for name in names]


def top_polluted_cities(
    facts: DataFrame, stations: DataFrame, limit: int = 20, min_facts: int = MIN_FACTS
) -> DataFrame:
    """Return the cities with the highest mean PM2.5."""
    return (
        aggregate_totals(
            aggregate_station_totals(filter_by_pollutant(facts, PM25), stations),
            "city",
            "state",
        )
        .filter(col("facts") >= min_facts)
        .select(
            "city",
            "state",
            reported(mean()).alias("avg_pm25"),
            col("parts").alias("station_count"),
            col("facts").alias("reading_count"),
        )
        .orderBy(desc("avg_pm25"), *_asc_nulls_last("city", "state"))
        .limit(limit)
    )


def pm25_by_state(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum daily PM2.5 per known state, highest mean first."""
    station_totals = aggregate_station_totals(
        filter_by_pollutant(facts, PM25), stations.filter(is_known("state"))
    )
    return (
        aggregate_totals(station_totals, "state")
        .select(
            "state",
            reported(mean()).alias("avg_pm25"),
            reported(col("lowest")).alias("min_pm25"),
            reported(col("highest")).alias("max_pm25"),
            col("parts").alias("station_count"),
        )
        .orderBy(desc("avg_pm25"), "state")
    )


def pollutant_monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute the mean and daily fact count per pollutant label and month."""
    keys = ("pollutant_display", *MONTH_COLUMNS)
    return (
        aggregate_totals(facts, *keys)
        .select(
            *keys,
            reported(mean()).alias("avg_value"),
            col("facts").alias("reading_count"),
        )
        .orderBy(*_asc_nulls_last(*keys))
    )


def _compute_national_averages(
    facts: DataFrame, keys: tuple[str, ...], output_col: str
) -> DataFrame:
    return aggregate_totals(
        aggregate_totals(facts, "location_id", *keys), *keys
    ).select(
        *keys,
        reported(mean()).alias(output_col),
        col("parts").alias("reporting_stations"),
    )


def daily_averages(facts: DataFrame) -> DataFrame:
    """Compute the national mean and station count per day and pollutant label, newest first."""
    daily_averages = _compute_national_averages(
        facts, ("measurement_date", "pollutant_display"), "daily_avg_value"
    )
    return daily_averages.orderBy(
        desc("measurement_date"), *_asc_nulls_last("pollutant_display")
    )


def monthly_averages(facts: DataFrame) -> DataFrame:
    """Compute the national mean and station count per month and pollutant label."""
    monthly_averages = _compute_national_averages(
        facts, (*MONTH_COLUMNS, "pollutant_display"), "monthly_avg_value"
    )
    return monthly_averages.orderBy(
        *_asc_nulls_last("year", "month", "pollutant_display")
    )


def top_polluted_stations(
    facts: DataFrame, stations: DataFrame, limit: int = 25, min_facts: int = MIN_FACTS
) -> DataFrame:
    """Return the station-pollutant pairs with the highest mean.

    Stations with the same name in the same city are grouped together.
    """
    keys = ("location_name", "city", "state", "pollutant_display")
    return (
        aggregate_totals(
            aggregate_station_totals(facts, stations, "pollutant_display"), *keys
        )
        .filter(col("facts") >= min_facts)
        .select(
            *keys,
            reported(mean()).alias("avg_value"),
            reported(col("highest")).alias("peak_value"),
            col("facts").alias("reading_count"),
        )
        .orderBy(desc("avg_value"), *_asc_nulls_last(*keys))
        .limit(limit)
    )


def compute_national_mean(facts: DataFrame, pollutant: str) -> DataFrame:
    """Return one row with a pollutant's overall mean, which is null if it has no facts."""
    national_totals = aggregate_totals(filter_by_pollutant(facts, pollutant))
    return national_totals.select(reported(mean()).alias(f"national_avg_{pollutant}"))


def count_stations(stations: DataFrame) -> DataFrame:
    """Return one row with the distinct station count, including stations with no readings."""
    return stations.agg(count_distinct("location_id").alias("total_stations"))


def get_most_polluted_city(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the city with the highest mean PM2.5, or an empty DataFrame if none qualifies."""
    return top_polluted_cities(facts, stations, limit=1).select(
        "city", "state", "avg_pm25"
    )


def get_date_range(facts: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest measurement dates."""
    return aggregate_totals(facts).select(
        col("first_date").alias("earliest_date"), col("last_date").alias("latest_date")
    )


def kpi_cards(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs in a single pass over the facts, returning exactly one row."""
    flagged_stations = stations.withColumn("listed", lit(True))
    station_totals = aggregate_totals(facts, "location_id", "pollutant").join(
        flagged_stations, "location_id", "left"
    )
    is_eligible = (
        col("listed") & (col("pollutant") == PM25) & (col("facts") >= MIN_FACTS)
    )
    avg_value = reported(mean())
    sort_key = struct(
        -avg_value,
        isnull("city"),
        "city",
        isnull("state"),
        "state",
        avg_value.alias("avg_pm25"),
    )
    top_city = F.min(when(is_eligible, sort_key))
    return aggregate_totals(station_totals, "listed", "city", "state", "pollutant").agg(
        *(
            reported(pollutant_mean(name)).alias(f"national_avg_{name}")
            for name in (PM25, PM10)
        ),
        count_stations(stations).scalar().alias("total_stations"),
        top_city["city"].alias("city"),
        top_city["state"].alias("state"),
        top_city["avg_pm25"].alias("city_avg_pm25"),
        F.min("first_date").alias("earliest_date"),
        F.max("last_date").alias("latest_date"),
    )


def denormalize_facts(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Join facts to their station attributes to build the dashboard's denormalized table."""
    return join_stations(facts, stations).select(
        "id", *{**LOCATIONS.columns, **FACT_COLUMNS}
    )


def build_city_monthly_summary(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean, maximum daily value and fact count per city, pollutant label and month."""
    station_totals = aggregate_station_totals(
        facts, stations, "pollutant_display", *MONTH_COLUMNS
    )
    return aggregate_totals(station_totals, *CITY_MONTH_KEY).select(
        *CITY_MONTH_KEY,
        reported(mean()).alias("avg_value"),
        reported(col("highest")).alias("max_value"),
        col("facts").alias("reading_count"),
    )


def rank_states(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank known states per pollutant label by descending mean, before rounding for display."""
    station_totals = aggregate_station_totals(
        facts, stations.filter(is_known("state")), "pollutant_display"
    )
    rank_window = Window.partitionBy("pollutant_display").orderBy(
        round_float_noise(mean()).desc()
    )
    return aggregate_totals(station_totals, "state", "pollutant_display").select(
        "state",
        "pollutant_display",
        reported(mean()).alias("avg_value"),
        rank().over(rank_window).alias("pollution_rank"),
    )
