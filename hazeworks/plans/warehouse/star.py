"""Build the star schema from the extracts and upsert its fact and dimension tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    inline,
    least,
    length,
    lit,
    month,
    struct,
    substring,
    to_date,
    when,
    year,
)

from hazeworks.functions.geo import given_state
from hazeworks.functions.text import UNKNOWN, pollutant_code
from hazeworks.functions.times import day_name, month_name, parse_wall_clock
from hazeworks.operators.joins import join_null_safe
from hazeworks.operators.rows import with_computed
from hazeworks.plans.reports.totals import PM25
from hazeworks.plans.transform.cleaning import (
    clean_stations,
    distinct_readings,
    deduplicate_stations,
    explode_distinct_sensors,
    with_pollutant_labels,
)
from hazeworks.plans.warehouse.constraints import (
    FACT_KEY,
    FACT_TEXT_LIMITS,
    STATION_TEXT_LIMITS,
    validate_star_schema,
)
from hazeworks.plans.warehouse.serials import assign_surrogate_keys
from hazeworks.plans.warehouse.summary import (
    MONTHLY_SUMMARY,
    get_affected_groups,
    refresh_groups,
)
from hazeworks.schemas import (
    FACT_COLUMNS,
    LOCATIONS,
    MEASUREMENTS,
    MEASUREMENTS_RAW,
    Table,
)
from hazeworks.session import run_concurrently
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.tasks import bounded_tasks
from hazeworks.sources.warehouse import Transaction, Snapshot, Warehouse

EXPECTED_READINGS_PER_DAY = 24

# Audit tables for the latest load: original values of truncated text, and quarantined facts.
TRUNCATED_STATION_TEXTS = Table(
    "cut_station_texts", {"location_id": "bigint", "column": "string", "text": "string"}
)
TRUNCATED_FACT_TEXTS = Table(
    "cut_fact_texts",
    {name: FACT_COLUMNS[name] for name in FACT_KEY} | TRUNCATED_STATION_TEXTS.columns,
)
QUARANTINED_FACTS = Table("set_aside_facts", FACT_COLUMNS)


def coverage_percent(
    readings: Column, expected: int = EXPECTED_READINGS_PER_DAY
) -> Column:
    """Return a day's reading count as a percentage of the expected count, capped at 100."""
    return least(100 * readings / expected, lit(100.0))


def build_station_dimension(extract: DataFrame) -> DataFrame:
    """Build one dimension row per station in the extract, including stations without readings."""
    column_mapping = {"locality": "city", "country_name": "country"}
    return LOCATIONS.conform(clean_stations(extract).withColumnsRenamed(column_mapping))


def with_stored_station(incoming: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the existing dimension row as `stored`, using its state if the incoming one is unknown."""
    existing = stations.select(
        "location_id", struct(*LOCATIONS.columns).alias("stored")
    )
    fallback_state = when(col("stored").isNull(), UNKNOWN).otherwise(
        col("stored.state")
    )
    joined = incoming.join(existing, "location_id", "left")
    return joined.withColumn(
        "state", coalesce(given_state(col("state")), fallback_state)
    )


def daily_facts(
    extract: DataFrame,
    raw: DataFrame,
    pollutants: DataFrame,
    expected_per_day: int = EXPECTED_READINGS_PER_DAY,
) -> DataFrame:
    """Aggregate distinct readings to one row per station, sensor, pollutant and local day.

    Readings are pre-aggregated to sensor-days, so pollutant name normalisation and the station join
    run per day rather than per reading, and a high-volume sensor does not skew the join.
    """
    readings = distinct_readings(MEASUREMENTS_RAW.conform(raw))
    date = col("measurement_date")
    partial_aggregates = (
        with_computed(
            readings, {"measurement_date": to_date(parse_wall_clock("datetime_local"))}
        )
        .filter(date.isNotNull())
        .groupBy("sensor_id", "parameter", "units", date)
        .agg(
            F.sum("value").alias("total"),
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    sensor_days = (
        with_computed(partial_aggregates, {"pollutant": pollutant_code("parameter")})
        .filter(col("pollutant").isNotNull())
        .groupBy("sensor_id", "pollutant", date)
        .agg(
            (F.sum("total") / F.sum("readings")).alias("value"),
            F.min("units").alias("units"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            coverage_percent(F.sum("readings"), expected_per_day).alias(
                "coverage_percent"
            ),
        )
    )
    sensor_stations = explode_distinct_sensors(deduplicate_stations(extract)).select(
        "sensor_id", "location_id"
    )
    calendar_columns = {
        "year": year(date),
        "month": month(date),
        "month_name": month_name(date),
        "day": dayofmonth(date),
        "weekday": day_name(date),
    }
    labelled = with_pollutant_labels(
        sensor_days.join(sensor_stations, "sensor_id"), pollutants
    )
    return labelled.withColumns(calendar_columns).select(*FACT_COLUMNS)


def create_star_tables(txn: Transaction) -> None:
    """Create the dimension and fact tables if they do not exist."""
    txn.create(LOCATIONS)
    txn.create(MEASUREMENTS)


def upsert_facts(txn: Transaction, incoming: DataFrame) -> DataFrame:
    """Upsert facts within the transaction. Incoming keys must be unique.

    Matched rows keep their id and take all incoming values. Only partitions with matched rows are
    rewritten; elsewhere new facts are appended. Returns the incoming rows with their `id` and the
    `action` taken.
    """
    sort_order = txn.order(MEASUREMENTS)
    insert_action = lit("inserted").alias("action")
    if not txn.folders(MEASUREMENTS.name):
        # Assign ids in the table's sort order so that the initial load is sorted only once.
        changes = assign_surrogate_keys(
            txn, MEASUREMENTS, incoming, sort_order
        ).rows.select("*", insert_action)
        txn.append(MEASUREMENTS, changes, in_order=True)
        replaced = MEASUREMENTS.empty(txn.spark)
    else:
        incoming = stage_to_parquet(incoming, "incoming-facts")
        existing = txn.read(MEASUREMENTS, txn.partitions_of(MEASUREMENTS, incoming))
        replaced = stage_to_parquet(
            existing.join(incoming, FACT_KEY, "semi"), "replaced-facts"
        )
        updates = incoming.join(replaced.select("id", *FACT_KEY), FACT_KEY)
        unmatched = incoming.join(replaced, FACT_KEY, "anti").select("*", insert_action)
        inserts = assign_surrogate_keys(txn, MEASUREMENTS, unmatched, sort_order).rows
        changes = updates.withColumn("action", lit("updated")).unionByName(inserts)
        partitions = txn.partitions_of(MEASUREMENTS, replaced)
        txn.replace_rows(MEASUREMENTS, partitions, replaced.select("id"), changes)

    if txn.has(MONTHLY_SUMMARY):
        # A no-op update appears as two identical rows here and needs no summary refresh.
        versions = replaced.unionByName(MEASUREMENTS.conform(changes))
        changed_rows = (
            versions.groupBy(*MEASUREMENTS.columns).count().filter("count = 1")
        )
        refresh_groups(txn, get_affected_groups(changed_rows, txn.read(LOCATIONS)))
    return changes


def upsert_stations(txn: Transaction, incoming: DataFrame) -> None:
    """Upsert staged dimension rows and refresh the summary groups of relocated stations."""
    location_columns = ["location_id", "city", "state"]
    before = txn.read(LOCATIONS).select(*location_columns)
    txn.upsert(LOCATIONS, incoming)
    if not txn.has(MONTHLY_SUMMARY):
        return
    after = txn.read(LOCATIONS).select(*location_columns)
    old_locations = stage_to_parquet(
        join_null_safe(before, after, location_columns, "anti"), "moved-stations"
    )
    if not old_locations.isEmpty():
        affected_locations = old_locations.unionByName(
            after.join(old_locations, "location_id", "semi")
        )
        refresh_groups(
            txn, get_affected_groups(txn.read(MEASUREMENTS), affected_locations)
        )


def _truncate_text_columns(
    txn: Transaction, rows: DataFrame, limits: Mapping[str, int], audit_table: Table
) -> DataFrame:
    """Truncate text in staged rows to `limits`, writing the over-length values to `audit_table`."""
    audit_structs = (
        struct(
            lit(name).alias("column"), when(length(name) > n, col(name)).alias("text")
        )
        for name, n in limits.items()
    )
    txn.overwrite(
        audit_table,
        rows.select("*", inline(array(*audit_structs))).dropna(subset="text"),
    )
    return rows.withColumns(
        {name: substring(name, 1, limit) for name, limit in limits.items()}
    )


def build_star(
    warehouse: Warehouse,
    extract: DataFrame,
    raw: DataFrame,
    pollutants: DataFrame,
    limit_stations: bool = True,
    limit_facts: bool = True,
) -> DataFrame:
    """Create or update both star tables from the extracts and return the `upsert_facts` result.

    The existing state is preserved if the extract's is unknown. `limit_stations` truncates station
    text to the warehouse's length limits, so that neither stations nor their facts are rejected.
    `limit_facts` does the same for labels and units. The pollutant is part of the key and cannot
    be truncated, so facts whose pollutant exceeds the limit are quarantined.

    Each daily fact is fully replaced, so `raw` must contain all readings for the days it covers.
    Written rows are validated before the commit, and the load is idempotent.
    """
    with bounded_tasks(raw, extract), warehouse.change() as txn:
        create_star_tables(txn)
        merged = with_stored_station(
            build_station_dimension(extract), txn.read(LOCATIONS)
        )
        stations = stage_to_parquet(merged.drop("stored"), "stations")
        if limit_stations:
            stations = _truncate_text_columns(
                txn, stations, STATION_TEXT_LIMITS, TRUNCATED_STATION_TEXTS
            )
        upsert_stations(txn, stations)

        facts = daily_facts(extract, raw, pollutants)
        if limit_facts:
            facts = stage_to_parquet(facts, "facts")
            is_within_limit = length("pollutant") <= FACT_TEXT_LIMITS["pollutant"]
            txn.overwrite(QUARANTINED_FACTS, facts.filter(~is_within_limit))
            facts = _truncate_text_columns(
                txn,
                facts.filter(is_within_limit),
                FACT_TEXT_LIMITS,
                TRUNCATED_FACT_TEXTS,
            )
        loaded_facts = upsert_facts(txn, facts)
        validate_star_schema(txn.read_written(MEASUREMENTS), txn.read(LOCATIONS))
    return loaded_facts


def build_load_report(snapshot: Snapshot, loaded_facts: DataFrame) -> DataFrame:
    """Return each station with its text truncation flag, fact counts and mean PM2.5 after a load."""
    truncated = (
        snapshot.read(TRUNCATED_STATION_TEXTS)
        .groupBy("location_id")
        .agg(lit(True).alias("text_cut"))
    )
    change_counts = loaded_facts.groupBy("location_id").agg(
        count_if(col("action") == "inserted").alias("facts_added"),
        count_if(col("action") == "updated").alias("facts_replaced"),
    )
    pm25_value = when(col("pollutant") == PM25, col("value"))
    per_station = snapshot.read(MEASUREMENTS).groupBy("location_id")
    fact_stats = per_station.agg(
        count("*").alias("facts"), avg(pm25_value).alias("avg_pm25")
    )
    defaults = {"text_cut": False, "facts": 0, "facts_added": 0, "facts_replaced": 0}
    return (
        snapshot.read(LOCATIONS)
        .join(truncated, "location_id", "left")
        .join(fact_stats, "location_id", "left")
        .join(change_counts, "location_id", "left")
        .fillna(defaults)
        .select(*LOCATIONS.columns, *defaults, "avg_pm25")
    )


def import_star(
    warehouse: Warehouse, facts: DataFrame, stations: DataFrame
) -> Warehouse:
    """Initialise an empty warehouse from existing star tables, preserving their ids."""
    with bounded_tasks(facts, stations), warehouse.change() as txn:
        if txn.folders() or txn.notes or txn.has(MONTHLY_SUMMARY):
            raise FileExistsError(f"The warehouse {warehouse.root} is already in use")
        run_concurrently(
            warehouse.spark,
            lambda: txn.append(MEASUREMENTS, facts),
            lambda: txn.append(LOCATIONS, stations),
        )
    return warehouse
