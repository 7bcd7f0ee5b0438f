"""Atomic publishing of all standard reports and views."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hazeworks.operators.rows import union_all
from hazeworks.plans.reports import statements
from hazeworks.plans.reports.totals import aggregate_totals
from hazeworks.schemas import Table
from hazeworks.session import run_concurrently
from hazeworks.sources.files import SharedPath
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.warehouse import Warehouse

FLAT_FACT_VIEW = "flat_fact_view"
CITY_MONTHLY_SUMMARY = "city_monthly_summary"
STATE_RANKING = "state_ranking"
VIEWS = (FLAT_FACT_VIEW, CITY_MONTHLY_SUMMARY, STATE_RANKING)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of `df` for SQL clients, and return `df`."""
    df.createOrReplaceTempView(name)
    return df


def register_published_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Create or replace the dashboard views over the latest published snapshot.

    The views are session-scoped. If `database` is given, persistent views are also created in that
    catalog database so that other sessions and SQL clients can query them.
    """
    snapshot = warehouse.snapshot()
    for name in VIEWS:
        register_temp_view(snapshot.read(name), name)
        if database is not None:
            (folder,) = snapshot.folders(name)
            parquet_source = f"parquet.`{(SharedPath(warehouse.spark, warehouse.root) / folder).absolute()}`"
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT * FROM {parquet_source}"
            )


def publish(
    facts: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    database: str | None = None,
) -> DataFrame:
    """Write each report and view to its own table, and return the `row_count` of each.

    All ten tables are overwritten in one atomic commit, so readers never see mixed versions and a
    failed run changes nothing. Eight of them share a single scan of the fact table.
    """
    grain = ("location_id", "pollutant", "pollutant_display", *statements.MONTH_COLUMNS)
    monthly_totals = stage_to_parquet(aggregate_totals(facts, *grain), "station-months")
    reports = {
        FLAT_FACT_VIEW: statements.denormalize_facts(facts, stations),
        "daily_averages": statements.daily_averages(facts),
        "top_polluted_cities": statements.top_polluted_cities(monthly_totals, stations),
        "pm25_by_state": statements.pm25_by_state(monthly_totals, stations),
        "pollutant_monthly_trend": statements.pollutant_monthly_trend(monthly_totals),
        "monthly_averages": statements.monthly_averages(monthly_totals),
        "top_polluted_stations": statements.top_polluted_stations(
            monthly_totals, stations
        ),
        "kpi_cards": statements.kpi_cards(monthly_totals, stations),
        CITY_MONTHLY_SUMMARY: statements.build_city_monthly_summary(
            monthly_totals, stations
        ),
        STATE_RANKING: statements.rank_states(monthly_totals, stations),
    }
    with warehouse.change() as transaction:
        write_tasks = [
            partial(transaction.overwrite, Table(name, dict(df.dtypes)), df)
            for name, df in reports.items()
        ]
        run_concurrently(warehouse.spark, *write_tasks)
    register_published_views(warehouse, database)
    snapshot = warehouse.snapshot()
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("report"), count("*").alias("row_count")
        )
        for name in reports
    )
