"""Refresh pipeline stages and their completion tracking."""

import logging
import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.ingest import extracts, selection
from hazeworks.plans.stations import states
from hazeworks.plans.transform.job import transform_extracts
from hazeworks.plans.warehouse import flat
from hazeworks.plans.warehouse.star import build_star
from hazeworks.plans.warehouse.summary import MONTHLY_SUMMARY, ensure_summary
from hazeworks.schemas import (
    CLEAN_READINGS,
    GAZETTEER,
    LOCATION_PAGES,
    LOCATIONS,
    LOCATIONS_RAW,
    MEASUREMENT_PAGES,
    MEASUREMENTS,
    MEASUREMENTS_RAW,
    POLLUTANTS,
    SENSOR_PAGES,
    STATE_RULES,
    Table,
)
from hazeworks.session import run_concurrently
from hazeworks.sources.csv import records_in_files
from hazeworks.sources.tables import read_table, table_path
from hazeworks.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RowCounts = dict[str, int]

_ENRICHED_LOCATIONS = Table(states.LOCATIONS_WITH_STATE, LOCATIONS_RAW.columns)


@dataclass(frozen=True)
class Refresh:
    """A named pipeline run that reads pages and lookups from `landed` and writes to `output`.

    `landed` is never modified. Extracts are written to `raw/<name>` and the cleaned table to
    `processed/<name>`. All runs share the tables in `warehouse`, which also records the row counts
    of each completed stage.
    """

    spark: SparkSession
    landed: str
    output: str
    name: str = "initial"
    country_code: str = selection.COUNTRY_CODE
    start: datetime = selection.WINDOW_START
    end: datetime = selection.WINDOW_END

    @property
    def raw(self) -> str:
        return f"{self.output}/raw/{self.name}"

    @property
    def processed(self) -> str:
        return f"{self.output}/processed/{self.name}"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.output}/warehouse")

    def finished(self) -> dict[str, RowCounts]:
        """Return the row counts of each completed stage."""
        stage_counts = self.warehouse.snapshot().notes.get(f"refresh.{self.name}", {})
        return {stage: stage_counts[stage] for stage in STAGES if stage in stage_counts}

    def run(self, stages: Collection[str] | None = None) -> dict[str, RowCounts]:
        """Run all pending stages, or just those in `stages`. Failed stages are safe to retry."""
        if unknown_stages := set(stages or ()) - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_stages))}")
        commit_lock = threading.Lock()

        def run_stage(stage: str) -> None:
            row_counts = STAGES[stage](self)
            with commit_lock, self.warehouse.change() as transaction:
                transaction.notes.setdefault(f"refresh.{self.name}", {})[
                    stage
                ] = row_counts
            logger.info("Finished the stage %s: %s", stage, row_counts)

        pending = set(STAGES if stages is None else stages) - set(self.finished())
        for group in _STAGE_GROUPS:
            run_concurrently(
                self.spark,
                *(partial(run_stage, stage) for stage in group if stage in pending),
            )
        return self.finished()

    def input(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.landed, table)

    def rows_from(self, stage: str) -> int:
        """Return the output row count of a completed upstream stage."""
        if stage not in (completed := self.finished()):
            raise RuntimeError(f"The stage {stage} has to run first")
        return completed[stage]["rows"]

    def extract(self, stage: str, table: Table) -> DataFrame:
        """Read an upstream stage's extract.

        A stage with no output rows writes no extract, so an empty DataFrame is returned instead.
        """
        if self.rows_from(stage):
            return read_table(self.spark, self.raw, table)
        return table.empty(self.spark)


def _run_stations_stage(run: Refresh) -> RowCounts:
    stations = extracts.extract_stations(
        run.input(LOCATION_PAGES), run.raw, run.country_code
    )
    return {"rows": stations.count()}


def _run_sensors_stage(run: Refresh) -> RowCounts:
    stations = run.extract("stations", LOCATIONS_RAW)
    return {
        "rows": extracts.extract_sensors(
            run.input(SENSOR_PAGES), stations, run.raw
        ).count()
    }


def _run_readings_stage(run: Refresh) -> RowCounts:
    pages = run.input(MEASUREMENT_PAGES)
    stations = run.extract("stations", LOCATIONS_RAW)
    return {
        "rows": extracts.extract_readings(
            pages, stations, run.raw, run.start, run.end
        ).count()
    }


def _run_states_stage(run: Refresh) -> RowCounts:
    stations = run.extract("stations", LOCATIONS_RAW)
    rules = run.input(STATE_RULES)
    gazetteer = run.input(GAZETTEER)
    return {"rows": states.enrich_extract(stations, rules, gazetteer, run.raw).count()}


def _read_extracts(run: Refresh) -> tuple[DataFrame, DataFrame]:
    return run.extract("states", _ENRICHED_LOCATIONS), run.extract(
        "readings", MEASUREMENTS_RAW
    )


def _run_transform_stage(run: Refresh) -> RowCounts:
    row_counts = transform_extracts(*_read_extracts(run), run.processed).row_counts
    return {"rows": row_counts["after_station_join"], **row_counts}


def _run_flat_table_stage(run: Refresh) -> RowCounts:
    expected_count = run.rows_from("transform")
    clean_path = table_path(run.processed, CLEAN_READINGS, "csv")
    records = records_in_files(run.spark, clean_path, flat.FIELDS)
    loaded_count = flat.load_records(
        run.warehouse, records, load_name=f"refresh.{run.name}"
    )
    return {"rows": loaded_count, "set_aside": expected_count - loaded_count}


def _run_star_schema_stage(run: Refresh) -> RowCounts:
    # Disable truncation because the summary groups by the names exactly as extracted.
    inputs = *_read_extracts(run), run.input(POLLUTANTS)
    build_star(run.warehouse, *inputs, limit_stations=False, limit_facts=False)
    snapshot = run.warehouse.snapshot()
    return {
        "rows": snapshot.read(MEASUREMENTS).count(),
        "stations": snapshot.read(LOCATIONS).count(),
    }


def _run_summary_stage(run: Refresh) -> RowCounts:
    ensure_summary(run.warehouse)
    return {"rows": run.warehouse.read(MONTHLY_SUMMARY).count()}


# Stages in a group run concurrently. A stage that writes warehouse tables gets its own group.
_STAGE_GROUPS: tuple[dict[str, Callable[[Refresh], RowCounts]], ...] = (
    {"stations": _run_stations_stage},
    {
        "sensors": _run_sensors_stage,
        "readings": _run_readings_stage,
        "states": _run_states_stage,
    },
    {"transform": _run_transform_stage},
    {"flat-table": _run_flat_table_stage},
    {"star-schema": _run_star_schema_stage},
    {"summary": _run_summary_stage},
)
STAGES = {
    stage: stage_fn for group in _STAGE_GROUPS for stage, stage_fn in group.items()
}
