"""End-to-end tests that run CLI commands in typical operational sequences."""

import shlex
import uuid

import pytest

from hazeworks.catalog import QUERIES
from hazeworks.cli import main
from hazeworks.commands import COMMANDS
from hazeworks.sources.warehouse import Warehouse
from tests.support import read_csv_records, get_file_mtimes


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands IN/ to the data folder and OUT/ to a temporary folder."""

    def expand_paths(arg):
        return arg.replace("OUT/", f"{tmp_path}/").replace("IN/", f"{awkward_dir}/")

    return lambda command: main([expand_paths(arg) for arg in shlex.split(command)])


def test_all_queries_are_listed_and_all_commands_have_help(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])


def test_csv_pipeline_runs_from_ingestion_to_published_reports(spark, run, tmp_path):
    station_args = "--stations OUT/raw/locations_raw.csv"
    extract_args = "--stations OUT/raw/locations_with_state.csv --readings OUT/raw/measurements_raw.csv"
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    run("ingest-stations --pages IN/location_pages.parquet --output OUT/raw")
    run(
        f"ingest-sensors --pages IN/sensor_pages.parquet {station_args} --output OUT/raw --deny 1 2"
    )
    run(
        f"trial-extract --pages IN/measurement_pages.parquet {station_args} --output OUT/trial"
    )
    run(
        f"ingest-readings --pages IN/measurement_pages.parquet {station_args} --output OUT/raw"
        " --start 2024-06-01 --end 2025-06-01"
    )
    run(
        f"enrich-states {station_args} --gazetteer IN/gazetteer.parquet --output OUT/raw --whole-words"
    )
    run(f"transform {extract_args} --output OUT/clean")
    run("load-flat --files OUT/clean/clean_readings.csv --warehouse OUT/house")
    run(f"load-database --files OUT/clean/clean_readings.csv --url {url}")
    run(
        f"build-star {extract_args} --pollutants IN/pollutants.parquet --warehouse OUT/house"
    )
    catalog_args = "--pages IN/sensor_pages.parquet --stations IN/locations_raw.parquet"
    run(f"plan-backfill {catalog_args} --warehouse OUT/house --output OUT/")
    run("archive-records --landed IN/ --archive OUT/archive")
    run("publish --warehouse OUT/house --output OUT/reports")
    run(
        "sql --statement 'SELECT * FROM kpi_cards' --warehouse OUT/reports --output OUT/kpi.csv"
    )
    run("query --name kpi_date_range --data OUT/house --output OUT/dates.csv")

    clean_count = len(read_csv_records(tmp_path / "clean" / "clean_readings.csv"))
    assert (
        Warehouse(spark, f"{tmp_path}/house").read("flat_readings").count()
        == clean_count
        > 0
    )
    assert spark.read.jdbc(url, "flat_readings").count() == clean_count
    assert Warehouse(spark, f"{tmp_path}/reports").read("flat_fact_view").count() > 0
    assert read_csv_records(tmp_path / "backfill_requests.csv") and get_file_mtimes(
        tmp_path / "archive"
    )
    for filename in ("dates.csv", "kpi.csv"):
        assert read_csv_records(tmp_path / filename)[0]["earliest_date"] == "2025-01-01"


def test_warehouse_maintenance_commands_write_outputs(spark, run, tmp_path):
    warehouse_args = "--warehouse OUT/house"
    staged_args = "--staged IN/measurement_batches.parquet"
    run(f"import-star --data IN/ {warehouse_args}")
    run(f"store-summary {warehouse_args}")
    run(f"validate-facts {staged_args} {warehouse_args} --output OUT/checked")
    run(f"upsert-facts {staged_args} {warehouse_args}")
    run(f"merge-stations --stations IN/locations_raw.parquet {warehouse_args}")
    run(f"delete-delisted --stations IN/locations_raw.parquet {warehouse_args}")
    run(f"catch-up --readings IN/measurements_raw.parquet {warehouse_args}")
    run(f"store-sketches {warehouse_args}")
    run(f"load-flat --files IN/processed_files.parquet {warehouse_args}")
    run(f"lay-out {warehouse_args} --output OUT/layout")
    run(f"train --model level {warehouse_args} --output OUT/model")
    run("profile-readings --readings IN/measurements_raw.parquet --output OUT/quality")

    warehouse = Warehouse(spark, f"{tmp_path}/house")
    for table in (
        "monthly_summary",
        "sensor_days",
        "station_sketches",
        "flat_readings",
    ):
        assert warehouse.read(table).count() > 0
    assert all(
        get_file_mtimes(tmp_path / name)
        for name in ("checked", "layout", "model", "quality")
    )


def test_city_stream_requires_lookup_and_processes_available_data(spark, run, tmp_path):
    command = (
        "stream --job cities --landing IN/measurements_raw.parquet --output OUT/live"
    )
    with pytest.raises(ValueError, match="--lookup"):
        run(command)
    run(f"{command} --lookup IN/locations_raw.parquet")
    assert Warehouse(spark, f"{tmp_path}/live").read("city_windows").count() > 0
