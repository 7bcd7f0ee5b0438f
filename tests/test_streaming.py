"""Test that streaming jobs produce the same tables regardless of batching and restarts."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hazeworks.catalog import QUERIES, get_equivalent_sql
from hazeworks.operators.joins import find_hot_keys
from hazeworks.plans.warehouse.constraints import REJECTED_FACTS
from hazeworks.plans.warehouse.sensor_days import SENSOR_DAYS
from hazeworks.schemas import (
    LOCATIONS,
    LOCATIONS_RAW,
    MEASUREMENT_BATCHES,
    MEASUREMENT_PAGES,
    MEASUREMENTS_RAW,
    POLLUTANTS,
)
from hazeworks.session import using_settings
from hazeworks.sources import scratch
from hazeworks.sources.tables import read_table, table_path
from hazeworks.sources.warehouse import Transaction
from hazeworks.streaming import alerts, loads, readings
from hazeworks.streaming.arrivals import StationLinks
from hazeworks.streaming.landing import read_stream, replay_readings
from hazeworks.streaming.output import StreamOutput, await_all
from tests import awkward
from tests.records import line, make_reading
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    sorted_tuples,
    stopped_at,
    tuples,
    utc,
    write_records,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return StreamOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def run_equivalent_sql(query_name, data_dir):
    return run_sql(get_equivalent_sql(QUERIES[query_name]), data_dir)


def remove_last_batch_commit(output):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    for commits_dir in Path(output.warehouse.root).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            path.unlink(missing_ok=True)


def replay_in_three_parts(spark, data_dir, source, landing, output, start_queries):
    """Stream a table in three unordered parts, processing all but the last part twice."""
    arrow_table = pq.read_table(table_path(data_dir, source))
    for part in range(3):
        if part:
            remove_last_batch_commit(output)
        pq.write_table(arrow_table[part::3], landing / f"{part}.parquet")
        await_all(start_queries(read_stream(spark, str(landing), source)))


def make_station_links(spark, *records):
    return StationLinks(
        frame(spark, LOCATIONS_RAW, records), MEASUREMENTS_RAW.empty(spark)
    )


def land_and_read_stream(spark, landing, *records):
    file_index = len(list(landing.iterdir()))
    write_records(landing / f"{file_index}.parquet", MEASUREMENTS_RAW, records)
    return read_stream(spark, str(landing), MEASUREMENTS_RAW)


def test_every_staged_fact_is_counted_or_quarantined_once(
    spark, awkward_dir, landing, output
):
    def start_queries(stream_df):
        return loads.upsert_facts(
            stream_df, read_table(spark, awkward_dir, LOCATIONS), output
        )

    replay_in_three_parts(
        spark, awkward_dir, MEASUREMENT_BATCHES, landing, output, start_queries
    )
    latest_facts_df = output.read(loads.LATEST_FACTS)
    rejected_ids = tuples(output.read(REJECTED_FACTS), "row_id")
    assert_same_rows(
        latest_facts_df, run_equivalent_sql("stream_fact_upserts", awkward_dir)
    )
    accepted_count = sum(
        versions for (versions,) in tuples(latest_facts_df, "versions")
    )
    staged_count = read_table(spark, awkward_dir, MEASUREMENT_BATCHES).count()
    assert len(rejected_ids) == len(set(rejected_ids)) == staged_count - accepted_count


def replay_with_batch_retries(spark, data_dir, output, start_queries):
    """Replay readings in arrival order across watermarks, retrying each run's last batch."""

    def restart_queries(stream_df):
        remove_last_batch_commit(output)
        return start_queries(stream_df)

    replay_readings(
        spark, table_path(data_dir, MEASUREMENTS_RAW), restart_queries, deliveries=7
    )


def test_alert_is_emitted_immediately_and_corrected_by_late_data(
    spark, landing, output
):
    limits_df = frame(spark, POLLUTANTS, awkward.make_pollutants())

    def ingest_and_read_alerts(*records):
        await_all(
            alerts.watch_limits(
                land_and_read_stream(spark, landing, *records), limits_df, output
            )
        )
        return [alert[2:] for alert in sorted_tuples(alerts.read_alerts(output))]

    t1, t2, t3 = (f"2024-01-01T0{hour}:00" for hour in (1, 2, 3))
    assert ingest_and_read_alerts(make_reading(1, t1, 70), make_reading(1, t3, 90)) == [
        (utc(t1), None, 2, 90)
    ]
    first_alert = (utc(t1), utc(t2), 1, 70)
    assert ingest_and_read_alerts(make_reading(1, t2, 10, delay_hours=48)) == [
        first_alert,
        (utc(t3), None, 1, 90),
    ]
    assert ingest_and_read_alerts(make_reading(1, "2024-02-01", 45)) == [
        first_alert,
        (utc(t3), None, 2, 90),
    ]
    cleared_alert = (utc(t3), utc("2024-03-01"), 2, 90)
    assert ingest_and_read_alerts(make_reading(1, "2024-03-01", 44.9)) == [
        first_alert,
        cleared_alert,
    ]


def test_accepts_two_day_delay_and_quarantines_late_or_invalid_rows(
    spark, landing, output
):
    station_lookup = make_station_links(spark, line(1, 9, "1"))
    first_batch = [
        make_reading(1, "2024-01-03", 1, delay_hours=0),
        make_reading(1, "2031-01-01", 2, -61_000),
    ]
    second_batch = [
        make_reading(1, "2024-01-01", 3, delay_hours=48),
        make_reading(1, "2024-01-01", 4, delay_hours=48.001),
        make_reading(1, "2024-01-03", "1.00", delay_hours=2),
        make_reading(1, "2024-01-03", "junk", datetime_utc=None),
    ]
    for batch in (first_batch, second_batch):
        await_all(
            readings.clean_readings(
                land_and_read_stream(spark, landing, *batch), station_lookup, output
            )
        )

    assert sorted_tuples(output.read(readings.STATION_READINGS), "value") == [
        (1,),
        (3,),
    ]
    assert sorted_tuples(
        output.read(readings.QUARANTINED_READINGS), "value", "reasons"
    ) == [
        ("2", ["future"]),
        ("4", ["late"]),
        ("junk", ["bad_value", "bad_utc_time"]),
    ]


@pytest.mark.parametrize(
    "job",
    [readings.clean_readings, readings.track_city_windows, readings.pair_particles],
)
def test_every_stateful_operator_evicts_expired_state(spark, landing, output, job):
    station_lookup = make_station_links(spark, line(1, 9, "1;2"))
    for week in range(3):
        event_time = (utc("2024-01-01") + timedelta(weeks=week)).isoformat()
        records = make_reading(1, event_time, 5), make_reading(
            2, event_time, 9, parameter="pm10"
        )
        queries = job(
            land_and_read_stream(spark, landing, *records), station_lookup, output
        )
        await_all(queries)
    state_operators = queries[0].lastProgress.stateOperators
    assert state_operators and all(
        operator.numRowsRemoved > 0 for operator in state_operators
    )


@pytest.mark.parametrize("job", [readings.clean_readings, alerts.watch_limits])
def test_out_of_order_files_raise_instead_of_dropping_rows(spark, landing, output, job):
    if job is alerts.watch_limits:
        lookup = frame(spark, POLLUTANTS, awkward.make_pollutants())
    else:
        lookup = make_station_links(spark)
    for event_time in ("2024-06-01", "2024-06-02"):
        await_all(
            job(
                land_and_read_stream(spark, landing, make_reading(1, event_time, 5)),
                lookup,
                output,
            )
        )
    out_of_order_df = land_and_read_stream(
        spark, landing, make_reading(1, "2024-01-01", 5)
    )
    for _ in ("first run", "restart"):
        with pytest.raises(Exception, match="rows arrived behind"):
            await_all(job(out_of_order_df, lookup, output))


def test_station_lookup_salts_only_hot_keys(spark):
    stations_df = frame(spark, LOCATIONS_RAW, [line(n, n, str(n)) for n in range(100)])
    readings_df = frame(
        spark,
        MEASUREMENTS_RAW,
        [make_reading(n * (n < 100), "2024-01-01", n) for n in range(300)],
    )
    with using_settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = StationLinks(
            stations_df, readings_df, max_broadcast_bytes=0
        ).attach(readings_df)
        assert (
            len(set(tuples(joined_df.select(spark_partition_id(), "sensor_id"))))
            == 99 + 8
        )
        assert tuples(find_hot_keys(readings_df, "sensor_id"), "sensor_id") == [(0,)]


def test_single_day_batch_rewrites_only_its_partition(spark, landing, output):
    records = [make_reading(1, f"2024-01-{day:02}", day) for day in range(1, 6)]
    await_all(
        loads.roll_up_days(land_and_read_stream(spark, landing, *records), output)
    )
    initial_folders = output.warehouse.snapshot().folders()
    await_all(
        loads.roll_up_days(
            land_and_read_stream(spark, landing, make_reading(2, "2024-01-03", 1)),
            output,
        )
    )
    assert {
        folder[-10:]
        for folder in output.warehouse.snapshot().folders() ^ initial_folders
    } == {"2024-01-03"}


def test_alerts_are_recomputed_only_for_updated_series(spark, landing, output):
    limits_df = frame(spark, POLLUTANTS, awkward.make_pollutants())
    recomputed_ids = []
    original_daily_spells = alerts._daily_spells

    def spy_daily_spells(points_df, *args):
        recomputed_ids.append(sorted_tuples(points_df, "sensor_id"))
        return original_daily_spells(points_df, *args)

    with patch.object(alerts, "_daily_spells", spy_daily_spells):
        for sensor_id, event_time in [
            (1, "2024-01-01"),
            (2, "2024-01-02"),
            (2, "2024-03-01"),
            (1, "2024-03-01"),
        ]:
            await_all(
                alerts.watch_limits(
                    land_and_read_stream(
                        spark, landing, make_reading(sensor_id, event_time, 70)
                    ),
                    limits_df,
                    output,
                )
            )
    assert recomputed_ids == [[(1,)], [(2,)], [(2,), (2,)], [(1,), (1,)]]
    assert sorted_tuples(alerts.read_alerts(output), "sensor_id", "points") == [
        (1, 2),
        (2, 2),
    ]


def test_scratch_directories_do_not_accumulate_across_batches(spark, landing, output):
    scratch_root = Path(
        scratch.new_scratch_path(spark, "any").removeprefix("file:")
    ).parent
    initial_dirs = set(scratch_root.iterdir())
    scratch_dir_counts = []

    def write_batch(transaction, batch_df):
        transaction.append(
            MEASUREMENTS_RAW, scratch.stage_to_parquet(batch_df, "batch")
        )
        scratch_dir_counts.append(len(set(scratch_root.iterdir()) - initial_dirs))

    for value in range(20):
        land_and_read_stream(spark, landing, make_reading(1, "2024-01-01", value))
    stream_reader = spark.readStream.schema(MEASUREMENTS_RAW.ddl).option(
        "maxFilesPerTrigger", 1
    )
    await_all(
        [
            output.commit_each_batch(
                MEASUREMENTS_RAW, stream_reader.parquet(str(landing)), write_batch
            )
        ]
    )
    assert (
        scratch_dir_counts == [1] * 20 and output.read(MEASUREMENTS_RAW).count() == 20
    )


def test_partially_failed_batch_is_retried_in_full(spark, landing, output):
    stream_df = land_and_read_stream(spark, landing, make_reading(1, "2024-01-01", 5))
    with stopped_at(Transaction, "replace_rows"):
        await_all(loads.roll_up_days(stream_df, output))
    assert output.read(SENSOR_DAYS).isEmpty()
    await_all(loads.roll_up_days(stream_df, output))
    assert tuples(output.read(SENSOR_DAYS), "readings", "value") == [(1, 5.0)]


def test_running_query_updates_table_as_files_arrive(spark, landing, tmp_path):
    output = StreamOutput(spark, str(tmp_path / "live"), interval="100 milliseconds")
    (query,) = loads.track_latest(
        land_and_read_stream(spark, landing, make_reading(1, "2024-01-01", 5)), output
    )
    try:
        query.processAllAvailable()
        assert tuples(output.read(loads.LATEST_READINGS), "value") == [(5.0,)]
        write_records(
            tmp_path / "next.parquet",
            MEASUREMENTS_RAW,
            [make_reading(1, "2024-01-02", 6)],
        )
        (tmp_path / "next.parquet").rename(landing / "next.parquet")
        query.processAllAvailable()
        assert tuples(output.read(loads.LATEST_READINGS), "value") == [(6.0,)]
    finally:
        query.stop()
