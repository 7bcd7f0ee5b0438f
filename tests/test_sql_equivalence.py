"""Compare each query's output with its equivalent SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from hazeworks.catalog import QUERIES, get_equivalent_sql
from hazeworks.session import using_settings
from tests.support import assert_same_rows, run_sql

# Approximations, samples, trained models and schemaless JSON are covered by dedicated tests.
QUERIES_WITHOUT_SQL = {
    "archive_raw_records",
    "payload_field_inventory",
    "approx_reporting_stations",
    "approx_reading_percentiles",
    "stratified_fact_sample",
    "forecast_next_day_pm25",
    "predict_limit_exceedance",
    "cluster_station_profiles",
    "pollution_source_factors",
}

# Differs from the recommended config: automatic broadcast joins and AQE partition coalescing
# are disabled.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def run_all(spark, request):
    """Yield a function that runs a test's selected queries concurrently in separate sessions.

    Query planning dominates the runtime on tables this small, which leaves cores idle.
    """

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        with using_settings(session, settings):
            return QUERIES[name](session, data_dir).toArrow()

    def submit_queries(test_func, data_dir, settings):
        selected_items = (
            item for item in request.session.items if item.function is test_func
        )
        query_names = [item.callspec.params["name"] for item in selected_items]
        return {
            name: pool.submit(run_query, name, data_dir, settings)
            for name in query_names
        }

    pool = ThreadPoolExecutor(max_workers=5)
    yield submit_queries
    pool.shutdown(cancel_futures=True)


def check_against_sql(futures, name, data_dir):
    actual = futures.pop(name).result()
    if name not in QUERIES_WITHOUT_SQL:
        assert_same_rows(actual, run_sql(get_equivalent_sql(QUERIES[name]), data_dir))
    return actual


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [0.5000001, None]},
        {"key": [1, 2], "value": [0.5, 0.0]},
        {"key": [2, 1], "value": [0.5, None]},
        {"key": [1, 2, 2], "value": [0.5, None, None]},
        {"key": [1.0, 2.0], "value": [0.5, None]},
    ],
    ids=["value", "null", "pairing", "repeat", "type"],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": [1, 2], "value": [0.5, None]}), pa.table(other)
        )
