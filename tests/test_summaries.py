"""Test sketch estimates and samples against exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, floor, lit

from hazeworks.catalog import QUERIES, get_equivalent_sql
from hazeworks.plans.summaries import queries, sampling, sketches
from hazeworks.sources.tables import read_star_tables
from tests.support import assert_same_rows, run_sql, tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values(table, key_columns, value_column):
    groups = defaultdict(list)
    for row in table.to_pylist():
        groups[tuple(row[column] for column in key_columns)].append(row[value_column])
    return groups


def test_distinct_station_estimates_are_within_tolerance_at_every_grain(
    spark, data_dir
):
    sql = """
        SELECT *, CAST(date_trunc(grain, measurement_date) AS DATE) AS period
        FROM measurements, (VALUES ('day'), ('month'), ('year')) AS grains (grain)"""
    station_ids_by_key = group_values(
        run_sql(sql, data_dir), ["pollutant", "grain", "period"], "location_id"
    )
    estimates = tuples(queries.approx_reporting_stations(spark, data_dir))
    assert len(estimates) == len(station_ids_by_key)
    for *key, row_count, station_count in estimates:
        assert row_count == len(station_ids_by_key[tuple(key)])
        assert station_count == pytest.approx(
            len(set(station_ids_by_key[tuple(key)])), rel=0.05, abs=1
        )


def test_sketch_size_is_bounded_and_reloading_a_day_is_idempotent(spark, warehouse):
    facts_df = spark.range(300_000).select(
        lit("pm25").alias("pollutant"),
        expr("make_date(2024, 1, 1 + int(id % 3))").alias("measurement_date"),
        floor(col("id") / 2).alias("location_id"),
    )
    sketches.store_station_sketches(warehouse, facts_df)
    sketches.store_station_sketches(
        warehouse, facts_df.filter("day(measurement_date) = 2")
    )

    sketches_df = warehouse.read(sketches.STATION_SKETCHES)
    assert all(len(sketch) < 17_000 for (sketch,) in tuples(sketches_df, "sketch"))
    yearly_df = sketches.estimate_distinct_stations(sketches_df).filter(
        "grain = 'year'"
    )
    assert tuples(yearly_df, "row_count", "stations") == [
        (300_000, pytest.approx(150_000, rel=0.03))
    ]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings = run_sql(get_equivalent_sql(QUERIES["filter_valid_value"]), data_dir)
    values_by_key = group_values(readings, ["parameter", "units"], "value")
    estimates = tuples(queries.approx_reading_percentiles(spark, data_dir))
    assert len(estimates) == len(values_by_key)
    for parameter, units, count, min_value, *percentiles, max_value in estimates:
        values = np.sort(values_by_key[parameter, units])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip(sketches.PERCENTILES.values(), percentiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_every_stratum_is_sampled_uniformly_and_weighted_by_size(spark, data_dir):
    facts = run_sql(get_equivalent_sql(QUERIES["flat_fact_view"]), data_dir)
    strata = group_values(facts, sampling.STRATUM_KEY, "id")
    sample = (
        queries.stratified_fact_sample(spark, data_dir).orderBy("draw_no").toArrow()
    )
    sampled_ids, weights = (
        group_values(sample, sampling.STRATUM_KEY, column)
        for column in ("id", "weight")
    )

    assert sampled_ids.keys() == strata.keys()
    for stratum, ids in strata.items():
        assert sampled_ids[stratum] == sorted(set(sampled_ids[stratum]) & set(ids))
        assert len(sampled_ids[stratum]) == min(100, len(ids))
        assert sum(weights[stratum]) == pytest.approx(len(ids))
        if len(ids) > 100:
            assert (
                0.35
                < np.searchsorted(sorted(ids), sampled_ids[stratum]).mean() / len(ids)
                < 0.65
            )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    facts_df, stations_df = read_star_tables(spark, awkward_dir)
    sample_df = sampling.stratified_sample(facts_df, stations_df, 10)
    assert_same_rows(
        sample_df, sampling.stratified_sample(facts_df.repartition(7), stations_df, 10)
    )
    reseeded_df = sampling.stratified_sample(facts_df, stations_df, 10, seed=1)
    assert set(tuples(sample_df, "id")) != set(tuples(reseeded_df, "id"))
