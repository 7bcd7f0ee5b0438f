"""Tests for trained models, using holdout days and synthetic data with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from hazeworks.operators.factorization import fit_profiles
from hazeworks.plans.models import lines, next_day, site_kinds, source_factors
from hazeworks.schemas import LOCATIONS, MEASUREMENTS, POLLUTANTS
from hazeworks.sources.tables import read_star_tables, read_table, read_tables
from tests import awkward
from tests.records import make_fact, make_station
from tests.support import assert_same_rows, frame, sorted_tuples, tuples


def day(offset):
    return date(2024, 11, 1) + timedelta(offset)


def read_saved_table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_forecasts_outperform_previous_day_baseline(spark, sample_dir, tmp_path):
    facts_df = read_table(spark, sample_dir, MEASUREMENTS)
    forecasts = next_day.forecast_levels(facts_df, str(tmp_path)).toPandas()
    mae = (forecasts.predicted - forecasts.actual).abs().mean()
    baseline_mae = (forecasts.previous - forecasts.actual).abs().mean()

    positive_pm25 = facts_df.where("pollutant = 'pm25' AND value > 0").toPandas()
    daily_means = (
        positive_pm25.groupby(["location_id", "measurement_date"])
        .value.mean()
        .to_dict()
    )
    assert {(r[0], r[1]): (r[2], r[3]) for r in forecasts.itertuples(index=False)} == {
        (location_id, dt): pytest.approx(
            (level, daily_means[location_id, dt - timedelta(1)])
        )
        for (location_id, dt), level in daily_means.items()
        if dt >= next_day.HOLDOUT_START_DATE
        and (location_id, dt - timedelta(1)) in daily_means
    }
    assert np.isfinite(forecasts.predicted).all() and (forecasts.predicted >= 0).all()
    assert mae <= 0.95 * baseline_mae
    metrics = tuples(read_saved_table(spark, tmp_path, "level_model_error"))
    assert metrics == [pytest.approx((len(forecasts), mae, baseline_mae))]


def test_exceedance_probabilities_outperform_previous_day_baseline(
    spark, sample_dir, tmp_path
):
    inputs = read_tables(spark, sample_dir, MEASUREMENTS, POLLUTANTS)
    predictions = next_day.predict_exceedances(*inputs, str(tmp_path)).toPandas()
    brier_score = ((predictions.probability - predictions.exceeded) ** 2).mean()
    baseline_score = (predictions.exceeded_before != predictions.exceeded).mean()

    assert predictions.probability.between(0, 1).all()
    assert brier_score <= 0.75 * baseline_score
    metrics = tuples(read_saved_table(spark, tmp_path, "exceedance_model_error"))
    assert metrics == [pytest.approx((len(predictions), brier_score, baseline_score))]


def test_predictions_do_not_leak_same_day_or_future_data(spark, awkward_dir, tmp_path):
    facts_df, pollutants_df = read_tables(spark, awkward_dir, MEASUREMENTS, POLLUTANTS)
    cutoff_date = date(2024, 12, 5)
    value = col("value")
    on_or_after_cutoff = (col("measurement_date") >= cutoff_date).cast("int")

    def predict(df, output_dir):
        levels_df = next_day.forecast_levels(df, str(output_dir)).drop("actual")
        probabilities_df = next_day.predict_exceedances(
            df, pollutants_df, str(output_dir)
        ).drop("exceeded")
        joined_df = levels_df.join(
            probabilities_df, ["location_id", "measurement_date"]
        )
        return joined_df.where(col("measurement_date") <= cutoff_date).toArrow()

    original = predict(facts_df, tmp_path / "a")
    perturbed = predict(
        facts_df.withColumn("value", value * (1 + 9 * on_or_after_cutoff)),
        tmp_path / "b",
    )
    assert original.num_rows > 0
    assert_same_rows(original, perturbed)


@pytest.mark.parametrize(
    "first_day", [25, 28, 30], ids=["steady past", "one example", "no past"]
)
def test_models_handle_degenerate_training_data(spark, tmp_path, first_day):
    facts_df = frame(
        spark,
        MEASUREMENTS,
        [make_fact(n, 1, day(n), 20.0) for n in range(first_day, 33)],
    )
    pollutants_df = frame(spark, POLLUTANTS, awkward.make_pollutants())
    levels = tuples(next_day.forecast_levels(facts_df, str(tmp_path)), "predicted")
    probabilities = tuples(
        next_day.predict_exceedances(facts_df, pollutants_df, str(tmp_path)),
        "probability",
    )
    assert levels and all(level == pytest.approx(20) for (level,) in levels)
    assert probabilities and all(
        0 <= probability <= 0.5 for (probability,) in probabilities
    )


def test_regression_recovers_saves_and_applies_known_coefficients(spark, tmp_path):
    pm10_facts = [make_fact(n, 1, day(n), 10.0 + n, "pm10") for n in range(31)]
    pm25_facts = [
        make_fact(100 + n, 1, day(n), 0.5 * (10.0 + n) ** 0.9) for n in range(30)
    ]
    estimates_df = lines.estimate_fine_particles(
        frame(spark, MEASUREMENTS, pm10_facts + pm25_facts),
        frame(spark, LOCATIONS, [make_station(1, state=None)]),
        str(tmp_path),
    )
    assert tuples(estimates_df, "estimated_pm25") == [pytest.approx((0.5 * 40**0.9,))]
    coefficients = tuples(
        read_saved_table(spark, tmp_path, "particle_lines"), "intercept", "slope"
    )
    assert coefficients == [pytest.approx((np.log(0.5), 0.9))]


def test_injected_drift_is_detected_despite_shared_weather_variation(spark):
    base_levels = np.random.default_rng(1).uniform(10, 200, 20).tolist()
    facts = [make_fact(n, 1, day(n), level) for n, level in enumerate(base_levels)]
    facts += [
        make_fact(50 + n, 2, day(n), level * 1.2 ** (n / 30))
        for n, level in enumerate(base_levels)
    ]
    drift_df = lines.compute_sensor_drift(
        frame(spark, MEASUREMENTS, facts),
        frame(spark, LOCATIONS, [make_station(1), make_station(2)]),
    )
    assert dict(tuples(drift_df, "location_id", "drift_factor")) == pytest.approx(
        {1: 1 / 1.2, 2: 1.2}
    )


def make_profile_facts(spark, log_profiles):
    facts = [
        make_fact(0, location_id, day(0), float(np.exp(log_level)), pollutant)
        for location_id, profile in enumerate(log_profiles)
        for pollutant, log_level in zip(site_kinds.PROFILE_FEATURES.values(), profile)
    ]
    return frame(spark, MEASUREMENTS, facts)


def test_stations_are_assigned_to_nearest_centroid(spark, tmp_path):
    rng = np.random.default_rng(2)
    true_centroids = 3 + 2 * np.eye(4)
    facts_df = make_profile_facts(
        spark, true_centroids.repeat(50, axis=0) + rng.normal(0, 0.5, (200, 4))
    )
    stations = site_kinds.cluster_stations(facts_df, str(tmp_path)).toPandas()

    profiles = stations[list(site_kinds.PROFILE_FEATURES)]
    centroids = profiles.groupby(stations.cluster).mean().to_numpy()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(stations) == 200 and set(stations.cluster) == {0, 1, 2, 3}
    assert (sq_distances.argmin(axis=1) == stations.cluster).all()
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )

    new_profiles_df = site_kinds.build_station_profiles(
        make_profile_facts(spark, centroids)
    )
    assigned_df = site_kinds.assign_clusters(
        new_profiles_df, read_saved_table(spark, tmp_path, "cluster_centres")
    )
    assert sorted_tuples(assigned_df, "location_id", "cluster") == [
        (n, n) for n in range(4)
    ]


@pytest.mark.parametrize("levels", [[1], [1, 5, 9], [1, 1.001, 1.002, 9]])
def test_few_distinct_profiles_form_separate_clusters(spark, tmp_path, levels):
    facts_df = make_profile_facts(
        spark, [[level] * 4 for level in levels * 3] + [[1, 2]]
    )
    stations_df = site_kinds.cluster_stations(facts_df, str(tmp_path))
    assert stations_df.count() == 3 * len(levels)
    clusters = [
        cluster for _, cluster in set(tuples(stations_df, "log_pm25", "cluster"))
    ]
    assert sorted(clusters) == list(range(len(levels)))


def test_source_apportionment_recovers_dominant_source_per_state(spark, tmp_path):
    emissions = np.array([[8, 6, 30, 1, 900], [6, 8, 5, 25, 100], [30, 120, 1, 1, 20]])
    rng, facts = np.random.default_rng(4), []
    for location_id in range(3):
        for day_offset in range(40):
            concentrations = rng.dirichlet(0.3 + 4 * np.eye(3)[location_id]) @ emissions
            observed_indices = rng.permutation(5)[: rng.choice([4, 5])]
            facts += [
                make_fact(
                    0,
                    location_id,
                    day(day_offset),
                    float(concentrations[i]),
                    source_factors.EMITTED_POLLUTANTS[i],
                )
                for i in observed_indices
            ]
    stations = [
        make_station(location_id, state=name)
        for location_id, name in enumerate(source_factors.SOURCES)
    ]
    shares_df = source_factors.estimate_source_shares(
        frame(spark, MEASUREMENTS, facts),
        frame(spark, LOCATIONS, stations),
        str(tmp_path),
    )
    dominant = sorted_tuples(
        shares_df.where("share > 0.7"), "state", "source", "station_days"
    )
    assert dominant == sorted((name, name, 40) for name in source_factors.SOURCES)


def test_source_shares_and_profiles_are_non_negative_and_sum_to_one(
    spark, sample_dir, tmp_path
):
    shares = source_factors.estimate_source_shares(
        *read_star_tables(spark, sample_dir), str(tmp_path)
    ).toPandas()
    profiles = (
        read_saved_table(spark, tmp_path, "source_profiles").drop("source").toPandas()
    )
    assert len(shares) and (shares.share >= 0).all() and (profiles >= 0).all().all()
    assert np.allclose(shares.groupby("state", dropna=False).share.sum(), 1)
    assert np.allclose(profiles.sum(axis=1), 1)


def test_every_station_day_with_an_emitted_pollutant_is_apportioned(
    spark, sample_dir, tmp_path
):
    facts_df, stations_df = read_star_tables(spark, sample_dir)
    valid_df = facts_df.where(
        (col("value") > 0) & col("pollutant").isin(*source_factors.EMITTED_POLLUTANTS)
    )
    station_days_df = (
        valid_df.select("location_id", "measurement_date")
        .distinct()
        .join(stations_df, "location_id")
    )
    shares_df = source_factors.estimate_source_shares(
        facts_df, stations_df, str(tmp_path)
    )
    expected_counts = dict(tuples(station_days_df.groupBy("state").count()))
    assert dict(tuples(shares_df, "state", "station_days")) == expected_counts


def test_fit_warns_when_not_converged_at_iteration_limit(spark, tmp_path, monkeypatch):
    matrix = np.random.default_rng(0).uniform(1, 5, (60, 4))
    df = spark.createDataFrame(matrix.tolist(), list("abcd"))
    with pytest.warns(UserWarning, match="not settled"):
        fit_profiles(df, "abcd", np.eye(4)[:2], max_passes=1)
    monkeypatch.setattr(site_kinds, "_MAX_ITERATIONS", 1)
    with pytest.warns(UserWarning, match="not settled"):
        site_kinds.cluster_stations(make_profile_facts(spark, matrix), str(tmp_path))
