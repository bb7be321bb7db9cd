"""Tests for the models, including evaluation on holdout data."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.builders import cleaned, rows, trip, values
from tests.comparison import assert_same_table, clean_trips_by_sql
from tripmill.errors import MissingInputError
from tripmill.functions.clock import timestamp_ntz_lit
from tripmill.models.anomalies import score_trips, trip_anomaly_scores
from tripmill.models.clusters import cluster_zones, zone_demand_clusters
from tripmill.models.duration import DurationModel, train_and_score, trip_duration_model
from tripmill.models.forecast import (
    forecast_week,
    sum_squared_errors,
    zone_demand_forecast,
)
from tripmill.models.tariff import fit_tariffs
from tripmill.schemas import DROPOFF, PICKUP
from tripmill.sources.tables import read_clean_trips


def test_duration_model_beats_median_baseline_and_can_be_reloaded(
    spark, typical_dir, tmp_path, caplog
):
    trips = clean_trips_by_sql(typical_dir)
    is_training = trips[PICKUP] < "2016-11-01"
    with caplog.at_level(logging.INFO, "tripmill"):
        scored_df = trip_duration_model(spark, typical_dir, tmp_path)
    result = scored_df.toArrow().to_pandas()
    assert sorted(result.actual_seconds) == sorted(trips.seconds[~is_training])
    baseline_mae = (
        (result.actual_seconds - trips.seconds[is_training].median()).abs().mean()
    )
    assert (
        result.actual_seconds - result.predicted_seconds
    ).abs().mean() <= 0.6 * baseline_mae
    assert "baseline" in caplog.text
    reloaded_prediction = DurationModel.load(spark, tmp_path).predicted_seconds()
    assert scored_df.where(reloaded_prediction != col("predicted_seconds")).isEmpty()


def test_holdout_predictions_are_bounded_and_have_no_target_leakage(spark, tmp_path):
    holdout = [
        trip("2016-11-02 03:00:00", seconds, (-5, 2**40), trip_distance=miles)
        for miles in (1e-9, 99.9)
        for seconds in (60, 9000)
    ]
    scored_df = train_and_score(
        cleaned(spark, [trip(seconds=330), *holdout]), str(tmp_path)
    )
    assert values(scored_df, "predicted_seconds") == [60, 60, 10_800, 10_800]


def test_all_unseen_zones_get_the_same_prediction(spark, tmp_path):
    training = [trip(seconds=3000), trip(seconds=300, route=(2, 2))] * 50
    holdout = [
        trip("2016-11-02", route=(zone, 2)) for zone in (1, 500, 1022, 2**32 + 1)
    ]
    scored_df = train_and_score(cleaned(spark, training + holdout), str(tmp_path))
    seen, *unseen = (
        seconds for _, seconds in rows(scored_df, "pulocationid", "predicted_seconds")
    )
    assert len(set(unseen)) == 1 and seen > 2 * unseen[0]


def test_training_raises_on_empty_training_set(spark, tmp_path):
    with pytest.raises(MissingInputError):
        train_and_score(cleaned(spark, [trip("2016-12-01 00:00:00")]), str(tmp_path))


def test_tariff_fit_recovers_coefficients_unless_rank_deficient(spark):
    def make_trip(month, miles, minutes):
        fare = 2.5 + 2 * miles + 0.4 * minutes
        return trip(
            file=month, seconds=60 * minutes, trip_distance=miles, fare_amount=fare
        )

    raw = [
        make_trip("2016-01", *features)
        for features in [(1, 5), (2.2, 7), (3, 20), (0.4, 9)]
    ]
    raw += [make_trip("2016-02", 0.7 * n, 3 * n + 1) for n in range(1, 6)]
    raw += [make_trip("2016-03", 0.1, n) for n in range(1, 8)] + [
        make_trip("2016-04", 1, 5)
    ]
    fitted, *unfitted = rows(fit_tariffs(cleaned(spark, raw)))
    assert fitted[2:] == pytest.approx((2.5, 2, 0.4, 0), abs=1e-6)
    assert [row[1:] for row in unfitted] == [
        (n, None, None, None, None) for n in (5, 7, 1)
    ]


@pytest.mark.parametrize(
    ("folder", "allowed"), [("typical_dir", 1.02), ("large_dir", 0.95)]
)
def test_forecast_error_is_within_allowed_ratio_of_zone_mean_baseline(
    spark, request, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    trips = clean_trips_by_sql(data_dir)
    training = trips[trips[PICKUP].between("2016-01-01", "2016-12-25", "left")]
    zone_means = training.groupby("pulocationid").size() / 8616
    hours = pd.date_range("2016-12-25", periods=168, freq="h")
    grid = pd.MultiIndex.from_product([zone_means.index, hours])
    actual = (
        trips.groupby(["pulocationid", "pickup_hour"])
        .size()
        .reindex(grid, fill_value=0)
    )

    result = rows(zone_demand_forecast(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, count) for key, count in actual.items()
    ]
    forecast = np.array([row[3] for row in result])
    baseline_sse = ((actual - zone_means.repeat(168).to_numpy()) ** 2).sum()
    assert (
        forecast.min() >= 0
        and ((actual - forecast) ** 2).sum() <= allowed * baseline_sse
    )


def test_forecast_is_robust_to_one_off_demand_spikes(spark, typical_dir):
    trips_df = read_clean_trips(spark, typical_dir)
    spike_trips = [
        trip(f"2016-03-{day} 20:00:00", route=(10, 1)) for day in (15, 22)
    ] * 10_000
    sse_without_spikes, sse_with_spikes = (
        sum_squared_errors(forecast_week(df))["model"]
        for df in (trips_df, trips_df.unionByName(cleaned(spark, spike_trips)))
    )
    assert sse_with_spikes == pytest.approx(sse_without_spikes, rel=0.01)


def test_forecast_has_no_leakage_from_holdout_week(spark, awkward_dir):
    trips_df = read_clean_trips(spark, awkward_dir)
    training_df = trips_df.where(col(PICKUP) < timestamp_ntz_lit("2016-12-25"))
    assert_same_table(
        *(forecast_week(df).drop("actual_trips") for df in (trips_df, training_df))
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    trips = clean_trips_by_sql(data_dir)
    counts = pd.crosstab(trips.pulocationid, trips[PICKUP].dt.hour)
    counts = counts[counts.sum(axis=1) >= 24]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = rows(zone_demand_clusters(spark, data_dir))
    zones, trip_counts, labels, distances = map(np.array, zip(*result, strict=True))
    assert (list(zones), list(trip_counts)) == (
        list(counts.index),
        list(counts.sum(axis=1)),
    )
    centroids = profiles.groupby(labels).mean()
    assert list(centroids.index) == [
        zones[labels == label].min() for label in centroids.index
    ]
    assert len(centroids) == 4
    all_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    expected = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[labels].to_numpy(), axis=1
    )
    np.testing.assert_allclose(
        [distances, all_distances.min(axis=1)], [expected, expected], atol=1e-9
    )


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, rhythms):
    hours = [*range(rhythms), *[0] * 40]
    raw = [
        trip(f"2016-01-05 0{hour}:00:00", route=(zone, 1))
        for zone, hour in enumerate(hours)
    ]
    result_df = cluster_zones(cleaned(spark, raw * 24 + [trip(route=(99, 1))] * 23))
    assert rows(result_df) == [(zone, 24, hour, 0) for zone, hour in enumerate(hours)]


@pytest.mark.parametrize("cause", ["fare", "distance", "duration"])
def test_injected_anomalies_get_high_scores(spark, typical_dir, cause):
    trips_df = read_clean_trips(spark, typical_dir)
    busy_routes_df = (
        trips_df.groupBy("pulocationid", "dolocationid").count().where("count >= 30")
    )
    normal_df = (
        trips_df.join(busy_routes_df, ["pulocationid", "dolocationid"], "semi")
        .where(
            "trip_distance BETWEEN 1 AND 5 AND ratecodeid = 1 AND trip_duration_minutes < 25"
        )
        .where(xxhash64(PICKUP) % 150 == 0)
    )
    # Inject synthetic anomalies that stay within the cleaning bounds.
    late_dropoff = col(PICKUP) + (col(DROPOFF) - col(PICKUP)) * 6
    high_fare = col("fare_amount") * 5
    long_distance = col("trip_distance") * 6
    overrides_by_cause = {
        "fare": {"fare_amount": high_fare},
        "distance": {
            "trip_distance": long_distance,
            DROPOFF: late_dropoff,
            "fare_amount": high_fare,
        },
        "duration": {DROPOFF: late_dropoff, "fare_amount": high_fare / 2},
    }
    injected_df = normal_df.withColumns(
        {**overrides_by_cause[cause], "vendorid": lit(-1)}
    )
    result = score_trips(trips_df.unionByName(injected_df)).toArrow().to_pandas()
    injected = result[result.vendorid == -1]
    original = result[result.vendorid != -1]
    assert len(injected) > 30
    assert (injected.anomaly_score > 5).mean() > 0.9
    assert (original.anomaly_score > 5).mean() < 0.02
    assert injected.main_cause.mode()[0] == cause


def test_every_clean_trip_gets_a_finite_score(spark, data_dir):
    scores = values(trip_anomaly_scores(spark, data_dir), "anomaly_score")
    assert (
        len(scores) == len(clean_trips_by_sql(data_dir)) and np.isfinite(scores).all()
    )


@pytest.mark.parametrize(
    "job",
    [
        trip_duration_model,
        zone_demand_forecast,
        zone_demand_clusters,
        trip_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
