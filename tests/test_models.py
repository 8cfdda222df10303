"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql, to_tuples
from tests.rows import NAN, make_silver_df, make_trip
from tripstrata.crosscheck import with_shared_views
from tripstrata.models import anomalies, clusters, forecast, queries, tariffs
from tripstrata.models.trip_models import DurationModel, FareModel, TipModel
from tripstrata.sources.inputs import read_clean_trips

MODELS = {
    "fare": (FareModel(), "true"),
    "duration": (DurationModel(), "minutes BETWEEN 1 AND 180"),
    "tip": (TipModel(), "payment_type = 1 AND NOT isnan(tip_amount)"),
}


def load_clean_trips(data_dir: str, condition: str = "true") -> pd.DataFrame:
    return run_sql(
        with_shared_views(f"SELECT * FROM clean_trips WHERE {condition}"), data_dir
    ).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def exclude_latest_month(trips: pd.DataFrame) -> pd.DataFrame:
    return trips[trips.pickup_month < trips.pickup_month.max()]


def test_fare_model_outperforms_mean_baseline(spark, sample_dir):
    scored = to_pandas(queries.fare_model(spark, sample_dir))
    mean = exclude_latest_month(load_clean_trips(sample_dir)).fare_amount.mean()
    assert (scored.fare_amount - scored.predicted_fare).abs().mean() < 0.1 * (
        scored.fare_amount - mean
    ).abs().mean()


def test_duration_model_outperforms_mean_baseline(spark, sample_dir):
    scored = to_pandas(queries.duration_model(spark, sample_dir))
    actual = scored.duration_minutes
    mean = exclude_latest_month(
        load_clean_trips(sample_dir, MODELS["duration"][1])
    ).minutes.mean()
    assert (actual - scored.predicted_minutes).abs().mean() < 0.4 * (
        actual - mean
    ).abs().mean()


def test_tipped_trips_get_higher_probabilities(spark, sample_dir):
    scored = to_pandas(queries.tip_model(spark, sample_dir))
    tipped, untipped = (
        scored.tip_probability[scored.tipped == label].to_numpy()
        for label in (True, False)
    )
    assert (1 + np.sign(tipped[:, None] - untipped).mean()) / 2 > 0.75


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_trips_in_latest_month_get_valid_predictions(
    spark, awkward_dir, name
):
    model, condition = MODELS[name]
    predictions = to_pandas(model.backtest(read_clean_trips(spark, awkward_dir))).iloc[
        :, -1
    ]
    eligible_trips = load_clean_trips(awkward_dir, condition)
    assert len(predictions) == len(eligible_trips) - len(
        exclude_latest_month(eligible_trips)
    )
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


@pytest.mark.parametrize("name", MODELS)
def test_predictions_have_no_target_leakage(spark, name):
    target_overrides = {
        "fare": {"fare_amount": 400.0},
        "duration": {"seconds": 9000},
        "tip": {"tip_amount": 0.0},
    }[name]
    predictions = []
    for overrides in ({}, target_overrides):
        rows = [
            make_trip(),
            make_trip(),
            make_trip("2024-02-05", **overrides),
            make_trip("2024-02-06", pulocationid=None, **overrides),
        ]
        predictions.append(
            sorted(
                row[-1]
                for row in to_tuples(
                    MODELS[name][0].backtest(make_silver_df(spark, rows))
                )
            )
        )
    assert len(predictions[0]) == 2 and np.isfinite(predictions[0]).all()
    assert predictions[0] == pytest.approx(predictions[1])


@pytest.mark.parametrize("rows", [[], [make_trip()]])
def test_backtests_are_empty_without_training_data(spark, rows):
    assert all(
        model.backtest(make_silver_df(spark, rows)).isEmpty()
        for model, _ in MODELS.values()
    )
    assert forecast.backtest(make_silver_df(spark, rows)).isEmpty()


def test_forecast_error_against_seasonal_naive_and_mean_baselines(spark, sample_dir):
    trips = load_clean_trips(sample_dir, "pulocationid IS NOT NULL")
    days = pd.date_range(trips.pickup_date.min(), trips.pickup_date.max()).date
    counts = pd.crosstab(trips.pulocationid, trips.pickup_date).reindex(
        columns=days, fill_value=0
    )
    counts = counts[counts.iloc[:, :-14].sum(axis=1) > 0].to_numpy()
    train_counts = counts[:, :-14]
    test_counts = counts[:, -14:]

    result = to_pandas(
        queries.zone_demand_forecast(spark, sample_dir).orderBy(
            "pickup_location_id", "pickup_date"
        )
    )
    assert result.actual_trips.tolist() == test_counts.ravel().tolist()
    mae = (result.actual_trips - result.predicted_trips).abs().mean()
    assert mae < np.abs(test_counts - np.tile(train_counts[:, -7:], 2)).mean()
    assert (
        mae
        < 1.05 * np.abs(test_counts - train_counts.mean(axis=1, keepdims=True)).mean()
    )


def test_outlook_extrapolates_constant_demand(spark):
    rows = [
        make_trip(datetime(2024, 1, 1, 9) + timedelta(day))
        for day in range(28)
        for _ in range(3)
    ]
    days = (
        forecast.outlook(make_silver_df(spark, rows), horizon_days=2)
        .orderBy("pickup_date")
        .collect()
    )
    assert [day.pickup_date.day for day in days] == [29, 30]
    assert [day.predicted_trips for day in days] == pytest.approx([3, 3])
    assert forecast.outlook(make_silver_df(spark, [])).isEmpty()


def test_forecast_learns_weekly_seasonality_and_ignores_held_out_days(spark):
    monday = datetime(2024, 1, 1, 9)
    history = [
        make_trip(monday + timedelta(day))
        for day in range(56)
        for _ in range(100 if day % 7 == 0 else 10)
    ]
    forecasts = []
    for held_out in (
        [make_trip("2024-03-10")],
        [make_trip("2024-03-10", pulocationid=9), *[make_trip("2024-03-05")] * 500],
    ):
        result = forecast.backtest(make_silver_df(spark, history + held_out)).orderBy(
            "pickup_date"
        )
        forecasts.append([row.predicted_trips for row in result.collect()])
    assert forecasts[0] == pytest.approx(forecasts[1])
    assert forecasts[0] == pytest.approx([100, *[10] * 6] * 2, rel=0.15)


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    trips = load_clean_trips(data_dir, "pulocationid IS NOT NULL")
    counts = pd.crosstab(trips.pulocationid, trips.pickup_hour).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    profiles = counts.to_numpy() / counts.to_numpy().sum(axis=1, keepdims=True)

    result = to_pandas(queries.zone_profile_clusters(spark, data_dir)).sort_values(
        "pickup_location_id"
    )
    assert (
        dict(zip(result.pickup_location_id, result.total_trips, strict=True))
        == counts.sum(axis=1).to_dict()
    )
    assert result.cluster_no.unique().tolist() == [1, 2, 3, 4]
    labels = result.cluster_no.to_numpy() - 1
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert result.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([9, 3, 9], [1, 2, 1]),
        ([1] * 30 + [2, 3, 4], [1] * 30 + [2, 3, 4]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, expected):
    rows = [
        make_trip(f"2024-01-01 {hour:02d}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    result = clusters.cluster_zones(make_silver_df(spark, rows), min_trips=1).orderBy(
        "pickup_location_id"
    )
    assert [row.cluster_no for row in result.collect()] == expected


def test_injected_outliers_get_highest_anomaly_scores(spark):
    rng = random.Random(4)

    def make_random_trip(zone: int, **overrides) -> dict:
        miles = zone * 3 * rng.uniform(0.9, 1.1)
        fare = 4 * miles * rng.uniform(0.95, 1.05)
        values = {
            "trip_distance": miles,
            "fare_amount": fare,
            "tip_amount": fare * rng.uniform(0, 0.3),
        }
        return make_trip(
            **{
                "seconds": 200 * miles * rng.uniform(0.8, 1.2),
                "dolocationid": zone,
                **values,
                **overrides,
            }
        )

    outliers = {
        "fare": make_random_trip(1, fare_amount=90.0),
        "duration": make_random_trip(2, seconds=-5),
        "tip": make_random_trip(1, tip_amount=80.0),
        "distance": make_random_trip(4, dolocationid=1),
    }
    rows = [make_random_trip(zone) for zone in (1, 2, 3, 4) for _ in range(200)] + list(
        outliers.values()
    )
    top_rows = (
        anomalies.score_trips(make_silver_df(spark, rows))
        .orderBy(F.desc("anomaly_score"))
        .take(len(outliers))
    )
    expected = {name: row["trip_distance"] for name, row in outliers.items()}
    assert {row.main_factor: row.trip_distance for row in top_rows} == expected


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_clean_trip_gets_a_finite_anomaly_score(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    scores = to_pandas(queries.trip_anomaly_scores(spark, data_dir)).anomaly_score
    assert len(scores) == len(load_clean_trips(data_dir)) and np.isfinite(scores).all()


def test_single_trip_with_missing_values_is_scored(spark):
    single_trip_df = make_silver_df(
        spark, [make_trip(seconds=None, tip_amount=NAN, pulocationid=None)]
    )
    (row,) = anomalies.score_trips(single_trip_df).collect()
    assert row.anomaly_score == pytest.approx(anomalies.MISSING_VALUE_Z_SCORE * 2**0.5)


def test_rate_cards_recover_tariff_change_despite_invalid_trips(spark):
    per_mile = {"2024-01": 2.5, "2024-02": 2.8}
    rows = [
        make_trip(
            f"{month}-09",
            60 * minutes,
            trip_distance=miles,
            fare_amount=3 + rate * miles + 0.5 * minutes,
        )
        for month, rate in per_mile.items()
        for miles in range(1, 11)
        for minutes in range(5, 25)
    ]
    noisy_rows = [
        make_trip(fare_amount=480.0),
        make_trip(seconds=None),
        make_trip(seconds=-5),
        make_trip(ratecodeid=NAN),
        make_trip(ratecodeid=2.0),
    ]
    collinear_rows = [make_trip(ratecodeid=3.0)] * 30
    cards = (
        tariffs.rate_cards(make_silver_df(spark, rows + noisy_rows + collinear_rows))
        .orderBy("pickup_month")
        .collect()
    )
    fitted = [card for card in cards if not card.unfitted]
    assert [card[:3] for card in fitted] == [
        (month, "Metered", 200) for month in per_mile
    ]
    assert [card[3:7] for card in fitted] == [
        pytest.approx((3, rate, 0.5, 0), abs=1e-5) for rate in per_mile.values()
    ]

    unfitted = {
        card[:2]: (card.timed_trips, card.per_mile, card.unfitted)
        for card in cards
        if card.unfitted
    }
    assert unfitted.pop(("2024-01", "Far airport")) == (30, None, "collinear")
    assert unfitted.pop(("2024-01", "Airport flat fare")) == (1, None, "too_few_trips")
    assert list(unfitted.values()) == [(0, None, "too_few_trips")] * 8


def test_duration_model_learns_separate_effect_per_zone_including_null(spark):
    minutes_by_zone = {39: 5, 999: 40, None: 10, 0: 20, 320: 30}
    rows = [
        make_trip(seconds=60 * minutes, pulocationid=zone)
        for zone, minutes in minutes_by_zone.items()
    ]
    rows += [
        make_trip("2024-02-12 08:00", pulocationid=zone)
        for zone in (*minutes_by_zone, 7)
    ]
    scored = (
        DurationModel()
        .backtest(make_silver_df(spark, rows))
        .select("pickup_location_id", "predicted_minutes")
    )
    geometric_mean = np.exp(np.mean(np.log(list(minutes_by_zone.values()))))
    assert dict(to_tuples(scored)) == pytest.approx(
        minutes_by_zone | {7: geometric_mean}, rel=0.01
    )
