"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import cmath
import math
import random
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from doorstep.cleaning.gps import POINT_SCHEMA
from doorstep.cleaning.status import EVENT_SCHEMA
from doorstep.dataset import Dataset
from doorstep.functions.geo import METRES_PER_DEGREE
from doorstep.learning import (
    cancellations,
    categories,
    delivery_areas,
    delivery_time,
    demand,
    spoofing,
)
from doorstep.learning.order_model import DEFAULT_CUTOFF
from doorstep.session import checkpoint_df
from tests.comparing import (
    assert_same_rows,
    assert_kmeans_converged,
    exact,
    frame,
    collect_rows,
    parse_utc,
)


@pytest.fixture
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


def test_delivery_time_model_beats_median_baseline_without_leakage(data, folder):
    features_df = checkpoint_df(
        delivery_time.build_delivery_features(data.orders, data.events, data.items)
    )
    scored_df, errors = delivery_time.backtest_delivery_times(
        features_df, f"{folder}/all"
    )
    absolute_errors = [
        abs(actual - predicted)
        for _, actual, predicted in collect_rows(scored_df.dropna())
    ]
    assert errors["model_error"] == pytest.approx(fmean(absolute_errors))
    assert errors["model_error"] < 0.8 * errors["baseline_error"]

    train_df = features_df.filter(F.col("delivered_at") < DEFAULT_CUTOFF).dropna(
        subset="actual_seconds"
    )
    assert delivery_time.train_delivery_time_model(train_df, f"{folder}/past")
    unlabelled_df = features_df.filter(F.col("order_ts") >= DEFAULT_CUTOFF).drop(
        "actual_seconds"
    )
    predictions_df = delivery_time.predict_delivery_times(
        unlabelled_df.drop("delivered_at"), f"{folder}/past"
    )
    expected = {
        order_id: predicted for order_id, _, predicted in collect_rows(scored_df)
    }
    assert dict(
        collect_rows(predictions_df.select("order_id", "predicted_seconds"))
    ) == pytest.approx(expected)


def test_cancellation_model_auc_and_calibration(data, folder):
    features_df = cancellations.build_cancellation_features(
        data.orders, data.appearances
    )
    scored_df, metrics = cancellations.backtest_cancellations(features_df, folder)
    risks_by_label = {
        label: [
            risk for _, cancelled, risk in collect_rows(scored_df) if cancelled is label
        ]
        for label in (True, False)
    }
    auc = fmean(
        positive > negative
        for positive in risks_by_label[True]
        for negative in risks_by_label[False]
    )
    assert auc > 0.7
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert metrics["predicted_share"] == pytest.approx(
        metrics["cancelled_share"], abs=0.05
    )


def test_holdout_statuses_do_not_leak_into_cancellation_risk(data, folder):
    def predict_risks(orders_df, model_name: str) -> dict:
        features_df = cancellations.build_cancellation_features(
            orders_df, data.appearances
        )
        scored_df, _ = cancellations.backtest_cancellations(
            features_df, f"{folder}/{model_name}"
        )
        return dict(collect_rows(scored_df.drop("cancelled")))

    status = F.when(F.col("order_ts") >= DEFAULT_CUTOFF, "cancelled").otherwise(
        F.col("status")
    )
    relabelled_risks = predict_risks(
        data.orders.withColumn("status", status), "changed"
    )
    assert relabelled_risks == pytest.approx(
        predict_risks(data.orders, "as-is"), abs=1e-5
    )


@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (delivery_time.delivery_time_model, 14_400),
        (cancellations.order_cancel_model, 1),
        (demand.demand_forecast, 1_000),
    ],
)
def test_edge_case_predictions_are_within_bounds(
    awkward_session, awkward_dir, query, highest
):
    predictions = [row[-1] for row in collect_rows(query(awkward_session, awkward_dir))]
    assert predictions
    assert all(0 <= prediction <= highest for prediction in predictions)


def test_empty_training_set_yields_null_predictions(data, folder):
    features_df = delivery_time.build_delivery_features(
        data.orders, data.events, data.items
    )
    scored_df, errors = delivery_time.backtest_delivery_times(
        features_df, folder, parse_utc("1990-01-01")
    )
    assert {predicted for _, _, predicted in collect_rows(scored_df)} == {None}
    assert errors == {"model_error": None, "baseline_error": None}


def test_predicts_from_single_training_example(spark, folder):
    features_df = frame(
        spark,
        [
            (
                1,
                parse_utc("2025-03-01"),
                parse_utc("2025-03-01"),
                "W",
                12,
                0.7,
                900.0,
                True,
            ),
            (2, parse_utc("2025-03-30"), None, None, 3, 0.0, None, None),
        ],
        "order_id bigint, order_ts timestamp, delivered_at timestamp, warehouse string, hour int,"
        " size double, actual_seconds double, cancelled boolean",
    ).withColumns(
        dict.fromkeys(["category", "customer_id", "item_id"], F.col("order_id"))
        | dict.fromkeys(["value", "unvalued", "sold_out", "stock_unknown"], F.lit(0.0))
    )
    delivery_times_df, _ = delivery_time.backtest_delivery_times(
        features_df, f"{folder}/times"
    )
    assert_same_rows(delivery_times_df, [(2, None, 900.0)])
    risks_df, _ = cancellations.backtest_cancellations(features_df, f"{folder}/risks")
    assert_same_rows(risks_df, [(2, None, 1.0)])


def test_demand_forecast_beats_last_week_baseline_without_leakage(data):
    daily_df = checkpoint_df(demand.count_daily_orders(data.orders, data.items))
    first_day = DEFAULT_CUTOFF.date()
    backtest_df, errors = demand.backtest_demand(daily_df, first_day)
    assert errors["model_error"] < 0.9 * errors["baseline_error"]
    forecast_df = demand.forecast_week(
        daily_df.filter(F.col("order_date") < first_day), first_day
    )
    assert_same_rows(forecast_df, collect_rows(backtest_df.drop("actual_orders")))
    counts = {
        (warehouse, day): count for warehouse, day, count in collect_rows(daily_df)
    }
    assert all(row[2] == counts.get(row[:2], 0) for row in collect_rows(backtest_df))


def test_demand_forecast_captures_weekly_seasonality_and_ignores_outlier_date(spark):
    monday = DEFAULT_CUTOFF.date()
    rows = [
        ("W", monday - timedelta(days_ago), 100 + 50 * (days_ago % 7 == 2))
        for days_ago in range(1, 22)
    ]
    rows.append(("W", monday.replace(year=2000), 1))
    daily_df = frame(spark, rows, "warehouse string, order_date date, orders bigint")
    forecast = [
        row[-1] for row in sorted(collect_rows(demand.forecast_week(daily_df, monday)))
    ]
    assert forecast == pytest.approx([100, 100, 100, 100, 100, 150, 100])


def test_category_predictions_meet_accuracy_threshold(spark, sample_dir):
    predictions_df = categories.item_category_fill(spark, sample_dir)
    assert categories.category_accuracy(predictions_df) > 0.8
    _, labels, predicted_labels = map(set, zip(*collect_rows(predictions_df)))
    assert predicted_labels <= labels - {None}


def test_category_prediction_is_leave_one_out(spark):
    items = [
        (1, "Green Tea", "Drinks", "Drinks"),
        (2, "Black Tea", "Drinks", "Drinks"),
        (3, "Mint Tea", "Drinks", "Drinks"),
        (4, "Rare Tea", "Tools", "Drinks"),
        (5, "Rare Hammer", None, "Tools"),
        (6, "???", "", "Drinks"),
        (7, "", "Tools", None),
    ]
    items_df = frame(
        spark, items, "item_id bigint, name string, category string, expected string"
    )
    predictions_df = categories.predict_categories(items_df.drop("expected")).drop(
        "category"
    )
    assert_same_rows(predictions_df, [(item[0], item[3]) for item in items[:-1]])


def test_delivery_area_clusters_converge(spark, data_dir):
    areas = collect_rows(delivery_areas.delivery_area_clusters(spark, data_dir))
    dropoffs_sql = """SELECT order_id, warehouse, drop_lat, drop_lon FROM located_trips
        JOIN items USING (item_id) WHERE straight_m <= 20000 AND warehouse IS NOT NULL"""
    assert_same_rows([row[:4] for row in areas], exact(data_dir, dropoffs_sql))
    assert_kmeans_converged([row[1:] for row in areas])


BLOCK_M = 600
GRID_INTERSECTIONS = {complex(north, east) for north in range(5) for east in range(5)}


def simulate_ride(rng: random.Random, num_pings: int = 60):
    """Yield a courier's true position each minute and the distance travelled since the last ping.

    Positions are complex numbers in metres, on a 4-by-4-block street grid rotated by 30 degrees.
    """
    intersection, heading, offset_m = complex(2, 2), 1, 0.0
    for _ in range(num_pings):
        step_m = rng.uniform(140, 220) if rng.random() < 0.85 else 0.0
        offset_m += step_m
        if offset_m > BLOCK_M:
            intersection, offset_m = intersection + heading, offset_m - BLOCK_M
            turns = [heading, heading * 1j, heading * -1j]
            heading = rng.choice(
                [turn for turn in turns if intersection + turn in GRID_INTERSECTIONS]
            )
        yield (intersection * BLOCK_M + heading * offset_m) * cmath.rect(
            1, math.radians(30)
        ), step_m


def metres_to_degrees(metres: complex) -> tuple[float, float]:
    lon_scale = math.cos(math.radians(-48))
    return (
        -48 + metres.real / METRES_PER_DEGREE,
        metres.imag / METRES_PER_DEGREE / lon_scale,
    )


def distance_in_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    return (
        math.hypot(a[0] - b[0], (a[1] - b[1]) * math.cos(math.radians(-48)))
        * METRES_PER_DEGREE
    )


@pytest.fixture(scope="module")
def fleet() -> dict[tuple, tuple]:
    """Map (courier ID, timestamp) to (noisy position, true position, metres since last ping)."""
    rng = random.Random(5)
    return {
        (f"C{courier}", parse_utc("2025-03-01 09:30") + timedelta(minutes=minute)): (
            metres_to_degrees(position + complex(rng.gauss(0, 5), rng.gauss(0, 5))),
            metres_to_degrees(position),
            step_m,
        )
        for courier in range(60)
        for minute, (position, step_m) in enumerate(simulate_ride(rng))
    }


def test_flags_only_spoofed_shifts(awkward_session, fleet):
    points = [(*key, *observed) for key, (observed, _, _) in fleet.items()]
    base_track = [row[1:] for row in points if row[0] == "C0"]
    spoofed_tracks = {
        "typed in": [(ts, round(lat, 2), round(lon, 2)) for ts, lat, lon in base_track],
        "parked": [(ts, *base_track[0][1:]) for ts, _, _ in base_track],
        "sped up": [(ts, -48 + (lat + 48) * 6, lon * 6) for ts, lat, lon in base_track],
        "teleporting": [(ts, lat + ts.minute % 2, lon) for ts, lat, lon in base_track],
    }
    points += [
        (courier, *row) for courier, rows in spoofed_tracks.items() for row in rows
    ]
    points.append(("one ping", *base_track[0]))
    events = [
        (1, "C1", "picked_up", base_track[3][0]),
        (2, None, "delivered", base_track[9][0]),
    ]
    shifts = spoofing.score_shifts(
        frame(awkward_session, points, POINT_SCHEMA),
        frame(awkward_session, events, EVENT_SCHEMA),
    ).collect()
    assert sum(shift.point_count for shift in shifts) == len(points)
    assert {shift.courier_id for shift in shifts if shift.suspected} == set(
        spoofed_tracks
    )
    main_signals = {shift.courier_id: shift.main_signal for shift in shifts}
    assert (main_signals["sped up"], main_signals["teleporting"]) == (
        "riding_speed",
        "impossible_jump",
    )
