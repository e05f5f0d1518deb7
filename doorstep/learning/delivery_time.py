"""Predict delivery duration at order time."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.deliveries import MAX_TRIP_SECONDS, build_order_timeline
from doorstep.cleaning.inventory import join_items
from doorstep.dataset import Dataset
from doorstep.functions.times import seconds_between, utc_hour
from doorstep.learning.order_model import DEFAULT_CUTOFF, OrderModel, clip_and_log_scale
from doorstep.session import checkpoint_df, new_scratch_path

log = logging.getLogger(__name__)

MODEL = OrderModel(
    groups={"warehouse": 3, "hour": 10, "category": 50, "customer_id": 5},
    numbers=["size"],
    fitted_type=LinearRegressionModel,
)

# The target is log(seconds + offset). The log transform fits the typical delivery time rather than
# the mean, and the offset keeps near-zero reported durations from becoming outliers.
OFFSET_SECONDS = 600


def build_delivery_features(
    orders_df: DataFrame, events_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Build order-time features for timestamped orders, with ``actual_seconds`` where available."""
    duration = seconds_between("order_ts", "delivered_at")
    timeline_df = build_order_timeline(orders_df, events_df, "customer_id", "quantity")
    valid_df = timeline_df.filter(F.col("order_ts").isNotNull())
    return join_items(valid_df, items_df, "warehouse", "category").select(
        "order_id",
        "order_ts",
        "delivered_at",
        "warehouse",
        "category",
        "customer_id",
        utc_hour("order_ts").alias("hour"),
        clip_and_log_scale("quantity", 50).alias("size"),
        F.when(duration.between(0, MAX_TRIP_SECONDS), duration).alias("actual_seconds"),
    )


def train_delivery_time_model(delivered_df: DataFrame, model_path: str) -> bool:
    """Train and save a model on order features. Return False if training data is insufficient."""
    train_df = delivered_df.withColumn(
        "label", F.log(F.col("actual_seconds") + OFFSET_SECONDS)
    )
    return MODEL.train(
        train_df, LinearRegression(solver="normal", regParam=0.001), model_path
    )


def predict_delivery_times(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` using the model saved at ``model_path``."""
    seconds = F.exp("prediction") - OFFSET_SECONDS
    clipped_seconds = F.least(F.greatest(seconds, F.lit(0)), F.lit(MAX_TRIP_SECONDS))
    return MODEL.score(features_df, model_path).withColumn(
        "predicted_seconds", clipped_seconds
    )


def backtest_delivery_times(
    features_df: DataFrame, model_path: str, cutoff: datetime = DEFAULT_CUTOFF
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on orders delivered before ``cutoff`` and score orders placed at or after it.

    Also returns the mean absolute error of the model and of a training-median baseline.
    """
    features_df = checkpoint_df(features_df)
    actual = F.col("actual_seconds")
    train_df = features_df.filter(actual.isNotNull() & (F.col("delivered_at") < cutoff))
    test_df = features_df.filter(F.col("order_ts") >= cutoff)
    if train_delivery_time_model(train_df, model_path):
        test_df = predict_delivery_times(test_df, model_path)
    else:
        test_df = test_df.withColumn("predicted_seconds", F.lit(None).cast("double"))
    scored_df = checkpoint_df(test_df.select("order_id", actual, "predicted_seconds"))
    median = train_df.agg(F.percentile_approx(actual, 0.5)).scalar()
    metrics = scored_df.agg(
        F.avg(F.abs(actual - F.col("predicted_seconds"))).alias("model_error"),
        F.avg(F.abs(actual - median)).alias("baseline_error"),
    ).first()
    log.info("delivery times, mean absolute error in seconds: %s", metrics)
    return scored_df, metrics.asDict()


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted delivery times of orders from the cutoff on."""
    dataset = Dataset(spark, data_dir)
    features_df = build_delivery_features(dataset.orders, dataset.events, dataset.items)
    scored_df, _ = backtest_delivery_times(
        features_df, new_scratch_path(spark, "delivery-time-model")
    )
    return scored_df
