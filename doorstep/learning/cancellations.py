"""Predict at order time whether an order will be cancelled."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import join_items_as_of_order
from doorstep.dataset import Dataset
from doorstep.functions.statuses import TERMINAL_STATUSES
from doorstep.functions.times import utc_hour
from doorstep.learning.order_model import DEFAULT_CUTOFF, OrderModel, clip_and_log_scale
from doorstep.session import checkpoint_df, new_scratch_path

log = logging.getLogger(__name__)

MODEL = OrderModel(
    groups={"warehouse": 100, "hour": 100, "item_id": 20, "customer_id": 10},
    numbers=["size", "value", "unvalued", "sold_out", "stock_unknown"],
    fitted_type=LogisticRegressionModel,
)


def build_cancellation_features(
    orders_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Build order-time features for timestamped orders, with a ``cancelled`` label if closed.

    Stock features come from the latest snapshot as of the order time to avoid data leakage.
    """
    status = F.col("status")
    value = F.col("total_order_value").cast("double")
    valid_df = orders_df.dropna(subset=["order_id", "order_ts"])
    return join_items_as_of_order(
        valid_df, snapshots_df, "warehouse", "stock_alert_flag"
    ).select(
        "order_id",
        "order_ts",
        "warehouse",
        "item_id",
        "customer_id",
        utc_hour("order_ts").alias("hour"),
        clip_and_log_scale("quantity", 50).alias("size"),
        clip_and_log_scale(value, 1_000).alias("value"),
        F.coalesce(value <= 0, F.lit(True)).alias("unvalued"),
        F.coalesce("stock_alert_flag", F.lit(False)).alias("sold_out"),
        F.col("snapshot_at").isNull().alias("stock_unknown"),
        F.when(status.isin(TERMINAL_STATUSES), status == "cancelled").alias(
            "cancelled"
        ),
    )


def train_cancellation_model(closed_orders_df: DataFrame, model_path: str) -> bool:
    """Train and save a model on order features. Return False if training data is insufficient."""
    train_df = closed_orders_df.withColumn("label", F.col("cancelled").cast("double"))
    estimator = LogisticRegression(family="binomial", regParam=0.002, tol=1e-4)
    return MODEL.train(train_df, estimator, model_path)


def predict_cancellations(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``cancel_probability`` using the model saved at ``model_path``."""
    scored_df = MODEL.score(features_df, model_path)
    return scored_df.withColumn("cancel_probability", vector_to_array("probability")[1])


def backtest_cancellations(
    features_df: DataFrame, model_path: str, cutoff: datetime = DEFAULT_CUTOFF
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on closed orders placed before ``cutoff`` and score orders placed at or after it.

    Also returns the ROC AUC and the predicted and observed cancellation rates.
    """
    features_df = checkpoint_df(features_df)
    is_closed = F.col("cancelled").isNotNull()
    test_df = features_df.filter(F.col("order_ts") >= cutoff)
    if train_cancellation_model(
        features_df.filter(is_closed & (F.col("order_ts") < cutoff)), model_path
    ):
        test_df = predict_cancellations(test_df, model_path)
    else:
        test_df = test_df.withColumn("cancel_probability", F.lit(None).cast("double"))
    scored_df = checkpoint_df(
        test_df.select("order_id", "cancelled", "cancel_probability")
    )

    labelled_df = scored_df.dropna().withColumn(
        "label", F.col("cancelled").cast("double")
    )
    predicted_rate, observed_rate = labelled_df.agg(
        F.avg("cancel_probability"), F.avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability")
    metrics = {
        "area_under_roc": (
            None if observed_rate in (None, 0, 1) else evaluator.evaluate(labelled_df)
        ),
        "predicted_share": predicted_rate,
        "cancelled_share": observed_rate,
    }
    log.info("cancellations: %s", metrics)
    return scored_df, metrics


def order_cancel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and predicted cancellation probability of orders from the cutoff on."""
    dataset = Dataset(spark, data_dir)
    features_df = build_cancellation_features(dataset.orders, dataset.appearances)
    scored_df, _ = backtest_cancellations(
        features_df, new_scratch_path(spark, "cancel-model")
    )
    return scored_df
