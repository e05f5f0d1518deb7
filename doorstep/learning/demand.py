"""Forecast daily order volume per warehouse for the next week.

A single warehouse has too few orders to estimate its own weekly seasonality. The forecast is
therefore top-down: total orders are predicted from weekday seasonality and trend, then allocated
by each warehouse's recent share.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import join_items
from doorstep.dataset import Dataset
from doorstep.functions.times import utc_day
from doorstep.learning.order_model import DEFAULT_CUTOFF
from doorstep.session import checkpoint_df

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 28

# The historical growth rate is damped by this factor, then clipped to the daily limit.
GROWTH_DAMPING = 0.8
GROWTH_LIMIT = 0.02


def count_daily_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count ``orders`` per ``warehouse`` and ``order_date``, regardless of status."""
    joined_df = join_items(orders, items, "warehouse")
    valid_df = joined_df.select(
        "warehouse", utc_day("order_ts").alias("order_date")
    ).dropna()
    return valid_df.groupBy("warehouse", "order_date").agg(F.count("*").alias("orders"))


def forecast_week(daily_df: DataFrame, start_date: date) -> DataFrame:
    """Compute ``forecast_orders`` for seven days from ``start_date``, using only earlier data."""
    weight = F.col("weight")
    history_df = (
        daily_df.withColumn("age", F.datediff(F.lit(start_date), "order_date"))
        .filter(F.col("age") > 0)
        .withColumn("weight", F.pow(0.5, F.col("age") / HALF_LIFE_DAYS))
    )
    demand_df = history_df.groupBy("warehouse").agg(
        F.sum(weight * F.col("orders")).alias("demand")
    )
    share = F.try_divide("demand", demand_df.agg(F.sum("demand")).scalar())
    totals = (
        _forecast_total_orders(history_df)
        .agg(F.map_from_entries(F.collect_list("day")))
        .scalar()
    )
    return (
        demand_df.withColumns({"share": share, "service": totals})
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))))
        .select(
            "warehouse",
            F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
            F.coalesce(
                F.col("share") * F.try_element_at("service", "ahead"), F.lit(0.0)
            ).alias("forecast_orders"),
        )
    )


def _forecast_total_orders(history_df: DataFrame) -> DataFrame:
    """Return up to seven ``day`` structs of (days ahead, forecast orders across all warehouses).

    Growth is the within-weekday slope of log orders over time. The regression is weighted by
    volume so that an isolated order with an incorrect date is not mistaken for rapid growth.
    """
    age = F.col("age")
    orders = F.col("orders")
    weight = F.col("weight")
    volume = weight * orders
    log_orders = F.log(orders)

    def weighted_comoment(x: Column, y: Column) -> Column:
        correction = F.try_divide(F.sum(volume * x) * F.sum(volume * y), F.sum(volume))
        return F.sum(volume * x * y) - correction

    weekday_df = (
        history_df.groupBy("age", "weight")
        .agg(F.sum("orders").alias("orders"))
        .groupBy(F.pmod(-age, F.lit(DAYS_PER_WEEK)).alias("ahead"))
        .agg(
            F.try_divide(F.sum(volume), F.sum(weight)).alias("usual"),
            F.try_divide(F.sum(volume * age), F.sum(volume)).alias("mean_age"),
            weighted_comoment(-age, log_orders).alias("rise"),
            weighted_comoment(age, age).alias("run"),
        )
    )
    slope = weekday_df.agg(F.sum("rise") / (F.sum("run") + 1)).scalar()
    growth = F.least(
        F.greatest(slope * GROWTH_DAMPING, F.lit(-GROWTH_LIMIT)), F.lit(GROWTH_LIMIT)
    )
    days_of_growth = F.least("mean_age", F.lit(2 * HALF_LIFE_DAYS)) + F.col("ahead")
    forecast = F.col("usual") * F.exp(growth * days_of_growth)
    return weekday_df.select(F.struct("ahead", forecast).alias("day"))


def backtest_demand(
    daily_df: DataFrame, start_date: date
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the week's forecast joined with ``actual_orders``.

    Also returns the RMSE of the model and of a seasonal naive baseline (the previous week).
    """
    daily_df = checkpoint_df(daily_df)
    join_keys = ["warehouse", "forecast_date"]
    result_df = forecast_week(daily_df, start_date)
    for name, lag_days in (("actual_orders", 0), ("week_before", DAYS_PER_WEEK)):
        counts_df = daily_df.select(
            "warehouse", F.date_add("order_date", lag_days), "orders"
        )
        result_df = result_df.join(
            counts_df.toDF(*join_keys, name), join_keys, "left"
        ).fillna({name: 0})
    result_df = checkpoint_df(result_df)

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_orders"), 2)))

    metrics = result_df.agg(
        rmse("forecast_orders").alias("model_error"),
        rmse("week_before").alias("baseline_error"),
    ).first()
    log.info("demand, root mean squared error in orders: %s", metrics)
    return (
        result_df.select(*join_keys, "actual_orders", "forecast_orders"),
        metrics.asDict(),
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual orders per warehouse for the week after the cutoff."""
    dataset = Dataset(spark, data_dir)
    daily_df = count_daily_orders(dataset.orders, dataset.items)
    result_df, _ = backtest_demand(daily_df, DEFAULT_CUTOFF.date())
    return result_df
