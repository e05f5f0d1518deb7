"""Order, revenue and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import join_items
from doorstep.dataset import Dataset
from doorstep.functions.columns import sum_money, sum_or_zero
from doorstep.functions.times import utc_day
from doorstep.operators.cooccurrence import find_top_cooccurrences
from doorstep.operators.frames import lookup_join, top_n_per_key, union_all
from doorstep.session import checkpoint_df

# Customer ID shared by all orders placed without signing in.
GUEST_CUSTOMER_ID = 3_000_000_000


def summarize_orders_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate order count, distinct customers, units and value per day and status.

    Orders without a timestamp are grouped under a null date.
    """
    return orders.groupBy(utc_day("order_ts").alias("order_date"), "status").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customers"),
        sum_or_zero("quantity").alias("units"),
        sum_money("total_order_value").alias("order_value"),
        F.count_if(F.col("total_order_value").isNull()).alias("unvalued_orders"),
    )


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of curated orders per day and status."""
    return summarize_orders_by_day(Dataset(spark, data_dir).orders)


def roll_up_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum delivered and cancelled value per warehouse and category, per warehouse, and overall.

    The grand total is a global aggregate rather than a rollup level, so it exists for empty input.
    """
    order_value = F.col("total_order_value")
    status = F.col("status")
    item_totals = orders.groupBy("item_id").agg(
        F.count("*").alias("order_count"),
        F.sum(F.when(status == "delivered", order_value)).alias("revenue"),
        F.sum(F.when(status == "cancelled", order_value)).alias("cancelled_value"),
    )
    agg_exprs = [
        sum_or_zero("order_count").alias("order_count"),
        sum_money("revenue").alias("revenue"),
        sum_money("cancelled_value").alias("cancelled_value"),
    ]
    enriched_totals = join_items(item_totals, items, "warehouse", "category")
    category_totals = enriched_totals.groupBy("warehouse", "category").agg(*agg_exprs)
    levels = {
        "category": category_totals,
        "warehouse": category_totals.groupBy("warehouse").agg(*agg_exprs),
        "total": category_totals.agg(*agg_exprs),
    }
    return union_all(
        df.select(F.lit(level).alias("level"), "*") for level, df in levels.items()
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and cancelled value with subtotals."""
    dataset = Dataset(spark, data_dir)
    return roll_up_revenue(dataset.orders, dataset.items)


def rank_best_sellers(
    orders: DataFrame, items: DataFrame, places: int = 10
) -> DataFrame:
    """Return each warehouse's top ``places`` items by delivered units, with out-of-stock flags."""
    item_sales = (
        orders.filter((F.col("status") == "delivered") & (F.col("quantity") > 0))
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units"))
        .join(items.filter(F.col("warehouse").isNotNull()), "item_id")
    )
    ranked = top_n_per_key(
        item_sales, ["warehouse"], [F.desc("units"), "item_id"], places, "place"
    )
    return ranked.select(
        "warehouse", "place", "item_id", "name", "units", "stock_alert_flag"
    )


def top_items_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items for each warehouse."""
    dataset = Dataset(spark, data_dir)
    return rank_best_sellers(dataset.orders, dataset.items)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each customer cohort with a delivered order in each week.

    A customer's cohort is the week of their first delivered order. Orders are first deduplicated
    by customer and week, so the guest account does not cause data skew.
    """
    week = F.trunc(utc_day("order_ts"), "week").alias("week")
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        orders.filter(F.col("status") == "delivered")
        .select("customer_id", week)
        .dropna()
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention by customer cohort."""
    return compute_cohort_retention(Dataset(spark, data_dir).orders)


def recommend_items(
    orders: DataFrame, places: int = 10, guest_id: int = GUEST_CUSTOMER_ID
) -> DataFrame:
    """Return the top ``places`` co-purchased items for each item, ranked by shared customers.

    ``confidence`` is the share of the item's customers who also bought the other item, and ``lift``
    divides that by the share of all customers who bought it. Only delivered orders count, and
    repeat purchases are deduplicated. The guest account is excluded as it represents many people.
    """
    purchases = checkpoint_df(
        orders.filter(
            (F.col("status") == "delivered") & (F.col("customer_id") != guest_id)
        )
        .select(F.col("customer_id").alias("basket"), F.col("item_id").alias("member"))
        .dropna()
        .distinct()
    )
    total_customers = purchases.agg(F.count_distinct("basket")).scalar()
    buyer_counts = purchases.groupBy("member").agg(F.count("*").alias("buyers"))
    ranked = find_top_cooccurrences(purchases, places).join(buyer_counts, "member")
    ranked = lookup_join(
        ranked, buyer_counts.toDF("partner", "other_buyers"), ["partner"], "inner"
    )
    confidence = F.col("shared") / F.col("buyers")
    return ranked.select(
        F.col("member").alias("item_id"),
        F.col("partner").alias("other_item_id"),
        "rank",
        F.col("shared").alias("shared_customers"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_buyers") / total_customers)).alias("lift"),
    )


def items_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchase recommendations for each item."""
    return recommend_items(Dataset(spark, data_dir).orders)
