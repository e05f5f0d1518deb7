"""Deduplicate orders, drop test orders and compute order values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.feeds import ORDERS
from doorstep.functions.columns import named
from doorstep.functions.statuses import (
    ORDER_STATUSES,
    TEST_ORDER,
    map_status,
    normalise_status,
)
from doorstep.functions.times import parse_iso_timestamp
from doorstep.operators.frames import first_per_key, replicate_rows, union_all

# Prices are rounded to two decimal places and must be below 100,000,000.
PRICE_TYPE = "decimal(10,2)"


def clean_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate orders, drop test orders, compute order values and normalise statuses.

    Deduplication runs first, so an order whose latest row has a test status is dropped entirely.
    """
    return curate_orders(get_latest_order_rows(raw).filter(drop_reason().isNull()))


def get_latest_order_rows(raw: DataFrame) -> DataFrame:
    """Return the latest raw row per order id, breaking ties by the smallest column values."""
    schema_cols = [
        name for name in ORDERS.columns if name in raw.columns and name != "order_ts"
    ]
    extra_cols = [name for name in raw.columns if name not in ORDERS.columns]
    tie_breakers = [
        named(name).asc_nulls_last() for name in (*schema_cols, "order_ts", *extra_cols)
    ]
    parsed = raw.withColumn("_placed_at", parse_iso_timestamp("order_ts"))
    latest = first_per_key(
        parsed, ["order_id"], [F.desc_nulls_last("_placed_at"), *tie_breakers]
    )
    return latest.drop("_placed_at")


def drop_reason() -> Column:
    """Return the reason a raw order row is dropped, or null if it is kept."""
    return F.when(F.col("status").isNull(), "null_status").when(
        normalise_status("status") == TEST_ORDER, "test"
    )


def curate_orders(raw: DataFrame) -> DataFrame:
    """Parse ``order_ts``, map statuses and add ``total_order_value``; other columns pass through."""
    return raw.withColumns(
        {
            "status": map_status("status", ORDER_STATUSES),
            "order_ts": parse_iso_timestamp("order_ts"),
            "total_order_value": F.col("quantity")
            * F.col("price").try_cast(PRICE_TYPE),
        }
    )


def get_dropped_order_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_orders` drops, each with its ``reason``.

    Duplicates are found by subtracting the deduplicated rows from the raw row counts. Ranking every
    row instead would cause skew by sending all rows of a heavily duplicated order to one task.
    """
    latest = get_latest_order_rows(raw)
    duplicates = (
        union_all(
            [
                raw.withColumn("_copies", F.lit(1)),
                latest.withColumn("_copies", F.lit(-1)),
            ]
        )
        .groupBy(*map(named, raw.columns))
        .agg(F.sum("_copies").alias("_copies"))
        .filter(F.col("_copies") > 0)
        .withColumn("reason", F.lit("duplicate"))
    )
    rejected = latest.withColumn("reason", drop_reason()).filter(
        F.col("reason").isNotNull()
    )
    return replicate_rows(duplicates, "_copies", spread=True).unionByName(rejected)
