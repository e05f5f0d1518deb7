"""Predict each item's category from the tokens in its name.

Each token votes for the categories of the other items containing it, weighted by the square of the
category's share of those items. A discriminative token ("yoghurt") therefore outweighs common
ones such as brands and sizes. The model consists only of counts, so leave-one-out prediction is
exact and cheap, and can also be used to flag existing labels that may be wrong.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.functions.columns import blank_to_null
from doorstep.operators.frames import first_per_key, lookup_join
from doorstep.session import checkpoint_df

log = logging.getLogger(__name__)

# Added to every name, so names with only unseen tokens fall back to the most frequent category.
ANY_NAME = ""


def predict_categories(items_df: DataFrame) -> DataFrame:
    """Return each named item's existing ``category``, if any, and its ``predicted_category``.

    A product has the same name in every warehouse, so votes are computed once per (name, label)
    pair rather than once per item.
    """
    named_items_df = items_df.filter(F.col("name") != "").select(
        "item_id",
        F.struct("name", blank_to_null("category").alias("category")).alias("product"),
    )
    tokens = F.regexp_extract_all(
        F.lower("product.name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    product_tokens_df = (
        named_items_df.groupBy("product")
        .agg(F.count("*").alias("items"))
        .withColumn("word", F.explode(F.array_union(tokens, F.lit([ANY_NAME]))))
    )
    token_counts_df = (
        product_tokens_df.filter(F.col("product.category").isNotNull())
        .groupBy("word", F.col("product.category").alias("predicted_category"))
        .agg(F.sum("items").alias("in_category"))
        .withColumn("in_all", F.sum("in_category").over(Window.partitionBy("word")))
    )
    label = F.col("product.category")
    category_count = F.col("in_category") - label.eqNullSafe(
        F.col("predicted_category")
    ).cast("int")
    total_count = F.col("in_all") - label.isNotNull().cast("int")
    votes_df = (
        lookup_join(product_tokens_df, token_counts_df, ["word"], "inner")
        .filter(category_count > 0)
        .groupBy("product", "predicted_category")
        .agg(
            F.round(F.sum(F.pow(category_count / (total_count + 0.5), 2)), 9).alias(
                "votes"
            )
        )
    )
    top_category_df = first_per_key(
        votes_df, ["product"], [F.desc("votes"), "predicted_category"]
    )
    predictions_df = lookup_join(named_items_df, top_category_df, ["product"])
    return predictions_df.select("item_id", "product.category", "predicted_category")


def category_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of labelled items whose predicted category matches their label."""
    is_correct = F.col("category").eqNullSafe(F.col("predicted_category")).cast("int")
    return (
        predictions_df.filter(F.col("category").isNotNull())
        .agg(F.avg(is_correct))
        .first()[0]
    )


def item_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing and predicted category of each named item in the latest snapshot."""
    predictions_df = checkpoint_df(predict_categories(Dataset(spark, data_dir).items))
    log.info(
        "categories, accuracy on labelled items: %s", category_accuracy(predictions_df)
    )
    return predictions_df
