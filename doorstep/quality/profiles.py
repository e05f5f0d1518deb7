"""Data profiling for documents, landed files, status values and message delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.messages import decode_messages
from doorstep.cleaning.orders import drop_reason
from doorstep.dataset import Dataset
from doorstep.feeds import EVENT_FEEDS, FEEDS, ORDERS, STATUS, Feed
from doorstep.functions.columns import evaluate_once, map_literal_values
from doorstep.functions.json_text import parse_json_map
from doorstep.functions.statuses import (
    EVENT_STATUSES,
    ORDER_STATUSES,
    UNKNOWN,
    map_status,
)
from doorstep.functions.times import (
    HOUR,
    MINUTE,
    parse_file_timestamp,
    parse_iso_timestamp,
    seconds_between,
    slot_start,
)
from doorstep.operators.frames import union_all
from doorstep.operators.quantiles import summarize_percentiles
from doorstep.operators.staging import small_tasks
from doorstep.session import checkpoint_df

LATE_THRESHOLD_SECONDS = 10 * MINUTE

# Maps a JSON value's first character to its type. Any other character indicates a number.
JSON_TYPES = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def profile_documents(documents_df: DataFrame) -> DataFrame:
    """Count JSON objects by top-level field and type, reporting missing fields as ``absent``."""
    objects_df = documents_df.select(
        evaluate_once(parse_json_map("doc", "variant")).alias("entries")
    ).filter(F.col("entries").isNotNull())
    # Add a null sentinel field to each document so the same pass also counts the documents.
    fields = F.array_union(F.map_keys("entries"), F.array(F.lit(None).cast("string")))
    first_char = F.left(
        F.to_json(F.try_element_at("entries", F.col("field"))), F.lit(1)
    )
    json_type = F.coalesce(map_literal_values(first_char, JSON_TYPES), F.lit("number"))
    counts_df = (
        objects_df.withColumn("field", F.explode(fields))
        .groupBy("field", json_type.alias("json_type"))
        .agg(F.count("*").alias("doc_count"))
    )
    total_docs = counts_df.agg(
        F.sum(F.when(F.col("field").isNull(), F.col("doc_count")))
    ).scalar()
    absent_entry = F.struct(
        F.lit("absent").alias("json_type"), F.col("absent").alias("doc_count")
    )
    return (
        counts_df.groupBy("field")
        .agg(
            F.collect_list(F.struct("json_type", "doc_count")).alias("types"),
            F.sum("doc_count").alias("present"),
        )
        .withColumn("absent", total_docs - F.col("present"))
        .withColumn("field", evaluate_once("field"))
        .select("field", F.inline(F.array_append("types", absent_entry)))
        .filter(F.col("field").isNotNull() & (F.col("doc_count") > 0))
    )


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dynamic schema of the item collection."""
    return profile_documents(Dataset(spark, data_dir).documents)


def profile_columns(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute row, null and exact distinct counts per landed file and column.

    Each task keeps its distinct values in memory, so rows are counted first to size the tasks.
    """
    with small_tasks(landed_df.sparkSession, landed_df.count() * len(feed.columns)):
        return checkpoint_df(_compute_column_stats(landed_df, feed))


def _compute_column_stats(landed_df: DataFrame, feed: Feed) -> DataFrame:
    columns = list(feed.columns)
    column_name = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns])
    is_not_null = F.greatest(*[F.col(name).isNotNull() for name in columns])
    value_counts_df = landed_df.groupingSets(
        [["file_name", name] for name in columns], "file_name", *columns
    ).agg(column_name.alias("column_name"), F.count("*").alias("rows"))
    recency_window = Window.partitionBy("column_name").orderBy(
        parse_file_timestamp("file_name").desc_nulls_last(), "file_name"
    )
    return (
        value_counts_df.groupBy(
            F.lit(feed.name).alias("feed"), "file_name", "column_name"
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_not_null, 0).otherwise(F.col("rows"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
        )
        .withColumn("is_newest", F.row_number().over(recency_window) == 1)
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of every landed file across all feeds."""
    dataset = Dataset(spark, data_dir)
    return union_all(profile_columns(dataset.landed(feed), feed) for feed in FEEDS)


def audit_status_values(
    raw_orders_df: DataFrame, raw_events_df: DataFrame
) -> DataFrame:
    """List each feed's raw and mapped statuses, flagging those only the other feed recognizes."""
    order_status = map_status("status", ORDER_STATUSES)
    event_status = map_status("status", EVENT_STATUSES)
    cleaned_order_status = F.when(drop_reason().isNull(), order_status).otherwise(
        "dropped"
    )
    feed_mappings = (
        (ORDERS, raw_orders_df, cleaned_order_status, event_status),
        (STATUS, raw_events_df, event_status, order_status),
    )
    return union_all(
        df.groupBy("status")
        .count()
        .select(
            F.lit(feed.name).alias("feed"),
            F.col("status").alias("raw_status"),
            mapped_status.alias("mapped_status"),
            ((mapped_status == UNKNOWN) & (other_feed_status != UNKNOWN)).alias(
                "known_elsewhere"
            ),
            F.col("count").alias("row_count"),
        )
        for feed, df, mapped_status, other_feed_status in feed_mappings
    )


def status_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all distinct raw status values in the landed files."""
    dataset = Dataset(spark, data_dir)
    return audit_status_values(dataset.landed(ORDERS), dataset.landed(STATUS))


def compute_message_delays(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per message with its ``deliveries`` count, ``rejected`` flag and ``delay``."""
    return (
        decode_messages(messages_df, feed)
        .groupBy(
            F.lit(feed.name).alias("feed"),
            "message_id",
            slot_start("publish_time", HOUR).alias("hour_start"),
            F.col("rejection").isNotNull().alias("rejected"),
            seconds_between(parse_iso_timestamp("ts"), "publish_time").alias("delay"),
        )
        .agg(F.count("*").alias("deliveries"))
    )


def profile_delays(delays_df: DataFrame) -> DataFrame:
    """Compute delay percentiles and delivery and message counts per feed and publish hour."""
    delay = F.col("delay")
    conditions = {
        "messages": F.lit(True),
        "rejected": F.col("rejected"),
        "timed": delay.isNotNull(),
        "late": delay > LATE_THRESHOLD_SECONDS,
        "early": delay < 0,
    }
    indicators = {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }
    return summarize_percentiles(
        delays_df,
        ["feed", "hour_start"],
        "delay",
        percents={"median_delay": 50, "p99_delay": 99},
        sums={"deliveries": F.col("deliveries"), **indicators},
    )


def message_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message delay metrics for the status and GPS topics."""
    dataset = Dataset(spark, data_dir)
    return profile_delays(
        union_all(
            compute_message_delays(dataset.topic(feed).read(spark), feed)
            for feed in EVENT_FEEDS
        )
    )
