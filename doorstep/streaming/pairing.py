"""Stream-stream interval join of pickup and delivery events with their courier's GPS pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.deliveries import PING_MATCH_SECONDS
from doorstep.cleaning.gps import filter_usable_pings
from doorstep.cleaning.status import EVENT_KEY, EVENT_SCHEMA, parse_status_events
from doorstep.dataset import Dataset
from doorstep.feeds import GPS, STATUS
from doorstep.functions.times import (
    add_seconds,
    seconds_between,
    slots_between,
    time_slot,
)
from doorstep.operators.frames import union_all
from doorstep.session import cached, new_scratch_path
from doorstep.sources.keyed import KeyedTable
from doorstep.sources.topics import Topic
from doorstep.sources.versioned import VersionedTable, partition_by_day
from doorstep.streaming.runner import DRAIN, Pace, consume, read_decoded_stream

PING_KEY = ["ping_time", "lat", "lon"]
PING_SCHEMA = "ping_time timestamp, lat double, lon double"
SLOT_SECONDS = 2 * PING_MATCH_SECONDS


def pair_events_with_pings(
    spark: SparkSession, status: Topic, gps: Topic, folder: str, trigger: Pace = DRAIN
) -> DataFrame:
    """Incrementally left join events to their courier's pings within ``PING_MATCH_SECONDS``.

    Either side may arrive at any time. Each micro-batch joins new events to stored pings and new
    pings to stored events, retracting the null-padded rows of events that now match. It scans
    only the time ranges around its own rows and writes only the pairs that involve them.
    """
    pings_table = VersionedTable(
        spark,
        f"{folder}/pings",
        f"courier_id string, {PING_SCHEMA}",
        partition_by_day("ping_time"),
        sorted_by="ping_time",
    )
    pairs_table = KeyedTable(
        spark,
        f"{folder}/pairs",
        f"{EVENT_SCHEMA}, {PING_SCHEMA}",
        partition_by_day("event_time"),
        sorted_by="event_time",
        key=[*EVENT_KEY, *PING_KEY],
    )

    def update_pairs(batch_df: DataFrame, batch_id: str) -> None:
        new_events_df = batch_df.filter(F.col("event_time").isNotNull()).select(
            EVENT_KEY
        )
        new_pings_df = batch_df.filter(F.col("ping_time").isNotNull()).select(
            pings_table.schema.names
        )
        pings_table.append_once(pings_table.unseen(new_pings_df), batch_id)

        new_events_df = new_events_df.distinct()
        new_pings_df = new_pings_df.distinct()
        stored_pings_df = pings_table.near(
            batch_df.select("event_time").toDF("ping_time"), PING_MATCH_SECONDS
        )
        stored_pairs_df = pairs_table.near(
            batch_df.select("ping_time").toDF("event_time"), PING_MATCH_SECONDS
        )
        join_inputs = [
            (new_events_df, stored_pings_df),
            (stored_pairs_df.select(EVENT_KEY).distinct(), new_pings_df),
        ]
        matched_df = union_all(
            join_nearby_pings(*inputs) for inputs in join_inputs
        ).distinct()
        with cached(matched_df):
            unmatched_df = _anti_join_events(new_events_df, matched_df)
            retractions_df = matched_df.withColumns(
                dict.fromkeys(PING_KEY, F.lit(None))
            )
            pairs_table.upsert(
                union_all([matched_df, unmatched_df]), removing=retractions_df
            )

    events_df = parse_status_events(read_decoded_stream(spark, status, STATUS))
    pings_df = filter_usable_pings(read_decoded_stream(spark, gps, GPS))
    streams = [
        events_df.filter(F.col("status").isin("picked_up", "delivered")),
        pings_df.withColumnRenamed("event_time", "ping_time"),
    ]
    consume(union_all(streams), update_pairs, folder, trigger)
    return pairs_table.read()


def join_nearby_pings(events_df: DataFrame, pings_df: DataFrame) -> DataFrame:
    """Join events to their courier's pings within ``PING_MATCH_SECONDS``.

    The join key includes a time slot to reduce skew by spreading a busy courier across tasks.
    """
    candidate_slots = slots_between(
        add_seconds("event_time", -PING_MATCH_SECONDS),
        add_seconds("event_time", PING_MATCH_SECONDS),
        SLOT_SECONDS,
    )
    slotted_pings_df = pings_df.withColumnRenamed("courier_id", "sender").withColumn(
        "ping_slot", time_slot("ping_time", SLOT_SECONDS)
    )
    join_condition = (
        (F.col("courier_id") == F.col("sender"))
        & (F.col("slot") == F.col("ping_slot"))
        & (F.abs(seconds_between("event_time", "ping_time")) <= PING_MATCH_SECONDS)
    )
    joined_df = events_df.withColumn("slot", F.explode(candidate_slots)).join(
        slotted_pings_df, join_condition
    )
    return joined_df.drop("slot", "sender", "ping_slot")


def _anti_join_events(df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return rows whose event key is not in ``events_df``. Null courier IDs compare equal."""
    join_key = F.struct(*EVENT_KEY)
    event_keys_df = (
        events_df.select(EVENT_KEY).distinct().select(join_key.alias("taken"))
    )
    return df.join(event_keys_df, join_key == F.col("taken"), "left_anti")


def stream_gps_status_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain both topics into the table of events paired with pings."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "pairing")
    return pair_events_with_pings(
        spark, dataset.topic(STATUS), dataset.topic(GPS), folder
    )
