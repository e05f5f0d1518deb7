"""Tests for query plan properties that matter on a cluster but are not visible in small results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.cleaning import gps
from doorstep.cleaning.gps import join_all_statuses, with_legs
from doorstep.cleaning.inventory import clean_inventory
from doorstep.dataset import Dataset
from doorstep.feeds import GPS, INVENTORY
from doorstep.operators.frames import lookup_join
from doorstep.reports import tracks, trips
from doorstep.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    session_options,
    get_checkpoint_dir,
)
from tests.comparing import frame, collect_rows


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        with session_options(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def largest_task_share(df: DataFrame, required_col: str) -> float:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count(required_col)
    )
    counts = [count for _, count, _ in collect_rows(partition_sizes_df)]
    return max(counts) / sum(counts)


def test_clean_inventory_avoids_shuffle_and_skips_old_files(spark, sample_dir, plan_of):
    plan = plan_of(clean_inventory(Dataset(spark, sample_dir).newest(INVENTORY)))
    assert "Exchange" not in plan
    assert "EqualTo(file_name,inventory_data_" in plan


def test_orders_are_partially_deduplicated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    post_shuffle, pre_shuffle = plan_of(Dataset(spark, sample_dir).orders).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in post_shuffle and "WindowGroupLimit" in pre_shuffle


def test_range_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(Dataset(spark, sample_dir).points)
    assert "GreaterThanOrEqual(lat,-90.0)" in plan
    assert "file_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        tracks.courier_encounters,
        tracks.courier_shifts,
        tracks.gps_status_asof,
        trips.delivery_routes,
        trips.nearest_couriers_at_pickup,
    ],
)
def test_temporal_and_spatial_joins_are_jvm_equi_joins(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_lookup_join_between_aggregations_splits_skewed_key(awkward_session, plan_of):
    skew_options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    ids_df = awkward_session.range(20_000, numPartitions=8)
    fact_df = ids_df.withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(0)
    )
    dimension_df = awkward_session.range(500).groupBy(F.col("id").alias("key")).count()
    with session_options(awkward_session, skew_options):
        aggregated_df = (
            lookup_join(fact_df, dimension_df, ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(aggregated_df.collect()) == 400
        assert "skew=true" in plan_of(aggregated_df)


@pytest.fixture
def one_courier(awkward_session) -> DataFrame:
    return awkward_session.range(3_000, numPartitions=2).select(
        F.concat(F.lit("C"), F.signum(F.col("id") + 1)).alias("courier_id"),
        F.timestamp_seconds(F.col("id") * 200).alias("event_time"),
        F.lit(1.0).alias("lat"),
        F.lit(1.0).alias("lon"),
    )


def test_single_courier_legs_are_distributed_across_partitions(one_courier):
    assert largest_task_share(with_legs(one_courier), "metres") < 0.5


def test_with_legs_shuffles_unskewed_pings_once(spark, sample_dir, plan_of):
    assert (
        plan_of(with_legs(Dataset(spark, sample_dir).thinned_pings)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("listed_couriers", [0, 1])
def test_skewed_pings_are_deduplicated_before_sort(spark, monkeypatch, listed_couriers):
    monkeypatch.setattr(gps, "BUSY_COURIER_PINGS", 10)
    monkeypatch.setattr(gps, "MAX_BUSY_COURIERS", listed_couriers)
    rows = [
        (courier, 50.0 - n, 0.0, "2025-03-01")
        for courier in ("A", None)
        for n in range(40)
    ]
    pings_df = gps.thinned_pings(
        frame(spark, rows + [("B", 1.0, 0.0, "2025-03-01")] * 2, GPS.schema)
    )
    assert pings_df.filter("courier_id = 'A'").count() == 1
    assert sorted(collect_rows(with_legs(pings_df).select("courier_id", "lat"))) == [
        ("A", 11),
        ("B", 1),
    ]


def test_single_courier_status_fanout_is_distributed_across_partitions(one_courier):
    events_df = one_courier.limit(50).withColumn("status", F.lit("delivered"))
    joined_df = join_all_statuses(one_courier.coalesce(1), events_df)
    assert largest_task_share(joined_df, "status") < 0.5


def test_scratch_paths_are_under_checkpoint_dir(spark, folder):
    get_checkpoint_dir(spark)
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_options(spark, {CHECKPOINT_DIR_KEY: folder}):
            assert new_scratch_path(spark, "job").startswith(f"{folder}/job-")


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
