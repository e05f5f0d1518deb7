"""Tests for materializing intermediate results: file cleanup and task sizing."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, SparkSession

from doorstep.feeds import GPS
from doorstep.operators import staging
from doorstep.operators.staging import small_tasks, materialize, temporary_store
from doorstep.quality.profiles import profile_columns
from doorstep.session import session_options
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def shrink_tasks(monkeypatch) -> Callable[[], None]:
    """Return a function that lowers the per-task limits so small inputs need many tasks."""

    def lower_task_limits() -> None:
        monkeypatch.setattr(staging, "ROWS_PER_TASK", 200)
        monkeypatch.setattr(staging, "BYTES_PER_TASK", 2**14)

    return lower_task_limits


def run_and_count_max_tasks(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Run a job with two shuffle partitions and return its rows and maximum tasks per stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_options(spark, shuffle_conf):
            rows = collect_rows(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for info in jobs for stage_id in info.stageIds
    ]
    return rows, max(stage.numTasks for stage in stages if stage)


def test_temporary_store_removes_only_its_own_tables_even_on_failure(spark):
    with temporary_store(spark) as outer_store:
        with pytest.raises(InterruptedError), temporary_store(spark) as inner_store:
            materialized_df = materialize(spark.range(3), "lasting")
            outer_df = outer_store(spark.range(4))
            files = [
                Path(urlparse(uri).path)
                for uri in inner_store(spark.range(5)).inputFiles()
            ]
            assert files and all(file.exists() for file in files)
            raise InterruptedError
        assert not any(file.exists() for file in files)
        assert outer_df.count() == 4
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    ("rows", "partitions"), [(0, "20"), (10**8, "200"), (10**9, "2000")]
)
def test_small_tasks_scales_partitions_and_preserves_stricter_settings(
    spark, rows, partitions
):
    initial_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_options(spark, initial_conf):
        with small_tasks(spark, rows):
            active_values = [spark.conf.get(key) for key in initial_conf]
        assert active_values == [partitions, str(staging.BYTES_PER_TASK), "1024"]
        assert {key: spark.conf.get(key) for key in initial_conf} == initial_conf


def test_profile_columns_scales_tasks_with_value_count(spark, shrink_tasks):
    file_name = "gps_20250302_000000.csv"
    landed_df = spark.range(1_000, numPartitions=1).selectExpr(
        "concat('C', id % 7) AS courier_id",
        "double(id) AS lat",
        "double(nullif(id % 4, 0)) AS lon",
        "string(NULL) AS ts",
        f"'{file_name}' AS file_name",
    )
    shrink_tasks()
    profile, max_tasks = run_and_count_max_tasks(
        spark, lambda: profile_columns(landed_df, GPS)
    )
    stats = {"courier_id": (0, 7), "lat": (0, 1_000), "lon": (250, 3), "ts": (1_000, 0)}
    expected = [
        ("gps", file_name, column, 1_000, *counts, True)
        for column, counts in stats.items()
    ]
    assert_same_rows(profile, expected)
    assert max_tasks >= 20
