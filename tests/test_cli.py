"""Tests for the CLI on a minimal deployment."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from doorstep.cli import main
from doorstep.feeds import ORDERS
from doorstep.operators.frames import create_empty_df
from doorstep.plans.exports import ExportError
from doorstep.sources.curated import CuratedTable
from tests.comparing import write_files, frame

SITE = {
    "site.toml": """
        root = "${SITE}"
        sources.orders = { kind = "table", path = "${SITE}/orders" }
        sources.inventory = { kind = "json_lines", path = "${SITE}/items.json" }
        sources.status = { kind = "file_topic", path = "${SITE}/topics/status" }
        sources.gps = { kind = "file_topic", path = "${SITE}/topics/gps" }
        drop_areas.gps = "${SITE}/old/gps"
        tables.gps = { path = "${SITE}/elsewhere", format = "orc" }
    """,
    "items.json": '{"item_id": 5}',
    "old/status/a.csv": "order_id,courier_id,status,ts\n1,C,pickup,2025-03-01\n1,C,completed,\n",
    "old/gps/a.csv": "courier_id,lat,lon,ts\nC,1,2,2025-03-01\n",
}


@pytest.fixture
def command(spark, folder, monkeypatch, capsys):
    """Seed a test deployment's topics and return a CLI runner that parses the JSON output."""
    monkeypatch.setenv("SITE", folder)
    write_files(folder, SITE)

    def run_command(*args: str):
        main([*args, "--config", f"{folder}/site.toml"])
        return json.loads(capsys.readouterr().out)

    assert run_command("publish", "status", f"{folder}/old/status") == {"published": 2}
    assert run_command("publish", "gps", f"{folder}/old/gps") == {"published": 1}
    return run_command


def create_order_table(spark, folder: str) -> None:
    order = (1, 2, 5, 1, 2.5, "complete", "2025-03-01", None)
    frame(spark, [order], ORDERS.schema).write.parquet(f"{folder}/orders")


def test_rerun_after_failed_stage_does_not_duplicate_events(spark, folder, command):
    with pytest.raises(ExportError):
        command("run")
    assert not Path(folder, "curated").exists()

    create_order_table(spark, folder)
    counts = command("run")
    assert (counts["status_written"], counts["gps_written"]) == (2, 2)
    assert command("run") == counts
    assert len(list(Path(folder, "landing/orders").glob("*.csv"))) == 2
    assert spark.read.orc(f"{folder}/elsewhere").count() == 2


def test_history_and_streaming_commands_after_pipeline_run(spark, folder, command):
    create_order_table(spark, folder)
    command("run")
    assert command("backfill-status") == {"events": 1, "set_aside": 1}
    assert command("backfill-status", "--day", "2025-03-01") == {
        "events": 1,
        "set_aside": 1,
    }
    assert [command("version-inventory")["snapshots"] for _ in range(2)] == [1, 0]
    assert command("watch", "curated-status", "--run-seconds", "0") == {"rows": 1}


def test_reports_upserts_and_stock_alerts_after_pipeline_run(spark, folder, command):
    create_order_table(spark, folder)
    command("run")
    command(
        "query", "reports.deliveries.order_timeline", "--output", f"{folder}/timeline"
    )
    (order,) = spark.read.parquet(f"{folder}/timeline").collect()
    assert (order.order_status, order.courier_id, order.event_count) == (
        "delivered",
        "C",
        1,
    )
    assert [command("upsert", "orders")["inserted"] for _ in range(2)] == [1, 0]
    assert command("upsert", "inventory")["inserted"] == 1
    assert (command("quarantine"), command("compact")) == ({"rows": 0}, {"rows": 1})

    assert command("watch", "stock", "--run-seconds", "0") == {"rows": 1}
    write_files(folder, {"items.json": '{"item_id": 5, "stock_level": 9}'})
    command("export", "--only", "inventory")
    assert command("watch", "stock", "--flush-seconds", "0", "--stop-when-drained") == {
        "rows": 2
    }


def test_report_and_audit_do_not_require_source_config(spark, folder, command):
    create_order_table(spark, folder)
    command("run")
    config_lines = SITE["site.toml"].splitlines()
    write_files(
        folder,
        {
            "site.toml": "\n".join(
                line for line in config_lines if "sources" not in line
            )
        },
    )
    summary = command("report")
    assert [tuple(row.values()) for row in summary] == [
        ("courier_daily_distance", "2025-03-01", 1, 0.0),
        ("daily_order_summary", "delivered", 1, 2.5),
        ("order_timeline", "picked_up", 1, 1.0),
        ("stream_stock_alerts", "raised", 1, 0.0),
    ]
    assert command("report") == summary
    failed_rules = [
        (row["table_name"], row["rule"])
        for row in command("audit")
        if row["failed_rows"]
    ]
    assert sorted(failed_rules) == [("inventory", "no_time"), ("status", "no_time")]

    orders_table = CuratedTable(f"{folder}/curated/orders")
    orders_table.overwrite(create_empty_df(spark, orders_table.read(spark).schema))
    assert (
        command("report", "--only", "daily_order_summary", "--only", "order_timeline")
        == []
    )


def test_individual_pipeline_stages(command):
    (report,) = command("export", "--only", "inventory")
    assert (report["feed"], report["record_count"]) == ("inventory", 1)
    (batch,) = command("land", "gps", "--run-seconds", "0")
    assert command("load-tracks") == {"loaded": [batch["name"]]}
    assert command("load-tracks") == {"loaded": []}
    with pytest.raises(SystemExit, match="1"):
        command("refresh")


def test_error_names_missing_environment_variable(folder, monkeypatch, capsys):
    monkeypatch.delenv("SITE", raising=False)
    write_files(folder, SITE)
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--config", f"{folder}/site.toml"])
    assert "'SITE' is missing" in capsys.readouterr().err


def test_runs_query_by_name(spark, sample_dir, folder, capsys):
    name = "quality.files.newest_file_per_folder"
    main(["query", name, "--data", sample_dir, "--output", f"{folder}/result"])
    result_df = spark.read.parquet(f"{folder}/result")
    assert json.loads(capsys.readouterr().out) == {"rows": result_df.count()}
