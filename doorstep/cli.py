"""The command line: one command for each job that a scheduler would start.

Every command prints its report as one line of JSON, and exits with an error if the job failed.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import SparkSession

from doorstep.cleaning.messages import decode_documents
from doorstep.dataset import Dataset
from doorstep.deployment import Deployment, DeploymentError
from doorstep.feeds import EVENT_FEEDS, FEEDS, GPS, INVENTORY, ORDERS, STATUS, EventFeed
from doorstep.operators.frames import RowCountObserver
from doorstep.plans import upserts
from doorstep.plans.compaction import compact_gps
from doorstep.plans.end_to_end import Sources, run_from_sources
from doorstep.plans.exports import export_sources
from doorstep.plans.item_versions import get_history_table, merge_landing_folder
from doorstep.plans.refresh import refresh_all
from doorstep.plans.replay import publish_events
from doorstep.plans.reporting import REPORTS, write_reports
from doorstep.plans.status_history import backfill_status_history
from doorstep.plans.track_load import TrackStore
from doorstep.quality.curated import audit_stored_tables
from doorstep.quality.orders import orders_quarantine
from doorstep.session import build_session
from doorstep.sources.curated import CuratedTable
from doorstep.sources.landing import LandingFolder
from doorstep.streaming import couriers, orders, pairing, stock
from doorstep.streaming.landing import land_events
from doorstep.streaming.runner import Pace

EVENT_FEEDS_BY_NAME = {feed.name: feed for feed in EVENT_FEEDS}

# Each live table with the job that keeps it and the feeds that it reads.
LIVE_TABLES = {
    "curated-status": (orders.curate_status_stream, [STATUS]),
    "order-states": (orders.track_order_states, [STATUS]),
    "overdue": (orders.watch_overdue_deliveries, [STATUS]),
    "positions": (couriers.track_courier_positions, [GPS]),
    "fleet-windows": (couriers.count_fleet_windows, [GPS]),
    "signal-loss": (couriers.watch_signal_loss, [GPS]),
    "pairs": (pairing.pair_events_with_pings, [STATUS, GPS]),
    "stock": (stock.watch_landed_stock, []),
}


def export(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Export the order table and the item collection as stamped CSV snapshots."""
    sources = [
        args.config.source(feed) if args.only in (None, feed.name) else None
        for feed in (ORDERS, INVENTORY)
    ]
    reports = export_sources(spark, args.config.layout, *sources)
    return [report.summary() for report in reports]


def land(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Consume an event topic into stamped CSV batches."""
    feed = EVENT_FEEDS_BY_NAME[args.feed]
    layout = args.config.layout
    topic = args.config.source(feed)
    pace = _build_consumer_timing(args, feed)
    batches = land_events(
        spark, topic, feed, layout.landing(feed), layout.consumer(feed), pace
    )
    return [asdict(batch) for batch in batches]


def watch(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Keep a live table current from the event topics or the landed inventory."""
    job, feeds = LIVE_TABLES[args.table]
    inputs = [args.config.source(feed) for feed in feeds]
    if job is orders.curate_status_stream:
        inputs.append(args.config.layout.table(ORDERS).read(spark))
    if job is stock.watch_landed_stock:
        inputs.append(args.config.layout.landing(INVENTORY))
    folder = f"{args.config.layout.root}/live/{args.table}"
    return {
        "rows": job(
            spark,
            *inputs,
            folder,
            _build_consumer_timing(args, feeds[0] if feeds else STATUS),
        ).count()
    }


def publish(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Send the events in a folder of CSV files to their topic."""
    feed = EVENT_FEEDS_BY_NAME[args.feed]
    folder = LandingFolder(spark, args.folder, feed)
    events = folder.read(folder.names())
    return {"published": publish_events(events, feed, args.config.source(feed))}


def refresh(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Rebuild the four curated tables from the landing folders."""
    return refresh_all(
        spark,
        args.config.layout,
        args.every_batch,
        args.infer_types,
        args.current_status_only,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Export, land and refresh in one go."""
    sources = Sources(**{feed.name: args.config.source(feed) for feed in FEEDS})
    return run_from_sources(spark, sources, args.config.layout)


def audit(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Count missing values, repeats and broken links in the stored curated tables."""
    return [
        row.asDict() for row in audit_stored_tables(spark, args.config.layout).collect()
    ]


def report(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Store the standing reports from the landing folders and the curated tables."""
    summary = write_reports(spark, args.config, args.only)
    return [row.asDict() for row in sorted(summary.collect())]


def load_tracks(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Merge newly landed GPS files into the lasting track table."""
    layout = args.config.layout
    store = TrackStore(spark, f"{layout.root}/tracks")
    return {"loaded": store.load_new_files(layout.landing(GPS))}


def backfill_status(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Rebuild the status history from every landed batch."""
    layout = args.config.layout
    folder = LandingFolder(spark, layout.landing(STATUS), STATUS)
    history, set_aside = backfill_status_history(
        folder.read(folder.names(), with_file_name=True),
        layout.table(ORDERS).read(spark),
        f"{layout.root}/history/status",
        f"{layout.root}/history/status_set_aside",
        args.day,
    )
    return {"events": history.count(), "set_aside": set_aside.count()}


def version_inventory(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Merge newly landed inventory snapshots into the history of the items."""
    layout = args.config.layout
    table = get_history_table(spark, f"{layout.root}/history/inventory")
    return {"snapshots": merge_landing_folder(table, layout.landing(INVENTORY))}


def upsert(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Merge the order table or the item collection, as it is now, into its lasting table."""
    data = Dataset(spark, args.config)
    path = f"{args.config.layout.root}/merged/{args.feed}"
    if args.feed == ORDERS.name:
        return upserts.merge_orders(
            upserts.get_merged_orders_table(spark, path), data.live_orders
        )
    items = decode_documents(data.documents, INVENTORY)
    return upserts.merge_inventory(
        upserts.get_merged_inventory_table(spark, path), items
    )


def quarantine(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Store the rows of the newest orders snapshot that cleaning drops, each with its reason."""
    table = CuratedTable(f"{args.config.layout.root}/quarantine/orders")
    return {"rows": table.overwrite(orders_quarantine(spark, args.config))}


def compact(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Compact the small files of the GPS drop area into one table split by day."""
    path = f"{args.config.layout.root}/compacted/gps"
    return {"rows": compact_gps(args.config.dropped_files(spark), path).count()}


def query(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Run a report, check or model over a deployment or a folder of raw tables, and store it."""
    result = RowCountObserver(args.name(spark, args.config or args.data))
    result.frame.write.parquet(args.output)
    return {"rows": result["rows"]}


def _build_consumer_timing(args: argparse.Namespace, feed: EventFeed) -> Pace:
    return Pace(
        feed.flush_seconds if args.flush_seconds is None else args.flush_seconds,
        feed.run_seconds if args.run_seconds is None else args.run_seconds,
        args.stop_when_drained,
    )


def _deployment(path: str) -> Deployment:
    try:
        return Deployment.load(path)
    except DeploymentError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _entry_point(name: str) -> Callable:
    module, _, function = name.rpartition(".")
    try:
        return resolve_name(f"doorstep.{module}:{function}")
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, deployed: bool = True) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        if deployed:
            options.add_argument(
                "--config", required=True, type=_deployment, help="a TOML file"
            )
        return options

    command(export).add_argument("--only", choices=[ORDERS.name, INVENTORY.name])

    for job, subject, choices in (
        (land, "feed", EVENT_FEEDS_BY_NAME),
        (watch, "table", LIVE_TABLES),
    ):
        options = command(job)
        options.add_argument(subject, choices=choices)
        options.add_argument(
            "--flush-seconds", type=float, help="default: the feed's own"
        )
        options.add_argument(
            "--run-seconds", type=float, help="0 only drains; inf never stops"
        )
        options.add_argument("--stop-when-drained", action="store_true")

    options = command(publish)
    options.add_argument("feed", choices=EVENT_FEEDS_BY_NAME)
    options.add_argument("folder")

    options = command(refresh)
    options.add_argument(
        "--every-batch", action="store_true", help="not only the newest events"
    )
    options.add_argument(
        "--infer-types", action="store_true", help="of the orders snapshot"
    )
    options.add_argument(
        "--current-status-only", action="store_true", help="one row per ping"
    )

    command(run)
    command(audit)
    command(report).add_argument(
        "--only", choices=REPORTS, action="append", help="may be repeated"
    )
    command(upsert).add_argument("feed", choices=[ORDERS.name, INVENTORY.name])
    command(quarantine)
    command(compact)
    command(load_tracks)
    command(version_inventory)
    command(backfill_status).add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="only this day; may be repeated",
    )

    options = command(query, deployed=False)
    options.add_argument(
        "name", type=_entry_point, help="such as reports.sales.revenue_rollup"
    )
    origin = options.add_mutually_exclusive_group(required=True)
    origin.add_argument("--config", type=_deployment, help="a TOML file")
    origin.add_argument("--data", help="a folder of raw Parquet tables")
    options.add_argument("--output", required=True, help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    try:
        print(json.dumps(args.job(build_session(), args)))
    except (DeploymentError, FileNotFoundError) as error:
        parser.exit(1, f"doorstep: {error}\n")
