"""Schemas, file name prefixes and flush intervals for the service's four feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A feed that lands as ``<prefix>_<timestamp>.csv``; ``columns`` maps names to SQL types."""

    name: str
    prefix: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class EventFeed(Feed):
    """A message-based feed, with its consumer's default flush interval and run duration."""

    flush_seconds: float
    run_seconds: float
    lands_further_keys: bool = False


ORDERS = Feed(
    name="orders",
    prefix="orders_data",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "item_id": "bigint",
        "quantity": "int",
        "price": "double",
        "status": "string",
        "order_ts": "string",
        "note": "string",
    },
)

INVENTORY = Feed(
    name="inventory",
    prefix="inventory_data",
    columns={
        "item_id": "bigint",
        "name": "string",
        "category": "string",
        "warehouse": "string",
        "stock_level": "int",
        "last_update": "string",
    },
)

STATUS = EventFeed(
    name="status",
    prefix="status",
    columns={
        "order_id": "bigint",
        "courier_id": "string",
        "status": "string",
        "ts": "string",
    },
    flush_seconds=30,
    run_seconds=120,
)

GPS = EventFeed(
    name="gps",
    prefix="gps",
    columns={"courier_id": "string", "lat": "double", "lon": "double", "ts": "string"},
    flush_seconds=10,
    run_seconds=30,
    lands_further_keys=True,
)

FEEDS = (ORDERS, INVENTORY, STATUS, GPS)
EVENT_FEEDS = (STATUS, GPS)
