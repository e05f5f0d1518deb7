"""Canonical status mappings for orders and courier events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName, as_column, map_literal_values

StatusMapping = Mapping[str, Sequence[str]]

# Canonical statuses and their aliases. The feeds differ: "complete" is only valid for orders,
# and "completed" is only valid for events.
ORDER_STATUSES: StatusMapping = {
    "delivered": ("delivered", "complete"),
    "cancelled": ("cancelled", "canceled"),
    "pending": ("pending", "in progress", "processing"),
}
EVENT_STATUSES: StatusMapping = {
    "picked_up": ("picked_up", "pickup", "collected"),
    "in_transit": ("in_transit", "on_the_way", "shipped"),
    "delivered": ("delivered", "completed"),
    "cancelled": ("cancelled", "canceled"),
}
UNKNOWN = "unknown"
TEST_ORDER = "test"

# Tie-breaker for events with the same timestamp: later entries are treated as more recent.
LIFECYCLE_ORDER = [UNKNOWN, "picked_up", "in_transit", "delivered", "cancelled"]
TERMINAL_STATUSES = ["delivered", "cancelled"]


def normalise_status(status: ColumnOrName) -> Column:
    """Lowercase a raw status and trim surrounding spaces. Tabs are not trimmed."""
    return F.lower(F.trim(status))


def map_status(status: ColumnOrName, mapping: StatusMapping) -> Column:
    """Map a raw value to its canonical status. Null and unmapped values become ``unknown``."""
    lookup = {
        alias: canonical for canonical, aliases in mapping.items() for alias in aliases
    }
    return F.coalesce(
        map_literal_values(normalise_status(status), lookup), F.lit(UNKNOWN)
    )


def lifecycle_step(status: ColumnOrName) -> Column:
    """Return the 1-based position of a canonical event status in the delivery lifecycle."""
    return F.array_position(F.lit(LIFECYCLE_ORDER), as_column(status))
