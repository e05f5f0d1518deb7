"""Storage paths for a deployment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from doorstep.feeds import Feed
from doorstep.sources.curated import CuratedTable


@dataclass(frozen=True)
class StorageLayout:
    """Directory layout under ``root``. Landing folders and tables can be overridden by feed name."""

    root: str
    landing_folders: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, CuratedTable] = field(default_factory=dict)

    def landing(self, feed: Feed) -> str:
        return self.landing_folders.get(feed.name, f"{self.root}/landing/{feed.name}")

    def table(self, feed: Feed) -> CuratedTable:
        return self.tables.get(
            feed.name, CuratedTable(f"{self.root}/curated/{feed.name}")
        )

    def consumer(self, feed: Feed) -> str:
        """Return the directory for the feed consumer's checkpoint and dead letters."""
        return f"{self.root}/consumers/{feed.name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
