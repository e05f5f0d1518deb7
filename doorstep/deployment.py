"""Load a deployment's sources and storage locations from a TOML config file."""

from __future__ import annotations

import os
import re
import tomllib
from dataclasses import dataclass, field
from itertools import islice
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doorstep.feeds import FEEDS, Feed
from doorstep.operators.frames import union_all
from doorstep.plans.layout import StorageLayout
from doorstep.sources.curated import CuratedTable
from doorstep.sources.databases import (
    ConnectorCollection,
    JdbcTable,
    JsonLinesCollection,
)
from doorstep.sources.dropped_files import read_drop_area
from doorstep.sources.landing import LandingFolder
from doorstep.sources.topics import ConnectorTopic, FileTopic, KafkaTopic

SOURCE_KINDS = {
    "jdbc": JdbcTable,
    "table": CuratedTable,
    "json_lines": JsonLinesCollection,
    "connector": ConnectorCollection,
    "file_topic": FileTopic,
    "kafka": KafkaTopic,
    "connector_topic": ConnectorTopic,
}


class DeploymentError(ValueError):
    """Raised when the deployment config is unreadable or has missing or unknown settings."""


@dataclass(frozen=True)
class Deployment:
    layout: StorageLayout
    sources: dict[str, Any]
    drop_areas: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Deployment:
        """Load the config, expanding ``${NAME}`` environment variables (e.g. for passwords)."""
        try:
            config = _expand_config_value(
                tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
            tables = {
                feed_name: CuratedTable(**options)
                for feed_name, options in config.get("tables", {}).items()
            }
            sources = {
                feed_name: SOURCE_KINDS[options.pop("kind")](**options)
                for feed_name, options in config.get("sources", {}).items()
            }
            layout = StorageLayout(config["root"], config.get("landing", {}), tables)
            return cls(layout, sources, config.get("drop_areas", {}))
        except KeyError as error:
            raise DeploymentError(f"{path}: {error} is missing or unknown") from error
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise DeploymentError(f"{path}: {error}") from error

    def source(self, feed: Feed) -> Any:
        if feed.name not in self.sources:
            raise DeploymentError(f"the deployment has no [sources.{feed.name}]")
        return self.sources[feed.name]

    def landed(
        self, spark: SparkSession, feed: Feed, file_names: list[str] | None = None
    ) -> DataFrame:
        """Read the given landed files (all by default), including a ``file_name`` column."""
        folder = LandingFolder(spark, self.layout.landing(feed), feed)
        return folder.read(
            folder.names() if file_names is None else file_names, with_file_name=True
        )

    def newest_names(self, spark: SparkSession, feed: Feed, limit: int) -> list[str]:
        folder = LandingFolder(spark, self.layout.landing(feed), feed)
        return list(islice(folder.newest_first(), limit))

    def dropped_files(self, spark: SparkSession) -> DataFrame:
        """Read small files uploaded by individual sites, one row per file with its full content."""
        feeds = [feed for feed in FEEDS if feed.name in self.drop_areas]
        if not feeds:
            raise DeploymentError("the deployment has no [drop_areas]")
        return union_all(
            read_drop_area(spark, self.drop_areas[feed.name], feed) for feed in feeds
        )


def _expand_config_value(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_config_value(nested_value)
            for key, nested_value in value.items()
        }
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value
