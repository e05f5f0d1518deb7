"""Track which files in a landing folder a job has loaded."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from doorstep.sources.landing import LandingFolder
from doorstep.sources.storage import Folder
from doorstep.sources.versioned import VersionedTable


class FileLedger:
    """A write-ahead log of the file names assigned to each load, recorded before it starts."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = VersionedTable(spark, path, "file_name string, load bigint")
        self._finished = Folder(spark, f"{path}/finished")

    def load_new(
        self, folder: LandingFolder, load_fn: Callable[[list[str], int], None]
    ) -> list[str]:
        """Call ``load_fn(names, load_id)`` on new, completed files and return their names.

        An interrupted load is retried first, with the same names and load id.
        """
        load_id = self._entries.notes.get("load", 0)
        loaded_names = []
        if load_id and not self._finished.exists(str(load_id)):
            pending_rows = (
                self._entries.read().filter(F.col("load") == load_id).collect()
            )
            loaded_names += self._run(
                load_fn, sorted(row.file_name for row in pending_rows), load_id
            )

        listing = pa.table({"file_name": pa.array(folder.names(), pa.string())})
        listing_df = folder.spark.createDataFrame(listing)
        new_df = listing_df.join(self._entries.read(), "file_name", "left_anti")
        if names := sorted(row.file_name for row in new_df.collect()):
            load_id += 1
            self._entries.commit(
                new_df.withColumn("load", F.lit(load_id).cast("bigint")), load=load_id
            )
            loaded_names += self._run(load_fn, names, load_id)
        return loaded_names

    def _run(self, load_fn: Callable, names: list[str], load_id: int) -> list[str]:
        load_fn(names, load_id)
        self._finished.create(str(load_id))
        return names
