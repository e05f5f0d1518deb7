"""Listings and small control files on any Hadoop-compatible file system. Nothing is deleted."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder, which need not exist yet. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the default file system."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """List sorted entry names, skipping those starting with ``_`` or ``.`` as Spark does."""
        return list(self.entries(subfolder))

    def entries(self, subfolder: str = "") -> dict[str, bool]:
        """Map each entry in :meth:`names` to whether it is a directory."""
        if not self.exists(subfolder):
            return {}
        statuses = self._files.listStatus(self._locate(subfolder))
        if not len(statuses):
            return {}
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as one string, "{folder/a,folder/b}", to avoid a Py4J call per entry.
        to_string = self._java("org.apache.commons.lang3.ArrayUtils").toString
        names = f",{to_string(paths)[1:-1]}".split(
            f",{paths[0].getParent().toString()}/"
        )[1:]
        dir_flags = [
            flag == "true"
            for flag in re.findall(r"; isDirectory=(\w+)", to_string(statuses))
        ]
        if len(dir_flags) != len(names):
            dir_flags = [status.isDirectory() for status in statuses]
        return {
            name: is_dir
            for name, is_dir in sorted(zip(names, dir_flags))
            if name[0] not in "_."
        }

    def read(self, name: str, limit: int | None = None) -> bytes:
        """Read a whole file, or only its first ``limit`` bytes."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.path_of(name))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _locate(self, name: str):
        return self._to_path(self.path_of(name))
