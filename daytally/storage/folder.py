"""Directory listing and small-file I/O using the same Hadoop connectors and credentials as Spark."""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory at a local path or a URI such as `s3a://bucket/prefix`.

    Names are relative to the directory. No operation deletes data.
    """

    def __init__(self, spark: SparkSession, address: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(address)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)
        self._address = self._root.toString().rstrip("/")

    def address(self, name: str = "") -> str:
        """Return the fully qualified path of `name` for use with Spark readers and writers."""
        return f"{self._address}/{name}"

    def uri(self) -> str:
        """Return the directory's percent-encoded URI for `resolve_arrow_filesystem`."""
        return self._root.toUri().toASCIIString()

    def file_path_prefix_bytes(self) -> int:
        """Return the byte length of this directory's prefix in Spark's `_metadata.file_path`."""
        return len(self._path("_").toUri().toString().encode()) - 1

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entries, excluding those Spark hides, or [] if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )
        return sorted(
            entry for entry in entries if not entry.startswith(HIDDEN_PREFIXES)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob, such as `/data/shop-*`, and return the fully qualified matches."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.globStatus(self._root)
        )
        if not paths:
            return []
        # Fetch all paths as a single string, since every JVM call is a round trip.
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return [path.rstrip("/") for path in joined_paths.split("\0")]

    def any_part(self, name: str) -> str | None:
        """Return `name` if it is a non-empty file, a non-empty part file if it is a directory, or None if not found."""
        for status in self._files.listStatus(self._path(name)):
            part_name = status.getPath().getName()
            if (
                status.getLen()
                and status.isFile()
                and not part_name.startswith(HIDDEN_PREFIXES)
            ):
                return f"{name}/{part_name}" if self.is_folder(name) else name
        return None

    def read(self, name: str, max_bytes: int = 2**31 - 9) -> bytes:
        """Read up to `max_bytes` from the start of a file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def add(self, name: str, content: bytes) -> None:
        """Write a new small file atomically, so readers never see partial content."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.address(new_name))
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(
                f"Could not move {self.address(name)} to {self.address(new_name)}."
            )

    def _path(self, name: str):
        return self._new_path(self.address(name))


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and path for Python tasks, which cannot use the Hadoop API."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
