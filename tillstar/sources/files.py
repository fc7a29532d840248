"""Basic file operations for any file system that Spark supports."""

import os
import re
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``file:/data`` or ``hdfs://host/data``."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI, for non-Hadoop libraries."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def as_glob(self) -> str:
        """Return the path with glob metacharacters escaped, so it matches only itself."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self, pattern: str = "*") -> list["Location"]:
        """List the entries in this folder that match a glob pattern, sorted by name."""
        return [self / status.getPath().getName() for status in self._matches(pattern)]

    def last_child(self, pattern: str) -> "Location | None":
        """Return the last entry of ``children``, if any, without fetching the other names."""
        matches = self._matches(pattern)
        return (
            self / matches[len(matches) - 1].getPath().getName()
            if len(matches)
            else None
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if self._link_locally(target):
            self.remove()
        elif not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_when_application_ends(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @property
    def _local_path(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _link_locally(self, target: "Location") -> bool:
        """Try to hard-link a local file to ``target`` and return whether it succeeded.

        Unlike a local rename, a hard link cannot overwrite a concurrently created file.
        """
        if self._file_system.getUri().getScheme() != "file":
            return False
        try:
            os.link(self._local_path, target._local_path)
        except FileExistsError:
            raise
        except OSError:
            # Hard links are not supported for directories or on some file systems.
            return False
        return True

    def _matches(self, pattern: str):
        glob = Location(self.spark, f"{self.as_glob()}/{pattern}")
        return self._file_system.globStatus(glob._hadoop_path) or []
