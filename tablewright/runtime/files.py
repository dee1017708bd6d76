"""Lightweight file operations on any Hadoop-compatible file system."""

import re
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_PREFIXES = {"file:": "", "s3a:": "s3:"}


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.path`` to an Arrow file system and path, since Python workers cannot use the Hadoop API."""
    for prefix, replacement in _ARROW_PREFIXES.items():
        if path.startswith(prefix):
            path = replacement + path.removeprefix(prefix)
    return fs.FileSystem.from_uri(path)


@dataclass(frozen=True)
class ListingEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int
    modified: int


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        hadoop_path = self._make_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of ``name`` inside this directory."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._fs.mkdirs(self._make_path(self.path))

    def exists(self, name: str = ".") -> bool:
        """Return whether ``name`` (by default, the directory itself) exists."""
        return self._fs.exists(self._resolve(name))

    def require(self, name: str = ".") -> str:
        """Return the full path of ``name`` (by default, the directory itself), raising if it does not exist."""
        path = self._resolve(name).toString()
        if not self.exists(name):
            raise FileNotFoundError(f"{path} does not exist")
        return path

    def entries(self, pattern: str = "*") -> list[ListingEntry]:
        """List entries matching the glob, sorted by name. Like Spark's readers, skip names starting with '_' or '.'."""
        if not self.exists():
            return []
        visible_entries = [
            ListingEntry(
                name,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(
                self._make_path(self.path), self._make_filter(pattern)
            )
            if not (name := status.getPath().getName()).startswith(("_", "."))
        ]
        return sorted(visible_entries, key=lambda entry: entry.name)

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match the glob."""
        return len(
            self._fs.listStatus(self._make_path(self.path), self._make_filter(pattern))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, with the same guarantees as ``write_bytes``."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a path within this directory tree, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.child(target))
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(
                f"could not move {self.child(source)} to {self.child(target)}"
            )

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory without creating it."""
        return OwnFolder(self, prefix)

    def _make_filter(self, pattern: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)

    def _resolve(self, name: str):
        return self._make_path(self.child(name))


class OwnFolder(Folder):
    """A uniquely named directory owned by this run. The library never deletes any other directory."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self._jvm = parent._jvm
        self._make_path = parent._make_path
        self._fs = parent._fs
        self.name = f"{prefix}_{uuid.uuid4().hex[:16]}"
        self.path = parent.child(self.name)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._make_path(self.path), True)
