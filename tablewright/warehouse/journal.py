"""A durable journal of completed steps, used to resume interrupted jobs."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tablewright.runtime.files import Folder

_SUFFIX = ".json"


class Journal:
    """A directory of small, immutable JSON entries, each written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def keys(self) -> list[str]:
        """Return the keys of all entries, sorted."""
        return [entry.name.removesuffix(_SUFFIX) for entry in self._folder.entries()]

    def get(self, key: str) -> dict[str, Any] | None:
        """Return the entry for ``key``, or None if it does not exist."""
        filename = key + _SUFFIX
        return (
            json.loads(self._folder.read_text(filename))
            if self._folder.exists(filename)
            else None
        )

    def put(self, key: str, entry: dict[str, Any]) -> None:
        """Write an entry. Raise ``FileExistsError`` if the key already exists."""
        self._folder.write_text(key + _SUFFIX, json.dumps(entry))


def format_sequence_key(sequence_number: int) -> str:
    """Zero-pad a sequence number so that keys sort in numeric order."""
    return f"{sequence_number:010d}"
