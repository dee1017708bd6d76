"""Distribute the library to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tablewright.runtime.scratch import scratch_folder

_PACKAGE = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to all executors, once per application. No-op if loaded from a ``--py-files`` zip."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
    folder = scratch_folder(spark, "library")
    folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    sc.addPyFile(folder.child(f"{folder.name}.zip"))
    _shipped_app_ids.add(sc.applicationId)
