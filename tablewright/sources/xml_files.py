"""XML file sources: a folder, or an archive table with one file per row."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from tablewright.runtime.files import Folder
from tablewright.sources.batches import batch_numbers
from tablewright.sources.xml_records import read_archived_records, read_records

_BATCH_FOLDER = re.compile(r"batch_no=(-?[0-9]+)")


def batch_folder() -> Column:
    """Return the subfolder name for a row's ``batch_no``."""
    return concat(lit("batch_no="), "batch_no")


def source_batch_no() -> Column:
    """Return the batch number of a row's source file, or null if the file is not in a batch subfolder."""
    return regexp_extract(
        "_metadata.file_path", f".*/{_BATCH_FOLDER.pattern}/", 1
    ).try_cast("int")


@dataclass(frozen=True)
class XmlFolder:
    """A folder of XML files, read recursively. Batches are stored in subfolders named ``batch_no=<N>``."""

    spark: SparkSession
    path: str

    def records(self, row_tag: str, batches: Sequence[int] = ()) -> DataFrame:
        """Read the records from the given batches, or from all files by default."""
        folders = self._batch_folders()
        metadata_columns = {"batch_no": source_batch_no()} if folders else {}
        return read_records(
            self.spark,
            self.path,
            row_tag,
            [folders[batch_no] for batch_no in batches],
            metadata_columns,
        )

    def batches(self) -> list[int]:
        """Return the batch numbers in ascending order."""
        return sorted(self._batch_folders())

    def _batch_folders(self) -> dict[int, str]:
        parent = Folder(self.spark, self.path)
        parent.require()
        matches = (
            _BATCH_FOLDER.fullmatch(entry.name)
            for entry in parent.entries("batch_no=*")
            if entry.is_folder
        )
        return {int(match[1]): parent.child(match[0]) for match in matches if match}


@dataclass(frozen=True)
class XmlArchive:
    """XML files stored as rows with ``xml_text`` and, if batched, ``batch_no``. Scales to any number of files."""

    files: DataFrame

    def records(self, row_tag: str, batches: Sequence[int] = ()) -> DataFrame:
        """Read the records from the given batches, or from all files by default."""
        files_df = (
            self.files.where(col("batch_no").isin(*batches)) if batches else self.files
        )
        return read_archived_records(files_df, "xml_text", row_tag)

    def batches(self) -> list[int]:
        """Return the batch numbers in ascending order."""
        return batch_numbers(self.files)


XmlFiles = XmlFolder | XmlArchive
