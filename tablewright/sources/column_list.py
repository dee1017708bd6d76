"""Read column list files, which map a feed's fields to column names by position."""

import posixpath
import re

from pyspark.sql import SparkSession

from tablewright.runtime.files import Folder


def parse_column_list(text: str) -> list[str]:
    """Split text into column names on commas and line breaks, preserving order and whitespace."""
    return re.findall(r"[^,\r\n]+", text.removeprefix("\N{BYTE ORDER MARK}"))


def read_column_list(spark: SparkSession, path: str) -> list[str]:
    """Read a column list from any Hadoop-compatible file system."""
    parent, name = posixpath.split(path)
    folder = Folder(spark, parent or ".")
    folder.require(name)
    return parse_column_list(folder.read_text(name))
