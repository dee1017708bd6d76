"""Split XML documents into records before parsing.

A record begins at a start tag matching the row tag. Unless that tag is self-closing, the record
extends to the next matching end tag (written without whitespace), or to the end of the file if there
is none. Records are then parsed independently, so a malformed record does not affect the others.
Spark's XML file source reads a whole file in one task and cannot guarantee this.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from tablewright.operators.ordered import Groups, LastNonNull, Lag, RunningSum
from tablewright.runtime.files import without_wildcards
from tablewright.runtime.scratch import leaving_only_result, materialize
from tablewright.runtime.sizes import is_small, split_bytes, repartition_for_parallelism
from tablewright.sources.landing import source_file_name, with_original_names
from tablewright.sources.listing import list_files, with_content

# Parsing is slow, so each task gets less XML than Spark's default split size.
_MAX_BYTES_PER_TASK = 16 * 1024 * 1024

# File extensions that Spark's text source treats as compressed.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# The percent sign must come first to avoid double-encoding the other escapes.
_URI_ESCAPED_CHARS = '% "#<>?[\\]^`{|}\t\n\r\x85\u2028\u2029'

# Patterns for the text after the tag name, in any start tag and in a self-closing tag respectively.
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_SELF_CLOSING_PATTERN = r"""(?:"[^"<]*+"|'[^'<]*+'|/(?!>)|[^<>/])*+/>"""


def split_records(documents_df: DataFrame, text_column: str, row_tag: str) -> DataFrame:
    """Explode a column of XML documents into ``record_no`` (1-based) and ``record`` (the record's text)."""
    matches = regexp_extract_all(text_column, lit(_record_pattern(row_tag)), 0)
    other_columns = [name for name in documents_df.columns if name != text_column]
    records_df = documents_df.select(
        *other_columns, posexplode(matches).alias("record_no", "record")
    )
    return records_df.withColumn("record_no", col("record_no") + 1)


def read_archived_records(
    archive_df: DataFrame, text_column: str, row_tag: str
) -> DataFrame:
    """Read records from a stored table of XML documents, repartitioning the records of large documents."""
    if is_small(archive_df):
        return repartition_for_parallelism(
            split_records(archive_df, text_column, row_tag)
        )
    is_large = octet_length(text_column) > _bytes_per_task(archive_df.sparkSession)
    repartitioned_df = split_records(
        archive_df.where(is_large), text_column, row_tag
    ).repartition("record_no")
    return split_records(archive_df.where(~is_large), text_column, row_tag).union(
        repartitioned_df
    )


def read_records(
    spark: SparkSession,
    folder: str,
    row_tag: str,
    paths: Sequence[str] = (),
    details: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``file_name``, ``record_no`` and ``record`` for every record in the UTF-8 files under a folder.

    Files small enough for one task to parse are read whole. Larger files are split across tasks, and
    compressed files are decompressed in chunks.

    :param paths: full paths of the files or subfolders to read. Defaults to the whole folder.
    :param details: additional columns, as expressions over a file's ``_metadata``.
    """
    return read_listed_records(
        list_files(spark, folder, paths), folder, row_tag, details
    )


def read_listed_records(
    files_df: DataFrame,
    folder: str,
    row_tag: str,
    details: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read records like ``read_records``, using an existing listing of the folder's files."""
    spark = files_df.sparkSession
    metadata_columns = [
        value.alias(name)
        for name, value in {**(details or {}), "file_name": source_file_name()}.items()
    ]
    needs_chunking = (col("length") > _bytes_per_task(spark)) | col("path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    small_files_df = with_content(
        files_df.where(~needs_chunking), folder, _bytes_per_task(spark)
    )
    small_files_df = small_files_df.select(_file_metadata(), "content").select(
        *metadata_columns, col("content").cast("string")
    )
    records_df = split_records(small_files_df, "content", row_tag).withColumn(
        "record_no", col("record_no").cast("bigint")
    )
    if paths := [
        without_wildcards(file.path)
        for file in files_df.where(needs_chunking).select("path").collect()
    ]:
        chunks_df = spark.read.text(
            paths, lineSep=f"<{row_tag}", recursiveFileLookup=True
        )
        records_df = records_df.unionByName(
            _records_from_chunks(chunks_df, row_tag, metadata_columns)
        )
    return with_original_names(records_df, folder)


def _bytes_per_task(spark: SparkSession) -> int:
    return min(split_bytes(spark), _MAX_BYTES_PER_TASK)


def _file_metadata() -> Column:
    """Build a listed file's ``_metadata`` struct, URI-escaping the path to match Spark's file sources."""
    path = col("path")
    for character in _URI_ESCAPED_CHARS:
        path = replace(path, lit(character), lit(quote(character)))
    return struct(
        path.alias("file_path"),
        substring_index(path, "/", -1).alias("file_name"),
        col("length").alias("file_size"),
        col("modificationTime").alias("file_modification_time"),
    ).alias("_metadata")


@leaving_only_result
def _records_from_chunks(
    pieces: DataFrame, row_tag: str, about_file: Sequence[Column]
) -> DataFrame:
    """Reassemble records from files that the text source has split at every potential start tag.

    Most chunks contain exactly one record. An unclosed record continues into the following chunks,
    which may be in other partitions, so an ordered scan of each file determines the record boundaries.
    """
    value = col("value")
    is_start = value.rlike(rf"\A{_TAG_NAME_END_PATTERN}")
    opens_record = is_start & ~value.rlike(rf"\A{_SELF_CLOSING_PATTERN}")
    # Materialize because separate scans may split a file into different blocks.
    chunks_df = materialize(
        pieces.select(
            struct(*about_file).alias("file"),
            "_metadata.file_path",
            struct(
                "_metadata.file_block_start", monotonically_increasing_id().alias("id")
            ).alias("place"),
            is_start.alias("is_start"),
            when(value.contains(f"</{row_tag}>"), False)
            .when(opens_record, True)
            .alias("leaves_open"),
            concat(lit(f"<{row_tag}"), value).alias("text"),
        )
    )
    is_continuation, leaves_open = (
        col(name).eqNullSafe(True) for name in ("was_open", "leaves_open")
    )
    numbered_df = (
        Groups.of(chunks_df.drop("file", "text"), "file_path")
        .scan(["place"], before=Lag("place"))
        # Skip each file's first chunk, which is the text before any start tag.
        .where(col("before").isNotNull())
        .scan(["place"], was_open=LastNonNull("leaves_open"))
        .where(col("is_start") | is_continuation)
        .scan(["place"], record_no=RunningSum((~is_continuation).cast("int")))
        .rows()
    )
    joined_df = chunks_df.join(
        materialize(numbered_df.select("place", "was_open", "record_no")), "place"
    )
    single_chunk_df = joined_df.where(~is_continuation & ~leaves_open)
    single_chunk_df = single_chunk_df.select(
        "file",
        "record_no",
        regexp_extract("text", _record_pattern(row_tag), 0).alias("record"),
    )
    fragment = struct(
        "place", regexp_extract("text", _until_end_tag(row_tag), 0).alias("text")
    )
    record_text = array_join(sort_array(collect_list(fragment))["text"], "").alias(
        "record"
    )
    multi_chunk_df = (
        joined_df.where(is_continuation | leaves_open)
        .groupBy("file_path", "file", "record_no")
        .agg(record_text)
    )
    return single_chunk_df.union(multi_chunk_df.drop("file_path")).select(
        "file.*", "record_no", "record"
    )


def _record_pattern(row_tag: str) -> str:
    return f"<{re.escape(row_tag)}{_TAG_NAME_END_PATTERN}(?:{_SELF_CLOSING_PATTERN}|{_until_end_tag(row_tag)})"


def _until_end_tag(row_tag: str) -> str:
    tag = re.escape(row_tag)
    return f"(?:[^<]++|<(?!/{tag}>))*+(?:</{tag}>)?"
