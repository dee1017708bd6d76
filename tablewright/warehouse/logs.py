"""An append-only log of timestamped rows, optimised for reading recent rows by key.

The log is a list of segments, tracked in a journal with each one's maximum timestamp. Segments are
sorted by key hash bucket and timestamp, so Parquet statistics allow data skipping. Tiered
compaction merges small segments into larger ones, which keeps the segment count logarithmic.
"""

import operator
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_micros, xxhash64
from pyspark.sql.types import StructType

from tablewright.operators.joins import skew_join
from tablewright.runtime.files import Folder, OwnFolder
from tablewright.warehouse.journal import Journal, format_sequence_key

_NUM_BUCKETS = 32
_SEGMENTS_PER_MERGE = 8
_MIN_TIMESTAMP_MICROS = -(2**63)


@dataclass(frozen=True)
class _Segment:
    name: str
    latest: int
    merges: int


class TimeLog:
    """A log of rows with ``key`` and ``time`` columns. Null timestamps sort first. Assumes a single writer."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, time: str
    ) -> None:
        self._spark = spark
        self._key = key
        self._time = time
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _bucket int, _time bigint"
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder.child("_segments"))
        self._notes = len(self._journal.keys())
        manifest = (
            self._journal.get(format_sequence_key(self._notes - 1))["segments"]
            if self._notes
            else []
        )
        self._segments = [_Segment(**segment) for segment in manifest]
        self._own_folders: dict[str, OwnFolder] = {}

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as one segment and return the stored rows."""
        segment = self._write(df, merges=0)
        self._note([*self._segments, segment])
        return self._read([segment]).select(self._columns)

    def since(self, start_times_df: DataFrame) -> DataFrame:
        """Return the rows at or after ``since`` for each key in ``start_times_df``. Older segments are pruned."""
        start_times_df = start_times_df.select(
            self._key, _to_micros("since").alias("_since")
        )
        start_by_bucket = dict(
            start_times_df.groupBy(self._bucket()).min("_since").collect()
        )
        segments = [
            segment
            for segment in self._segments
            if start_by_bucket and segment.latest >= min(start_by_bucket.values())
        ]
        predicates = (
            (col("_bucket") == bucket) & (col("_time") >= start)
            for bucket, start in start_by_bucket.items()
        )
        recent_df = self._read(segments).where(
            reduce(operator.or_, predicates, lit(False))
        )
        joined_df = skew_join(recent_df, start_times_df, on=self._key, unique=True)
        return joined_df.where(col("_time") >= col("_since")).select(self._columns)

    def compact(self) -> None:
        """Merge segments of the same tier once enough accumulate. This invalidates previously read DataFrames.

        Directories of the merged segments are deleted only if this instance wrote them.
        """
        while (
            len(candidates := self._segments[-_SEGMENTS_PER_MERGE:])
            == _SEGMENTS_PER_MERGE
        ):
            if candidates[0].merges > candidates[-1].merges:
                return
            merged = self._write(self._read(candidates), candidates[-1].merges + 1)
            self._note([*self._segments[:-_SEGMENTS_PER_MERGE], merged])
            for segment in candidates:
                if folder := self._own_folders.pop(segment.name, None):
                    folder.remove()

    def _write(self, df: DataFrame, merges: int) -> _Segment:
        folder = self._folder.new_folder("segment")
        bucketed_df = df.select(
            *self._columns,
            self._bucket().alias("_bucket"),
            _to_micros(self._time).alias("_time"),
        )
        bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", "_time"
        ).write.parquet(folder.path)
        self._own_folders[folder.name] = folder
        stored_df = self._spark.read.schema(self._stored_schema).parquet(folder.path)
        max_timestamp = stored_df.agg(
            coalesce(F.max("_time"), lit(_MIN_TIMESTAMP_MICROS))
        ).first()[0]
        return _Segment(folder.name, max_timestamp, merges)

    def _read(self, segments: list[_Segment]) -> DataFrame:
        paths = (self._folder.child(segment.name) for segment in segments)
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _note(self, segments: list[_Segment]) -> None:
        self._journal.put(
            format_sequence_key(self._notes),
            {"segments": [asdict(segment) for segment in segments]},
        )
        self._notes, self._segments = self._notes + 1, segments

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), lit(_NUM_BUCKETS)).cast("int")


def _to_micros(column_name: str) -> Column:
    return coalesce(unix_micros(column_name), lit(_MIN_TIMESTAMP_MICROS))
