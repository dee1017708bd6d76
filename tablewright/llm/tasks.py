"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.runtime.shipping import ship_library

# Intermediate arrays are tens of times larger than the input text.
_CHUNK_BYTES = 2 * 1024 * 1024
_ROWS_PER_BATCH = 512
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is already configured.

    Both the JVM and the Python workers retain off-heap buffers sized for the largest batch so far.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _CHUNK_BYTES * 3 // 4)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about 2 MB, replacing nulls with empty strings. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    for start, end in itertools.pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end].fill_null("")


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF."""
    prepare_tasks(SparkSession.active())

    def convert_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and evaluating it twice.
    return arrow_udf(convert_texts, return_type).asNondeterministic()(
        text.cast("string")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches."""
    prepare_tasks(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_to_tuples(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` yields one tuple per output row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(batches))
        while rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=arrow_schema
            )

    return map_batches(df, convert_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    prepare_tasks(df.sparkSession)

    def convert_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(convert_group, schema)


def iter_batch_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of at most ``_ROWS_PER_BATCH`` rows."""
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
        )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch_slice in iter_batch_slices(batches):
        yield from zip(
            *(column.to_pylist() for column in batch_slice.columns), strict=True
        )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array without nulls. Inverse of ``to_list_array``."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
